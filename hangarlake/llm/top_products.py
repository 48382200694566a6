"""Exact top-k maximum inner product search over vectors bucketed by norm (Teflioudi et al., 2015)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarlake.llm.sampling import draw_sample
from hangarlake.sources.scratch import materialize

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Norms within a level differ by at most this factor, so 64-bit integers span a few hundred levels.
_LEVEL_RATIO = 1.25
_SEED_VECTORS = 1024
_QUERY_BATCH_SIZE = 128
_FOCUS_COORDINATES = 4
# Below this cosine threshold, nearly all coordinate values are feasible, so sorting them is not worth the cost.
_MIN_PRUNING_COSINE = 0.7
# Cost of one candidate retrieved from a sorted list, relative to one vector in a matrix product.
_COORDINATE_COST = 4
# Bounds are widened by this much so that rounding errors never prune a valid result.
_TOLERANCE = 1e-6


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Quantize each component as ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Rows whose ``embedding`` is null, or has a null or non-finite component, are dropped. Components
    are clamped to the int64 range.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, tile_rows: int = 8192
) -> DataFrame:
    """Return the exact top ``k`` items per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. The highest-norm items give each query a lower
    bound on its k-th score. Items are grouped by norm into buckets of about ``tile_rows``. Queries run in
    blocks of ``tile_rows`` and search only the buckets whose norms can reach their bound. Within a bucket,
    the bound becomes a local cosine threshold that selects norm-based or coordinate-based pruning, and the
    remaining candidates are scored exactly. Neither input is broadcast or collected.

    Items with the query's own ID are excluded, ties go to the smaller ID, and a query with fewer than ``k``
    candidates returns them all. Rows with a null ID, vector or component are dropped, and both inputs are
    deduplicated. Vectors with fewer dimensions are zero-padded. Scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    level = F.floor(F.log(F.greatest("length", F.lit(0.5))) / math.log(_LEVEL_RATIO))
    items = materialize(_with_norm(items).withColumn("level", level))
    level_stats = materialize(
        items.groupBy("level").agg(
            F.max("length").alias("longest"), F.count("*").alias("size")
        )
    )
    seeds = _sample_high_norm_items(items, level_stats, max(_SEED_VECTORS, k + 1))
    if not len(seeds):
        return _select_top_k(items.sparkSession.createDataFrame([], _SCORES_SCHEMA), k)
    min_norm_schema = (
        "vec_id bigint, vector array<bigint>, length double, least_length double"
    )
    queries = materialize(
        _with_norm(queries).mapInArrow(
            partial(_add_min_norm, seeds, k), min_norm_schema
        )
    )

    n_queries, min_norm = queries.agg(F.count("*"), F.min("least_length")).first()
    items = items.filter(F.col("length") >= F.lit(min_norm))
    n_blocks = max(1, math.ceil(n_queries / tile_rows))
    level_stats = level_stats.withColumn("slices", F.ceil(F.col("size") / tile_rows))
    item_tiles = items.join(F.broadcast(level_stats), "level").select(
        "level",
        _hash_row(F.col("slices")).alias("slice"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1))).alias(
            "block"
        ),
        "vec_id",
        "vector",
    )
    all_levels = level_stats.agg(
        F.collect_list(F.struct("level", "longest", "slices"))
    ).scalar()
    probes = (
        queries.withColumn("levels", all_levels)
        .select("*", F.inline("levels"))
        .filter("longest >= least_length")
    )
    query_tiles = probes.select(
        "level",
        F.expr("explode(sequence(0L, slices - 1))").alias("slice"),
        _hash_row(F.lit(n_blocks)).alias("block"),
        "vec_id",
        "vector",
        "least_length",
    )

    def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        results = (
            _NormBucket(tile_items).search(tile_queries, k)
            if len(tile_queries) and len(tile_items)
            else []
        )
        columns = np.concatenate([np.empty((3, 0), np.int64), *results], axis=1)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    tile_key = ["level", "slice", "block"]
    return _select_top_k(
        query_tiles.groupBy(tile_key)
        .cogroup(item_tiles.groupBy(tile_key))
        .applyInArrow(search_tile, _SCORES_SCHEMA),
        k,
    )


def _with_norm(rows: DataFrame) -> DataFrame:
    typed_df = rows.selectExpr(
        "bigint(vec_id) as vec_id", "cast(vector as array<bigint>) as vector"
    )
    valid_df = typed_df.filter(
        "vec_id is not null and forall(vector, x -> x is not null)"
    ).distinct()
    return valid_df.withColumn(
        "length",
        F.expr("sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x))"),
    )


def _sample_high_norm_items(
    items: DataFrame, level_stats: DataFrame, limit: int
) -> pa.Table:
    """Collect up to ``limit`` items from the highest norm levels, sampling the first level that does not fit."""
    for level, size in sorted(
        level_stats.select("level", "size").collect(), reverse=True
    ):
        if size > limit:
            sample = draw_sample(items.filter(F.col("level") == level), limit, size)
            return items.filter(F.col("level") > level).union(sample).toArrow()
        limit -= size
    return items.toArrow()


def _hash_row(modulus: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), modulus)


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _add_min_norm(
    seeds: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the minimum item norm needed to match each query's k-th best seed score, or 0 if there is no bound."""
    seed_ids = seeds["vec_id"].to_numpy()
    seed_vectors = _to_matrix(seeds["vector"]).astype(float)
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch[start : start + _QUERY_BATCH_SIZE]
            directions = _directions(_to_matrix(queries["vector"]))[0]
            n_dims = min(directions.shape[1], seed_vectors.shape[1])
            projections = np.zeros((len(queries), len(seeds) + k))
            projections[:, : len(seeds)] = (
                directions[:, :n_dims] @ seed_vectors[:, :n_dims].T
            )
            projections[:, : len(seeds)] -= _TOLERANCE * seeds["length"].to_numpy()
            projections[
                np.nonzero(queries["vec_id"].to_numpy()[:, None] == seed_ids)
            ] = 0
            # Cap the bound: an item whose score saturates int64 can tie with any higher-norm item.
            saturation_norms = (
                (1 - _TOLERANCE) * 2**63 / np.maximum(queries["length"].to_numpy(), 1)
            )
            min_norms = np.minimum(
                np.partition(projections, -k, axis=1)[:, -k], saturation_norms
            )
            yield queries.append_column("least_length", pa.array(min_norms))


class _NormBucket:
    """A bucket of items with similar norms, sorted by descending norm."""

    def __init__(self, items: pa.Table):
        vectors = _to_matrix(items["vector"])
        directions, norms = _directions(vectors)
        order = np.argsort(-norms)
        self._ids = items["vec_id"].to_numpy()[order]
        self._vectors = vectors[order]
        self._directions = directions[order]
        self._lengths = norms[order]
        self._sorted_lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def search(self, queries: pa.Table, k: int) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` items in this bucket, as batches of query IDs, item IDs and scores."""
        ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["vector"], self._vectors.shape[1])
        min_norms = queries["least_length"].to_numpy()
        directions = _directions(vectors)[0]
        prefix_sizes = np.searchsorted(-self._lengths, -min_norms, "right")
        min_cosines = min_norms / max(self._lengths[0], 1)
        use_norm_pruning = prefix_sizes > 0
        for query_idx in np.flatnonzero(
            use_norm_pruning & (min_cosines >= _MIN_PRUNING_COSINE)
        ):
            candidates = self._within_angle(
                directions[query_idx], min_cosines[query_idx], prefix_sizes[query_idx]
            )
            if candidates is not None:
                use_norm_pruning[query_idx] = False
                yield self._verify(
                    ids[[query_idx]], vectors[[query_idx]], candidates, k
                )
        remaining = np.flatnonzero(use_norm_pruning)
        remaining = remaining[np.argsort(prefix_sizes[remaining])]
        for start in range(0, len(remaining), _QUERY_BATCH_SIZE):
            batch = remaining[start : start + _QUERY_BATCH_SIZE]
            yield self._verify(
                ids[batch], vectors[batch], slice(prefix_sizes[batch[-1]]), k
            )

    def _within_angle(
        self, direction: np.ndarray, min_cosine: float, prefix_size: int
    ) -> np.ndarray | None:
        """Return indices of items that may reach ``min_cosine`` with ``direction``, or None if norm pruning is cheaper.

        Prunes by coordinate: the angles of two vectors to any axis differ by at most the angle between them.
        """
        focus_dims = np.argsort(-np.abs(direction[: self._vectors.shape[1]]))[
            :_FOCUS_COORDINATES
        ]
        axis_angles = np.arccos(direction[focus_dims].clip(-1, 1))
        max_angle = math.acos(min(min_cosine, 1))
        lower = np.cos(np.minimum(axis_angles + max_angle, math.pi)) - _TOLERANCE
        upper = np.cos(np.maximum(axis_angles - max_angle, 0)) + _TOLERANCE
        candidates = min(map(self._between, focus_dims, lower, upper), key=len)
        if len(candidates) * _COORDINATE_COST >= prefix_size:
            return None
        values = self._directions[np.ix_(candidates, focus_dims)]
        return candidates[
            (candidates < prefix_size)
            & ((lower <= values) & (values <= upper)).all(axis=1)
        ]

    def _between(self, coordinate: int, lower: float, upper: float) -> np.ndarray:
        if coordinate not in self._sorted_lists:
            order = np.argsort(self._directions[:, coordinate])
            self._sorted_lists[coordinate] = order, self._directions[order, coordinate]
        order, values = self._sorted_lists[coordinate]
        return order[slice(*np.searchsorted(values, (lower, upper)))]

    def _verify(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        candidates: np.ndarray | slice,
        k: int,
    ) -> np.ndarray:
        item_ids = self._ids[candidates]
        int64_min = np.iinfo(np.int64).min
        scores = _products(
            queries[:, : self._vectors.shape[1]], self._vectors[candidates]
        )
        is_eligible = query_ids[:, None] != item_ids
        if len(item_ids) > k:
            is_eligible &= (
                scores
                >= np.partition(np.where(is_eligible, scores, int64_min), -k, axis=1)[
                    :, [-k]
                ]
            )
        rows, columns = np.nonzero(is_eligible)
        columns = columns[np.lexsort((item_ids[columns], ~scores[rows, columns], rows))]
        in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        return np.array([query_ids[rows], item_ids[columns], scores[rows, columns]])[
            :, in_top_k
        ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    widths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(widths), max(widths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < widths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and norms. The norm of an integer vector is either 0 or at least 1."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(norms, 1)[:, None], norms


def _products(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Compute exact inner products: with doubles if every partial sum stays below 2**53, else with Python integers."""
    left = queries.astype(float)
    right = items.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ items.astype(object).T)
        .clip(-(2**63), 2**63 - 1)
        .astype(np.int64)
    )
