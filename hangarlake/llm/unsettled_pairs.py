"""Exact search for the near-duplicate pairs left unresolved after comparing each bucket with its pivot.

Each document is labelled with its known connected component, and only cross-component edges matter.
Rare shingles generate candidate pairs directly. Hot shingles would generate too many, so their
documents are compared in tiles of bounded size, each of which emits only its spanning edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hangarlake.llm.components import find_component_roots, with_root
from hangarlake.llm.corpus import map_text_blocks
from hangarlake.llm.ragged import Ragged, concat_ranges
from hangarlake.llm.shingles import SimilarityConfig, shingle_hashes
from hangarlake.operators.joins import lookup
from hangarlake.sources.scratch import materialize, materialize_and_count

_MOST_PAIRS_PER_SHINGLE = 2000
# Approximate limits on the documents and total shingles in one side of a tile; the tighter limit applies.
_TILE_DOCUMENTS, _TILE_SHINGLES = 1500, 400_000
# Minimum slice width and target task count per hot group. Smaller groups use narrower slices to keep parallelism.
_NARROWEST_SLICE, _TILES_PER_CROWD = 32, 256
# Shingles shared by at least this many pairs in a tile are counted in batches by matrix multiplication.
_DENSE_PAIRS, _COLUMNS_AT_ONCE = 1024, 2048


def find_cross_component_pairs(
    unresolved_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` whose matches connect the same components as all near-duplicate pairs would.

    ``unresolved_docs`` has ``doc_id``, ``component``, ``centrality``, ``size`` and ``text``.
    """

    def hash_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = [
            shingle_hashes(text, similarity.shingle_words).view(np.int64)
            for text in batch["text"].to_pylist()
        ]
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", "component", "centrality", "size")
        }
        return passthrough_cols | {"shingles": Ragged.of_rows(shingle_sets).to_lists()}

    schema = "doc_id bigint, component bigint, centrality bigint, size bigint, shingles array<bigint>"
    shingle_sets = materialize(map_text_blocks(unresolved_docs, hash_shingles, schema))
    prefixes = materialize(_find_candidate_prefixes(shingle_sets, similarity))
    is_non_main = F.col("component") != F.col("main")
    # One document of each pair is outside the shingle's main component, which avoids self-joining a large component.
    pair_counts = prefixes.groupBy("shingle").agg(
        (F.count_if(is_non_main) * F.count("*").cast("double")).alias("pairs")
    )
    is_hot = F.col("pairs") > _MOST_PAIRS_PER_SHINGLE
    prefixes = lookup(prefixes, pair_counts.filter("pairs > 0"), ["shingle"], "inner")
    prefixes, n_hot_postings = materialize_and_count(prefixes, is_hot)

    rare_postings = prefixes.filter(~is_hot)
    doc = F.struct("doc_id", "component", "size", "remaining")
    joined = (
        rare_postings.filter(is_non_main)
        .select("shingle", doc.alias("x"))
        .join(rare_postings.withColumn("y", doc), "shingle")
    )
    can_match = similarity.reached(
        F.least("x.remaining", "y.remaining"), F.col("x.size"), F.col("y.size")
    )
    pairs = (
        joined.filter("x.component != y.component")
        .filter(can_match)
        .selectExpr("x.doc_id as x", "y.doc_id as y")
    )
    if n_hot_postings:
        pairs = pairs.union(
            _link_hot_shingle_groups(prefixes.filter(is_hot), shingle_sets, similarity)
        )
    return pairs.selectExpr("least(x, y) as a", "greatest(x, y) as b")


def _find_candidate_prefixes(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the shingles that could be the first a document shares with a near-duplicate in another component.

    This is prefix filtering. Such a pair shares only shingles that occur in multiple components. With these
    ordered rarest first, the first shared one must leave both documents enough ``remaining`` shingles to meet
    the threshold. Documents that share only a common passage, or are heavily edited copies, are pruned.
    """
    postings = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        (F.min("component") < F.max("component")).alias("contested"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), "shingle"
    )
    prefixes = materialize(
        lookup(postings, shingle_stats.filter("contested"), ["shingle"], "inner")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("bigint"))
        .filter(
            similarity.reached(F.col("remaining"), F.col("remaining"), F.col("size"))
        )
        .drop("frequency", "contested")
    )
    prefix_stats = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"), _main_component()
    )
    can_match = similarity.reached(
        F.col("remaining"), F.col("size"), F.col("least_size")
    )
    return lookup(prefixes, prefix_stats, ["shingle"]).filter(can_match)


def _main_component() -> Column:
    return F.max_by("component", F.struct("centrality", "doc_id")).alias("main")


def _link_hot_shingle_groups(
    postings: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges for hot shingles, grouping those that share a document so pairs are not compared once per shingle."""
    group_edges = materialize(
        postings.selectExpr("doc_id as a", "main as b").distinct()
    )
    members = shingle_sets.join(group_edges.selectExpr("a as doc_id"), "doc_id", "semi")
    members = with_root(members, find_component_roots(group_edges), "crowd")
    members = lookup(
        members, members.groupBy("crowd").agg(_main_component()), ["crowd"]
    )
    is_non_main = F.col("component") != F.col("main")
    target_width = F.sqrt(F.count_if(is_non_main) / _TILES_PER_CROWD * F.count("*"))
    width = F.least(
        F.greatest(target_width, F.lit(_NARROWEST_SLICE)), F.lit(_TILE_DOCUMENTS)
    )

    def count_slices(condition: Column) -> Column:
        return F.ceil(
            F.greatest(
                F.count_if(condition) / width,
                F.sum(F.when(condition, F.col("size"))) / _TILE_SHINGLES,
            )
        )

    grid = members.groupBy("crowd").agg(
        count_slices(is_non_main).alias("i_slices"),
        count_slices(F.lit(True)).alias("j_slices"),
    )
    members = materialize(lookup(members, grid, ["crowd"]))

    def group_by_tile(
        rows: DataFrame, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        tile_exprs = (
            f"pmod(xxhash64(doc_id), {hash_axis}_slices) {hash_axis}",
            f"explode(sequence(0L, {replica_axis}_slices - 1)) {replica_axis}",
        )
        tiled_df = rows.selectExpr(
            "crowd", *tile_exprs, "doc_id", "component", "size", "shingles"
        )
        # Re-alias the columns to avoid ambiguous references when cogrouping a DataFrame with itself.
        return tiled_df.toDF(*tiled_df.columns).groupBy("crowd", "i", "j")

    def find_tile_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        edges = (
            [*_find_spanning_edges(left, right, similarity)]
            if len(left) and len(right)
            else []
        )
        return pa.table(dict(zip("xy", np.array(edges, np.int64).reshape(-1, 2).T)))

    non_main_tiles = group_by_tile(members.filter(is_non_main), "i", "j")
    return non_main_tiles.cogroup(group_by_tile(members, "j", "i")).applyInArrow(
        find_tile_edges, "x bigint, y bigint"
    )


def _find_spanning_edges(
    left: pa.Table, right: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield only those edges between ``left`` and ``right`` that merge components not yet connected."""
    is_match = similarity.reached(
        _count_shared_shingles(left, right),
        left["size"].to_numpy()[:, None],
        right["size"].to_numpy(),
    )
    ids, components = (
        np.concatenate([left[name], right[name]]) for name in ("doc_id", "component")
    )
    for row in np.flatnonzero(is_match.any(axis=1)):
        neighbours = len(left) + np.flatnonzero(
            is_match[row] & (components[len(left) :] != components[row])
        )
        merged_components, first_indices = np.unique(
            components[neighbours], return_index=True
        )
        yield from (
            (ids[row], neighbour_id) for neighbour_id in ids[neighbours[first_indices]]
        )
        components[np.isin(components, merged_components)] = components[row]


def _count_shared_shingles(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the pairwise intersection sizes of the shingle sets in ``left`` and ``right``."""
    common_shingles = np.intersect1d(
        *(pc.list_flatten(side["shingles"]).unique() for side in (left, right)),
        assume_unique=True,
    )
    left_index = _build_inverted_index(left, common_shingles)
    right_index = _build_inverted_index(right, common_shingles)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    is_dense = left_index.sizes * right_index.sizes >= _DENSE_PAIRS
    for dense in (True, False):
        shingles = np.flatnonzero(is_dense == dense)
        for start in range(0, len(shingles), _COLUMNS_AT_ONCE):
            x, y = (
                index.take(shingles[start : start + _COLUMNS_AT_ONCE])
                for index in (left_index, right_index)
            )
            if dense:
                overlaps += (
                    _build_incidence_matrix(x, len(left)).T
                    @ _build_incidence_matrix(y, len(right))
                ).astype(np.int64)
            else:
                starts = np.repeat(y.offsets[:-1], x.sizes)
                counts = np.repeat(y.sizes, x.sizes)
                flat_indices = (
                    np.repeat(x.values * len(right), counts)
                    + y.values[concat_ranges(starts, counts)]
                )
                np.add.at(overlaps.ravel(), flat_indices, 1)
    return overlaps


def _build_inverted_index(docs: pa.Table, shingles: np.ndarray) -> Ragged:
    """Map each of ``shingles`` to the indices of the rows in ``docs`` that contain it."""
    shingle_ids = (
        pc.index_in(pc.list_flatten(docs["shingles"]), pa.array(shingles))
        .fill_null(-1)
        .to_numpy()
    )
    rows = np.repeat(np.arange(len(docs)), pc.list_value_length(docs["shingles"]))
    is_indexed = shingle_ids >= 0
    return Ragged.of_sizes(
        rows[is_indexed][np.argsort(shingle_ids[is_indexed])],
        np.bincount(shingle_ids[is_indexed]),
    )


def _build_incidence_matrix(postings: Ragged, rows: int) -> np.ndarray:
    matrix = np.zeros((len(postings), rows), np.float32)
    matrix[np.repeat(np.arange(len(postings)), postings.sizes), postings.values] = 1
    return matrix
