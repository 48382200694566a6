"""Group and deduplicate exact and near-duplicate documents."""

from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarlake.llm.components import find_component_roots, with_root
from hangarlake.llm.corpus import (
    filter_by_doc_keys,
    map_text_blocks,
    row_key,
    text_hash,
    texts,
)
from hangarlake.llm.ragged import Ragged
from hangarlake.llm.set_sketch import REGISTER_TYPE, JointLikelihood, SetSketcher
from hangarlake.llm.shingles import SimilarityConfig, shingle_hashes, shingle_set
from hangarlake.llm.unsettled_pairs import find_cross_component_pairs
from hangarlake.operators.joins import lookup
from hangarlake.sources.scratch import materialize, materialize_and_count


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Identical shingle sets are deduplicated first. Distinct sets are assigned to LSH buckets, one per band
    of their SetSketch registers. Candidate pairs are filtered by a likelihood estimate from their sketches,
    then verified on the full sets, so there are no false positives. Buckets are never capped or expanded
    into all pairs: members are compared with the most central member, and an exact search covers the rest.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no shingles and
    matches nothing. Every input row produces one output row, and duplicate rows get identical results.
    Matching is by text, so a shared id does not merge the groups of different texts. Rows with a null id
    are matched normally; ``component_id`` is null if every id in the group is null.
    """
    return _assign_duplicate_groups(docs, similarity).drop("text_hash", "is_first")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns, breaking ties by ``text_hash``.

    A row with a null id is kept only if every id in its group is null. Blank texts are not grouped, but
    their exact duplicate rows are still removed.
    """
    key_counts = (
        _assign_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "text_hash", "is_first")
        .count()
    )
    duplicates, n_repeated = materialize_and_count(
        key_counts.filter("not is_first or count > 1"), F.col("is_first")
    )
    deduped = filter_by_doc_keys(docs, duplicates, "anti")
    if n_repeated:
        deduped = deduped.union(
            filter_by_doc_keys(
                docs, duplicates.filter("is_first"), "semi"
            ).dropDuplicates(["doc_id", "text"])
        )
    return deduped


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's duplicate group and ``text_hash``, with ``is_first`` marking the group's representative."""
    rows = texts(docs, text_hash())
    sketches = materialize(_compute_sketches(rows, similarity))
    agg_exprs = F.min(row_key()).alias("row_key"), *(
        F.first(name).alias(name) for name in ("size", "registers")
    )
    # Give each set a surrogate key, since the original document ids may be duplicated or null.
    sets = sketches.filter("size > 0").groupBy("fingerprint").agg(*agg_exprs)
    sets = materialize(sets.withColumn("doc_id", F.monotonically_increasing_id()))
    roots = _cluster_similar_sets(rows, sets.drop("fingerprint"), similarity)

    clustered = materialize(
        with_root(
            sets.select("doc_id", "fingerprint", "row_key"), roots, "component"
        ).drop("doc_id")
    )
    representatives = clustered.groupBy("component").agg(
        F.min("row_key").alias("first")
    )
    representative_by_set = lookup(
        clustered.drop("row_key"), representatives, ["component"]
    )
    representative_key = F.coalesce("first", row_key())
    return lookup(
        sketches.drop("registers"), representative_by_set, ["fingerprint"]
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative_key["doc_id"].alias("component_id"),
        representative_key["doc_id"].eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
        (representative_key == row_key()).alias("is_first"),
    )


def _compute_sketches(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketcher = SetSketcher(similarity.bands * similarity.band_registers)

    def sketch_block(block: pa.RecordBatch) -> dict:
        sets = [
            shingle_hashes(text, similarity.shingle_words)
            for text in block["text"].to_pylist()
        ]
        return {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": [len(hashes) for hashes in sets],
            "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
            "registers": [sketcher.sketch(hashes).tobytes() for hashes in sets],
        }

    schema = "doc_id bigint, text_hash bigint, size bigint, fingerprint binary, registers binary"
    return map_text_blocks(rows, sketch_block, schema)


def _cluster_similar_sets(
    rows: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``root`` for each distinct set connected to a set with a smaller surrogate key."""
    members = materialize(_find_bucket_members(sets, similarity))
    candidate_keys = sets.join(
        members.select("doc_id").distinct(), "doc_id", "semi"
    ).select("row_key.*")
    candidate_texts = (
        filter_by_doc_keys(rows, candidate_keys, "semi")
        .select(row_key(), "text")
        .dropDuplicates(["row_key"])
    )
    candidates = materialize(
        candidate_texts.hint("merge").join(sets, "row_key").drop("row_key")
    )
    pivots = members.groupBy("bucket").agg(
        F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("pivot")
    )
    non_pivots = materialize(
        lookup(members, pivots, ["bucket"]).filter("doc_id != pivot")
    )
    edges = materialize(
        _confirm(
            non_pivots.selectExpr("doc_id as a", "pivot as b"), candidates, similarity
        )
    )
    roots = find_component_roots(edges)

    # A bucket needs no further search if all its non-pivot members are already in the same component.
    clustered = with_root(non_pivots, roots, "component")
    mixed = (
        clustered.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = (
        lookup(clustered, mixed, ["bucket"], "semi")
        .select("doc_id", "component", "centrality")
        .distinct()
    )
    pairs = find_cross_component_pairs(
        unresolved.join(candidates.drop("registers"), "doc_id"), similarity
    )
    new_edges, n_new_edges = materialize_and_count(
        _confirm(pairs, candidates, similarity), F.lit(True)
    )
    return find_component_roots(new_edges.union(roots)) if n_new_edges else roots


def _find_bucket_members(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``centrality`` for members of LSH buckets shared by multiple sets.

    ``centrality`` is the total size of a set's shared buckets. It is highest for the original document in a
    group of near duplicates, which is the member most likely to match the others.
    """
    band_bytes = similarity.band_registers * REGISTER_TYPE.itemsize
    banded = sets.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) as band"
    ).selectExpr(
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) as bucket",
        "doc_id",
    )
    shared_buckets = banded.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    return lookup(banded, shared_buckets, ["bucket"], "inner").select(
        "bucket", "doc_id", centrality.alias("centrality")
    )


def _confirm(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` that meet the similarity threshold.

    Texts are joined only for pairs that pass the size and sketch filters.
    """

    def join_pair_columns(
        pairs: DataFrame, source: DataFrame, *columns: str
    ) -> DataFrame:
        for side in "ab":
            side_df = source.selectExpr(
                f"doc_id as {side}", *(f"{name} as {name}_{side}" for name in columns)
            )
            pairs = lookup(pairs, side_df, [side], "inner")
        return pairs

    @F.arrow_udf("boolean")
    def passes_sketch_filter(
        sketch_a: pa.Array, sketch_b: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        shape = (-1, similarity.bands * similarity.band_registers)
        registers = (
            Ragged.of_bytes(side).values.view(REGISTER_TYPE).reshape(shape)
            for side in (sketch_a, sketch_b)
        )
        likelihood = JointLikelihood(*registers, size_a.to_numpy(), size_b.to_numpy())
        return pa.array(
            likelihood.may_reach(similarity.percent / 100, similarity.miss_chance)
        )

    @F.arrow_udf("boolean")
    def is_near_duplicate(text_a: pa.Array, text_b: pa.Array) -> pa.Array:
        cached_shingle_set = lru_cache(maxsize=2)(shingle_set)
        matches = []
        for pair in zip(text_a, text_b):
            set_a, set_b = (
                cached_shingle_set(text.as_py(), similarity.shingle_words)
                for text in pair
            )
            matches.append(
                bool(set_a)
                and similarity.reached(len(set_a & set_b), len(set_a), len(set_b))
            )
        return pa.array(matches, pa.bool_())

    filtered_pairs = (
        join_pair_columns(pairs.distinct(), candidates, "size", "registers")
        .filter(
            similarity.reached(
                F.least("size_a", "size_b"), F.col("size_a"), F.col("size_b")
            )
        )
        .filter(passes_sketch_filter("registers_a", "registers_b", "size_a", "size_b"))
    )
    # Text can be far larger than its compressed size suggests, so it must never be broadcast.
    text_pairs = join_pair_columns(
        filtered_pairs.select("a", "b"), candidates.hint("merge"), "text"
    )
    return text_pairs.filter(is_near_duplicate("text_a", "text_b")).select("a", "b")
