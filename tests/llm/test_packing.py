"""Tests that sequence packing preserves all tokens, splits only oversized documents and matches naive best-fit."""

import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from hangarlake.llm import jobs, packing
from hangarlake.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    to_matrices,
    unpack_segments,
)
from tests.lakes import rows_of
from tests.llm.corpora import (
    library_encoding,
    make_edge_case_docs,
    sort_rows,
    generate_prose,
    read_rows,
    table,
    vocabulary,
)
from tests.plan_shapes import NO_BROADCASTS, get_final_plan


def expected_segments(docs: list[tuple], length: int, end_id: int) -> list[tuple]:
    encoded_docs = [
        (doc_id, [*library_encoding().encode_ordinary(text or ""), end_id])
        for doc_id, text in docs
    ]
    return sort_rows(
        (doc_id, offset, ids[offset : offset + length])
        for doc_id, ids in encoded_docs
        for offset in range(0, len(ids), length)
    )


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_tree_search_matches_linear_scan(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=500)
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


@pytest.mark.parametrize(
    "length, end_id, dtype", [(64, 50256, "<u2"), (1000, 70_000, "<u4")]
)
def test_edge_case_docs_round_trip_and_positions_reset_per_segment(
    spark, length, end_id, dtype
):
    sequences_df = pack_documents(
        table(spark, make_edge_case_docs()),
        vocabulary(),
        length,
        end_id,
        shard_bytes=8000,
    )
    assert sort_rows(rows_of(unpack_segments(sequences_df))) == expected_segments(
        make_edge_case_docs(), length, end_id
    )

    arrow_table = sequences_df.toArrow()
    matrices = to_matrices(arrow_table)
    assert (matrices.input_ids.shape, matrices.input_ids.dtype) == (
        (len(arrow_table), length),
        dtype,
    )
    assert len(arrow_table.group_by(["shard", "sequence"]).aggregate([])) == len(
        arrow_table
    )
    for ids, positions, boundaries in zip(*matrices):
        expected_positions = [
            position
            for start, stop in pairwise(boundaries)
            for position in range(stop - start)
        ]
        assert positions.tolist() == expected_positions + [0] * (
            length - len(expected_positions)
        )
        assert set(ids[len(expected_positions) :]) <= {end_id}


@pytest.mark.parametrize("partitions, shard_bytes", [(1, 4000), (16, 1 << 24)])
def test_packs_globally_across_partitions_and_shards(spark, partitions, shard_bytes):
    docs = [(seed, generate_prose(seed, 1 + seed * 7 % 90)) for seed in range(60)]
    sizes = [len(ids) for _, _, ids in expected_segments(docs, 256, vocabulary().size)]
    expected_loads = sorted(
        (sum(sizes[item] for item in items),)
        for items in best_fit_decreasing(sizes, 256)
    )
    sequences_df = pack_documents(
        table(spark, docs).repartition(partitions),
        vocabulary(),
        256,
        shard_bytes=shard_bytes,
    )
    assert rows_of(sequences_df, "n_tokens") == expected_loads


def test_sequences_are_unchanged_when_counts_exceed_broadcast_limit(
    spark, configure, monkeypatch
):
    configure(NO_BROADCASTS)
    docs_df = table(spark, [(seed, generate_prose(seed, seed)) for seed in range(40)])
    expected = rows_of(pack_documents(docs_df, vocabulary(), 64))
    monkeypatch.setattr(packing, "_MOST_BROADCAST_COUNTS", 0)
    sequences_df = pack_documents(docs_df, vocabulary(), 64)
    assert "Broadcast" not in get_final_plan(sequences_df)
    assert rows_of(sequences_df) == expected


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(table(spark, []), vocabulary()).count() == 0


def test_sample_corpus_is_stored_with_little_padding(spark, sample_lake, tmp_path):
    sequences_df = jobs.packed_sequences(spark, sample_lake, str(tmp_path))
    docs = read_rows(sample_lake, "documents", "doc_id", "text")
    assert sort_rows(rows_of(unpack_segments(sequences_df))) == expected_segments(
        docs, 2048, vocabulary().size
    )
    matrices = to_matrices(pq.read_table(list(tmp_path.rglob("part-*.parquet"))))
    assert (
        sum(boundaries[-1] for boundaries in matrices.cu_seqlens)
        > 0.98 * matrices.input_ids.size
    )
