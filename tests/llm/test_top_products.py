"""Tests that pruned top-k inner product search matches brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hangarlake.llm import jobs, top_products
from hangarlake.llm.top_products import quantize, top_inner_products
from tests.lakes import rows_of
from tests.llm.corpora import assert_matches_corpus_sql, table, write_corpus

VECTORS = "vec_id bigint, vector array<bigint>"
EMBEDDINGS = "vec_id bigint, embedding array<float>"


def brute_force_top_k(queries: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        products = {
            (item_id, sum(a * b for a, b in zip(query, item)))
            for item_id, item in items
            if item_id != query_id
        }
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), item_id)
            for item_id, score in products
        )
        results += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def generate_vectors(kind: str) -> list[list[int]]:
    rng = np.random.default_rng(0)
    normal = rng.normal(size=(2500, 3))
    vectors_by_kind = {
        "varied lengths": normal * rng.lognormal(3, 1, (2500, 1)),
        "equal lengths": 1000 * normal / np.linalg.norm(normal, axis=1, keepdims=True),
        "many ties": normal,
    }
    return vectors_by_kind[kind].astype(int).tolist()


@pytest.mark.parametrize("kind", ["varied lengths", "equal lengths", "many ties"])
def test_tiled_search_matches_brute_force(spark, kind):
    items = list(enumerate(generate_vectors(kind)))
    top_k_df = top_inner_products(
        table(spark, items[::12], VECTORS),
        table(spark, items, VECTORS),
        5,
        tile_rows=150,
    )
    assert rows_of(top_k_df) == brute_force_top_k(items[::12], items, 5)


@pytest.mark.parametrize(
    "kind, least_length", [("varied lengths", 400.0), ("equal lengths", 990.0)]
)
def test_norm_or_coordinate_pruning_skips_most_inner_products(
    monkeypatch, kind, least_length
):
    original_products = top_products._products
    computed_blocks = []
    vectors = generate_vectors(kind)
    monkeypatch.setattr(
        top_products,
        "_products",
        lambda *args: computed_blocks.append(original_products(*args))
        or computed_blocks[-1],
    )
    items = pa.table({"vec_id": range(len(vectors)), "vector": vectors})
    list(
        top_products._NormBucket(items).search(
            items[:20].append_column("least_length", [[least_length] * 20]), 5
        )
    )
    assert 0 < sum(block.size for block in computed_blocks) < 0.05 * 20 * len(vectors)


@pytest.mark.parametrize("k", [2, 20])
def test_edge_case_vectors_match_brute_force(spark, k):
    vectors = [
        [0, 0],
        [],
        [5],
        [-3, -4],
        [1, 2, 3],
        [2**40 + 1, 1],
        [2**20 + 1, 3],
        [2**63 - 1] * 2,
        [-(2**63), 0],
    ]
    valid_rows = list(enumerate(vectors))
    vectors_df = table(
        spark,
        [*valid_rows, valid_rows[3], (None, [9, 9]), (20, None), (21, [9, None])],
        VECTORS,
    )
    assert rows_of(top_inner_products(vectors_df, vectors_df, k)) == brute_force_top_k(
        valid_rows, valid_rows, k
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    one_row_df = table(spark, [(1, [1])], VECTORS)
    empty_df = table(spark, [], VECTORS)
    assert [
        top_inner_products(*inputs, 5).count()
        for inputs in (
            (one_row_df, empty_df),
            (empty_df, one_row_df),
            (one_row_df, one_row_df),
        )
    ] == [0, 0, 0]


def test_quantize_floors_and_clamps_to_bigint_range(spark):
    embeddings_df = table(spark, [(1, [-0.001, 0.5, 1e30, -1e30])], EMBEDDINGS)
    assert rows_of(quantize(embeddings_df)) == [(1, [-1, 128, 2**63 - 1, -(2**63)])]


def test_job_matches_reference_sql(spark, sample_lake, tmp_path):
    vectors = [
        [1, 2],
        None,
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [1, 2],
        [-0.3, 0.001],
        [0, 0],
        [1, 2],
    ]
    edge_case_corpus = write_corpus(
        tmp_path,
        embeddings=(
            [(50 * index, vector) for index, vector in enumerate(vectors)],
            EMBEDDINGS,
        ),
    )
    for corpus in (sample_lake, edge_case_corpus):
        assert_matches_corpus_sql(
            jobs.top_neighbours(spark, corpus),
            jobs.TOP_NEIGHBOURS_SQL,
            corpus,
            "embeddings",
        )
