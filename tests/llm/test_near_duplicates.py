"""Tests that near-duplicate grouping matches a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hangarlake.llm import jobs, near_duplicates, unsettled_pairs
from hangarlake.llm.components import find_component_roots
from hangarlake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from hangarlake.llm.set_sketch import JointLikelihood, SetSketcher, merge_sketches
from hangarlake.llm.shingles import shingle_set
from tests.lakes import create_df, rows_of
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    assert_matches_corpus_sql,
    make_edge_case_docs,
    generate_prose,
    table,
    write_corpus,
)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    sketcher = SetSketcher(64)
    merged = merge_sketches(
        sketcher.sketch(elements[:2000]), sketcher.sketch(elements[1500:])
    )
    assert merged.tolist() == sketcher.sketch(elements).tolist()
    assert not sketcher.sketch(elements[:0]).any()


@pytest.mark.parametrize(
    "first, second, shared",
    [(7, 7, 6), (300, 400, 300), (700, 700, 600), (600, 600, 300)],
)
def test_jaccard_estimate_is_unbiased_with_no_false_negatives_at_threshold(
    first, second, shared
):
    unions = np.random.default_rng(1).integers(
        2**64, size=(300, first + second - shared), dtype=np.uint64
    )
    sketch = SetSketcher(260).sketch
    jaccard = shared / unions.shape[1]
    sketches = (
        np.array([sketch(union[subset]) for union in unions])
        for subset in (slice(first), slice(-second, None))
    )
    likelihood = JointLikelihood(*sketches, np.full(300, first), np.full(300, second))
    assert likelihood.estimate().mean() == pytest.approx(jaccard, abs=0.006)
    assert likelihood.estimate().std() < 0.035
    assert set(likelihood.may_reach(0.75, 1e-6)) == {jaccard >= 0.75}


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_finds_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("hangarlake.llm.components._LINKS_PER_TASK", links_per_task)
    path = random.Random(0).sample(range(1, 200), 60)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7000, 7000),
        (900, 500),
    ]
    expected = {node: min(path) for node in path} | dict.fromkeys(
        [*range(500, 600), 900], 500
    )
    actual = rows_of(
        find_component_roots(create_df(spark, edges, "a bigint, b bigint"))
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_sample_corpus_matches_reference_sql(spark, sample_lake):
    groups_df = jobs.near_duplicate_groups(spark, sample_lake)
    assert_matches_corpus_sql(
        groups_df, jobs.NEAR_DUPLICATE_GROUPS_SQL, sample_lake, "documents"
    )


@pytest.mark.parametrize("most_pairs", [0, 50, 10**9], ids=["tiles", "both", "pairs"])
def test_chains_clusters_and_borderline_pairs_match_reference_sql(
    spark, tmp_path, monkeypatch, most_pairs
):
    limits = {
        "_MOST_PAIRS_PER_SHINGLE": most_pairs,
        "_TILE_DOCUMENTS": 30,
        "_DENSE_PAIRS": 4,
        "_COLUMNS_AT_ONCE": 50,
    }
    for name, value in limits.items():
        monkeypatch.setattr(unsettled_pairs, name, value)
    original = generate_prose(1, 120)
    passage = generate_prose(2, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("Two WORDS", "two\twords\n", "ÉTÉ", "éTÉ"),
        *(
            numbered_words(0, 79),
            numbered_words(0, 104),
            numbered_words(200, 278),
            numbered_words(200, 304),
        ),
        *(numbered_words(start, start + 104) for start in range(1000, 1400, 14)),
        *(replace_random_words(original, 2 + seed % 5, seed) for seed in range(150)),
        *(f"{passage} {generate_prose(100 + seed, 12 + seed)}" for seed in range(40)),
    ]
    doc_ids = random.Random(0).sample(range(-500, 500), len(texts))
    corpus = write_corpus(tmp_path, documents=(zip(doc_ids, texts), DOCS_SCHEMA))
    assert_matches_corpus_sql(
        jobs.near_duplicate_groups(spark, corpus),
        jobs.NEAR_DUPLICATE_GROUPS_SQL,
        corpus,
        "documents",
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs in each verification pass."""
    original_confirm = near_duplicates._confirm
    pair_counts = []

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return pair_counts


def test_cluster_just_below_threshold_avoids_pair_explosion(spark, compared):
    texts = [
        replace_random_words(generate_prose(1, 200), 5, seed) for seed in range(1200)
    ]
    shingle_sets = [{*map(hash, shingle_set(text, 5))} for text in texts]
    component_ids = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        if 7 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        ):
            component_ids[component_ids == component_ids[[a, b]].max()] = component_ids[
                [a, b]
            ].min()
    groups = rows_of(
        group_near_duplicates(table(spark, enumerate(texts))), "doc_id", "component_id"
    )
    assert groups == list(enumerate(component_ids.tolist())) and 1 < len(
        set(component_ids)
    ) < len(texts)
    assert sum(compared) < 20 * len(texts)


def test_large_clusters_and_shared_passage_avoid_pair_explosion(spark, compared):
    original = generate_prose(1, 200)
    passage = generate_prose(2, 100)
    texts = [
        *(replace_random_words(original, 1, seed) for seed in range(1000)),
        *[generate_prose(3, 50)] * 1000,
        *(
            f"{passage} {numbered_words(50 * seed, 50 * seed + 50)}"
            for seed in range(1000)
        ),
    ]
    groups = rows_of(
        group_near_duplicates(table(spark, enumerate(texts))), "doc_id", "component_id"
    )
    assert groups == list(
        enumerate([0] * 1000 + [1000] * 1000 + list(range(2000, 3000)))
    )
    assert sum(compared) < 5 * len(texts)


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs_df = table(
        spark,
        [
            *make_edge_case_docs(),
            (None, "no id"),
            (102, replace_random_words(generate_prose(1, 60_000), 500, 0)),
            (4, "one"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for doc_id, in rows_of(deduped_df, "doc_id")] == [
        -(2**63),
        *range(len(EDGE_CASE_TEXTS)),
        100,
        None,
    ]


def test_groups_by_text_despite_null_or_duplicate_ids(spark):
    first, second, third = (generate_prose(seed, 200) for seed in range(3))
    rows = [
        (3, first),
        (7, replace_random_words(first, 1, 0)),
        (None, replace_random_words(first, 1, 1)),
        (7, second),
        (7, second.upper()),
    ]
    docs_df = table(
        spark,
        [
            *rows,
            (8, replace_random_words(second, 1, 0)),
            (None, third),
            (None, replace_random_words(third, 1, 0)),
        ],
    )
    group_counts = Counter(
        rows_of(group_near_duplicates(docs_df), "doc_id", "component_id")
    )
    assert group_counts == {
        (3, 3): 1,
        (7, 3): 1,
        (None, 3): 1,
        (7, 7): 2,
        (8, 7): 1,
        (None, None): 2,
    }
    deduped_rows = rows_of(drop_near_duplicates(docs_df), "doc_id", "text")
    assert [doc_id for doc_id, _ in deduped_rows] == [3, 7, None] and deduped_rows[1][
        1
    ].upper() == second.upper()


def test_exact_duplicates_are_compared_once(spark, monkeypatch):
    original_confirm = near_duplicates._confirm
    candidate_counts = set()

    def confirm_spy(pairs, candidates, similarity):
        candidate_counts.add(candidates.count())
        return original_confirm(pairs, candidates, similarity)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    docs_df = table(
        spark,
        [
            (1, generate_prose(1, 200)),
            (2, replace_random_words(generate_prose(1, 200), 1, 0)),
        ]
        * 500,
    )
    assert rows_of(drop_near_duplicates(docs_df), "doc_id") == [(1,)]
    assert candidate_counts == {2}


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(table(spark, [])).count() == 0
