"""Tests that the q-gram filter finds exactly the same passages as a full alignment."""

import random

import numpy as np
import pytest

from hangarlake.llm import jobs, qgram_index
from hangarlake.llm.decontamination import LeakRule, find_leaks, flag_contaminated
from hangarlake.llm.qgram_index import QGramIndex, code_points
from tests.lakes import rows_of
from tests.llm.corpora import make_edge_case_docs, generate_prose, read_rows, table

ITEMS_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark question.
QUESTION = "Which river runs through the old capital of Zarmund, and in which year did it freeze"


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using unbanded alignment."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != passage_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(("", "x", "x" + text[pos])) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [1, 1 << 18])
def test_qgram_search_finds_all_matches_with_exact_edit_distance(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(qgram_index, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    passages = [
        "".join(rng.choices("abc", k=length)) for length in (12, 30, 41, 60)
    ] + ["ab" * 20]
    max_edits = [len(passage) // 10 for passage in passages]
    index = QGramIndex([*map(code_points, passages)], max_edits, q=5)
    for _ in range(100):
        prefix, suffix = (
            "".join(rng.choices("abc", k=rng.choice((0, 3, 70)))) for _ in range(2)
        )
        text = (
            prefix
            + apply_random_edits(rng.choice(passages), rng.randrange(9), rng)
            + suffix
        )
        min_distances = {}
        for passage_id, start, end, edits in np.transpose(
            index.search(code_points(text))
        ).tolist():
            assert (
                min_substring_edit_distance(
                    passages[passage_id], text[max(start, 0) : end]
                )
                <= edits
            )
            min_distances[passage_id] = min(edits, min_distances.get(passage_id, edits))
        expected_distances = enumerate(
            min_substring_edit_distance(passage, text) for passage in passages
        )
        assert min_distances == {
            passage_id: edits
            for passage_id, edits in expected_distances
            if edits <= max_edits[passage_id]
        }


@pytest.mark.parametrize("index_chars, per_pass", [(200, 1), (200, 8), (500_000, 8)])
def test_finds_fuzzy_and_partial_matches_with_spans(spark, index_chars, per_pass):
    long_item = generate_prose(7, 70, vocabulary=10**6)
    long_text = generate_prose(8, 60_000)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "one"),
        (None, "z" * 40),
    ]
    contaminated_docs = [
        (200, QUESTION),
        (201, f"😀  ...  {QUESTION.upper().replace(' ', ' ** ')}!"),
        (202, QUESTION.replace("river", "rivver").replace("old", "new")),
        (203, f"{long_text} {QUESTION}"),
        (204, long_item[: len(long_item) // 2]),
        (205, "z" * 40),
    ]
    clean_docs = [
        (210, QUESTION[:42]),
        (211, QUESTION[42:]),
        (212, " ".join(reversed(QUESTION.split()))),
    ]
    docs = (
        table(spark, contaminated_docs + clean_docs + make_edge_case_docs())
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    leaks = find_leaks(
        docs,
        table(spark, items, ITEMS_SCHEMA),
        index_chars=index_chars,
        indexes_per_pass=per_pass,
    )
    assert (len({file.rpartition("/")[0] for file in leaks.inputFiles()}) > 1) == (
        per_pass == 1
    )
    assert rows_of(leaks.filter("item_id = 1"), "doc_id", "start", "end", "edits") == [
        (200, 0, len(QUESTION), 0),
        (201, 8, len(contaminated_docs[1][1]) - 1, 0),
        (202, 0, len(QUESTION) + 1, 4),
        (203, len(long_text) + 1, len(contaminated_docs[3][1]), 0),
    ]
    flags = rows_of(flag_contaminated(docs, leaks))
    assert len(flags) == docs.count()
    assert {doc_id: item_ids for doc_id, flag, item_ids in flags if flag} == {
        200: [1],
        201: [1],
        202: [1],
        203: [1],
        204: [2],
        205: [],
    }
    assert flags[-1] == (None, None, [])


def test_finds_excerpts_at_every_item_offset(spark):
    # Synthetic benchmark items made of random letters.
    rng = random.Random(1)
    items = [
        (length, "".join(rng.choices("abcdefgh", k=length)))
        for length in (180, 292, 1500)
    ]
    excerpts = [
        (item_id, item[start : start + 100])
        for item_id, item in items
        for start in range(len(item) - 99)
    ]
    excerpts.append((292, items[1][1][26:-26]))
    docs = [
        (doc_id, f"xyz {excerpt} xyz") for doc_id, (_, excerpt) in enumerate(excerpts)
    ]
    too_short_doc = (-1, items[1][1][100:189])
    leaks = find_leaks(
        table(spark, [*docs, too_short_doc]), table(spark, items, ITEMS_SCHEMA)
    )
    assert set(rows_of(leaks, "doc_id", "item_id")) == {
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(excerpts)
    }
    expected_spans = {
        (doc_id, 4, 4 + len(excerpt), 0) for doc_id, (_, excerpt) in enumerate(excerpts)
    }
    assert expected_spans <= set(rows_of(leaks, "doc_id", "start", "end", "edits"))


@pytest.mark.parametrize("rule", [LeakRule(10, 5, 20, 10), LeakRule(30, 4, 12, 8)])
def test_leaks_match_brute_force_alignment(spark, rule):
    # Synthetic data: random letters with random edits applied.
    rng = random.Random(rule.q)
    item = "".join(rng.choices("abcd", k=45))
    excerpts = [
        item[rng.randrange(18) :][: rule.passage_chars + rng.randrange(-3, 20)]
        for _ in range(80)
    ]
    docs = [
        (doc_id, f"ab{apply_random_edits(excerpt, rng.randrange(7), rng)}cd")
        for doc_id, excerpt in enumerate(excerpts)
    ]
    sizes = range(rule.passage_chars, 2 * rule.passage_chars)
    max_edits = {
        size: min(size * rule.edit_percent // 100, size // rule.q - 1) for size in sizes
    }
    passages = [
        item[start : start + size]
        for size in sizes
        for start in range(len(item) - size + 1)
    ]
    expected = {
        (doc_id,)
        for doc_id, text in docs
        if any(
            min_substring_edit_distance(passage, text) <= max_edits[len(passage)]
            for passage in passages
        )
    }
    assert 0 < len(expected) < len(docs)
    assert (
        set(
            rows_of(
                find_leaks(
                    table(spark, docs), table(spark, [(1, item)], ITEMS_SCHEMA), rule
                ),
                "doc_id",
            )
        )
        == expected
    )


def test_empty_tables_produce_no_leaks(spark):
    assert (
        find_leaks(
            table(spark, []), table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_leaks(
            table(spark, [(1, QUESTION)]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_lake):
    items = read_rows(sample_lake, "benchmark", "item_id", "text")
    docs = [
        (doc_id, text.upper())
        for doc_id, text in read_rows(sample_lake, "documents", "doc_id", "text")
    ]
    matches = [
        (doc_id, [item_id for item_id, item in items if item.upper() in text])
        for doc_id, text in docs
    ]
    assert rows_of(jobs.benchmark_contamination(spark, sample_lake)) == [
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in matches
    ]
