"""Tests that automaton scores match a reference implementation that applies the smoothing formula per n-gram."""

import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hangarlake.llm import jobs
from hangarlake.llm.automaton import Smoothing
from hangarlake.llm.language_model import score_documents
from tests.lakes import rows_of
from tests.llm.corpora import (
    make_edge_case_docs,
    sort_rows,
    generate_prose,
    read_rows,
    table,
)


def compute_reference_scores(
    docs: list[tuple], order: int, smoothing: Smoothing = Smoothing()
) -> list[tuple]:
    """Compute the expected scores for ``docs``, given as ``(doc_id, text, is_train)`` tuples."""

    def tokenize(text: str | None) -> tuple:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return (" start", *re.findall(r"[^\x20\x09-\x0D]+", lowered), " end")

    train_sequences = [tokenize(text) for _, text, is_train in docs if is_train]
    counts = Counter(
        tokens[i : i + n]
        for tokens in train_sequences
        for n in range(1, order + 1)
        for i in range(len(tokens) - n + 1)
    )
    total_tokens = sum(len(tokens) - 1 for tokens in train_sequences)
    vocab_size = len({token for tokens in train_sequences for token in tokens[1:]})

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (total_tokens + 0.1 * (vocab_size + 1))
        weight = smoothing.trust / (counts[ngram[:-1]] + smoothing.prior)
        return weight * counts[ngram] + (
            1 - weight * counts[ngram[:-1]]
        ) * compute_probability(ngram[1:])

    def score(tokens: tuple, n: int) -> float:
        return sum(
            math.log10(compute_probability(tokens[max(end - n, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )

    tokenized_docs = [
        (doc_id, is_train, tokenize(text)) for doc_id, text, is_train in docs
    ]
    return [
        (
            doc_id,
            is_train,
            len(tokens) - 1,
            sum((token,) in counts for token in tokens[1:]),
            total_tokens,
            score(tokens, 1),
            score(tokens, order),
        )
        for doc_id, is_train, tokens in tokenized_docs
    ]


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize(
    "order, sizes",
    [(1, {}), (3, {}), (4, {"block_bytes": 300, "ngrams_per_shard": 9000})],
)
def test_edge_case_document_scores_match_reference(spark, configure, order, sizes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    docs = make_edge_case_docs() + [
        (doc_id, generate_prose(doc_id % 9, 300, vocabulary=30))
        for doc_id in range(200, 215)
    ]
    scores = score_documents(
        table(spark, docs), F.col("doc_id") % 7 != 0, order, **sizes
    )
    assert_close(
        rows_of(scores),
        compute_reference_scores(
            [(doc_id, text, bool(doc_id and doc_id % 7)) for doc_id, text in docs],
            order,
        ),
    )


def test_next_token_probabilities_sum_to_one(spark):
    # Each of the three words and the end token occurs three times. Each probe covers one possible token after "a".
    docs = [(0, "a b stop"), (1, "a a b stop"), (2, "b stop")]
    probes = [(10, "a"), (11, "a a"), (12, "a b"), (13, "a stop"), (14, "a unknown")]
    rows = [(doc_id, text, doc_id < 10) for doc_id, text in docs + probes]
    scores = dict(
        rows_of(
            score_documents(table(spark, docs + probes), F.col("doc_id") < 10, 2),
            "doc_id",
            "score",
        )
    )
    assert [scores[doc_id] for doc_id, *_ in rows] == pytest.approx(
        [row[-1] for row in compute_reference_scores(rows, 2)]
    )

    weight = 0.2 * 3 / (3 + 2)
    unigram_prob = 3.1 / 12.5
    prefix_prob = weight * 2 / 3 + (1 - weight) * unigram_prob
    end_probs = [
        1,
        (1 - weight) * unigram_prob,
        (1 - weight) * unigram_prob,
        weight + (1 - weight) * unigram_prob,
        unigram_prob,
    ]
    assert sum(
        10 ** scores[doc_id] / prefix_prob / end_prob
        for (doc_id, _), end_prob in zip(probes, end_probs)
    ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    assert rows_of(score_documents(table(spark, [(1, "a b")]), F.lit(False))) == [
        (1, False, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_documents(table(spark, []), F.lit(True)).count() == 0


def test_sample_scores_match_reference_and_beat_unigram_baseline_on_held_out_docs(
    spark, sample_lake
):
    docs = read_rows(sample_lake, "documents", "doc_id", "text")
    expected = compute_reference_scores(
        [
            (doc_id, text, zlib.crc32(str(doc_id).encode()) % 10 != 0)
            for doc_id, text in docs
        ],
        3,
    )
    scores = rows_of(jobs.language_model_scores(spark, sample_lake))
    assert_close(
        scores, [(doc_id, not is_train, *rest) for doc_id, is_train, *rest in expected]
    )
    assert (
        sum(
            score - unigram_score
            for _, held_out, *_, unigram_score, score in scores
            if held_out
        )
        > 0
    )
