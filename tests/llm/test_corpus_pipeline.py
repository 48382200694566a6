"""Tests that each corpus pipeline stage drops the expected rows from the previous stage's output."""

import pytest

import corpus_pipeline
from hangarlake.llm import corpus
from hangarlake.sources.scratch import materialize
from tests.lakes import rows_of
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    library_encoding,
    sort_rows,
    generate_prose,
    table,
    write_corpus,
)
from tests.llm.test_decontamination import ITEMS_SCHEMA, QUESTION
from tests.llm.test_quality import (
    PARTIAL_LABELS,
    LABELS_SCHEMA,
    MIXED_QUALITY_DOCS,
    generate_corrupted_text,
)
from tests.plan_shapes import NO_BROADCASTS, get_final_plan


def test_stages_filter_quality_deduplicate_decontaminate_and_encode(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        labels=([*PARTIAL_LABELS, (8, 1)], LABELS_SCHEMA),
        benchmark=([(1, QUESTION)], ITEMS_SCHEMA),
    )
    original_text = generate_prose(1, 200)
    duplicate_row = (7, generate_prose(3, 100))
    rows = [
        (1, None),
        (2, ""),
        (3, original_text),
        (4, original_text),
        (5, replace_random_words(original_text, 2, 0)),
        *MIXED_QUALITY_DOCS,
    ]
    rows += [
        (6, f"{generate_prose(2, 150)} {QUESTION}."),
        duplicate_row,
        duplicate_row,
        (8, generate_prose(4, 60_000)),
        (None, generate_prose(5, 90)),
    ]
    dropped_ids_by_stage = [[1, 2, *range(1000, 1400, 4)], [4, 5, 7], [6]]

    docs = table(spark, rows)
    remaining_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        filtered_docs = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert filtered_docs.dtypes == docs.dtypes
        assert sorted(
            (doc_id for doc_id, in rows_of(filtered_docs, "doc_id")), key=str
        ) == sorted(remaining_ids, key=str)
        docs = filtered_docs
    encoded = rows_of(
        corpus_pipeline.encode(spark, docs, data_dir), "doc_id", "token_ids"
    )
    assert dict(encoded) == {
        doc_id: library_encoding().encode_ordinary(text)
        for doc_id, text in rows
        if doc_id in remaining_ids
    }


@pytest.mark.parametrize(
    "stage, bad_text",
    [
        (corpus_pipeline.keep_good_quality, generate_corrupted_text(1)),
        (corpus_pipeline.keep_uncontaminated, f"So: {QUESTION}?"),
    ],
    ids=["quality", "decontamination"],
)
def test_rows_with_duplicate_or_null_ids_are_filtered_independently(
    spark, tmp_path, stage, bad_text
):
    data_dir = write_corpus(
        tmp_path,
        labels=(PARTIAL_LABELS, LABELS_SCHEMA),
        benchmark=([(1, QUESTION)], ITEMS_SCHEMA),
    )
    clean_docs = [(1, generate_prose(1, 200)), (None, generate_prose(2, 150))]
    filtered_docs = stage(
        spark,
        table(
            spark, [*MIXED_QUALITY_DOCS, *clean_docs, (1, bad_text), (None, bad_text)]
        ),
        data_dir,
    )
    assert sort_rows(
        rows_of(filtered_docs.filter("coalesce(doc_id, 1) = 1"), "doc_id", "text")
    ) == sort_rows(clean_docs)


@pytest.mark.parametrize(
    "rows, kept", [([], []), ([(1, None), (2, "a b"), (3, "A  B")], [(2,)])]
)
def test_pipeline_runs_with_empty_labels_and_benchmark(spark, tmp_path, rows, kept):
    data_dir = write_corpus(
        tmp_path,
        documents=(rows, DOCS_SCHEMA),
        labels=([], LABELS_SCHEMA),
        benchmark=([], ITEMS_SCHEMA),
    )
    assert rows_of(corpus_pipeline.run(spark, data_dir), "doc_id") == kept


@pytest.mark.parametrize("most, broadcast", [(1, False), (2, True)])
def test_doc_keys_are_broadcast_only_within_threshold(
    spark, configure, monkeypatch, most, broadcast
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(corpus, "_MOST_BROADCAST_KEYS", most)
    doc_keys = corpus.texts(
        table(spark, [(0, "a"), (None, "c"), (None, "c")]), corpus.text_hash()
    )
    filtered_docs = corpus.filter_by_doc_keys(
        table(spark, [(0, "a"), (0, "b"), (None, "c"), (1, "c"), (None, "d")]),
        doc_keys,
        "anti",
    )
    assert ("Broadcast" in get_final_plan(filtered_docs)) == broadcast
    assert rows_of(filtered_docs, "text", "doc_id") == [("b", 0), ("c", 1), ("d", None)]
