"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the labels
and the benchmark. The filtering stages preserve all columns. Each row is evaluated on its own text,
even if its id is duplicated or null. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hangarlake.llm.corpus import filter_by_doc_keys
from hangarlake.llm.decontamination import find_leaks
from hangarlake.llm.encoding import encode_documents
from hangarlake.llm.jobs import (
    MULTILINGUAL_VOCABULARY,
    read_corpus_table,
    read_training_labels,
    round_trip_digests,
)
from hangarlake.llm.near_duplicates import drop_near_duplicates
from hangarlake.llm.quality import classify_quality
from hangarlake.llm.vocabulary import load_vocabulary
from hangarlake.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    predictions = classify_quality(docs, read_training_labels(spark, sf_dir))
    return filter_by_doc_keys(docs, predictions.filter("predicted = 0"), "anti")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate cluster. Blank texts are not clustered."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and blank texts never match."""
    return filter_by_doc_keys(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark")), "anti"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and digests of the ids and decoded text. Null text is treated as empty."""
    vocabulary = load_vocabulary(MULTILINGUAL_VOCABULARY)
    return encode_documents(
        docs, vocabulary, round_trip_digests(vocabulary, with_ids=True)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
