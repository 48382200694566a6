"""Predefined jobs for a corpus directory. Each takes ``(spark, data_dir)`` and processes its entire input table.

Constants ending in ``_SQL`` are DuckDB reference queries for a job's result, or for the columns that SQL
can express. The library never runs these queries; the tests compare each job against its reference query.
"""

import hashlib
import json
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.llm.chat import format_conversations
from hangarlake.llm.decontamination import find_leaks, flag_contaminated
from hangarlake.llm.encoding import (
    TOKEN_IDS,
    OutputSpec,
    make_decoder,
    encode_documents,
)
from hangarlake.llm.language_model import score_documents
from hangarlake.llm.main_text import extract_main_text, fit_extractor
from hangarlake.llm.merging import count_tokens
from hangarlake.llm.near_duplicates import group_near_duplicates
from hangarlake.llm.packing import pack_documents
from hangarlake.llm.quality import classify_quality
from hangarlake.llm.shingles import SimilarityConfig
from hangarlake.llm.top_products import quantize, top_inner_products
from hangarlake.llm.vocabulary import Vocabulary, load_vocabulary
from hangarlake.sources.scratch import output_path
from hangarlake.sources.stored import overwrite_table
from hangarlake.sources.tables import table_path

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_QUALITY_FOLDS, _LANGUAGE_MODEL_FOLDS = 5, 10

_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
with recursive
    split as (select doc_id, {_WORDS_SQL} as words from documents),
    shingles as (
        select distinct doc_id, unnest([
            array_to_string(words[i : i + 4], ' ') for i in range(1, greatest(len(words) - 4, 1) + 1)]) as shingle
        from split where len(words) > 0),
    sizes as (select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by doc_id),
    shared as (
        select x.doc_id as a, y.doc_id as b, count(*) as n
        from shingles x join shingles y using (shingle) group by all),
    links as (
        select a, b from shared join sizes x on x.doc_id = a join sizes y on y.doc_id = b
        where 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
    reached(doc_id, other) as (
        select doc_id, doc_id from documents union select doc_id, b from reached join links on a = other)
select doc_id, n as n_shingles, min(other) as component_id, min(other) = doc_id as kept
from reached join sizes using (doc_id) group by doc_id, n
"""

TOP_NEIGHBOURS_SQL = """
with vectors as (
    select vec_id, [floor(256 * x::double)::bigint for x in embedding] as vector from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)),
scores as (
    select q.vec_id as query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] for pair in list_zip(q.vector, c.vector)]), 0)::bigint as score
    from vectors q join vectors c on q.vec_id != c.vec_id where q.vec_id % 50 = 0)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scores qualify rank <= 5
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``num_folds`` that is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the 20% held out for evaluating the classifier."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(_QUALITY_FOLDS)
    )


def round_trip_digests(vocabulary: Vocabulary, with_ids: bool = False) -> OutputSpec:
    """Build an output spec with ``n_tokens`` and SHA-256 digests of the token ids and the decoded bytes.

    Token ids are hashed as little-endian 32-bit integers.
    """
    decode_rows = make_decoder(vocabulary)

    def compute_digests(token_ids: pa.Array) -> dict:
        return (TOKEN_IDS.compute(token_ids) if with_ids else {}) | {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ],
            "decoded_sha256": [
                hashlib.sha256(text.as_py()).hexdigest()
                for text in decode_rows(token_ids)
            ],
        }

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return OutputSpec(
        f"{TOKEN_IDS.schema}, {schema}" if with_ids else schema, compute_digests
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_extractor(pages)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_file: str = MULTILINGUAL_VOCABULARY
) -> DataFrame:
    """Encode and decode every document, returning digests for verifying both steps."""
    vocabulary = load_vocabulary(vocabulary_file)
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"),
        vocabulary,
        round_trip_digests(vocabulary),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary_file: str = MULTILINGUAL_VOCABULARY,
    sequence_length: int = 2048,
) -> DataFrame:
    """Pack all documents into training sequences, overwrite the output table and return it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sequences = pack_documents(docs, load_vocabulary(vocabulary_file), sequence_length)
    return overwrite_table(sequences, output_path(spark, out_dir, "packed_sequences"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 75
) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent)
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score each document's likelihood under an n-gram model trained on 90% of the corpus."""
    held_out = is_held_out(_LANGUAGE_MODEL_FOLDS)
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~held_out, order
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *scores.drop("doc_id", "learnt_from").columns,
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary_file: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the token ``limit``."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        load_vocabulary(vocabulary_file),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on 80% of the labels."""
    scored = classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out(_QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def top_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, and list the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, tools_file: str = ""
) -> DataFrame:
    """Format each conversation as canonical JSON and validate it against the tool schemas.

    ``tools_file`` is a JSON file that maps tool names to argument schemas.
    """
    tool_schemas = json.loads(Path(tools_file).read_bytes()) if tools_file else {}
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), tool_schemas
    )
