"""Tests that encoding, decoding and token counts match the reference libraries, tiktoken and tokenizers."""

import hashlib
import os
import random
import string
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hangarlake.llm import encoding, jobs
from hangarlake.llm.encoding import decode, encode_documents
from hangarlake.llm.merging import count_tokens, merge_pretokens
from hangarlake.llm.pretokens import PRETOKEN_PATTERN, pretokenize
from hangarlake.llm.vocabulary import Vocabulary, from_ranks, load_vocabulary
from tests.lakes import create_df, rows_of
from tests.llm.corpora import (
    library_encoding,
    make_edge_case_docs,
    sort_rows,
    generate_prose,
    read_rows,
    table,
    vocabulary,
)
from tests.plan_shapes import get_final_plan

JSON_VOCABULARY = "byte_bpe_50k.json"
BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　aesStT'01.,<é漢😀",
    "  ",
    "'ll",
    " the",
    "aaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{JSON_VOCABULARY}")


def encode_locally(texts: list[str], vocab: Vocabulary) -> list[list[int]]:
    pretokens, pretoken_indices = pretokenize(pa.array(texts), vocab.special_strings)
    return [
        ids.tolist()
        for ids in pretoken_indices.substitute(merge_pretokens(pretokens, vocab))
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenization_and_merging_match_reference_tokenizers(tokenizer, texts):
    assert encode_locally(texts, vocabulary()) == [
        library_encoding().encode_ordinary(text) for text in texts
    ]
    assert encode_locally(texts, vocabulary(JSON_VOCABULARY)) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_matches_reference_tokenizers_across_unicode_scripts_and_versions(tokenizer):
    code_points = [*range(0x3400), *range(0xA000, 0xAC00), *range(0x10000, 0x40000, 11)]
    texts = [f"a{char}'s {char}1 .{char}  {char}" for char in map(chr, code_points)]
    assert encode_locally(texts, vocabulary()) == [
        library_encoding().encode_ordinary(text) for text in texts
    ]
    assert encode_locally(texts, vocabulary(JSON_VOCABULARY)) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_trailing_whitespace_is_split_independently_of_next_text():
    pretokens, pretoken_indices = pretokenize(pa.array(["a   ", "b", "", " "]))
    assert [pretokens.take(row).to_pylist() for row in pretoken_indices] == [
        [b"a", b"   "],
        [b"b"],
        [],
        [b" "],
    ]


@pytest.mark.parametrize(
    "letters",
    [string.ascii_letters, [*map(chr, range(0x4E00, 0x5E00))]],
    ids=["latin", "han"],
)
def test_encodes_very_long_word(letters):
    word = "".join(random.Random(0).choices(letters, k=100_000))
    assert encode_locally([word], vocabulary()) == [
        library_encoding().encode_ordinary(word)
    ]


def test_token_unreachable_by_merges_matches_whole_word():
    ranks = BYTE_VOCABULARY | {b"ab": 256, b"xyz": 257}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["xyz", "xyzab", "ab.xyz"]
    assert encode_locally(texts, from_ranks(ranks)) == [
        reference_encoding.encode_ordinary(text) for text in texts
    ]


def test_rejects_unsupported_vocabularies():
    for name in ("word_bpe_49k.json", "piece_bpe_32k.model"):
        with pytest.raises(ValueError):
            load_vocabulary(name)
    with pytest.raises(ValueError, match="ranked before"):
        from_ranks(BYTE_VOCABULARY | {b"aba": 256, b"ab": 257})


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 1, "words_per_shard": 50}])
def test_edge_case_docs_match_reference_encoding_and_round_trip(spark, sizes):
    encoded_df = encode_documents(
        table(spark, make_edge_case_docs()), vocabulary(), **sizes
    )
    docs = [(doc_id, text or "") for doc_id, text in make_edge_case_docs()]
    expected = [
        (doc_id, library_encoding().encode_ordinary(text), text.encode())
        for doc_id, text in docs
    ]
    assert sort_rows(
        rows_of(encoded_df.withColumn("decoded", decode("token_ids", vocabulary())))
    ) == sort_rows(expected)


def test_each_distinct_word_is_encoded_once_and_positions_are_not_shuffled(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    encoded_word_count = spark.sparkContext.accumulator(0)
    docs = [(seed, generate_prose(seed, 200)) for seed in range(40)]

    def merge_spy(pretokens, vocab):
        encoded_word_count.add(len(pretokens))
        return merge_pretokens(pretokens, vocab)

    monkeypatch.setattr(encoding, "merge_pretokens", merge_spy)
    plan = get_final_plan(
        encode_documents(
            table(spark, docs), vocabulary(), block_bytes=2000, words_per_shard=500
        )
    )
    assert encoded_word_count.value == len(
        pretokenize(pa.array([text for _, text in docs]))[0]
    )
    assert "Bucketed: true" in plan


def test_invalid_token_ids_decode_to_null(spark):
    df = create_df(
        spark,
        enumerate([None, [None], [-1], [vocabulary().size], []]),
        "id int, ids array<int>",
    )
    assert rows_of(df.select("id", decode("ids", vocabulary()))) == [
        *enumerate([None, None, None, None, b""])
    ]


def test_edge_case_token_counts_match_reference_tokenizer(spark, tokenizer):
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in make_edge_case_docs()
    ]
    assert sort_rows(
        rows_of(
            count_tokens(
                table(spark, make_edge_case_docs()), vocabulary(JSON_VOCABULARY)
            )
        )
    ) == sort_rows(expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff").cast("string").alias("text")
    )
    assert rows_of(count_tokens(invalid_df, vocabulary())) == [
        (0, 4, len(library_encoding().encode_ordinary("a�")))
    ]


@pytest.mark.parametrize("operator", [encode_documents, count_tokens])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(table(spark, []), vocabulary()).count() == 0


def test_jobs_match_reference_tokenizers_on_sample_corpus(
    spark, sample_lake, tokenizer
):
    expected_digests, expected_counts = [], []
    for doc_id, text in read_rows(sample_lake, "documents", "doc_id", "text"):
        ids = library_encoding().encode_ordinary(text)
        n_tokens = len(tokenizer.encode(text))
        ids_digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        expected_digests.append(
            (doc_id, len(ids), ids_digest, hashlib.sha256(text.encode()).hexdigest())
        )
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
    assert rows_of(jobs.bpe_round_trip(spark, sample_lake)) == sorted(expected_digests)
    assert rows_of(jobs.token_counts(spark, sample_lake)) == sorted(expected_counts)
