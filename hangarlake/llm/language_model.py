"""Score documents with a distributed n-gram language model trained on the corpus."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.llm.automaton import BackoffAutomaton, Ngrams, Smoothing, find_ngrams
from hangarlake.llm.corpus import MEGABYTE, chain_hashes, texts, hash_words
from hangarlake.llm.parcels import (
    KEYS_PER_SHARD,
    POSITIONS_SCHEMA,
    Batches,
    process_shard_requests,
    encode_cell,
    decode_cells,
    sort_by_frequency,
    count_keys,
    find_shard_offsets,
    join_shard_responses,
    encode_positions,
    decode_positions,
    build_shard_requests,
    assign_shards,
    store_blocks,
)
from hangarlake.llm.ragged import Ragged
from hangarlake.sources.scratch import materialize

SCORES_SCHEMA = (
    "doc_id bigint, learnt_from boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)
_BLOCK_BYTES = 4 * MEGABYTE
# A unigram key is a 64-bit hash with the lowest bit set.
_IS_TOKEN = np.uint64(1)
# Extra hash bits for higher-order n-grams, beyond those needed to index every n-gram in the corpus.
_EXTRA_KEY_BITS = 20
# Arbitrary sentinel keys for start of text (used only as context) and end of text (counted as a token).
_START = np.array([0x243F6A8885A308D2], np.uint64)
_END = np.array([0xB7E151628AED2A6B], np.uint64)


def score_documents(
    docs: DataFrame,
    train_condition: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = _BLOCK_BYTES,
    ngrams_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Score each document's full text with a model trained on the rows matching ``train_condition``.

    Tokens are the output of :func:`~hangarlake.llm.corpus.words` plus an end token. ``score`` is the log10
    probability of the text, and ``base_score`` is its unigram baseline. ``n_known`` is how many of its
    ``n_tokens`` occur in the training data, whose size is ``train_tokens``. To train on one corpus and
    score another, pass their union.

    All n-grams up to ``order`` are counted without pruning, so the model grows with the corpus. It is
    hash-partitioned into shards. Each block of documents sends its distinct n-grams with local counts,
    receives the global counts, builds the reachable part of the backoff automaton, and scores its texts.
    ``block_bytes`` and ``ngrams_per_shard`` only limit memory use. N-grams are shuffled as hashes wide
    enough that at most about one in a million collides and shares its count with another.

    A null or empty text consists of the end token only. Rows whose condition is null are excluded from
    training. Every input row is counted and produces one output row, including duplicates and rows with
    a null id. With no training data, every token maps to the unknown word and both scores are 0.
    """
    if order < 1:
        raise ValueError("order must be positive")
    rows = texts(docs, F.coalesce(train_condition, F.lit(False)).alias("learnt_from"))
    schema = f"{POSITIONS_SCHEMA}, n_keys bigint, words binary, learnt_from binary"
    blocks = store_blocks(rows, partial(_split_block, order), schema, block_bytes)
    n_keys = count_keys(blocks)
    shards = math.ceil(n_keys / ngrams_per_shard)
    ngrams_of = partial(
        _extract_block_ngrams, order, min(n_keys.bit_length() + _EXTRA_KEY_BITS, 63)
    )
    requests = build_shard_requests(
        blocks,
        partial(_count_block, ngrams_of, shards),
        "key_gaps binary, counts binary",
    )
    counts = materialize(
        process_shard_requests(
            requests, _count_shard, "counts binary, tokens bigint, words bigint"
        )
    )
    totals = (
        counts.select("shard", "tokens", "words")
        .distinct()
        .agg(F.sum("tokens"), F.sum("words"))
        .first()
    )
    score_fn = partial(
        _score_block, ngrams_of, smoothing, totals[0] or 0, totals[1] or 0
    )
    return join_shard_responses(
        blocks, counts.drop("tokens", "words"), score_fn, SCORES_SCHEMA
    )


def _split_block(order: int, docs: pa.RecordBatch) -> dict:
    tokens = Ragged.of_rows(
        [
            np.concatenate([_START, hash_words(text) | _IS_TOKEN, _END])
            for text in docs["text"].to_pylist()
        ]
    )
    word_ids, words = pd.factorize(tokens.values, sort=True)
    frequency_order, word_indices = sort_by_frequency(Ragged(word_ids, tokens.offsets))
    return {
        **encode_positions(docs["doc_id"], word_indices),
        "n_keys": [len(words) + (order - 1) * len(word_ids)],
        "words": encode_cell(words[frequency_order]),
        "learnt_from": encode_cell(docs["learnt_from"].to_numpy(zero_copy_only=False)),
    }


def _extract_block_ngrams(
    order: int, key_bits: int, block: pa.RecordBatch
) -> tuple[Ngrams, np.ndarray]:
    """Return a block's distinct n-grams and their hash keys."""
    words = decode_cells(block["words"], np.uint64)
    _, tokens = decode_positions(block)
    ngrams = find_ngrams(
        tokens, len(words), decode_cells(block["learnt_from"], bool), order
    )
    keys = np.resize(words, len(ngrams.history))
    for level in ngrams.levels[1:]:
        keys[level] = chain_hashes(
            keys[ngrams.history[level]], words[ngrams.last_word[level]]
        )
    keys[len(words) :] &= np.uint64(2**64 - 2 ** (64 - key_bits))
    return ngrams, keys


def _count_block(ngrams_of: Callable, shards: int, block: pa.RecordBatch) -> dict:
    """Partition a block's n-gram counts into shard requests. Keys are sorted and delta-encoded to save space."""
    ngrams, keys = ngrams_of(block)
    counts = ngrams.occurrences[np.argsort(keys)]
    keys.sort()
    shard_ids, offsets = find_shard_offsets(assign_shards(keys, shards))
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return {
        "shard": shard_ids,
        "key_gaps": Ragged(deltas, offsets).compress(),
        "counts": Ragged(counts, offsets).compress(),
    }


def _read_keys(batch: pa.RecordBatch) -> Ragged:
    return Ragged.of_rows(
        [
            np.cumsum(deltas)
            for deltas in Ragged.decompress(batch["key_gaps"], np.uint64)
        ]
    )


def _count_shard(batches: Batches) -> Callable[[pa.RecordBatch], dict]:
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        key_indices, keys = pd.factorize(
            np.concatenate([keys, _read_keys(batch).values])
        )
        partial_counts = np.concatenate(
            [counts, decode_cells(batch["counts"], np.int32)]
        )
        counts = np.bincount(key_indices, partial_counts).astype(np.int64)
    index = pd.Index(keys)
    token_counts = counts[keys & _IS_TOKEN == _IS_TOKEN]

    def lookup_counts(batch: pa.RecordBatch) -> dict:
        requested_keys = _read_keys(batch)
        return {
            "counts": Ragged(
                counts[index.get_indexer(requested_keys.values)], requested_keys.offsets
            ).compress(),
            "tokens": np.full(len(batch), token_counts.sum()),
            "words": np.full(len(batch), np.count_nonzero(token_counts)),
        }

    return lookup_counts


def _score_block(
    ngrams_of: Callable,
    smoothing: Smoothing,
    n_tokens: int,
    n_distinct: int,
    block: pa.RecordBatch,
    replies: pa.Table,
) -> dict:
    ngrams, keys = ngrams_of(block)
    counts = np.empty(len(keys), np.int64)
    counts[np.argsort(keys)] = decode_cells(replies["counts"], np.int64)
    automaton = BackoffAutomaton(ngrams, counts, n_tokens, n_distinct, smoothing)
    doc_ids, tokens = decode_positions(block)
    doc_starts = tokens.offsets[:-1]

    def sum_excluding_start(values: np.ndarray) -> np.ndarray:
        values[doc_starts] = 0
        return np.add.reduceat(values, doc_starts)

    return {
        "doc_id": doc_ids,
        "learnt_from": decode_cells(block["learnt_from"], bool),
        "n_tokens": tokens.sizes - 1,
        "n_known": sum_excluding_start(counts[tokens.values] > 0),
        "train_tokens": np.full(len(tokens), n_tokens),
        "base_score": sum_excluding_start(automaton.root_weights(tokens.values)),
        "score": sum_excluding_start(automaton.traverse(tokens.values)),
    }
