"""Corpus-wide byte-level BPE that encodes each distinct word only once."""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.llm.corpus import MEGABYTE, texts
from hangarlake.llm.merging import merge_pretokens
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
from hangarlake.llm.pretokens import pretokenize
from hangarlake.llm.ragged import Ragged
from hangarlake.llm.vocabulary import Vocabulary

_BLOCK_BYTES = 6 * MEGABYTE
_WORDS_SCHEMA = "word_sizes binary, word_bytes binary"


class OutputSpec(NamedTuple):
    """An output ``schema`` and the ``compute`` function that derives its columns from a batch of token id arrays."""

    schema: str
    compute: Callable[[pa.Array], dict]


TOKEN_IDS = OutputSpec(
    "token_ids array<int>", lambda token_ids: {"token_ids": token_ids}
)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output: OutputSpec = TOKEN_IDS,
    block_bytes: int = _BLOCK_BYTES,
    words_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each document, without truncating or adding special tokens.

    Texts are split into pre-tokens and their positions. The pre-tokens are hash-partitioned, so each
    distinct pre-token in the corpus is encoded once, in one task. Its ids are joined back to every document
    block that contains it and reassembled by position. Words are deduplicated within each block before the
    shuffle, so frequent words do not become hot keys. ``block_bytes`` and ``words_per_shard`` bound memory
    usage and do not affect the result.

    A custom ``output`` is computed in the task that already holds the ids, which avoids a round trip
    through the JVM and a second Python worker per core.

    Null and empty texts produce no token ids. Every input row produces one output row, including
    duplicates and rows with a null ``doc_id``.
    """
    schema = f"{POSITIONS_SCHEMA}, n_keys bigint, {_WORDS_SCHEMA}"
    blocks = store_blocks(
        texts(docs), partial(_split_block, vocabulary), schema, block_bytes
    )
    shards = math.ceil(count_keys(blocks) / words_per_shard)
    block_words = blocks.select("block", "word_sizes", "word_bytes")
    requests = build_shard_requests(
        block_words, partial(_partition_words_by_shard, shards), _WORDS_SCHEMA
    )
    responses = process_shard_requests(
        requests, partial(_encode_shard, vocabulary), "id_counts binary, ids binary"
    )
    return join_shard_responses(
        blocks,
        responses,
        partial(_reassemble_block, shards, output),
        f"doc_id bigint, {output.schema}",
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to bytes. See :func:`make_decoder`."""
    return F.arrow_udf(make_decoder(vocabulary), "binary")(token_ids)


def make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes arrays of token ids to bytes.

    Ids are looked up locally, without a shuffle, because the table of token bytes is only as large as
    the vocabulary. The result is null if the array is null or contains a null or unknown id.
    """
    token_bytes = pa.array(vocabulary.token_bytes, pa.binary())
    vocab_size = vocabulary.size

    def decode_row(ids: pa.Array | None) -> bytes | None:
        if (
            ids is None
            or ids.null_count
            or (ids.to_numpy().astype(np.uint64) >= vocab_size).any()
        ):
            return None
        return Ragged.of_bytes(token_bytes.take(ids)).values.tobytes()

    def join_token_bytes(rows: pa.Array) -> pa.Array:
        return pa.array((decode_row(row.values) for row in rows), pa.binary())

    return join_token_bytes


def _split_block(vocabulary: Vocabulary, docs: pa.RecordBatch) -> dict:
    pretokens, word_indices = pretokenize(docs["text"], vocabulary.special_strings)
    order, word_indices = sort_by_frequency(word_indices)
    words = Ragged.of_bytes(pretokens.take(order))
    return {
        **encode_positions(docs["doc_id"], word_indices),
        "n_keys": [len(words)],
        "word_sizes": encode_cell(words.sizes),
        "word_bytes": encode_cell(words.values),
    }


def _partition_words_by_shard(shards: int, block: pa.RecordBatch) -> dict:
    words = _read_words(block)
    order, sorted_shards = _shard_order(words, shards)
    shard_ids, offsets = find_shard_offsets(sorted_shards)
    word_sizes, word_bytes = _serialize_shard_payloads(
        Ragged.of_bytes(words.take(order)), offsets
    )
    return {"shard": shard_ids, "word_sizes": word_sizes, "word_bytes": word_bytes}


def _encode_shard(
    vocabulary: Vocabulary, batches: Batches
) -> Callable[[pa.RecordBatch], dict]:
    distinct_words = pa.array([], pa.binary())
    for batch in batches:
        distinct_words = pa.concat_arrays([distinct_words, _read_words(batch)]).unique()
    ids = merge_pretokens(distinct_words, vocabulary)

    def lookup_token_ids(batch: pa.RecordBatch) -> dict:
        word_indices = pc.index_in(_read_words(batch), distinct_words).to_numpy()
        id_counts, matched_ids = _serialize_shard_payloads(
            ids.take(word_indices),
            Ragged.decompress(batch["word_sizes"], np.int64).offsets,
        )
        return {"id_counts": id_counts, "ids": matched_ids}

    return lookup_token_ids


def _reassemble_block(
    shards: int, output: OutputSpec, block: pa.RecordBatch, replies: pa.Table
) -> dict:
    doc_ids, tokens = decode_positions(block)
    if len(replies):
        ids = decode_cells(replies["ids"], np.int32)
        ids_in_shard_order = Ragged.of_sizes(
            ids, decode_cells(replies["id_counts"], np.int64)
        )
        order, _ = _shard_order(_read_words(block), shards)
        tokens = tokens.substitute(ids_in_shard_order.take(np.argsort(order)))
    return {"doc_id": doc_ids, **output.compute(tokens.to_lists())}


def _shard_order(words: pa.Array, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ``words`` by shard, and the shard ids in that order."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )
    shard_ids = assign_shards(hashes, shards)
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _read_words(rows: pa.RecordBatch) -> pa.Array:
    sizes = decode_cells(rows["word_sizes"], np.int64)
    return Ragged.of_sizes(
        decode_cells(rows["word_bytes"], np.uint8), sizes
    ).to_binary()


def _serialize_shard_payloads(
    rows: Ragged, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Serialize the row sizes and values of each shard, using ``offsets`` as the shard boundaries."""
    return Ragged(rows.sizes, offsets).compress(), rows.join_rows(offsets).compress()
