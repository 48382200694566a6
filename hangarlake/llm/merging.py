"""Apply vectorized BPE merges to pre-tokens and count the tokens in documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hangarlake.llm.corpus import MEGABYTE, map_text_blocks, texts
from hangarlake.llm.pretokens import pretokenize
from hangarlake.llm.ragged import Ragged
from hangarlake.llm.vocabulary import Vocabulary

_BLOCK_BYTES = 4 * MEGABYTE
# Small enough for a batch's arrays to fit in the CPU cache.
_SEQUENCE_BATCH_SIZE = 16_384
_NO_MERGE = np.iinfo(np.uint32).max


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document's full text, without a shuffle.

    No prefix or special tokens are added, and a special string from the vocabulary counts as one token.
    A null or empty text has zero bytes and zero tokens. Every input row produces one output row,
    including duplicates and rows with a null id.
    """

    def count_block_tokens(block: pa.RecordBatch) -> dict:
        pretokens, pretoken_indices = pretokenize(
            block["text"], vocabulary.special_strings
        )
        token_counts = merge_pretokens(pretokens, vocabulary).sizes
        running_total = np.concatenate(
            [[0], np.cumsum(token_counts[pretoken_indices.values])]
        )
        return {
            "doc_id": block["doc_id"],
            "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
            "n_tokens": np.diff(running_total[pretoken_indices.offsets]),
        }

    return map_text_blocks(
        texts(docs),
        count_block_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
        _BLOCK_BYTES,
    )


def merge_pretokens(pretokens: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Apply BPE merges and return the token ids for each pre-token.

    A merge cannot span two bytes that are never adjacent in any token. Pre-tokens are split into independent
    sequences at these boundaries, so a very long pre-token does not need thousands of merge iterations.
    """
    word_index = (
        pc.index_in(pretokens, pa.array(list(vocabulary.whole_words), pa.binary()))
        .fill_null(-1)
        .to_numpy()
    )
    raw_bytes = Ragged.of_bytes(pretokens)
    is_whole_word = word_index >= 0
    is_boundary = ~vocabulary.joinable[np.roll(raw_bytes.values, 1), raw_bytes.values]
    sequences, pretoken_offsets = raw_bytes.cut_before(
        is_boundary & np.repeat(~is_whole_word, raw_bytes.sizes)
    )

    word_seq_ids = pretoken_offsets[:-1][is_whole_word]
    word_token_ids = np.array(list(vocabulary.whole_words.values()), np.int32)[
        word_index[is_whole_word]
    ]
    finished = [(word_seq_ids, np.ones_like(word_seq_ids), word_token_ids)]
    pending_seq_ids = np.delete(np.arange(len(sequences)), word_seq_ids)
    for start in range(0, len(pending_seq_ids), _SEQUENCE_BATCH_SIZE):
        seq_ids = pending_seq_ids[start : start + _SEQUENCE_BATCH_SIZE]
        batch = sequences.take(seq_ids)
        symbols = vocabulary.byte_ids[batch.values]
        sizes = batch.sizes
        while len(seq_ids):
            symbols, new_sizes = _merge_lowest_pairs(symbols, sizes, vocabulary)
            done = new_sizes == sizes
            symbol_done = np.repeat(done, new_sizes)
            finished.append((seq_ids[done], sizes[done], symbols[symbol_done]))
            seq_ids = seq_ids[~done]
            sizes = new_sizes[~done]
            symbols = symbols[~symbol_done]

    seq_ids, sizes, symbols = map(np.concatenate, zip(*finished))
    return (
        Ragged.of_sizes(symbols, sizes)
        .take(np.argsort(seq_ids))
        .join_rows(pretoken_offsets)
    )


def _merge_lowest_pairs(
    symbols: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Run one BPE iteration, merging all occurrences of the lowest-ranked pair within each sequence."""
    ends = np.cumsum(sizes)
    ranks = np.empty(len(symbols), np.uint32)
    # An unknown pair has the index -1, which wraps around to _NO_MERGE.
    ranks[:-1] = vocabulary.pairs.get_indexer(
        symbols[:-1].astype(np.int64) * vocabulary.size + symbols[1:]
    )
    ranks[ends - 1] = _NO_MERGE
    min_ranks = np.minimum.reduceat(ranks, ends - sizes)
    merge_positions = np.flatnonzero(
        (ranks == np.repeat(min_ranks, sizes)) & (ranks != _NO_MERGE)
    )
    # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
    run_start = np.maximum.accumulate(
        np.where(np.diff(merge_positions, prepend=-2) > 1, merge_positions, 0)
    )
    merge_positions = merge_positions[(merge_positions - run_start) % 2 == 0]
    symbols[merge_positions] = vocabulary.merged_ids[ranks[merge_positions]]
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[merge_positions + 1] = False
    return symbols[keep_mask], np.add.reduceat(keep_mask, ends - sizes)
