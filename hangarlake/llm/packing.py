"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarlake.llm.corpus import (
    MEGABYTE,
    get_task_id_offset,
    release_memory,
    iter_text_blocks,
    texts,
)
from hangarlake.llm.merging import merge_pretokens
from hangarlake.llm.pretokens import pretokenize
from hangarlake.llm.ragged import Ragged
from hangarlake.llm.vocabulary import Vocabulary
from hangarlake.sources.scratch import materialize, materialize_and_count

SEQUENCE_SCHEMA = (
    "shard bigint, sequence bigint, n_tokens int, dtype string, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)
_SEGMENT_SCHEMA = (
    "task bigint, size int, rank bigint, doc_id bigint, offset bigint, ids binary"
)
_MOST_BROADCAST_COUNTS = 500_000
_ENCODE_BLOCK_BYTES = 8 * MEGABYTE
_TOKENS_PER_BATCH = 1 << 20


class _Segment(NamedTuple):
    doc_id: int | None
    offset: int
    ids: np.ndarray


class _PackingPlan(NamedTuple):
    """Run-length encoded bin assignments for items sorted by descending size.

    ``larger[size]`` is the number of items larger than ``size``. Run ``i`` starts at item ``first_items[i]``
    and assigns ``per_bin[i]`` items to each consecutive bin, starting at ``first_bins[i]``.
    """

    bin_count: int
    larger: np.ndarray
    first_items: np.ndarray
    first_bins: np.ndarray
    per_bin: np.ndarray

    def bins_of(self, items: np.ndarray) -> np.ndarray:
        runs = np.searchsorted(self.first_items, items, "right") - 1
        return (
            self.first_bins[runs]
            + (items - self.first_items[runs]) // self.per_bin[runs]
        )


class PackedBatch(NamedTuple):
    """A batch of packed sequences ready for training. ``cu_seqlens`` holds each row's segment boundaries."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    eos_id: int | None = None,
    shard_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Return one row per sequence of ``sequence_length`` token ids. The rows of a ``shard`` form its id matrix.

    Each document is tokenized and terminated with ``eos_id``, which defaults to the first id unused by the
    vocabulary. Only documents longer than a sequence are split, into full segments and a remainder, and
    no tokens are dropped. Packing is global, so the sequence count and padding do not depend on the input
    partitioning. This call materializes the segments in a scratch table and plans the packing from their
    length histogram alone. Segments are then shuffled to their sequences, which are assigned round-robin to
    shards. Each shard is built by one task and holds at most ``shard_bytes`` of ids, or a single sequence.

    ``input_ids`` and ``position_ids`` are arrays of the NumPy type ``dtype``. Positions restart at 0
    for each segment. ``cu_seqlens`` holds the cumulative segment lengths, from 0 to ``n_tokens``. Beyond
    that, ids are padded with ``eos_id`` and positions with 0. ``doc_ids`` and ``doc_offsets`` give each
    segment's source document and starting token offset.

    A null or empty text produces only the EOS token. Duplicate rows and rows with a null id are packed
    normally. Segments of equal length are assigned in input row order.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    eos_id = vocabulary.size if eos_id is None else eos_id
    dtype = np.dtype(
        "<u2" if max(vocabulary.size, eos_id + 1, sequence_length) <= 1 << 16 else "<u4"
    )
    rows_per_batch = max(1, _TOKENS_PER_BATCH // sequence_length)

    segments = materialize(
        _build_segments(docs, vocabulary, sequence_length, eos_id, dtype)
    )
    segments, counts = _rank_across_tasks(segments)
    plan = _plan_best_fit(counts, sequence_length)
    rows_per_shard = max(1, shard_bytes // (sequence_length * dtype.itemsize))
    n_shards = max(1, -(-plan.bin_count // rows_per_shard))

    @F.arrow_udf("bigint")
    def assign_bins(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.array(plan.bins_of(plan.larger[sizes.to_numpy()] + ranks.to_numpy()))

    def read_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, _Segment]]:
        for batch in batches:
            bin_ids, doc_ids, offsets = (
                batch[name].to_pylist() for name in ("bin", "doc_id", "offset")
            )
            yield from zip(
                bin_ids,
                map(_Segment, doc_ids, offsets, Ragged.decompress(batch["ids"], dtype)),
            )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = (
            (bin_id, [segment for _, segment in group])
            for bin_id, group in groupby(read_segments(batches), itemgetter(0))
        )
        while rows := dict(islice(bins, rows_per_batch)):
            sequence, shard = np.divmod(list(rows), n_shards)
            keys = {"shard": shard, "sequence": sequence}
            yield pa.record_batch(
                keys
                | _build_sequence_columns(
                    list(rows.values()), sequence_length, eos_id, dtype
                )
            )

    binned = segments.withColumn("bin", assign_bins("size", "rank"))
    by_shard = binned.repartitionById(n_shards, (F.col("bin") % n_shards).cast("int"))
    return by_shard.sortWithinPartitions("bin", F.desc("size"), "rank").mapInArrow(
        pack_shard, SEQUENCE_SCHEMA
    )


def to_matrices(sequences: pa.Table | pa.RecordBatch) -> PackedBatch:
    """Convert one or more packed sequences, read from Parquet with PyArrow, to NumPy matrices."""
    dtype = sequences["dtype"][0].as_py()
    ids, positions = (
        np.frombuffer(b"".join(sequences[name].to_pylist()), dtype).reshape(
            len(sequences), -1
        )
        for name in ("input_ids", "position_ids")
    )
    return PackedBatch(ids, positions, sequences["cu_seqlens"].to_pylist())


def unpack_segments(sequences: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``offset`` and ``token_ids`` for every packed segment, excluding padding."""

    @F.arrow_udf("array<int>")
    def decode_ids(rows: pa.Array, dtypes: pa.Array) -> pa.Array:
        ids = (
            np.frombuffer(row, dtype).astype(np.int32)
            for row, dtype in zip(rows.to_pylist(), dtypes.to_pylist())
        )
        return pa.array(ids, pa.list_(pa.int32()))

    return sequences.withColumn("ids", decode_ids("input_ids", "dtype")).selectExpr(
        """inline(transform(doc_ids, (doc_id, i) -> named_struct(
            'doc_id', doc_id,
            'offset', doc_offsets[i],
            'token_ids', slice(ids, cu_seqlens[i] + 1, cu_seqlens[i + 1] - cu_seqlens[i]))))"""
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin it fits in, and return the item indices per bin."""
    plan = _plan_best_fit(Counter(sizes), capacity)
    bins = [[] for _ in range(plan.bin_count)]
    largest_first = sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)
    for item, bin_id in zip(largest_first, plan.bins_of(np.arange(len(sizes)))):
        bins[bin_id].append(item)
    return bins


def _build_segments(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int,
    eos_id: int,
    dtype: np.dtype,
) -> DataFrame:
    """Tokenize documents into segments with compressed ``ids`` and a ``rank`` within each ``task`` and ``size``."""

    def iter_segments(block: pa.RecordBatch) -> Iterator[_Segment]:
        pretokens, pretoken_indices = pretokenize(
            block["text"], vocabulary.special_strings
        )
        encoded = pretoken_indices.substitute(merge_pretokens(pretokens, vocabulary))
        for doc_id, ids in zip(block["doc_id"].to_pylist(), encoded):
            ids_with_eos = np.append(ids, eos_id).astype(dtype)
            for offset in range(0, len(ids_with_eos), sequence_length):
                yield _Segment(
                    doc_id, offset, ids_with_eos[offset : offset + sequence_length]
                )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_counts = Counter()
        for block in iter_text_blocks(batches, _ENCODE_BLOCK_BYTES):
            doc_ids, offsets, rows = zip(*iter_segments(block))
            ids, ranks = Ragged.of_rows(rows), []
            for size in ids.sizes.tolist():
                ranks.append(size_counts[size])
                size_counts[size] += 1
            keys = {
                "task": [get_task_id_offset()] * len(ids),
                "size": ids.sizes.astype(np.int32),
                "rank": ranks,
            }
            source_columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "offset": pa.array(offsets),
            }
            yield pa.record_batch(keys | source_columns | {"ids": ids.compress()})
        release_memory()

    return texts(docs).mapInArrow(encode_partition, _SEGMENT_SCHEMA)


def _rank_across_tasks(segments: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return ``segments`` with a global ``rank`` within each size, and the segment count per size.

    Counts by task and size are broadcast if there are at most 500,000, avoiding a second shuffle of the token ids.
    """
    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("task")
    ) - F.col("count")
    task_counts = (
        segments.groupBy("task", "size").count().withColumn("earlier", rank_offset)
    )
    counts, n_rows = materialize_and_count(task_counts, F.lit(True))
    joined = segments.join(
        F.broadcast(counts) if n_rows <= _MOST_BROADCAST_COUNTS else counts,
        ["task", "size"],
    )
    ranked = joined.selectExpr(
        "size", "earlier + rank as rank", "doc_id", "offset", "ids"
    )
    return ranked, dict(counts.groupBy("size").sum("count").collect())


def _plan_best_fit(counts: Mapping[int, int], capacity: int) -> _PackingPlan:
    """Plan best-fit decreasing packing from a size histogram. Time and memory depend only on ``capacity``.

    A bin remains the best fit until it cannot hold another item of the current size, so bins with equal free
    space fill identically and are processed as ranges. Each size adds at most two ranges.
    """
    runs = []
    larger = np.zeros(capacity + 1, np.int64)
    open_bins = _BinCapacityTree(capacity)
    n_assigned = bin_count = 0
    for size, n_remaining in sorted(counts.items(), reverse=True):
        larger[size] = n_assigned
        while n_remaining:
            free_space, bins = open_bins.take_tightest(size) or (
                capacity,
                range(bin_count, bin_count + n_remaining),
            )
            per_bin = min(free_space // size, n_remaining)
            used_bins = bins[: n_remaining // per_bin]
            unused_bins = bins[n_remaining // per_bin :]
            if free_space == capacity:
                bin_count = used_bins.stop
            elif unused_bins:
                open_bins.add(free_space, unused_bins)
            if free_space > per_bin * size:
                open_bins.add(free_space - per_bin * size, used_bins)
            runs.append((n_assigned, used_bins.start, per_bin))
            n_assigned = n_assigned + per_bin * len(used_bins)
            n_remaining = n_remaining - per_bin * len(used_bins)
    return _PackingPlan(bin_count, larger, *np.array(runs, np.int64).reshape(-1, 3).T)


class _BinCapacityTree:
    """A segment tree that indexes bins by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: dict[int, list[range]] = {}

    def add(self, free_space: int, bins: range) -> None:
        self._bins.setdefault(free_space, []).append(bins)
        self._update(free_space)

    def take_tightest(self, size: int) -> tuple[int, range] | None:
        """Pop a range of best-fit bins for ``size`` and return ``(free_space, bins)``, or None if none fit."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= size else 2 * node + 1
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _build_sequence_columns(
    rows: list[list[_Segment]], sequence_length: int, padding_id: int, dtype: np.dtype
) -> dict:
    segments = Ragged.of_rows([segment.ids for row in rows for segment in row])
    boundaries = [
        np.cumsum([0, *(len(segment.ids) for segment in row)], dtype=np.int32)
        for row in rows
    ]
    n_tokens = np.array([row[-1] for row in boundaries])
    token_mask = (np.arange(sequence_length) < n_tokens[:, None]).ravel()

    def pad_and_serialize(values: np.ndarray, pad_value: int) -> pa.Array:
        padded = np.full(len(token_mask), pad_value, dtype)
        padded[token_mask] = values
        return Ragged.of_sizes(padded, [sequence_length] * len(rows)).to_binary()

    return {
        "n_tokens": n_tokens,
        "dtype": [dtype.str] * len(rows),
        "input_ids": pad_and_serialize(segments.values, padding_id),
        "position_ids": pad_and_serialize(segments.positions(), 0),
        "cu_seqlens": Ragged.of_rows(boundaries).to_lists(),
        "doc_ids": pa.array(
            [[segment.doc_id for segment in row] for row in rows], pa.list_(pa.int64())
        ),
        "doc_offsets": [[segment.offset for segment in row] for row in rows],
    }
