"""Shared helpers for processing whole documents in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.operators.partitioning import repartition_if_small
from hangarlake.sources.scratch import materialize_and_count

MEGABYTE = 1 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64
_MOST_BROADCAST_KEYS = 500_000
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "8m"


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, repartitioning small inputs across the cores.

    Null texts become empty strings. As a side effect, this caps the session's Arrow batch size at about
    one block unless a limit is already set. At Spark's default of 64 MB, the batches would use more
    memory than processing them does.
    """
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_SETTING, conf.get(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES))
    return repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), valid_text("text"), *extra_cols),
        "doc_id",
    )


def valid_text(name: str) -> Column:
    """Sanitize a string column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)


def words(text: str) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.encode().lower().split()


def hash_words(text: str) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words(text)), np.uint64)


def chain_hashes(prefix_hashes: np.ndarray, last_word_hashes: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes by combining the hash of each prefix with the hash of the last word."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) + last_word_hashes


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, ending each block at the row that brings its size to at least ``block_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        while len(batch):
            cumulative_bytes = pending_bytes + np.cumsum(
                pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, block_bytes)) + 1, len(batch)
            )
            pending.append(batch[:num_rows])
            batch = batch[num_rows:]
            pending_bytes = cumulative_bytes[num_rows - 1]
            if pending_bytes >= block_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def map_text_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    block_bytes: int = MEGABYTE,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each block of ``rows``. It must return a dict of columns matching ``schema``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes, column):
            yield pa.record_batch(func(block))
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused Arrow memory after a task, as reused Python workers would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def get_task_id_offset() -> int:
    """Return the start of an id range that is unique to this task within its stage."""
    return TaskContext.get().partitionId() << 32


def text_hash() -> Column:
    """Build the ``text_hash`` column, which distinguishes rows with duplicate or null ids."""
    return F.xxhash64(valid_text("text")).alias("text_hash")


def row_key(hash_col: Column | None = None) -> Column:
    """Build the composite ``row_key`` from ``doc_id`` and ``text_hash``.

    Only duplicate rows share a key. Keys sort by id, with nulls last.
    """
    doc_id = F.col("doc_id").cast("bigint")
    hash_col = F.col("text_hash") if hash_col is None else hash_col
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), hash_col
    ).alias("row_key")


def filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``"semi"`` or ``"anti"`` join against ``doc_keys`` on ``doc_id`` and ``text_hash``.

    The composite join key matches rows with null ids and distinguishes different texts that share an id.
    The distinct keys are counted first, and up to 500,000 are broadcast to avoid shuffling the texts.
    """
    keys, num_keys = materialize_and_count(
        doc_keys.select(row_key()).distinct(), F.lit(True)
    )
    join_condition = row_key(text_hash()) == keys["row_key"]
    return docs.join(
        F.broadcast(keys) if num_keys <= _MOST_BROADCAST_KEYS else keys,
        join_condition,
        how,
    )
