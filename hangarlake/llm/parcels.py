"""Join the words of a corpus with a table that is derived from all of them and is too large to broadcast.

One row per word occurrence would shuffle many times the corpus size and skew on hot keys such as "the".
Instead, each *block* of documents is stored once, dictionary-encoded as its distinct words plus the index
(*slot*) of the word at each position. Only distinct keys are shuffled, as one compressed *request* row per
block and hash range (*shard*). Each shard emits one response per request, which is joined back to its block.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarlake.llm.corpus import get_task_id_offset, release_memory, iter_text_blocks
from hangarlake.llm.ragged import Ragged
from hangarlake.sources.scratch import create_scratch_folder

KEYS_PER_SHARD = 500_000
POSITIONS_SCHEMA = "doc_ids array<bigint>, doc_sizes binary, slots binary"

Batches = Iterator[pa.RecordBatch]


def encode_cell(values: np.ndarray) -> pa.Array:
    """Compress an array into a single-row binary column of a block."""
    return Ragged.of_sizes(values, [len(values)]).compress()


def decode_cells(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decompress and concatenate the arrays in a column."""
    return Ragged.decompress(column, dtype).values


def encode_positions(doc_ids: pa.Array, slots: Ragged) -> dict:
    """Encode document IDs and slots as the columns of :data:`POSITIONS_SCHEMA`."""
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        "doc_sizes": encode_cell(slots.sizes),
        "slots": encode_cell(slots.values.astype(np.int32, copy=False)),
    }


def decode_positions(block: pa.RecordBatch) -> tuple[pa.Array, Ragged]:
    slots = Ragged.of_sizes(
        decode_cells(block["slots"], np.int32),
        decode_cells(block["doc_sizes"], np.int64),
    )
    return block["doc_ids"].flatten(), slots


def sort_by_frequency(slots: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return a block's word order by descending frequency, and its slots remapped to it for better compression."""
    order = np.argsort(-np.bincount(slots.values), kind="stable")
    return order, Ragged(
        np.argsort(order).astype(np.int32)[slots.values], slots.offsets
    )


def store_blocks(
    df: DataFrame,
    encode_block: Callable[[pa.RecordBatch], dict],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Write one row per block of ``df``, with its ``block`` ID and the columns returned by ``encode_block``.

    The table is bucketed by block, so joining responses to it never shuffles it. It is written to the
    shared scratch folder, so block IDs and contents stay stable when an executor is lost.
    """

    def build_blocks(batches: Batches) -> Batches:
        for block_id, docs in enumerate(
            iter_text_blocks(batches, block_bytes), get_task_id_offset()
        ):
            yield pa.record_batch({"block": [block_id], **encode_block(docs)})
        release_memory()

    spark = df.sparkSession
    table_name = f"hangarlake_blocks_{uuid.uuid4().hex}"
    bucket_limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = df.mapInArrow(build_blocks, f"block bigint, {schema}").write
    writer = writer.bucketBy(
        min(int(spark.conf.get(key)) for key in bucket_limit_keys), "block"
    )
    # Column statistics would duplicate each large value in the Parquet footer.
    writer = writer.option("parquet.column.statistics.enabled", False)
    writer.saveAsTable(
        table_name, "parquet", path=f"{create_scratch_folder(spark)}/blocks"
    )
    blocks_df = spark.table(table_name)
    # This drops only the catalog entry: the files remain, and the DataFrame retains the bucket spec.
    spark.sql(f"drop table {table_name}")
    return blocks_df


def count_keys(blocks_df: DataFrame) -> int:
    """Return the sum of ``n_keys`` over all blocks, with a minimum of 1."""
    return blocks_df.agg(F.sum("n_keys")).first()[0] or 1


def find_shard_offsets(sorted_shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard IDs and the offsets that delimit each shard's request."""
    starts = np.flatnonzero(np.diff(sorted_shards, prepend=-1))
    return sorted_shards[starts], np.append(starts, len(sorted_shards))


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_shards`` equal hash ranges."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_shards) >> shift).view(np.int64)


def build_shard_requests(
    blocks_df: DataFrame, request_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Build the requests of all blocks. ``request_fn`` returns the ``shard`` and ``schema`` columns for one block."""

    def emit_requests(batches: Batches) -> Batches:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                requests = request_fn(batch[row_index : row_index + 1])
                yield pa.record_batch(
                    {"block": np.full(len(requests["shard"]), block_id), **requests}
                )

    return blocks_df.mapInArrow(emit_requests, f"block bigint, shard bigint, {schema}")


def process_shard_requests(
    requests_df: DataFrame,
    build_handler: Callable[[Batches], Callable[[pa.RecordBatch], dict]],
    schema: str,
) -> DataFrame:
    """Return one response per request, with its ``block``, its ``shard`` and the columns of ``schema``.

    ``build_handler`` reads all of a shard's requests and returns the function that handles them. Requests are
    streamed twice from Spark's sort, so a task holds only one shard's distinct keys, regardless of key skew.
    """

    def process_partition(batches: Batches) -> Batches:
        for is_response_phase, group in groupby(
            _split_batches_by_phase(batches), lambda b: b["answering"][0].as_py()
        ):
            if not is_response_phase:
                handler = build_handler(group)
                continue
            for batch in group:
                yield pa.record_batch(
                    {"block": batch["block"], "shard": batch["shard"], **handler(batch)}
                )

    phased_df = requests_df.repartition("shard").selectExpr(
        "*", "explode(array(false, true)) as answering"
    )
    return phased_df.sortWithinPartitions("shard", "answering").mapInArrow(
        process_partition, f"block bigint, shard bigint, {schema}"
    )


def join_shard_responses(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    merge_fn: Callable[[pa.RecordBatch, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its responses, sorted by shard, and apply ``merge_fn`` to them."""

    def merge_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            merge_fn(block.combine_chunks().to_batches()[0], responses.sort_by("shard"))
        )

    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(merge_block, schema)
    )


def _split_batches_by_phase(batches: Batches) -> Batches:
    """Split batches wherever ``answering`` changes, which includes every shard boundary."""
    for batch in batches:
        _, offsets = find_shard_offsets(batch["answering"].cast(pa.int8()).to_numpy())
        yield from (batch[start:stop] for start, stop in pairwise(offsets.tolist()))
