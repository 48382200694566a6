"""Read text records from a file listing, including the empty and hidden files that Spark's sources skip."""

import gzip
import math
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hangarlake.sources.filesystem import qualify_path
from hangarlake.sources.folder import open_folder
from hangarlake.sources.workers import register_pickle_by_value

_READ_BYTES = 64 * 1024
_BATCH_CHARS = 4 * 1024 * 1024
# Per-row overhead added to the text length when estimating batch size.
_ROW_CHARS = 100


def read_records(
    files_df: DataFrame,
    root: str,
    separator: Column,
    split_text: Callable[[str], list[str]] | None = None,
) -> DataFrame:
    """Read records, adding ``range_start``, ``record_no`` (zero-based per range) and ``text`` to ``files_df``.

    Records are delimited by each file's single-byte ``separator``. A file with no separator is read as
    one record, then split by ``split_text`` if provided. Other files are read in parallel by byte range
    unless gzipped. ``text`` is null for invalid UTF-8, for the remainder of a corrupt archive, and for
    a file deleted after it was listed.
    """
    spark = files_df.sparkSession
    root, range_bytes = (
        qualify_path(spark, root),
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    is_splittable = separator.isNotNull() & ~F.lower("relative_path").endswith(".gz")
    start_offsets = F.sequence(
        F.lit(0),
        F.when(is_splittable, F.col("file_size")).otherwise(0),
        F.lit(range_bytes),
    )
    ranges = files_df.withColumn("range_start", F.explode(start_offsets))
    columns = ranges.columns
    schema = StructType(
        [*ranges.schema, *StructType.fromDDL("record_no bigint, text string")]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_folder(root)
        for batch in batches:
            for row_index, row in enumerate(batch.to_pylist()):
                start = row["range_start"]
                stop = start + range_bytes if row["divisible"] else math.inf
                records = iter_file_records(
                    file_system,
                    f"{base_path}/{row['relative_path']}",
                    row["separator"],
                    start,
                    stop,
                )
                if split_text and not row["separator"]:
                    records = (
                        part
                        for text in records
                        for part in ([None] if text is None else split_text(text))
                    )
                for start_index, chunk in _iter_batches(records):
                    metadata = batch.select(columns).take(
                        np.full(len(chunk), row_index)
                    )
                    numbered_batch = metadata.append_column(
                        "record_no", pa.array(start_index + np.arange(len(chunk)))
                    )
                    yield numbered_batch.append_column(
                        "text", pa.array(chunk, pa.string())
                    )

    # Set the partition count explicitly to prevent AQE coalescing: the rows are small but reference large files.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = ranges.repartition(num_partitions, "relative_path", "range_start")
    return partitioned_df.withColumns(
        {"separator": separator, "divisible": is_splittable}
    ).mapInArrow(read_partition, schema)


def iter_file_records(
    file_system: FileSystem,
    path: str,
    separator: bytes | None,
    start: int = 0,
    stop: float = math.inf,
) -> Iterator[str | None]:
    """Yield the records that begin in the byte range ``[start, stop)``, stripping the file's byte order mark."""
    try:
        with file_system.open_input_file(path) as raw_file:
            file = (
                gzip.GzipFile(mode="rb", fileobj=raw_file)
                if path.lower().endswith(".gz")
                else raw_file
            )
            # Seek back one byte to detect a record that begins exactly at the start offset.
            offset = file.seek(start - 1) if start else 0
            for record in _split_records(file, separator):
                if offset >= start:
                    yield _try_decode(record, "utf-8" if offset else "utf-8-sig")
                offset += len(record) + 1
                if offset >= stop:
                    return
    except (FileNotFoundError, gzip.BadGzipFile, EOFError, zlib.error):
        yield None


def _split_records(file: BinaryIO, separator: bytes | None) -> Iterator[bytes]:
    buffer = []
    while chunk := file.read(_READ_BYTES):
        *parts, remainder = chunk.split(separator) if separator else [chunk]
        for part in parts:
            yield b"".join([*buffer, part])
            buffer = []
        buffer.append(remainder)
    yield b"".join(buffer)


def _try_decode(record: bytes, encoding: str) -> str | None:
    try:
        return record.decode(encoding)
    except UnicodeDecodeError:
        return None


def _iter_batches(
    records: Iterator[str | None],
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield size-limited batches of records, each with the index of its first record."""
    start_index, batch, char_count = 0, [], 0
    for record in records:
        batch.append(record)
        char_count += len(record or "") + _ROW_CHARS
        if char_count >= _BATCH_CHARS:
            yield start_index, batch
            start_index = start_index + len(batch)
            batch = []
            char_count = 0
    if batch:
        yield start_index, batch


register_pickle_by_value(__name__)
