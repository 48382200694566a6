"""Distributed file listing and reading for folder-backed stages.

Spark's ``binaryFile`` source skips empty files and names starting with ``_`` or ``.``, all of
which the catalog must record. It also holds the entire listing in driver memory.
"""

import os
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

from hangarlake.sources.filesystem import qualify_path
from hangarlake.sources.scratch import materialize_and_count
from hangarlake.sources.workers import register_pickle_by_value

_ENTRY_TYPE = pa.struct(
    {
        "relative_path": pa.string(),
        "file_size": pa.int64(),
        "modified_micros": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_BATCH_BYTES = 32 * 1024 * 1024

# Per-task budget of entries to visit beyond its input paths, and the cost in entries of listing one folder.
_ENTRIES_PER_TASK = 20_000
_ENTRIES_PER_FOLDER = 1_000


def open_folder(root: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and the folder's path within it."""
    file_system, path = FileSystem.from_uri(
        re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", root))
    )
    return file_system, path.rstrip("/")


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List ``relative_path``, ``file_size`` and ``last_modified`` for every file under ``root`` without opening it.

    A task that exhausts its budget defers its unvisited paths to the next pass, which repartitions them
    across all tasks. A small tree takes a single pass, while a very large folder is listed in parallel.
    """
    root = qualify_path(spark, root)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _walk(
            root,
            (path for batch in batches for path in batch["relative_path"].to_pylist()),
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_TYPE))

    is_deferred = F.isnull("file_size")
    pending_df = spark.sql("select '' as relative_path")
    pending_count = 1
    partial_listings = []
    while pending_count:
        entries_df = pending_df.mapInArrow(list_entries, from_arrow_type(_ENTRY_TYPE))
        entries_df, pending_count = materialize_and_count(entries_df, is_deferred)
        partial_listings.append(entries_df.where(~is_deferred))
        pending_df = entries_df.where(is_deferred).repartition(
            spark.sparkContext.defaultParallelism, "relative_path"
        )
    listing = reduce(DataFrame.union, partial_listings)
    return listing.selectExpr(
        "relative_path",
        "file_size",
        "timestamp_micros(modified_micros) as last_modified",
    )


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add ``content`` with each file's current bytes, or null if ``relative_path`` is null or the file was deleted."""
    root = qualify_path(files.sparkSession, root)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_folder(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["relative_path"].to_pylist(), start=1):
                contents.append(
                    None
                    if path is None
                    else _read_file(file_system, f"{base_path}/{path}")
                )
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files.mapInArrow(
        read_contents, StructType([*files.schema, StructField("content", BinaryType())])
    )


def _walk(
    root: str, relative_paths: Iterable[str]
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield the files at or under the given paths. Entries deferred by the task budget have no size or mtime."""
    file_system, base_path = open_folder(root)
    budget = _ENTRIES_PER_TASK

    def visit(entry: FileInfo) -> Iterator[tuple]:
        nonlocal budget
        if entry.type == FileType.Unknown:
            entry = file_system.get_file_info(entry.path)
        if entry.is_file:
            yield entry.path[len(base_path) + 1 :], entry.size, entry.mtime_ns // 1000
        elif entry.type == FileType.Directory:
            budget -= _ENTRIES_PER_FOLDER
            for child in _list_children(file_system, entry.path):
                budget -= 1
                yield from (
                    visit(child)
                    if budget > 0 or child.is_file
                    else [(child.path[len(base_path) + 1 :], None, None)]
                )

    # Fail fast so that an unmounted stage is not mistaken for one whose files were all deleted.
    if file_system.get_file_info(base_path).type != FileType.Directory:
        raise NotADirectoryError(root)
    for path in relative_paths:
        yield from visit(FileInfo(f"{base_path}/{path}".rstrip("/")))


def _list_children(file_system: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's children. Local mounts stream paths only; object stores return a full listing with sizes."""
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (FileInfo(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(FileSelector(folder))


def _read_file(file_system: FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


register_pickle_by_value(__name__)
