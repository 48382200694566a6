"""Incrementally sync a stored table with its source Parquet files, reading only new files."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.sources import filesystem
from hangarlake.sources.stored import StoredTable

_FILE_VERSION_KEY = ["path", "length", "modificationTime"]


class SourceFiles:
    """A snapshot of a Parquet table's file listing. Previous snapshots are stored under ``base_dir``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, base_dir: str):
        self.spark = spark
        self._path = path
        self._schema = schema
        self._listings = f"{base_dir}/_sources"
        self._listing = (
            spark.read.format("binaryFile")
            .load(path, recursiveFileLookup=True)
            .select(_FILE_VERSION_KEY)
        )

    def remember(self) -> str:
        """Save the file listing and return its snapshot ID for use with :meth:`added_since`."""
        snapshot_id = uuid.uuid4().hex
        self._listing.hint("rebalance").write.parquet(f"{self._listings}/{snapshot_id}")
        return snapshot_id

    def added_since(self, snapshot_id: str | None) -> list[str] | None:
        """Return the paths added since a snapshot, or None if none is given or a file was modified or deleted."""
        if snapshot_id is None:
            return None
        previous_df = self.spark.read.schema(self._listing.schema).parquet(
            f"{self._listings}/{snapshot_id}"
        )
        union_df = self._listing.withColumn("change", F.lit(1)).union(
            previous_df.withColumn("change", F.lit(-1))
        )
        changes = (
            union_df.groupBy(_FILE_VERSION_KEY)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
            .collect()
        )
        return (
            None
            if any(file.change < 0 for file in changes)
            else [file.path for file in changes]
        )

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """Read ``paths``, or all files in the snapshot by default. Files added after the snapshot are ignored."""
        paths = (
            [file.path for file in self._listing.select("path").collect()]
            if paths is None
            else paths
        )
        reader = self.spark.read.schema(self._schema)
        if not filesystem.is_file(self.spark, self._path):
            reader = reader.option("basePath", self._path)
        return reader.parquet(*map(filesystem.escape_glob, paths))


def sync_from_source_files(
    table: StoredTable,
    source_path: str,
    source_schema: str,
    transform: Callable[[DataFrame], DataFrame],
    rebuild: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Apply ``transform`` to new source files and append the result to ``table``. No-op if there are none.

    If a previously ingested file was modified or deleted, do a full refresh by applying ``rebuild``
    (default: ``transform``) to all files. The data and file listing are committed atomically.
    """
    source_files = SourceFiles(table.spark, source_path, source_schema, table.path)
    new_paths = source_files.added_since(table.notes().get("source"))
    if new_paths is None:
        table.replace(
            (rebuild or transform)(source_files.read()),
            {"source": source_files.remember()},
        )
    elif new_paths:
        table.append(
            transform(source_files.read(new_paths)),
            None,
            {"source": source_files.remember()},
        )
