"""Parquet tables with atomic writes.

Each write goes to a new versioned folder and is committed once a new manifest references it. A manifest
lists only active folders, so read and write costs do not depend on the table's history. Nothing is
overwritten or deleted: readers see a consistent snapshot during a write, a failed write exposes no
partial data, and a replayed micro-batch is detected by its version number. Concurrent writers are not
supported.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hangarlake.sources import filesystem, manifests


class _Write(NamedTuple):
    """A completed data folder covering versions ``first`` to ``last``. Supersedes earlier writes in that range."""

    first: int
    last: int
    name: str

    @classmethod
    def named(cls, name: str) -> "_Write":
        return cls(*map(int, name.split("-")[:2]), name)


class _State(NamedTuple):
    writes: Sequence[_Write]
    partition_by: Sequence[str]
    notes: Mapping

    @property
    def last(self) -> int:
        return self.writes[-1].last if self.writes else -1

    def after(self, write: _Write) -> "_State":
        return self._replace(
            writes=[
                *(existing for existing in self.writes if existing.last < write.first),
                write,
            ]
        )


class StoredTable:
    """A table at ``path`` that supports reads, appends and full replacement.

    ``partition_by`` applies when the table is created or replaced; later writes reuse the existing partitioning.
    A write can include ``notes``, a small JSON metadata record committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._empty = _State([], partition_by, {})

    def read(self) -> DataFrame:
        """Read the current snapshot: the last replacement plus all subsequent appends."""
        return self._scan(self._state().writes)

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 for a new table."""
        return self._state().last

    def notes(self) -> Mapping:
        """Return the most recent commit metadata since the table was last replaced."""
        return self._state().notes

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written data."""
        return self._scan(
            [self._write(self._empty, df, 0, self.last_number() + 1, notes)]
        )

    def append(
        self, df: DataFrame, version: int | None = None, notes: Mapping | None = None
    ) -> DataFrame:
        """Append ``df`` and read back its folder. The write is skipped unless ``version`` exceeds the latest one."""
        state = self._state()
        version = state.last + 1 if version is None else version
        if version <= state.last:
            return self._scan(
                [
                    write
                    for write in state.writes
                    if write.first <= version <= write.last
                ]
            )
        return self._scan([self._write(state, df, version, version, notes)])

    def compact(self, below_bytes: float = 2**30) -> None:
        """Compact the latest consecutive writes, each smaller than ``below_bytes``, into one rebalanced folder."""
        state = self._state()
        candidates = list(
            takewhile(
                lambda write: self._bytes(write) < below_bytes, reversed(state.writes)
            )
        )
        if len(candidates) > 1:
            self._write(
                state,
                self._scan(candidates).hint("rebalance", *state.partition_by),
                candidates[-1].first,
                candidates[0].last,
            )

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer use and that a storage retention policy may expire.

        Call only between writes. This is the only method that lists the table's full history.
        """
        completed_writes = self._finished_writes()
        active_writes = set(self._state().writes)
        return [
            self._folder(write)
            for write in completed_writes
            if write not in active_writes
        ]

    def _state(self) -> _State:
        if manifest := manifests.read_latest(self.spark, f"{self.path}/_manifests"):
            return _State(
                [*map(_Write.named, manifest["folders"])],
                manifest["partition_by"],
                manifest["notes"],
            )
        # No manifest yet: reconstruct the state from the completed folders.
        state = self._empty
        for write in self._finished_writes():
            state = state.after(write)
        return state

    def _finished_writes(self) -> list[_Write]:
        folder_names = filesystem.list_folders_with_marker(
            self.spark, self.path, "_SUCCESS"
        )
        return sorted(
            map(_Write.named, folder_names),
            key=lambda write: (write.last, -write.first),
        )

    def _folder(self, write: _Write) -> str:
        return f"{self.path}/{write.name}"

    def _bytes(self, write: _Write) -> int:
        return filesystem.get_folder_size(self.spark, self._folder(write))

    def _write(
        self,
        state: _State,
        df: DataFrame,
        first: int,
        last: int,
        notes: Mapping | None = None,
    ) -> _Write:
        self.schema = self.schema or df.schema
        write = _Write.named(f"{first:010d}-{last:010d}-{uuid.uuid4().hex[:12]}")
        writer = self._arranged(df).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*state.partition_by).parquet(self._folder(write))
        manifest = {
            "folders": [
                active_write.name for active_write in state.after(write).writes
            ],
            "partition_by": state.partition_by,
            "notes": state.notes if notes is None else notes,
        }
        manifests.write_next(self.spark, f"{self.path}/_manifests", manifest)
        return write

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        folders = [*map(self._folder, writes)]
        # Without this option, Spark rejects partition directories under multiple root paths.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        if self.schema:
            return self._arranged(reader.schema(self.schema).parquet(*folders))
        if not folders:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return reader.parquet(*folders)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df if df.columns == self.schema.names else df.select(*self.schema.names)


class MergedTable(StoredTable):
    """A merge-on-read table with one row per key.

    ``combine`` must reduce rows of the table's schema to one per key, regardless of their order or
    grouping. Batches are appended as deltas and merged with the base data on read. The table is
    rewritten only when the deltas reach a set fraction of the base size, so the amortized cost of a
    merge is proportional to the batch size rather than the table size.
    """

    REWRITE_AT_FRACTION = 0.25
    MOST_WAITING_BATCHES = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._combine = combine

    def merge(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert a batch that has one row per key. Replaying a ``version`` leaves the data unchanged."""
        self.append(df, version)
        base_size, *delta_sizes = map(self._bytes, self._state().writes)
        if sum(delta_sizes) >= self.REWRITE_AT_FRACTION * base_size:
            self.compact(below_bytes=math.inf)
        elif len(delta_sizes) > self.MOST_WAITING_BATCHES:
            self.compact(below_bytes=base_size)

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        df = super()._scan(writes)
        return self._combine(df) if len(writes) > 1 else df


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written data."""
    return StoredTable(df.sparkSession, path, partition_by=partition_by).replace(df)
