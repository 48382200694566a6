"""Stream consumers that write to tables, each with an independent checkpoint.

A consumer stores its data and checkpoint under ``base_dir``. Recreating it with the same directory,
in this application or another, resumes from the checkpoint. Consumers of the same stream each
receive every row.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hangarlake.sources import filesystem
from hangarlake.sources.scratch import create_scratch_folder
from hangarlake.sources.stored import MergedTable, StoredTable
from hangarlake.sources.tables import stream_parquet

Transform = Callable[[DataFrame], DataFrame]

_PROGRESS_POLL_SECONDS = 1


class Consumer(ABC):
    """Base class for writing a checkpointed stream to a table. Subclasses define how batches are written."""

    BATCHES_PER_COMPACTION = 60

    def __init__(self, stream: DataFrame, base_dir: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.rows_path = f"{base_dir}/rows"
        self.position_path = f"{base_dir}/position"

    def catch_up(self) -> StreamingQuery:
        """Process all available data and return the terminated query. Writes nothing if there is no new data."""
        query = self._start(availableNow=True)
        query.awaitTermination()
        return query

    def catch_up_observing(self) -> list[Row]:
        """Like :meth:`catch_up`, but return the stream's ``observe`` metrics from every batch.

        A query retains progress for only its last 100 batches, so the metrics are polled while it runs.
        """
        query, metrics_by_batch, terminated = self._start(availableNow=True), {}, False
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
            metrics_by_batch |= {
                progress.batchId: progress.observedMetrics
                for progress in query.recentProgress
            }
        return [
            row for metrics in metrics_by_batch.values() for row in metrics.values()
        ]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a background query with trigger interval ``every``. Stop the returned query to suspend the consumer."""
        return self._start(processingTime=every)

    def refreshed(self) -> DataFrame:
        """Process all available data and return the updated table."""
        self.catch_up()
        return self.read()

    def peek(self, stream: DataFrame) -> DataFrame:
        """Preview pending rows without advancing the checkpoint. ``stream`` must read this consumer's source."""
        preview = BatchConsumer(
            stream, create_scratch_folder(self.spark), stream.schema, lambda df: df
        )
        # Do not copy the query ID: Spark would stop a running consumer that has the same ID.
        for log in ("commits", "offsets", "sources"):
            if filesystem.exists(self.spark, f"{self.position_path}/{log}"):
                filesystem.copy_folder(
                    self.spark,
                    f"{self.position_path}/{log}",
                    f"{preview.position_path}/{log}",
                )
        return preview.refreshed()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        return (
            self._writer()
            .option("checkpointLocation", self.position_path)
            .trigger(**trigger)
            .start()
        )

    def _compact_when_due(self, batch_id: int, *tables: StoredTable) -> None:
        if (batch_id + 1) % self.BATCHES_PER_COMPACTION == 0:
            for table in tables:
                table.compact()


class AppendConsumer(Consumer):
    """Appends each row of the stream exactly once. The output can also be read as a stream."""

    def read(self) -> DataFrame:
        filesystem.make_folder(self.spark, self.rows_path)
        return self.spark.read.schema(self.stream.schema).parquet(self.rows_path)

    def follow(self) -> DataFrame:
        """Read the output table as a stream. Only committed batches are visible."""
        # Readers use the sink's commit log only if it exists when they start.
        filesystem.make_folder(self.spark, f"{self.rows_path}/_spark_metadata")
        return stream_parquet(self.spark, self.rows_path, self.stream.schema)

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option("path", self.rows_path)


class SummaryConsumer(Consumer):
    """Overwrites the table with the running aggregate after each batch.

    There is no watermark, so late data is never dropped. Use this for aggregations whose grouping keys
    have bounded cardinality, such as calendar periods or a small set of names.
    """

    def read(self) -> DataFrame:
        return self._table().read()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("complete").foreachBatch(self._store)

    def _store(self, summary_df: DataFrame, _batch_id: int) -> None:
        # Replayed batches are rewritten on purpose: Spark commits aggregation state only when the batch is consumed.
        self._table().replace(summary_df)

    def _table(self) -> StoredTable:
        return StoredTable(self.spark, self.rows_path, self.stream.schema)


class BatchConsumer(Consumer):
    """Transforms and appends each micro-batch, allowing batch-only operations such as arbitrary joins."""

    def __init__(
        self,
        stream: DataFrame,
        base_dir: str,
        schema: StructType | str,
        transform: Transform,
    ):
        super().__init__(stream, base_dir)
        self.table = StoredTable(self.spark, self.rows_path, schema)
        self.rows_consumed = 0
        self._transform = transform

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if row_count := batch_df.count():
            self.table.append(self._transform(batch_df), batch_id)
            self.rows_consumed += row_count
        self._compact_when_due(batch_id, self.table)


class MergeConsumer(Consumer):
    """Upserts each batch: ``transform`` reduces it to one row per key, and ``combine`` deduplicates stored rows."""

    def __init__(
        self,
        stream: DataFrame,
        base_dir: str,
        schema: str,
        transform: Transform,
        combine: Transform,
    ):
        super().__init__(stream, base_dir)
        self.table = MergedTable(self.spark, self.rows_path, schema, combine)
        self._transform = transform

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(self._transform(batch_df), batch_id)
