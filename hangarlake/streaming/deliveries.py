"""Append flight feed lines to the partitioned flights table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hangarlake.sources.flight_feed import good_lines
from hangarlake.sources.flight_layout import FlightLayout, prepare_partitioned_write
from hangarlake.sources.scratch import materialize, materialize_and_count, scratch_scope
from hangarlake.sources.source_files import sync_from_source_files
from hangarlake.sources.tables import SCHEMAS
from hangarlake.streaming.consumers import Consumer

# Deduplication key that identifies a feed line within and across deliveries.
LINE_KEY = ["file_path", "line_no"]


def filter_new_lines(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the lines in ``batch_df`` that are not in ``existing_df``, scanning only the batch's months."""
    year_month = 100 * F.col("fl_year").cast("bigint") + F.col("fl_month")
    months = [
        value
        for (value,) in batch_df.dropna(subset=LINE_KEY)
        .select(year_month)
        .distinct()
        .collect()
    ]
    return batch_df.join(
        existing_df.filter(year_month.isin(months)).select(LINE_KEY).dropna(),
        LINE_KEY,
        "left_anti",
    )


class DeliveredFlights(Consumer):
    """Combines flights and valid feed lines in one table partitioned by year, quarter and month.

    A delivery adds files to the affected partitions without modifying existing files. Lines are deduplicated
    by file path and line number, so deliveries can safely be partial, repeated or interrupted.
    """

    def __init__(self, feed: DataFrame, base_dir: str):
        super().__init__(feed, base_dir)
        self.table = FlightLayout(
            self.spark,
            self.rows_path,
            f"{SCHEMAS['flights']}, file_path string, line_no int",
        )

    def take_flights(self, flights_path: str) -> None:
        """Incrementally ingest new files from the source flights table."""

        def union_feed_lines(flights_df: DataFrame) -> DataFrame:
            return self._laid_out(flights_df, self.read().dropna(subset=LINE_KEY))

        sync_from_source_files(
            self.table,
            flights_path,
            SCHEMAS["flights"],
            self._laid_out,
            union_feed_lines,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            valid_df = materialize(good_lines(batch_df.dropDuplicates(LINE_KEY)))
            new_df, row_count = materialize_and_count(
                filter_new_lines(valid_df, self.read()), F.lit(True)
            )
            if row_count:
                self.table.append(self._laid_out(new_df))

    def _laid_out(self, df: DataFrame, other_df: DataFrame | None = None) -> DataFrame:
        """Add missing columns as nulls, union with ``other_df`` if given, and prepare for a partitioned write."""
        missing_columns = {
            f.name: F.lit(None).cast(f.dataType)
            for f in self.table.schema
            if f.name not in df.columns
        }
        aligned_df = df.withColumns(missing_columns)
        return prepare_partitioned_write(
            aligned_df if other_df is None else aligned_df.unionByName(other_df)
        )
