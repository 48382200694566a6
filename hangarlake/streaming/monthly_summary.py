"""Incrementally maintained monthly flight summary that matches a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hangarlake.operators.flights import PARTITION_COLUMNS
from hangarlake.sources.flight_feed import good_lines
from hangarlake.sources.scratch import materialize, scratch_scope
from hangarlake.sources.stored import MergedTable, StoredTable
from hangarlake.streaming.consumers import Consumer
from hangarlake.streaming.deliveries import LINE_KEY, filter_new_lines

_MONTH_SCHEMA = "fl_year int, fl_quarter string, fl_month int"
_LEDGER_SCHEMA = f"{_MONTH_SCHEMA}, file_path string, line_no int, flights_cnt bigint, delay_sum bigint, batch_id bigint"
_LEDGER_PARTITION_COLUMNS = ("fl_year", "fl_month")
_TOTAL_COLUMNS = ("flights_cnt", "delay_sum", "added_cnt")
_SUMMARY_SCHEMA = (
    f"{_MONTH_SCHEMA}, flights_cnt bigint, delay_sum bigint, added_cnt bigint"
)


class MonthlySummary(Consumer):
    """Flight count and mean arrival delay per month partition, from the flight and feed line streams.

    Each micro-batch is appended to a ledger: flights as one subtotal per month, and feed lines
    individually, deduplicated against the ledger. Only the affected months are merged into the summary.
    This makes it safe to split a file across deliveries, redeliver it, or interrupt a refresh at any point.
    """

    def __init__(self, flights: DataFrame, feed: DataFrame, base_path: str):
        arrivals = flights.unionByName(good_lines(feed), allowMissingColumns=True)
        super().__init__(
            arrivals.filter(F.isnotnull("arr_delay")).select(
                *PARTITION_COLUMNS, *LINE_KEY, "arr_delay"
            ),
            base_path,
        )
        self._ledger = StoredTable(
            self.spark,
            f"{base_path}/counted",
            _LEDGER_SCHEMA,
            _LEDGER_PARTITION_COLUMNS,
        )
        self._months = MergedTable(
            self.spark, self.rows_path, _SUMMARY_SCHEMA, _sum_by_month
        )

    def read(self) -> DataFrame:
        avg_delay = (F.col("delay_sum") / F.col("flights_cnt")).alias("avg_arr_delay")
        return self._months.read().select(
            *PARTITION_COLUMNS, "flights_cnt", avg_delay, "added_cnt"
        )

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._count)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = batch_df.groupBy(*PARTITION_COLUMNS, *LINE_KEY).agg(
            F.expr("if(file_path is null, count(*), 1) as flights_cnt"),
            F.expr(
                "if(file_path is null, sum(arr_delay), min(arr_delay)) as delay_sum"
            ),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        with scratch_scope():
            deduplicated = filter_new_lines(materialize(entries), self._ledger.read())
            new_entries = self._ledger.append(
                deduplicated.hint("rebalance", *_LEDGER_PARTITION_COLUMNS), batch_id
            )
        new_entries = new_entries.filter(F.col("batch_id") == batch_id).withColumn(
            "added_cnt", F.isnotnull("file_path").cast("bigint")
        )
        for is_added in (0, 1):
            if not (
                source_entries := new_entries.filter(F.col("added_cnt") == is_added)
            ).isEmpty():
                self._months.merge(
                    _sum_by_month(source_entries), 2 * batch_id + is_added
                )
        self._compact_when_due(batch_id, self._ledger)


def _sum_by_month(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy(*PARTITION_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
