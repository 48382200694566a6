"""Join streams of PDFs and JSON reports, regardless of arrival order.

Spark's stream-stream join either drops late rows at a watermark or keeps every row in its state
store, with all rows for a report in one task. This module persists both sides to Parquet instead,
so late data is never dropped, each batch reads only the history near its own event times, and
skewed report IDs are salted across multiple tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hangarlake.functions.dates import MICROS_PER_SECOND
from hangarlake.functions.paths import extract_report_id
from hangarlake.operators.catalog import raw_rows
from hangarlake.operators.joins import salted_join
from hangarlake.operators.records import REPORTS
from hangarlake.sources.stored import StoredTable
from hangarlake.streaming.consumers import Consumer

_ARRIVAL_SCHEMA = "is_pdf boolean, arrival_id bigint, report_id string, detail string, micros bigint, batch_id bigint"
_MATCH_SCHEMA = "change_id bigint, doc_id bigint, report_id string, file_name string, cause string, gap_seconds double"


class PdfReportMatcher(Consumer):
    """Matches each PDF once to every delivery of its report loaded within ``tolerance`` of the PDF's registration."""

    def __init__(
        self,
        changes: DataFrame,
        documents: DataFrame,
        base_dir: str,
        tolerance: timedelta,
    ):
        pdfs = (
            raw_rows(changes)
            .withColumn("report_id", extract_report_id("file_name"))
            .filter(F.isnotnull("report_id"))
        )
        reports = REPORTS.valid(documents, "doc_id", "cause", "loaded_at")
        pdf_arrivals = _to_arrivals(
            pdfs, "change_id", "file_name", "registered_at", is_pdf=True
        )
        super().__init__(
            pdf_arrivals.union(
                _to_arrivals(reports, "doc_id", "cause", "loaded_at", is_pdf=False)
            ),
            base_dir,
        )
        self._reach = tolerance // timedelta(microseconds=1)
        self._history = StoredTable(self.spark, f"{base_dir}/arrivals", _ARRIVAL_SCHEMA)
        self._pairs = StoredTable(self.spark, self.rows_path, _MATCH_SCHEMA)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._match)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append this batch's matches. Each pair is emitted by the batch in which its second side arrives."""
        tagged_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        new_df = self._history.append(tagged_df, batch_id).filter(
            F.col("batch_id") == batch_id
        )
        if batch_id == 0:
            pairs = match_arrivals(new_df, new_df, self._reach)
        else:
            min_micros, max_micros = new_df.agg(
                F.zeroifnull(F.min("micros")), F.zeroifnull(F.max("micros"))
            ).first()
            in_time_range = F.col("micros").between(
                min_micros - self._reach, max_micros + self._reach
            )
            history_df = self._history.read().filter(
                in_time_range & (F.col("batch_id") < batch_id)
            )
            pairs = match_arrivals(new_df, new_df.union(history_df), self._reach).union(
                match_arrivals(history_df, new_df, self._reach)
            )
        self._pairs.append(pairs, batch_id)
        self._compact_when_due(batch_id, self._history, self._pairs)


def match_arrivals(
    pdf_arrivals: DataFrame, report_arrivals: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Join PDFs to reports on report ID where their timestamps differ by at most ``tolerance_micros``.

    Time buckets are twice the tolerance wide, so each PDF probes two buckets instead of a report's full history.
    """

    def bucket_expr(micros_expr: str) -> str:
        bucket_size = max(2 * tolerance_micros, 1)
        return f"({micros_expr} - pmod({micros_expr}, {bucket_size})) div {bucket_size}"

    pdfs = pdf_arrivals.filter("is_pdf").selectExpr(
        "arrival_id as change_id",
        "report_id",
        "detail as file_name",
        "micros as registered",
        f"explode(sequence({bucket_expr(f'micros - {tolerance_micros}')}, {bucket_expr(f'micros + {tolerance_micros}')})) as span",
    )
    reports = report_arrivals.filter("not is_pdf").selectExpr(
        "arrival_id as doc_id",
        "report_id",
        "detail as cause",
        "micros as loaded",
        f"{bucket_expr('micros')} as span",
    )
    gap_micros = F.col("registered") - F.col("loaded")
    return (
        salted_join(
            pdfs,
            reports,
            ["report_id", "span"],
            "inner",
            left_id="change_id",
            right_id="doc_id",
        )
        .filter(F.abs(gap_micros) <= tolerance_micros)
        .withColumn("gap_seconds", gap_micros / MICROS_PER_SECOND)
        .select("change_id", "doc_id", "report_id", "file_name", "cause", "gap_seconds")
    )


def _to_arrivals(
    df: DataFrame, id_col: str, detail_col: str, timestamp_col: str, is_pdf: bool
) -> DataFrame:
    return df.select(
        F.lit(is_pdf).alias("is_pdf"),
        F.col(id_col).alias("arrival_id"),
        "report_id",
        F.col(detail_col).alias("detail"),
        F.unix_micros(timestamp_col).alias("micros"),
    )
