"""Streaming tables over the lake's inputs. Rerun a plan with the same ``out_dir`` to ingest new data incrementally."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.operators.catalog import PDF_STAGE
from hangarlake.operators.flights import summarize_quarters
from hangarlake.operators.stages import INSERT, count_changes, upload_lag
from hangarlake.plans import sql_terms as sql
from hangarlake.sources.flight_feed import good_lines
from hangarlake.sources.scratch import output_path
from hangarlake.sources.tables import stream_table
from hangarlake.streaming.consumers import AppendConsumer, SummaryConsumer
from hangarlake.streaming.matching import PdfReportMatcher
from hangarlake.streaming.upserts import create_master_report_consumer


def build_change_consumers(
    changes: DataFrame, out_dir: str | None = None
) -> dict[str, AppendConsumer]:
    """Build two independent consumers of one change stream: ``catalog`` for new PDFs, ``audit`` for all changes."""
    new_pdfs = changes.filter(
        (F.col("stage_name") == PDF_STAGE) & (F.col("metadata_action") == INSERT)
    )
    return {
        name: AppendConsumer(
            stream, output_path(changes.sparkSession, out_dir, f"{name}_changes")
        )
        for name, stream in {"catalog": new_pdfs, "audit": changes}.items()
    }


def stream_change_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running change counts per stage and action, to verify that new files are detected."""
    counts = count_changes(stream_table(spark, data_dir, "stage_changes"))
    return SummaryConsumer(
        counts, output_path(spark, out_dir, "change_counts")
    ).refreshed()


STREAM_CHANGE_COUNTS_SQL = """
select stage_name, metadata_action, count(*) as file_count, sum(file_size)::bigint as total_bytes,
    max(registered_at) as last_registered
from stage_changes group by all"""


def stream_upload_lag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain file counts and upload-to-registration lag per stage and upload day."""
    lag_stats = upload_lag(stream_table(spark, data_dir, "stage_changes"))
    return SummaryConsumer(
        lag_stats, output_path(spark, out_dir, "upload_lag")
    ).refreshed()


STREAM_UPLOAD_LAG_SQL = f"""
select stage_name, {sql.utc_day("last_modified")} as upload_day, count(*) as file_count,
    avg(waited) as avg_lag_seconds, max(waited) as max_lag_seconds, count(*) filter (waited > 86400) as late_count
from (select *, {sql.seconds("last_modified", "registered_at")} as waited from stage_changes)
where metadata_action = 'INSERT' group by all"""


def stream_flight_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a flight summary table per quarter and carrier as new flight files arrive."""
    summary = summarize_quarters(
        good_lines(stream_table(spark, data_dir, "flight_feed")), "carrier"
    )
    return SummaryConsumer(
        summary, output_path(spark, out_dir, "carrier_quarters")
    ).refreshed()


STREAM_FLIGHT_SUMMARY_SQL = f"""with {sql.VALID_LINES}
select fl_year as ontime_year, fl_quarter as ontime_quarter, carrier, {sql.DELAY_STATS}
from good_lines where arr_delay is not null group by all"""


def stream_report_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert streaming JSON reports into a master table, handling out-of-order revisions."""
    documents = stream_table(spark, data_dir, "report_docs")
    return create_master_report_consumer(
        documents, output_path(spark, out_dir, "live_masters")
    ).refreshed()


STREAM_REPORT_UPSERT_SQL = f"""with {sql.REPORTS}
select report_id, doc_id, revision, cause, airport_code, finding_count, delivery_count
from reports join (select report_id, count(*) as delivery_count from valid_reports group by all) using (report_id)"""


def stream_pdf_report_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    within: timedelta = timedelta(days=30),
) -> DataFrame:
    """Join the PDF and JSON report streams, regardless of which side arrives first."""
    changes, documents = (
        stream_table(spark, data_dir, name) for name in ("stage_changes", "report_docs")
    )
    return PdfReportMatcher(
        changes, documents, output_path(spark, out_dir, "pdf_report_pairs"), within
    ).refreshed()


STREAM_PDF_REPORT_MATCH_SQL = f"""with {sql.RAW_CATALOG}, {sql.VALID_REPORTS}
select change_id, doc_id, report_id, file_name, cause, {sql.seconds("loaded_at", "registered_at")} as gap_seconds
from raw join valid_reports using (report_id) where abs(gap_seconds) <= 30 * 86400"""
