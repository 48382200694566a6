"""Query plans for the final analytical views and their data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.functions.paths import extract_report_id
from hangarlake.operators import views
from hangarlake.operators.catalog import (
    make_page_table_parser,
    build_processed_catalog,
    with_pdf_metadata,
)
from hangarlake.operators.flights import relabel_by_date
from hangarlake.operators.views import (
    DATE_FILTER_VIEW,
    DEFAULT_PERIOD,
    PARTITIONED_VIEW,
    Period,
)
from hangarlake.plans import sql_terms as sql
from hangarlake.plans.flights import flights_by_label
from hangarlake.plans.intake import build_document_intake
from hangarlake.plans.stages import read_raw_rows
from hangarlake.session import run_concurrently
from hangarlake.sources.scratch import materialize, create_scratch_folder
from hangarlake.sources.tables import read_table
from hangarlake.streaming.intake import CATALOG_STEPS

_WITH_FILE_URL = f"""select report_id, file_name, {sql.file_url("'pdf'", "file_name")} as file_url,
    * exclude (report_id, file_name)"""


def final_view_partitioned(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish parsed documents joined to their cases and a summary of one quarter's flight partitions."""
    return _refresh_and_publish_view(spark, data_dir, out_dir, period, PARTITIONED_VIEW)


FINAL_VIEW_PARTITIONED_SQL = f"""with {sql.PROCESSED_CATALOG}
{_WITH_FILE_URL} from {sql.final_view(sql.IS_LABELLED_QUARTER)}"""


def final_view_date_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish the final view, filtering the quarter's flights by date instead of by partition."""
    return _refresh_and_publish_view(spark, data_dir, out_dir, period, DATE_FILTER_VIEW)


FINAL_VIEW_DATE_FILTER_SQL = f"""with {sql.PROCESSED_CATALOG}
{_WITH_FILE_URL} from {sql.final_view(sql.IS_DATED_QUARTER)}"""


def final_view_difference(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the two final views using both the delivered and the date-derived flight partition values."""
    cases, delivered_flights = (
        read_table(spark, data_dir, name) for name in ("damage_cases", "flights")
    )
    # All four views use the same documents, so hash the text once, before any join.
    documents = materialize(
        views.hash_documents(with_pdf_metadata(_read_processed_rows(spark, data_dir)))
    )
    document_cases = materialize(
        views.left_join_cases(documents, cases).drop("change_id")
    )

    def compare_for_layout(layout: str, flights: DataFrame) -> DataFrame:
        counts = views.compare_views(
            *views.build_final_views(document_cases, flights, period).values()
        )
        columns = (
            "partitioned_rows",
            "date_filter_rows",
            "only_partitioned",
            "only_date_filter",
        )
        return counts.toDF(*columns).select(F.lit(layout).alias("layout"), *columns)

    return compare_for_layout("delivered", delivered_flights).union(
        compare_for_layout("by_date", relabel_by_date(delivered_flights))
    )


def _difference_sql(layout: str, flights: str) -> str:
    return f"""(
    with first as {sql.final_view(sql.IS_LABELLED_QUARTER, flights)},
        second as {sql.final_view(sql.IS_DATED_QUARTER, flights)}
    select '{layout}' as layout,
        (select count(*) from first) as partitioned_rows, (select count(*) from second) as date_filter_rows,
        (select count(*) from (from first except all from second)) as only_partitioned,
        (select count(*) from (from second except all from first)) as only_date_filter)"""


FINAL_VIEW_DIFFERENCE_SQL = f"""with {sql.PROCESSED_CATALOG}
from {_difference_sql("delivered", "flights")} union all from {_difference_sql("by_date", sql.FLIGHTS_BY_DATE)}"""


def final_view_by_period(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[Period] = ((2018, "Q4"), (2021, "Q1")),
) -> DataFrame:
    """Join all documents and cases to each requested quarter's flight summary (null if it has no flights)."""
    cases, flights = (
        read_table(spark, data_dir, name) for name in ("damage_cases", "flights")
    )
    document_cases = views.left_join_cases(
        _read_document_keys(spark, data_dir), cases.select("report_id", "case_id")
    )
    return views.with_period_summaries(
        document_cases.select("change_id", "file_name", "report_id", "case_id"),
        flights,
        periods,
    )


FINAL_VIEW_BY_PERIOD_SQL = f"""with {sql.RAW_CATALOG}, pairs as (
    select unnest([2018, 2021]) as asked_year, unnest(['Q4', 'Q1']) as asked_quarter,
        change_id, file_name, report_id, case_id
    from raw left join damage_cases using (report_id) where report_id is not null)
from pairs left join {sql.quarter_summary("true")} on ontime_year = asked_year and ontime_quarter = asked_quarter"""


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the per-report fan-out of joining documents, cases and media, without running the join."""
    cases, files = (
        read_table(spark, data_dir, name) for name in ("damage_cases", "stage_files")
    )
    return views.predict_fanout(_read_document_keys(spark, data_dir), cases, files)


JOIN_FANOUT_AUDIT_SQL = f"""with {sql.RAW_CATALOG}, {sql.FILES}, counted as (
    select report_id, count(*) as document_rows,
        (select count(*) from damage_cases c where c.report_id = raw.report_id) as case_rows,
        (select count(*) from files f where f.report_id = raw.report_id and f.stage_name = 'image') as image_rows,
        (select count(*) from files f where f.report_id = raw.report_id and f.stage_name = 'video') as video_rows
    from raw where report_id is not null group by report_id)
select *, document_rows * greatest(case_rows, 1) as view_rows,
    (view_rows::hugeint * greatest(image_rows, 1) * greatest(video_rows, 1))::decimal(38, 0) as media_join_rows
from counted"""


def _read_document_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    report_id = extract_report_id("file_name").alias("report_id")
    return read_raw_rows(spark, data_dir).select("change_id", "file_name", report_id)


def _read_processed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_processed_catalog(
        read_raw_rows(spark, data_dir),
        make_page_table_parser(read_table(spark, data_dir, "pdf_pages")),
    )


def _refresh_and_publish_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    period: Period,
    view_name: str,
) -> DataFrame:
    """Refresh the intake catalogs and flight layout concurrently, publish the views and return ``view_name``."""
    out_dir = out_dir or create_scratch_folder(spark)
    intake = build_document_intake(spark, data_dir, out_dir, period=period)
    run_concurrently(
        spark,
        lambda: intake.catch_up(CATALOG_STEPS),
        lambda: flights_by_label(spark, data_dir, out_dir),
    )
    intake.publish_views()
    return spark.table(view_name)
