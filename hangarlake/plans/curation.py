"""Build the curated damage dataset and the reports that join damage to repairs and flight traffic."""

from pyspark.sql import DataFrame, SparkSession

from hangarlake.functions.dates import JSON_TIMESTAMP_OPTIONS
from hangarlake.operators import curation
from hangarlake.plans import sql_terms as sql
from hangarlake.plans.feeds import (
    load_masters,
    read_repairs,
    read_reports,
    repair_json_ingest,
)
from hangarlake.session import run_concurrently
from hangarlake.sources.filesystem import last_name
from hangarlake.sources.scratch import materialize, output_path
from hangarlake.sources.stored import overwrite_table
from hangarlake.sources.tables import read_table

CASE_FILE_SCHEMA = """
    report_id string,
    cases array<struct<case_id: bigint, severity: string, approved_cents: bigint>>,
    stages array<struct<
        stage_name: string,
        files: array<struct<relative_path: string, meta: struct<file_size: bigint, last_modified: timestamp>>>>>
"""


def curated_damage_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the curated table from raw JSON and staged media, also writing the master and transaction tables."""
    reports, repairs = run_concurrently(
        spark,
        lambda: load_masters(spark, data_dir, out_dir),
        lambda: repair_json_ingest(spark, data_dir, out_dir),
    )
    files, airports = (
        read_table(spark, data_dir, name) for name in ("stage_files", "airports")
    )
    curated = curation.curated_damage(reports, repairs, files, airports)
    return overwrite_table(curated, output_path(spark, out_dir, "curated_damage"))


CURATED_DAMAGE_BUILD_SQL = f"""with {sql.REPORTS}, {sql.REPAIRS}, {sql.FILES}, media as (
    select report_id, stage_name, count(*) as file_count,
        first(relative_path order by last_modified desc, relative_path desc) as path
    from files group by all)
select r.report_id, txn_id, reported_at, cause, tail_num, r.airport_code, finding_count, point.lat, point.lon,
    city, province, booked_at, cost_cents,
    coalesce(image.file_count, 0) as image_count, coalesce(video.file_count, 0) as video_count,
    image.path as image_path, video.path as video_path,
    {sql.file_url("'image'", "image.path")} as image_url, {sql.file_url("'video'", "video.path")} as video_url
from reports r
left join (select report_id, lat, lon from reports where {sql.IS_VALID_POINT}) point using (report_id)
left join repairs on repairs.report_id = r.report_id
left join airports on airports.airport_code = r.airport_code
left join media image on image.report_id = r.report_id and image.stage_name = 'image'
left join media video on video.report_id = r.report_id and video.stage_name = 'video'"""


def master_transaction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join reports and repairs on ``report_id``, flagging unmatched rows."""
    reports = read_reports(spark, data_dir, "cause", "reported_at")
    repairs = read_repairs(
        spark, data_dir, "report_id", "status", "booked_at", "cost_cents"
    )
    # The join first counts repairs per join key, so materialize them to avoid parsing the feed twice.
    return curation.join_reports_to_repairs(reports, materialize(repairs))


MASTER_TRANSACTION_JOIN_SQL = f"""with {sql.REPORTS}, {sql.REPAIRS}
select report_id, txn_id,
    case when txn_id is null then 'no_repair' when reports.doc_id is null then 'no_report' else 'linked' end
        as link_status,
    cause, reported_at, status, booked_at, cost_cents
from reports full join repairs using (report_id)"""


def damage_cost_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate report counts, repair counts, cost and media coverage by quarter and cause."""
    reports = read_reports(spark, data_dir, "cause", "reported_at")
    repairs = read_repairs(spark, data_dir, "report_id", "cost_cents")
    return curation.build_cost_dashboard(
        reports, repairs, read_table(spark, data_dir, "stage_files")
    )


DAMAGE_COST_DASHBOARD_SQL = f"""with {sql.REPORTS}, {sql.REPAIRS}, {sql.FILES}
select year({sql.utc_day("reported_at")})::int as report_year,
    'Q' || quarter({sql.utc_day("reported_at")}) as report_quarter, cause,
    count(*) as report_count, sum(coalesce(repair_rows, 0))::bigint as repair_count,
    sum(coalesce(cents, 0))::bigint as cost_cents, max(coalesce(cents, 0))::bigint as max_report_cents,
    count(*) filter (report_id in (select report_id from files where stage_name = 'image')) as with_image,
    count(*) filter (report_id in (select report_id from files where stage_name = 'video')) as with_video
from reports
left join (select report_id, count(*) as repair_rows, sum(cost_cents) as cents from repairs group by all)
    using (report_id)
group by all"""


def report_flight_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report with the flight statistics for its airport and month."""
    reports = read_reports(spark, data_dir, "airport_code", "reported_at")
    return curation.with_flight_context(reports, read_table(spark, data_dir, "flights"))


REPORT_FLIGHT_CONTEXT_SQL = f"""with {sql.REPORTS}
from (
    select report_id, airport_code, date_trunc('month', {sql.utc_day("reported_at")})::date as report_month
    from reports)
left join (
    select origin as airport_code, date_trunc('month', fl_date)::date as report_month, {sql.DELAY_STATS}
    from flights where arr_delay is not null group by all)
using (airport_code, report_month)"""


def airport_damage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute damage reports per 1,000 departures by airport and year."""
    flights, airports = (
        read_table(spark, data_dir, name) for name in ("flights", "airports")
    )
    return curation.compute_damage_rates(
        read_reports(spark, data_dir, "airport_code", "reported_at"), flights, airports
    )


AIRPORT_DAMAGE_RATE_SQL = f"""with {sql.REPORTS}, happenings as (
    select origin as airport_code, fl_date as day, true as is_flight from flights where cancelled is not true
    union all select airport_code, {sql.utc_day("reported_at")}, false from reports)
select airport_code, year(day)::int as stat_year, airport_name,
    count(*) filter (is_flight) as departures, count(*) filter (not is_flight) as report_count,
    1000 * report_count / nullif(departures, 0) as reports_per_1000
from happenings join airports using (airport_code)
where day is not null group by 1, 2, 3"""


def nested_json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one nested JSON document of cases and files per report, then read the export back.

    Exports go to external consumers, so each is written to a new numbered directory under ``out_dir``.
    """
    cases, files = (
        read_table(spark, data_dir, name) for name in ("damage_cases", "stage_files")
    )
    return _export(
        curation.nest_cases_and_files(cases, files),
        out_dir,
        "case_files",
        CASE_FILE_SCHEMA,
    )


def _case_files_sql(entries_per_page: int) -> str:
    def page_no(order: str) -> str:
        return f"(row_number() over (partition by report_id order by {order}) - 1) // {entries_per_page} + 1 as page_no"

    return f"""with {sql.FILES},
case_lists as (
    select report_id, page_no,
        list({{case_id: case_id, severity: severity, approved_cents: approved_cents}} order by case_id) as cases
    from (select *, {page_no("case_id")} from (select distinct * from damage_cases where report_id is not null))
    group by all),
file_lists as (
    select report_id, page_no, stage_name,
        list({{relative_path: relative_path, meta: {{file_size: file_size, last_modified: last_modified}}}}
            order by relative_path) as entries
    from (select *, {page_no("stage_name, relative_path")} from files semi join damage_cases using (report_id))
    group by all),
stage_lists as (
    select report_id, page_no, list({{stage_name: stage_name, files: entries}} order by stage_name) as stages
    from file_lists group by all)
select report_id, page_no, coalesce(cases, []) as cases, coalesce(stages, []) as stages
from case_lists full join stage_lists using (report_id, page_no)"""


NESTED_JSON_EXPORT_SQL = f"select * exclude (page_no) from ({_case_files_sql(2**62)})"


def nested_json_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entries_per_page: int = 20,
) -> DataFrame:
    """Write a paginated ``nested_json_export``, for reports with too many cases or files for one document."""
    cases, files = (
        read_table(spark, data_dir, name) for name in ("damage_cases", "stage_files")
    )
    pages = curation.nest_cases_and_files(cases, files, entries_per_page)
    return _export(
        pages, out_dir, "case_file_pages", f"page_no bigint, {CASE_FILE_SCHEMA}"
    )


NESTED_JSON_PAGES_SQL = _case_files_sql(20)


def _export(
    documents: DataFrame, out_dir: str | None, name: str, schema: str
) -> DataFrame:
    spark = documents.sparkSession
    export_root = output_path(spark, out_dir, name)
    path = (
        f"{export_root}/{int(last_name(spark, export_root, '[0-9]' * 6) or 0) + 1:06d}"
    )
    documents.write.options(**JSON_TIMESTAMP_OPTIONS).json(path, ignoreNullFields=False)
    return (
        spark.read.options(**JSON_TIMESTAMP_OPTIONS)
        .json(path, schema, mode="FAILFAST")
        .select(documents.columns)
    )
