"""Cataloging, report joins and signed URLs for staged images, videos and PDFs."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from hangarlake.operators import media
from hangarlake.operators.scoped_urls import issue_urls, get_session_secret
from hangarlake.operators.stages import FILE_KEY
from hangarlake.plans import sql_terms as sql
from hangarlake.plans.feeds import read_reports
from hangarlake.sources.scratch import output_path
from hangarlake.sources.stored import overwrite_table
from hangarlake.sources.tables import read_table


def media_catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a catalog of every staged file, with its media class and the report ID parsed from its path."""
    files = read_table(spark, data_dir, "stage_files")
    return overwrite_table(
        media.media_catalog(files), output_path(spark, out_dir, "media_catalog")
    )


MEDIA_CATALOG_LOAD_SQL = f"""with {sql.FILES}
select stage_name, relative_path, file_size, last_modified,
    nullif({sql.ascii_lower("regexp_extract(relative_path, '[.]([^./]*)$', 1)")}, '') as extension,
    case when extension in ('jpg', 'jpeg', 'png') then 'image' when extension in ('mp4', 'mov') then 'video'
        when extension = 'pdf' then 'pdf' else 'other' end as media_class,
    report_id, {sql.file_url("stage_name", "relative_path")} as file_url
from files"""


def asset_reference_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to the complete lists of its staged images, videos and PDFs."""
    return media.with_asset_lists(
        read_reports(spark, data_dir, "cause"),
        read_table(spark, data_dir, "stage_files"),
    )


ASSET_REFERENCE_JOIN_SQL = f"""with {sql.REPORTS}, {sql.FILES}
select report_id, cause,
    coalesce(list(relative_path order by relative_path) filter (stage_name = 'image'), []) as image_paths,
    coalesce(list(relative_path order by relative_path) filter (stage_name = 'video'), []) as video_paths,
    coalesce(list(relative_path order by relative_path) filter (stage_name = 'pdf'), []) as pdf_paths,
    coalesce(sum(file_size) filter (stage_name in ('image', 'video', 'pdf')), 0)::bigint as total_bytes
from reports left join files using (report_id) group by all"""


def asset_path_pages(
    spark: SparkSession, data_dir: str, paths_per_page: int = 100
) -> DataFrame:
    """Paginate file paths per report ID and stage, for reports with too many files to fit in one row."""
    return media.paginate_assets(
        read_table(spark, data_dir, "stage_files"), paths_per_page
    )


ASSET_PATH_PAGES_SQL = f"""with {sql.FILES}
select report_id, stage_name, page_no, list(relative_path order by relative_path) as paths,
    sum(file_size)::bigint as total_bytes
from (
    select *, (row_number() over (partition by report_id, stage_name order by relative_path) + 99) // 100 as page_no
    from files where report_id is not null and stage_name in ('image', 'video', 'pdf'))
group by all"""


def declared_media_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's declared media against the staged files."""
    reports = read_reports(spark, data_dir, "media")
    return media.check_declared_media(
        reports, read_table(spark, data_dir, "stage_files")
    )


DECLARED_MEDIA_CHECK_SQL = f"""with {sql.REPORTS}, {sql.FILES}, declared as (
    select distinct report_id, {sql.text_at("entry", "stage")} as stage_name,
        {sql.text_at("entry", "path")} as relative_path
    from (select report_id, {sql.unnest_elements("doc", "media", "entry")} from reports)
    where stage_name is not null and relative_path is not null)
select declared.*, if(file_size is null, 'missing', 'present') as media_status, file_size
from declared left join stage_files using (stage_name, relative_path)
union all
select report_id, stage_name, relative_path, 'undeclared', file_size
from files semi join reports using (report_id) anti join declared using (report_id, stage_name, relative_path)
where stage_name in ('image', 'video')"""


def scoped_url_issue(
    spark: SparkSession,
    data_dir: str,
    secret: str | None = None,
    issued_at: datetime = datetime(2020, 1, 1, tzinfo=timezone.utc),
    ttl: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Issue a signed, expiring URL for every staged image and video. ``secret`` defaults to the session secret."""
    files = media.with_report_id(
        read_table(spark, data_dir, "stage_files"), *media.MEDIA_STAGES
    )
    signing_key = get_session_secret(spark) if secret is None else secret
    return issue_urls(
        files.select(*FILE_KEY, "report_id"), signing_key, issued_at + ttl
    )
