"""Stage directory tables and audits of the raw catalog against staged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.operators import catalog
from hangarlake.operators.stages import build_current_directory
from hangarlake.plans import sql_terms as sql
from hangarlake.sources.scratch import output_path
from hangarlake.sources.tables import read_table, table_path
from hangarlake.streaming.stage import sync_change_log

_DIRECTORY_CTE = """directory as (
    select stage_name, relative_path, file_size, last_modified, registered_at,
        count(*) filter (metadata_action = 'INSERT') over file as insert_count
    from stage_changes
    window file as (partition by stage_name, relative_path)
    qualify change_id = max(change_id) over file and metadata_action = 'INSERT')"""
_STORED_PDFS_CTE = "pdfs as (from stage_files where stage_name = 'pdf')"


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the raw catalog rows from the lake's full change log."""
    return catalog.raw_rows(read_table(spark, data_dir, "stage_changes"))


def read_stored_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files currently in the PDF stage, regardless of extension."""
    return read_table(spark, data_dir, "stage_files").filter(
        F.col("stage_name") == catalog.PDF_STAGE
    )


def stage_directory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the directory table of every stage from the change log."""
    return build_current_directory(read_table(spark, data_dir, "stage_changes"))


STAGE_DIRECTORY_CURRENT_SQL = f"with {_DIRECTORY_CTE} from directory"


def stage_directory_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diff staged files against registered files, write the refreshed directory, and log and return the changes."""
    log_path, directory_path = (
        output_path(spark, out_dir, name)
        for name in ("new_stage_changes", "stage_directory")
    )
    staged_files = read_table(spark, data_dir, "stage_files")
    return sync_change_log(
        staged_files, log_path, directory_path, table_path(data_dir, "stage_changes")
    )


STAGE_DIRECTORY_REFRESH_SQL = f"""with {_DIRECTORY_CTE},
registered as (select stage_name, relative_path, file_size, last_modified from directory),
held as (select stage_name, relative_path, file_size, last_modified from stage_files)
select stage_name, relative_path, metadata_action, file_size, last_modified,
    count(*) over (partition by stage_name, relative_path) = 2 as is_update
from (
    select *, 'INSERT' as metadata_action from (from held except from registered)
    union all select *, 'DELETE' from (from registered except from held))"""


def stage_pdf_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke test the parser on one staged PDF before a run."""
    return catalog.sample_pdf(
        read_stored_pdfs(spark, data_dir), read_table(spark, data_dir, "pdf_pages")
    )


STAGE_PDF_SAMPLE_SQL = f"""with {_STORED_PDFS_CTE}
select relative_path, last_modified, count(page_no) as page_count, count(*) over () as candidate_count
from pdfs left join pdf_pages using (relative_path, last_modified)
where relative_path ilike '%.pdf' group by 1, 2 order by relative_path limit 1"""


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new or changed staged PDFs that have not been loaded into the raw catalog."""
    return catalog.find_pending_files(
        read_stored_pdfs(spark, data_dir), read_raw_rows(spark, data_dir)
    )


PENDING_FILES_SQL = f"""with {sql.RAW_CATALOG}, {_STORED_PDFS_CTE}
select relative_path, file_size, last_modified,
    if(relative_path in (select file_name from raw), 'changed', 'new') as reason
from pdfs anti join raw using (relative_path, last_modified)"""


def stale_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw catalog rows that are duplicates, or whose file has since been removed or overwritten."""
    return catalog.find_stale_rows(
        read_raw_rows(spark, data_dir), read_stored_pdfs(spark, data_dir)
    )


STALE_CATALOG_ROWS_SQL = f"""with {sql.RAW_CATALOG}, {_STORED_PDFS_CTE}
select change_id, file_name, raw.last_modified, pdfs.last_modified as stored_modified,
    case when stored_modified is null then 'removed'
        when stored_modified <> raw.last_modified then 'overwritten'
        when change_id > min(change_id) over (partition by file_name, raw.last_modified) then 'repeat' end as reason
from raw left join pdfs using (relative_path)
qualify reason is not null"""


def catalog_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all raw catalog rows newest first, using the registration time as the load time."""
    raw_catalog = (
        read_raw_rows(spark, data_dir)
        .drop("file_url")
        .withColumnRenamed("registered_at", "insert_ts")
    )
    return catalog.order_by_latest_load(raw_catalog)


CATALOG_NEWEST_FIRST_SQL = f"""with {sql.RAW_CATALOG}
select row_number() over (order by registered_at desc, change_id desc) as list_position,
    change_id, file_name, file_size, last_modified, registered_at as insert_ts
from raw order by list_position"""


def pdf_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the join from loaded PDF file names to cases, giving a reason for each unmatched file."""
    return catalog.audit_case_links(
        read_raw_rows(spark, data_dir), read_table(spark, data_dir, "damage_cases")
    )


PDF_LINK_AUDIT_SQL = f"""with {sql.RAW_CATALOG}
select file_name, report_id, count(distinct case_id) as case_count,
    case when report_id is null then 'no_id' when case_count > 0 then 'linked'
        when contains(report_id, '/') then 'in_folder' when not contains(file_name, '_') then 'no_underscore'
        else 'no_case' end as link_status
from raw left join damage_cases using (report_id) group by 1, 2"""
