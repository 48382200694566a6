"""Document ingestion for a lake directory, from individual steps to the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession

from hangarlake.operators import views
from hangarlake.operators.catalog import order_by_latest_load, find_unparsed_rows
from hangarlake.operators.curation import aggregate_report_context
from hangarlake.operators.views import DEFAULT_PERIOD, Period
from hangarlake.plans import sql_terms as sql
from hangarlake.plans.curation import curated_damage_build
from hangarlake.plans.flights import flights_by_label
from hangarlake.plans.stages import read_stored_pdfs
from hangarlake.session import run_concurrently
from hangarlake.sources.scratch import output_path, create_scratch_folder
from hangarlake.sources.tables import read_table
from hangarlake.streaming.intake import CATALOG_STEPS, Intake, Step
from hangarlake.streaming.stage import Stage, create_lake_stage
from hangarlake.streaming.upserts import create_latest_file_consumer

LAKE_VIEW = "documents_in_context"

_RAW_COLUMNS = ("file_name", "file_url", "file_size", "last_modified")
_RAW_SELECT_LIST = f"""file_name, {sql.file_url("'pdf'", "file_name")} as file_url, file_size, last_modified"""


def build_document_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage: Stage | None = None,
    period: Period = DEFAULT_PERIOD,
) -> Intake:
    """Build the pipeline that ingests ``stage`` (by default the lake's PDF stage) and publishes both final views.

    New flight files are partitioned before publishing, so the partitioned view scans only its quarter.
    """
    out_dir = out_dir or create_scratch_folder(spark)

    def build_views(catalog: DataFrame) -> dict[str, DataFrame]:
        document_cases = views.join_document_cases(
            catalog, read_table(spark, data_dir, "damage_cases")
        )
        return views.build_final_views(
            document_cases, flights_by_label(spark, data_dir, out_dir), period
        )

    return Intake(
        stage or create_lake_stage(spark, data_dir), f"{out_dir}/intake", build_views
    )


def intake_counts(intake: Intake, data_dir: str) -> DataFrame:
    """Return row counts for reconciling a run: staged files, pending changes, both catalogs and both views."""
    spark = intake.spark
    return views.count_table_rows(
        {
            "stage_files": read_stored_pdfs(spark, data_dir),
            "waiting_changes": intake.waiting_changes(),
            "raw_catalog": intake.raw_catalog(),
            "processed_catalog": intake.processed_catalog(),
            "view_partitioned": spark.table(views.PARTITIONED_VIEW),
            "view_date_filter": spark.table(views.DATE_FILTER_VIEW),
        }
    )


def raw_catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the first intake step: append each file newly registered in the PDF stage to the raw catalog."""
    intake = build_document_intake(spark, data_dir, out_dir)
    intake.catch_up([Step.LOAD_RAW])
    return intake.raw_catalog().select(*_RAW_COLUMNS)


RAW_CATALOG_LOAD_SQL = f"with {sql.RAW_CATALOG} select {_RAW_SELECT_LIST} from raw"


def processed_catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the intake through its second step: parse each new raw row's PDF and append it to the processed catalog."""
    intake = build_document_intake(spark, data_dir, out_dir)
    intake.catch_up(CATALOG_STEPS)
    parsed_columns = (
        "report_id",
        "pdf_metadata",
        "pdf_body",
        "page_count",
        "char_count",
    )
    return intake.processed_catalog().select(*_RAW_COLUMNS, *parsed_columns)


PROCESSED_CATALOG_LOAD_SQL = f"""with {sql.PROCESSED_CATALOG}
select {_RAW_SELECT_LIST}, report_id, pdf_metadata, pdf_body, page_count, char_count from processed"""


def processed_catalog_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the processed catalog and list its rows without body text, most recently parsed first."""
    intake = build_document_intake(spark, data_dir, out_dir)
    intake.catch_up(CATALOG_STEPS)
    listing_columns = (
        "change_id",
        "file_name",
        "report_id",
        "readable",
        "page_count",
        "char_count",
    )
    return order_by_latest_load(
        intake.processed_catalog().select(*listing_columns, "insert_ts")
    ).drop("insert_ts")


PROCESSED_CATALOG_LISTING_SQL = f"""with {sql.PROCESSED_CATALOG}
select row_number() over (order by change_id desc) as list_position,
    change_id, file_name, report_id, page_count > 0 as readable, page_count, char_count
from processed"""


def unparsed_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find processed files with no extracted text: scanned PDFs, corrupt PDFs, or PDFs with late-arriving pages."""
    intake = build_document_intake(spark, data_dir, out_dir)
    intake.catch_up(CATALOG_STEPS)
    return find_unparsed_rows(intake.processed_catalog())


UNPARSED_DOCUMENTS_SQL = f"""with {sql.PROCESSED_CATALOG}
select change_id, file_name, last_modified, page_count, if(page_count = 0, 'unreadable', 'no_text') as reason
from processed where char_count = 0"""


def processed_catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly registered file versions into a processed catalog with one row per file."""
    return create_latest_file_consumer(
        create_lake_stage(spark, data_dir), output_path(spark, out_dir, "latest_files")
    ).refreshed()


PROCESSED_CATALOG_UPSERT_SQL = f"""with {sql.PROCESSED_CATALOG}
select file_name, change_id, file_size, last_modified, report_id, page_count, char_count, pdf_body
from processed qualify change_id = max(change_id) over (partition by file_name)"""


def lake_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Curate the JSON, ingest the PDFs, partition the flights, and publish the enriched document view."""
    intake = build_document_intake(spark, data_dir, out_dir)
    curated, flights, _ = run_concurrently(
        spark,
        lambda: curated_damage_build(spark, data_dir, out_dir),
        lambda: flights_by_label(spark, data_dir, out_dir),
        lambda: intake.catch_up(CATALOG_STEPS),
    )
    view = views.documents_in_context(
        intake.processed_catalog(), aggregate_report_context(curated), flights, period
    )
    return views.publish_view(view, LAKE_VIEW)


LAKE_END_TO_END_SQL = f"""with {sql.PROCESSED_CATALOG}, {sql.REPORTS}, {sql.REPAIRS}, {sql.FILES}, context as (
    select report_id, cause, airport_code, city,
        (select count(*) from repairs t where t.report_id = r.report_id) as repair_count,
        (select coalesce(sum(t.cost_cents), 0)::bigint from repairs t where t.report_id = r.report_id) as cost_cents,
        (select count(*) from files f where f.report_id = r.report_id and stage_name = 'image') as image_count,
        (select count(*) from files f where f.report_id = r.report_id and stage_name = 'video') as video_count
    from reports r left join airports using (airport_code))
select change_id, file_name, report_id, page_count, char_count, context.* exclude (report_id),
    flights_cnt, avg_arr_delay
from processed left join context using (report_id) left join {sql.quarter_summary(sql.IS_LABELLED_QUARTER)} on true
where report_id is not null"""
