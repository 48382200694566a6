"""Streaming upserts that keep the latest row per key, even when versions arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.operators.catalog import build_processed_catalog, raw_rows
from hangarlake.operators.ranking import latest_per_key
from hangarlake.operators.records import REPORTS, REVISION_ORDER
from hangarlake.streaming.consumers import MergeConsumer
from hangarlake.streaming.stage import Stage

_LATEST_FILE_SCHEMA = (
    "file_name string, change_id bigint, file_size bigint, last_modified timestamp, report_id string,"
    " page_count bigint, char_count bigint, pdf_body string"
)
_MASTER_REPORT_SCHEMA = (
    "report_id string, doc_id bigint, revision bigint, cause string, airport_code string,"
    " finding_count bigint, delivery_count bigint"
)


def create_latest_file_consumer(stage: Stage, base_path: str) -> MergeConsumer:
    """Create a consumer that catalogs each file's latest registered version, deduplicating each batch before parsing."""

    def get_latest_files(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["file_name"], ["change_id"])

    def parse_latest_files(raw_df: DataFrame) -> DataFrame:
        return build_processed_catalog(get_latest_files(raw_df), stage.parser)

    return MergeConsumer(
        raw_rows(stage.changes(), stage.name),
        base_path,
        _LATEST_FILE_SCHEMA,
        parse_latest_files,
        get_latest_files,
    )


def create_master_report_consumer(
    documents: DataFrame, base_path: str
) -> MergeConsumer:
    """Create a consumer that upserts each report's latest revision and delivery count from a JSON document stream."""

    def get_latest_revisions(reports: DataFrame, delivery_count: Column) -> DataFrame:
        return latest_per_key(
            reports, ["report_id"], REVISION_ORDER, delivery_count=delivery_count
        )

    def reduce_batch(batch_df: DataFrame) -> DataFrame:
        return get_latest_revisions(
            REPORTS.valid(
                batch_df, *REVISION_ORDER, "cause", "airport_code", "finding_count"
            ),
            F.count("*"),
        )

    return MergeConsumer(
        documents,
        base_path,
        _MASTER_REPORT_SCHEMA,
        reduce_batch,
        lambda df: get_latest_revisions(df, F.sum("delivery_count")),
    )
