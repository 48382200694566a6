"""Ingest and validate the JSON feeds of damage reports and repair transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hangarlake.operators.json_profile import profile_json_paths
from hangarlake.operators.records import REPAIRS, REPORTS, FeedProjection
from hangarlake.plans import sql_terms as sql
from hangarlake.session import run_concurrently
from hangarlake.sources.scratch import output_path
from hangarlake.sources.stored import overwrite_table
from hangarlake.sources.tables import read_table

# Output columns of the master and transaction tables, following their key columns.
MASTER_COLUMNS = (
    "doc_id",
    "revision",
    "reported_at",
    "cause",
    "tail_num",
    "carrier",
    "airport_code",
    "site_label",
    "inspection_count",
    "finding_count",
    "lat",
    "lon",
)
TRANSACTION_COLUMNS = (
    "doc_id",
    "report_id",
    "booked_at",
    "status",
    "workshop_name",
    "cost_cents",
    "paid_cents",
)


def read_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``report_id`` and ``columns`` from the current version of each damage report."""
    return REPORTS.current(read_table(spark, data_dir, "report_docs"), *columns)


def read_repairs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``txn_id`` and ``columns`` from the current version of each repair transaction."""
    return REPAIRS.current(read_table(spark, data_dir, "repair_docs"), *columns)


def report_json_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load damage reports into the typed master table and quarantine invalid documents."""
    return load_masters(spark, data_dir, out_dir).drop("finding_count", "lat", "lon")


REPORT_JSON_INGEST_SQL = f"""with {sql.REPORTS}
select report_id, doc_id, revision, reported_at, cause, tail_num, carrier, airport_code, site_label, inspection_count
from reports"""


def repair_json_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load repairs with their cost and payments into the transaction table and quarantine invalid documents."""
    return _load(
        spark, data_dir, out_dir, "repair_transactions", REPAIRS, TRANSACTION_COLUMNS
    )


REPAIR_JSON_INGEST_SQL = f"""with {sql.REPAIRS}
select txn_id, doc_id, report_id, booked_at, status, workshop_name, cost_cents, paid_cents from repairs"""


def json_load_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid documents from both feeds with their payload and rejection reason."""
    reports, repairs = (
        projection.rejects(read_table(spark, data_dir, projection.feed.table))
        for projection in (REPORTS, REPAIRS)
    )
    return overwrite_table(
        reports.union(repairs).hint("rebalance"),
        output_path(spark, out_dir, "quarantine"),
    ).drop("payload")


JSON_LOAD_REJECTS_SQL = f"""
with delivered as (
    select 'report_docs' as source_table, '$.report_id' as id_path, * from report_docs
    union all select 'repair_docs', '$.txn_id', * from repair_docs)
select source_table, doc_id, source_file,
    case when coalesce(payload, '') = '' then 'empty'
        when doc is null then 'malformed'
        when json_type(doc) <> 'OBJECT' then 'not_object'
        when json_type(doc, id_path) is distinct from 'VARCHAR' or json_extract_string(doc, id_path) = '' then 'no_id'
    end as reason
from (select *, if({sql.IS_STRICT_JSON}, payload, null)::json as doc from delivered)
where reason is not null"""


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the report feed's observed schema: each JSON path's types, frequency, and first and last load times."""
    return profile_json_paths(
        REPORTS.valid(
            read_table(spark, data_dir, "report_docs"), "doc_id", "loaded_at", "payload"
        )
    )


JSON_PATH_PROFILE_SQL = f"""
with recursive {sql.VALID_REPORTS}, nodes as (
    select doc_id, loaded_at, '' as json_path, doc as node from valid_reports
    union all
    select doc_id, loaded_at,
        json_path || '/' || if(json_type(node) = 'ARRAY', '*', {sql.escape_pointer_token("step")}), child
    from (select *, {sql.CHILDREN_OF_NODE} from nodes))
select json_path, {sql.TYPE_OF_NODE} as value_type, count(*) as value_count, count(distinct doc_id) as doc_count,
    min(loaded_at) as first_loaded, max(loaded_at) as last_loaded
from nodes where json_path <> '' group by all"""


def load_masters(spark: SparkSession, data_dir: str, out_dir: str | None) -> DataFrame:
    """Overwrite the report master and rejects tables, and return the master table with all its columns."""
    return _load(spark, data_dir, out_dir, "report_masters", REPORTS, MASTER_COLUMNS)


def _load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    projection: FeedProjection,
    columns: Sequence[str],
) -> DataFrame:
    current_records, rejects = projection.split(
        read_table(spark, data_dir, projection.feed.table), *columns
    )
    output_table, _ = run_concurrently(
        spark,
        lambda: overwrite_table(current_records, output_path(spark, out_dir, name)),
        lambda: overwrite_table(
            rejects.hint("rebalance"),
            output_path(spark, out_dir, f"{projection.feed.table}_rejects"),
        ),
    )
    return output_table
