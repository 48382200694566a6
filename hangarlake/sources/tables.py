"""Schemas and readers for the lake's input tables, each a file or folder named ``<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hangarlake.sources import filesystem

BATCH_BYTES_SETTING = "spark.hangarlake.stream.bytesPerBatch"
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

_UPLOAD_SCHEMA = "relative_path string, last_modified timestamp, content binary"
_JSON_DOCUMENT_SCHEMA = (
    "doc_id bigint, source_file string, loaded_at timestamp, payload string"
)

# damage_cases has no declared schema: the views pass through whichever columns the assessors provide.
SCHEMAS = {
    "airports": "airport_code string, airport_name string, city string, province string, lat double, lon double",
    "damage_cases": None,
    "flight_feed": "file_path string, line_no int, line_text string",
    "flights": (
        "fl_date date, fl_year int, fl_quarter string, fl_month int, carrier string, flight_num int,"
        " tail_num string, origin string, dest string, crs_dep_time int, distance int, dep_delay int,"
        " arr_delay int, cancelled boolean"
    ),
    "geo_zones": "zone_id bigint, zone_name string, zone_kind string, boundary array<struct<lat:double,lon:double>>",
    "json_uploads": _UPLOAD_SCHEMA,
    "pdf_pages": "relative_path string, last_modified timestamp, page_no int, page_text string",
    "pdf_uploads": _UPLOAD_SCHEMA,
    "repair_docs": _JSON_DOCUMENT_SCHEMA,
    "report_docs": _JSON_DOCUMENT_SCHEMA,
    "stage_changes": (
        "change_id bigint, stage_name string, relative_path string, file_size bigint,"
        " last_modified timestamp, metadata_action string, registered_at timestamp"
    ),
    "stage_files": "relative_path string, stage_name string, file_size bigint, last_modified timestamp",
    "task_runs": (
        "run_id bigint, task_name string, run_state string, error_message string,"
        " scheduled_time timestamp, completed_time timestamp, after_run_id bigint"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if SCHEMAS[table_name] else spark.read
    )
    return reader.parquet(table_path(data_dir, table_name))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    return stream_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream a Parquet file or folder, splitting any backlog into size-limited, separately committed micro-batches."""
    default_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_batch_bytes))
    # With the default maxFileAge, the source ignores files over a week older than the newest it has seen.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    if filesystem.is_file(spark, path):
        # The file source accepts only directories and globs, so express a single file as a glob.
        path = f"{filesystem.escape_glob(path[:-1])}[{path[-1]}]"
    return reader.parquet(path)
