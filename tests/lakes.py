"""Helpers for writing small lake folders in tests."""

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hangarlake.sources.tables import SCHEMAS, table_path

CASES_SCHEMA = (
    "case_id bigint, report_id string, opened_on date, case_status string, severity string,"
    " approved_cents bigint, assessor_note string"
)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def create_arrow_table(rows: Iterable[tuple | dict], ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, rows: Iterable[tuple | dict], ddl: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def append_rows(
    data_dir: Path | str, table_name: str, rows: Iterable[tuple | dict]
) -> None:
    """Append rows to a lake table as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[table_name] or CASES_SCHEMA),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_lake(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write the given tables to a lake folder and return its path. All other tables are created empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def change(
    change_id: int,
    path: str,
    timestamp: str = "2019-01-01",
    action: str = "INSERT",
    stage: str = "pdf",
) -> tuple:
    """Build a stage change row whose registration time equals the file's modification time."""
    return change_id, stage, path, 100 + change_id, at(timestamp), action, at(timestamp)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = (result.select(*columns) if columns else result).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [(value is None, _sort_key(value)) for value in row]
    )


def _sort_key(value: object) -> object:
    return repr(value) if isinstance(value, (list, dict)) else value
