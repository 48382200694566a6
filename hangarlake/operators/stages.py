"""Stage directories: registered files, storage listings, and change detection between the two."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarlake.functions.dates import SECONDS_PER_DAY, seconds_between, utc_date
from hangarlake.operators.ranking import latest_per_key

FILE_KEY = ("stage_name", "relative_path")
INSERT, DELETE = "INSERT", "DELETE"


def build_current_directory(changes: DataFrame) -> DataFrame:
    """Return the files whose latest change is an insert, each with its total insert count."""
    is_insert = F.col("metadata_action") == INSERT
    latest_changes = latest_per_key(
        changes, FILE_KEY, ["change_id"], insert_count=F.count_if(is_insert)
    )
    return latest_changes.filter(is_insert).select(
        *FILE_KEY, "file_size", "last_modified", "registered_at", "insert_count"
    )


def diff_directory(registered: DataFrame, storage: DataFrame) -> DataFrame:
    """Return the changes that bring ``registered`` in sync with ``storage``. An overwrite is a delete, then an insert."""

    def to_change_records(files: DataFrame, action: str, column_name: str) -> DataFrame:
        change = F.struct(
            F.lit(action).alias("metadata_action"), "file_size", "last_modified"
        )
        return files.select(*FILE_KEY, change.alias(column_name))

    old, new = F.col("old"), F.col("new")
    is_unchanged = old.file_size.eqNullSafe(
        new.file_size
    ) & old.last_modified.eqNullSafe(new.last_modified)
    return (
        to_change_records(registered, DELETE, "old")
        .join(to_change_records(storage, INSERT, "new"), list(FILE_KEY), "full")
        .filter(~is_unchanged)
        .select(
            *FILE_KEY,
            F.inline(F.array(old, new)),
            (old.isNotNull() & new.isNotNull()).alias("is_update")
        )
        .filter(F.col("metadata_action").isNotNull())
    )


def count_changes(changes: DataFrame) -> DataFrame:
    """Aggregate change counts and total bytes by stage and action. Supports batch and streaming input."""
    return changes.groupBy("stage_name", "metadata_action").agg(
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
        F.max("registered_at").alias("last_registered"),
    )


def upload_lag(
    changes: DataFrame, late_after_seconds: float = SECONDS_PER_DAY
) -> DataFrame:
    """Aggregate the upload-to-registration lag by stage and upload day. Supports batch and streaming input."""
    lag = seconds_between("last_modified", "registered_at")
    return (
        changes.filter(F.col("metadata_action") == INSERT)
        .groupBy("stage_name", utc_date("last_modified").alias("upload_day"))
        .agg(
            F.count("*").alias("file_count"),
            F.avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            F.count_if(lag > late_after_seconds).alias("late_count"),
        )
    )
