"""Storage layout and scan metrics for the flight table, partitioned by year, quarter and month."""

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.operators.flights import PARTITION_COLUMNS
from hangarlake.sources import filesystem
from hangarlake.sources.source_files import sync_from_source_files
from hangarlake.sources.stored import StoredTable, overwrite_table
from hangarlake.sources.tables import SCHEMAS

_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_SCAN_BYTES = 1024 * 1024
# Approximate size of a flight row (14 narrow columns) in Parquet and in a shuffle.
_STORED_ROW_BYTES, _SHUFFLED_ROW_BYTES = 16, 64
# Each task writes one file per month in its input. A higher average than this produces too many small files.
_MAX_MONTHS_PER_TASK = 8


class FlightLayout(StoredTable):
    """A stored flight table partitioned by year, quarter and month."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = SCHEMAS["flights"]
    ):
        super().__init__(spark, path, schema, PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        """Read the table, restoring empty-string quarters.

        Partition paths do not distinguish an empty string from null. The partition columns are only
        ever null together, so a null quarter with a non-null year must have been empty.
        """
        quarter = F.expr(
            "if(fl_quarter is null and fl_year is not null, '', fl_quarter)"
        )
        return super().read().withColumn("fl_quarter", quarter)


def prepare_partitioned_write(flights: DataFrame, rebalance: bool = True) -> DataFrame:
    """Optionally rebalance ``flights``, then sort within partitions for a partitioned write.

    Rebalancing splits large months across tasks and coalesces small ones, producing evenly sized
    files. Sorting by date enables row group skipping for date filters.
    With ``rebalance=False``, each task sorts its own rows without a shuffle.
    """
    distributed_df = (
        flights.hint("rebalance", *PARTITION_COLUMNS) if rebalance else flights
    )
    return distributed_df.sortWithinPartitions(*PARTITION_COLUMNS, "fl_date")


def write_partitioned_flights(flights: DataFrame, path: str) -> DataFrame:
    """Overwrite the partitioned table at ``path`` with ``flights`` and return the stored table."""
    return overwrite_table(prepare_partitioned_write(flights), path, PARTITION_COLUMNS)


def refresh_layout(
    spark: SparkSession,
    source_path: str,
    path: str,
    assign_partitions: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Incrementally load flights from ``source_path`` into the partitioned table at ``path`` and return it.

    Only unprocessed source files are read, and their rows are appended to the matching month partitions.
    Input that is roughly in time order is written directly by the scan tasks, without a shuffle.
    """

    def prepare_flights(flights: DataFrame) -> DataFrame:
        assigned_df = assign_partitions(flights)
        return prepare_partitioned_write(
            assigned_df, rebalance=_needs_rebalancing(assigned_df)
        )

    sync_from_source_files(
        FlightLayout(_session_with_small_splits(spark), path),
        source_path,
        SCHEMAS["flights"],
        prepare_flights,
    )
    return FlightLayout(spark, path).read()


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` is already partitioned by year, quarter and month."""
    return (
        filesystem.last_name(
            spark, path, "/".join(f"{column}=*" for column in PARTITION_COLUMNS)
        )
        is not None
    )


def measure_scan(aggregate_df: DataFrame) -> DataFrame:
    """Execute a single-row aggregate and add its ``files_scanned``, ``bytes_scanned`` and ``seconds`` metrics."""
    start_time = time.perf_counter()
    (row,) = aggregate_df.collect()
    elapsed_seconds = time.perf_counter() - start_time
    scans = list(_scan_metrics(aggregate_df._jdf.queryExecution().executedPlan()))
    num_files, num_bytes = (
        sum(scan.apply(metric).value() for scan in scans)
        for metric in ("numFiles", "filesSize")
    )
    return aggregate_df.sparkSession.range(0, 1, 1, 1).select(
        *[
            F.lit(row[field.name]).cast(field.dataType).alias(field.name)
            for field in aggregate_df.schema
        ],
        F.lit(num_files).cast("long").alias("files_scanned"),
        F.lit(num_bytes).cast("long").alias("bytes_scanned"),
        F.lit(elapsed_seconds).alias("seconds"),
    )


def _session_with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session, capping split size so a scan task sorts no more rows than a rebalanced partition holds.

    The target is half that row count, because tasks read whole row groups and can get up to twice the split size.
    """
    split_bytes = max(
        _rows_per_partition(spark) // 2 * _STORED_ROW_BYTES, _MIN_SCAN_BYTES
    )
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(
        _SCAN_BYTES_SETTING,
        min(split_bytes, _get_bytes_setting(spark, _SCAN_BYTES_SETTING)),
    )
    return session


def _needs_rebalancing(flights: DataFrame) -> bool:
    """Return whether the tasks that scan ``flights`` would write too many files or sort too many rows."""
    rows_per_file = flights.groupBy(
        F.spark_partition_id().alias("task"), *PARTITION_COLUMNS
    ).count()
    task_stats = rows_per_file.groupBy("task").agg(
        F.count("*").alias("months"),
        F.sum("count").alias("rows"),
        F.max("count").alias("month_rows"),
    )
    has_too_many_files = F.avg("months") > _MAX_MONTHS_PER_TASK
    # A scan cannot split a large row group. Rebalancing can, but only at month boundaries.
    has_oversized_task = F.max("rows") > F.max("month_rows") + _rows_per_partition(
        flights.sparkSession
    )
    return bool(task_stats.agg(has_too_many_files | has_oversized_task).first()[0])


def _rows_per_partition(spark: SparkSession) -> int:
    """Estimate the number of flight rows per partition at the AQE advisory partition size."""
    return _get_bytes_setting(spark, _PARTITION_BYTES_SETTING) // _SHUFFLED_ROW_BYTES


def _get_bytes_setting(spark: SparkSession, config_key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(config_key)
    )


def _scan_metrics(plan) -> Iterator:
    """Yield the metrics of each file scan in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        yield from _scan_metrics(plan.inputPlan())
    elif plan.metrics().contains("filesSize"):
        yield plan.metrics()
    else:
        children = plan.children()
        for index in range(children.size()):
            yield from _scan_metrics(children.apply(index))
