"""Analytics over task run history, from either the scheduler or the ingestion run log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarlake.functions.dates import seconds_between
from hangarlake.operators.graphs import trace_to_roots
from hangarlake.operators.joins import lookup

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


def get_recent_runs(
    runs: DataFrame, name_pattern: str, lookback: timedelta, limit: int
) -> DataFrame:
    """Take the latest ``limit`` runs, then filter them by task name with ILIKE ``name_pattern``.

    ``lookback`` is measured from the latest scheduled time. Unfinished runs are ranked first.
    """
    max_scheduled_micros = F.unix_micros(F.max("scheduled_time"))
    cutoff = runs.agg(
        F.timestamp_micros(max_scheduled_micros - lookback // timedelta(microseconds=1))
    ).scalar()
    latest_runs = (
        runs.filter(F.col("scheduled_time") >= cutoff)
        .orderBy(F.desc("scheduled_time"), F.desc("run_id"))
        .limit(limit)
    )
    position = F.row_number().over(
        Window.orderBy(F.desc_nulls_first("completed_time"), F.desc("run_id"))
    )
    return latest_runs.filter(F.col("task_name").ilike(name_pattern)).select(
        position.alias("list_position"), *runs.drop("after_run_id").columns
    )


def summarize_reliability(runs: DataFrame) -> DataFrame:
    """Return each task's run counts by state, average successful run time, longest failure streak and last error."""
    state = F.col("run_state")
    totals = runs.groupBy("task_name").agg(
        F.count("*").alias("run_count"),
        *[
            F.count_if(state == outcome).alias(outcome.lower())
            for outcome in (SUCCEEDED, FAILED, SKIPPED)
        ],
        F.avg(
            F.when(
                state == SUCCEEDED, seconds_between("scheduled_time", "completed_time")
            )
        ).alias("avg_seconds"),
    )
    last_errors = (
        runs.filter(state == FAILED)
        .groupBy("task_name")
        .agg(
            F.max_by("error_message", F.struct("scheduled_time", "run_id")).alias(
                "last_error"
            )
        )
    )
    return (
        totals.join(_longest_failure_streaks(runs), "task_name", "left")
        .join(last_errors, "task_name", "left")
        .fillna(0, ["longest_failure_streak"])
    )


def trace_lineage(runs: DataFrame) -> DataFrame:
    """Return each run with its root run and the time elapsed since the root was scheduled.

    The lineage columns are null for runs in a cycle.
    """
    lineage = trace_to_roots(
        runs.selectExpr("run_id as node", "after_run_id as parent")
    )
    lineage = lineage.selectExpr(
        "node as run_id", "root as root_run_id", "int(depth) as depth"
    )
    roots = runs.selectExpr(
        "run_id as root_run_id",
        "after_run_id is null as history_complete",
        "scheduled_time as started",
    )
    return lookup(runs.join(lineage, "run_id", "left"), roots, ["root_run_id"]).select(
        "run_id",
        "task_name",
        "root_run_id",
        "depth",
        "history_complete",
        seconds_between("started", "completed_time").alias("elapsed_seconds"),
    )


def _longest_failure_streaks(runs: DataFrame) -> DataFrame:
    """Compute each task's longest streak of consecutive failures.

    The history is range-partitioned to avoid skew from tasks with many runs. The leading, trailing
    and longest streaks are computed per task and partition. These partial results, at most one per
    partition for each task, are then merged in order.
    """
    order_columns = ["scheduled_time", "run_id"]
    completed_runs = runs.filter(F.col("run_state").isin(SUCCEEDED, FAILED))
    partitioned_runs = (
        completed_runs.select(
            "task_name", *order_columns, (F.col("run_state") == FAILED).alias("failed")
        )
        .repartitionByRange("task_name", *order_columns)
        .withColumn("slice", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("task_name", "slice")
        .orderBy(*order_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    streaks = (
        partitioned_runs.withColumn(
            "successes", F.count_if(~F.col("failed")).over(window)
        )
        .groupBy("task_name", "slice", "successes")
        .agg(F.count_if("failed").alias("length"))
    )
    partition_streaks = streaks.groupBy("task_name", "slice").agg(
        F.expr("max(if(successes = 0, length, 0)) as opening"),
        F.expr("max_by(length, successes) as closing"),
        F.expr("max(length) as longest"),
        F.expr("max(successes) = 0 as unbroken"),
    )
    merge_streaks_sql = """
        aggregate(
            sort_array(collect_list(struct(slice, opening, closing, longest, unbroken))),
            struct(0L as running, 0L as longest),
            (before, s) -> struct(
                s.closing + if(s.unbroken, before.running, 0) as running,
                greatest(before.longest, s.longest, before.running + s.opening) as longest)
        ).longest
    """
    return partition_streaks.groupBy("task_name").agg(
        F.expr(merge_streaks_sql).alias("longest_failure_streak")
    )
