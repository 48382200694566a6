"""Query plans for monitoring scheduled tasks from their run history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hangarlake.operators import task_history
from hangarlake.plans import sql_terms as sql
from hangarlake.sources.tables import read_table


def task_history_recent(
    spark: SparkSession,
    data_dir: str,
    name_pattern: str = "%INTAKE_T%",
    lookback: timedelta = timedelta(hours=6),
    limit: int = 50,
) -> DataFrame:
    """Take the most recent runs across all tasks, then filter by task name (intake tasks by default)."""
    return task_history.get_recent_runs(
        read_table(spark, data_dir, "task_runs"), name_pattern, lookback, limit
    )


TASK_HISTORY_RECENT_SQL = f"""
select (row_number() over (order by completed_time desc nulls first, run_id desc))::int as list_position,
    * exclude (after_run_id)
from (
    from task_runs where {sql.seconds("scheduled_time", "(select max(scheduled_time) from task_runs)")} <= 6 * 3600
    order by scheduled_time desc, run_id desc limit 50)
where task_name ilike '%INTAKE_T%'"""


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each task's failures, skips, run time and longest failure streak over its full history."""
    return task_history.summarize_reliability(read_table(spark, data_dir, "task_runs"))


TASK_RELIABILITY_SQL = f"""
with decided as (
    select *, count(*) filter (run_state = 'SUCCEEDED') over (partition by task_name order by scheduled_time, run_id)
        as successes
    from task_runs qualify run_state = 'FAILED'),
streaks as (select task_name, successes, count(*) as length from decided group by all)
select task_name, count(*) as run_count, count(*) filter (run_state = 'SUCCEEDED') as succeeded,
    count(*) filter (run_state = 'FAILED') as failed, count(*) filter (run_state = 'SKIPPED') as skipped,
    avg({sql.seconds("scheduled_time", "completed_time")}) filter (run_state = 'SUCCEEDED') as avg_seconds,
    (select coalesce(max(length), 0) from streaks where streaks.task_name = task_runs.task_name)
        as longest_failure_streak,
    last(error_message order by scheduled_time, run_id) filter (run_state = 'FAILED') as last_error
from task_runs group by task_name"""


def task_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run through its upstream runs to the root run of its DAG."""
    return task_history.trace_lineage(read_table(spark, data_dir, "task_runs"))


TASK_RUN_LINEAGE_SQL = f"""
with recursive traced as (
    select run_id, run_id as root_run_id, 0 as depth, after_run_id is null as history_complete,
        scheduled_time as started
    from task_runs where after_run_id is null or after_run_id not in (select run_id from task_runs)
    union all
    select task_runs.run_id, root_run_id, depth + 1, history_complete, started
    from traced join task_runs on after_run_id = traced.run_id)
select run_id, task_name, root_run_id, depth, history_complete,
    {sql.seconds("started", "completed_time")} as elapsed_seconds
from task_runs left join traced using (run_id)"""
