import random
from datetime import timedelta

from hangarlake.operators.graphs import trace_to_roots
from hangarlake.plans import tasks
from tests.comparison import assert_matches_sql
from tests.lakes import at, rows_of, write_lake
from tests.plan_shapes import NO_COALESCING


def test_failure_streaks_are_merged_across_partitions(spark, tmp_path, configure):
    configure({**NO_COALESCING, "spark.sql.shuffle.partitions": "40"})
    rng = random.Random(5)
    failure_rates = {"always": 1.0, "mostly": 0.98, "often": 0.6, "never": 0.0}
    runs = []
    for run_id in range(1500):
        name = rng.choice(list(failure_rates))
        state = "FAILED" if rng.random() < failure_rates[name] else "SUCCEEDED"
        scheduled_at = at("2019-12-30") + timedelta(minutes=rng.randrange(100))
        runs.append(
            (
                run_id,
                name,
                rng.choice([state, state, "SKIPPED"]),
                rng.choice(["e", None]),
                scheduled_at,
            )
        )
    lake = write_lake(tmp_path, task_runs=runs)
    assert_matches_sql(
        tasks.task_reliability(spark, lake), tasks.TASK_RELIABILITY_SQL, lake
    )


def test_long_chain_is_traced_to_its_root(spark):
    edges_df = spark.range(3000).selectExpr(
        "id as node", "nullif(id + 1, 3000) as parent"
    )
    assert rows_of(trace_to_roots(edges_df)) == [
        (node, 2999, 2999 - node) for node in range(3000)
    ]


def test_run_limit_applies_before_the_name_filter(spark, tmp_path):
    names = ["A_INTAKE_T1", "A_INTAKE_T2", "OTHER"]
    runs = [
        (run_id, name, "SKIPPED", None, at("2019-01-01"))
        for run_id, name in enumerate(names)
    ]
    lake = write_lake(tmp_path, task_runs=runs)
    assert rows_of(tasks.task_history_recent(spark, lake, limit=2), "task_name") == [
        ("A_INTAKE_T2",)
    ]
