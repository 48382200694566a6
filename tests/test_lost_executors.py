"""Test that jobs relying on partition IDs or row positions return the same rows when Spark recomputes them."""

import pytest

from hangarlake.operators.joins import PAIRS_PER_SLICE_SETTING
from hangarlake.plans import flattening, media, stages, tasks, views
from tests.plan_shapes import NO_BROADCASTS, NO_COALESCING


@pytest.mark.parametrize(
    "query",
    [
        flattening.component_tree_flatten,
        media.asset_path_pages,
        stages.catalog_newest_first,
        tasks.task_reliability,
        views.final_view_by_period,
    ],
)
def test_result_is_unchanged_after_losing_all_shuffle_output(
    spark, sample_lake, configure, query
):
    configure({**NO_BROADCASTS, **NO_COALESCING, PAIRS_PER_SLICE_SETTING: "4"})
    result_df = query(spark, sample_lake)
    expected = sorted(map(repr, result_df.collect()))

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(map(repr, result_df.collect())) == expected
