"""Tests that jobs ending in a join of shuffled lookup results or tiles return the same rows after recomputation."""

import pytest

from hangarlake.llm import jobs


@pytest.mark.parametrize(
    "job", [jobs.bpe_round_trip, jobs.language_model_scores, jobs.top_neighbours]
)
def test_result_is_unchanged_after_losing_all_shuffle_output(spark, sample_lake, job):
    result = job(spark, sample_lake)
    expected = sorted(result.collect())

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == expected
