import pytest
from pyspark.sql import functions as F

from hangarlake.operators.joins import (
    PAIRS_PER_SLICE_SETTING,
    attach_summary,
    lookup,
    salted_join,
)
from hangarlake.operators.partitioning import repartition_if_small
from hangarlake.operators.ranking import with_row_number
from hangarlake.operators.views import left_join_cases
from tests.lakes import create_df, rows_of
from tests.plan_shapes import (
    NO_BROADCASTS,
    NO_COALESCING,
    get_final_plan,
    largest_partition_share,
)


def make_skewed_df(spark, num_rows: int, id_column: str):
    """Build a skewed DataFrame in which one third of the rows have key 0."""
    return spark.range(0, num_rows, 1, 16).selectExpr(
        f"id as {id_column}", "if(id % 3 = 0, 0, id) as key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure({PAIRS_PER_SLICE_SETTING: "4"})
    left_keys = (
        ["both"] * 30
        + ["left only"] * 20
        + ["hot left"] * 25
        + ["hot right", "cold", None, None]
    )
    right_keys = (
        ["both"] * 20
        + ["right only"] * 20
        + ["hot right"] * 25
        + ["hot left", "cold", None, None]
    )
    left_df = create_df(spark, enumerate(left_keys), "a int, key string")
    right_df = create_df(spark, enumerate(right_keys), "b int, key string")
    salted_df = salted_join(left_df, right_df, ["key"], how, left_id="a", right_id="b")
    assert rows_of(salted_df, "key", "a", "b") == rows_of(
        left_df.join(right_df, "key", how)
    )


def test_salted_full_join_distributes_hot_key_across_partitions(spark, configure):
    configure({**NO_BROADCASTS, **NO_COALESCING, PAIRS_PER_SLICE_SETTING: "100"})
    dimension_df = spark.range(100).toDF("key")
    fact_df = make_skewed_df(spark, 30_000, "b")
    assert largest_partition_share(dimension_df.join(fact_df, "key", "full")) > 0.4
    assert (
        largest_partition_share(
            salted_join(dimension_df, fact_df, ["key"], "full", right_id="b")
        )
        < 0.2
    )


def test_left_join_cases_distributes_exact_duplicates_across_partitions(
    spark, configure
):
    configure({**NO_BROADCASTS, **NO_COALESCING, PAIRS_PER_SLICE_SETTING: "100"})
    documents_df = create_df(spark, [(1, "R1")], "change_id bigint, report_id string")
    duplicate_cases_df = spark.range(0, 6400, 1, 64).selectExpr(
        "if(id < 0, 'R0', 'R1') as report_id", "id * 0 as case_id"
    )
    joined_df = left_join_cases(documents_df, duplicate_cases_df)
    assert joined_df.count() == 6400
    assert largest_partition_share(joined_df) < 0.4


def test_lookup_enables_aqe_skew_join_against_unmaterialized_aggregate(
    spark, configure
):
    skew_join_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    configure({**NO_BROADCASTS, **skew_join_config})
    fact_df = make_skewed_df(spark, 30_000, "a")
    key_counts_df = fact_df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(fact_df.join(key_counts_df, "key", "left"))
    assert "skew=true" in get_final_plan(lookup(fact_df, key_counts_df, ["key"]))


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        lookup(
            create_df(spark, [(1,)], "key int"),
            create_df(spark, [(1,)], "key bigint"),
            ["key"],
        )


def test_attach_summary_cross_joins_and_preserves_rows_when_summary_is_empty(spark):
    df = spark.range(2)
    summary_df = create_df(spark, [("x",), ("y",)], "label string")
    assert rows_of(attach_summary(df, summary_df)) == [
        (0, "x"),
        (0, "y"),
        (1, "x"),
        (1, "y"),
    ]
    assert rows_of(attach_summary(df, summary_df.filter("label = 'z'"))) == [
        (0, None),
        (1, None),
    ]


def test_attach_summary_rejects_oversized_summary(spark):
    with pytest.raises(Exception, match="cannot be attached"):
        attach_summary(spark.range(2), spark.range(10**6).toDF("label")).collect()


def test_row_numbers_follow_sort_order_across_partitions(spark, configure):
    configure(NO_COALESCING)
    numbered_df = with_row_number(spark.range(5000).orderBy(F.desc("id")), "position")
    assert rows_of(numbered_df) == [
        (position, 5000 - position) for position in range(1, 5001)
    ]


def test_only_tables_with_few_large_files_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism

    def is_repartitioned(num_rows: int, num_files: int) -> bool:
        path = str(tmp_path / f"{num_rows}-{num_files}")
        spark.range(0, num_rows, 1, num_files).withColumn(
            "text", F.sha2(F.col("id").cast("string"), 256)
        ).write.parquet(path)
        df = spark.read.parquet(path)
        return repartition_if_small(df, "id") is not df

    assert is_repartitioned(num_rows=50_000, num_files=1) == (parallelism > 1)
    assert not is_repartitioned(num_rows=50_000, num_files=parallelism)
    assert not is_repartitioned(num_rows=10, num_files=1)
