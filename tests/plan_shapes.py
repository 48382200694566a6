"""Helpers for inspecting a DataFrame's physical plan, shuffle metrics and partition skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Sum ``metric`` over the shuffle exchanges of ``df``, which must already have been collected."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
