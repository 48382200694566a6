"""Deduplicate and number rows without shuffling a whole key or table into a single partition."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.operators.joins import lookup
from hangarlake.sources.scratch import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest row for each key by ``order`` (nulls lowest), which must have no ties.

    ``totals`` are additional aggregates over all rows of the key. Partial aggregation runs before
    the shuffle, so a hot key costs no more than any other.
    """
    sort_key = F.struct(*order)
    latest_values = [
        F.max_by(name, sort_key).alias(name)
        for name in rows.columns
        if name not in (*keys, *totals)
    ]
    return rows.groupBy(*keys).agg(
        *latest_values, *[value.alias(name) for name, value in totals.items()]
    )


def with_row_number(rows: DataFrame, column_name: str) -> DataFrame:
    """Add a global 1-based row number that follows the input order, such as that of an ``orderBy``.

    The rows are materialized to keep their partitioning stable. A row's number is its index in its
    partition plus the sizes of the preceding partitions. Only those offsets, one row per partition,
    are collected and broadcast.
    """
    indexed = materialize(rows.withColumn("_place", F.monotonically_increasing_id()))
    indexed = indexed.withColumn("_partition", F.shiftright("_place", _ROW_INDEX_BITS))
    partition_sizes = (
        indexed.groupBy("_partition").count().toArrow().sort_by("_partition")
    )
    rows_before = pc.subtract(
        pc.cumulative_sum(partition_sizes["count"]), partition_sizes["count"]
    )
    offsets = rows.sparkSession.createDataFrame(
        partition_sizes.select(["_partition"]).append_column("_offset", rows_before)
    )
    row_number = F.expr(
        f"_offset + _place - shiftleft(_partition, {_ROW_INDEX_BITS}) + 1"
    )
    return indexed.join(F.broadcast(offsets), "_partition").select(
        row_number.alias(column_name), *rows.columns
    )


def with_page_no(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[str], rows_per_page: int
) -> DataFrame:
    """Add a 1-based ``page_no`` within each group, sorted by ``order``. Large groups are sorted across many tasks."""
    numbered = with_row_number(rows.orderBy(*group_keys, *order), "_position")
    group_starts = numbered.groupBy(*group_keys).agg(F.min("_position").alias("_start"))
    page_no = F.expr(f"(_position - _start) div {rows_per_page} + 1")
    return lookup(numbered, group_starts, group_keys, "inner").select(
        *rows.columns, page_no.alias("page_no")
    )
