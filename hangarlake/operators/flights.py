"""Partition values, filters and statistics for the flight fact table."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.functions.dates import quarter_label

PARTITION_COLUMNS = ("fl_year", "fl_quarter", "fl_month")

# A flight is on time if it arrives less than this many minutes late.
ON_TIME_MINUTES = 15

_PERCENTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}


def derive_partition_values() -> dict[str, Column]:
    """Return expressions that derive each partition column from the flight date."""
    return dict(
        zip(
            PARTITION_COLUMNS,
            (F.year("fl_date"), quarter_label("fl_date"), F.month("fl_date")),
        )
    )


def relabel_by_date(flights: DataFrame) -> DataFrame:
    """Recompute partition values from the flight date, so late-arriving rows move to the correct month."""
    return flights.withColumns(derive_partition_values())


def labelled(year: int, quarter: str) -> Column:
    """Build a filter on the year and quarter partition columns, which enables partition pruning."""
    return (F.col("fl_year") == year) & (F.col("fl_quarter") == quarter)


def date_range_filter(start: date, end: date) -> Column:
    """Build a filter for flight dates in ``[start, end)``, regardless of partition values."""
    return (F.col("fl_date") >= start) & (F.col("fl_date") < end)


def date_range_filter_with_pruning(start: date, end: date) -> Column:
    """Extend :func:`date_range_filter` with partition pruning by month. Partition values must match flight dates."""
    first, last = (
        100 * day.year + day.month for day in (start, end - timedelta(days=1))
    )
    return date_range_filter(start, end) & (
        100 * F.col("fl_year") + F.col("fl_month")
    ).between(first, last)


def compute_delay_stats(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the count and mean of non-null arrival delays by ``keys``. Supports batch and streaming input."""
    return (
        flights.filter(F.col("arr_delay").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("flights_cnt"), F.avg("arr_delay").alias("avg_arr_delay")
        )
    )


def summarize_quarters(flights: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`compute_delay_stats` per quarter partition and any additional ``keys``."""
    quarter_keys = F.col("fl_year").alias("ontime_year"), F.col("fl_quarter").alias(
        "ontime_quarter"
    )
    return compute_delay_stats(flights, *quarter_keys, *keys)


def summarize_partitions(flights: DataFrame) -> DataFrame:
    """Return the row count, date range and total delay of each partition."""
    return flights.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.min("fl_date").alias("first_date"),
        F.max("fl_date").alias("last_date"),
        F.zeroifnull(F.sum("arr_delay")).alias("delay_sum"),
    )


def count_partition_mismatches(flights: DataFrame) -> DataFrame:
    """Count flights whose partition values do not match their date, by partition and month flown."""
    per_day = flights.groupBy(*PARTITION_COLUMNS, "fl_date").agg(
        F.count("*").alias("rows"), F.count("arr_delay").alias("delays")
    )
    matches_date = {
        name: F.col(name).eqNullSafe(value)
        for name, value in derive_partition_values().items()
    }
    is_correct_quarter = (
        F.isnotnull("fl_date") & matches_date["fl_year"] & matches_date["fl_quarter"]
    )
    return (
        per_day.filter(~(is_correct_quarter & matches_date["fl_month"]))
        .groupBy(*PARTITION_COLUMNS, F.trunc("fl_date", "month").alias("flown_month"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("delays").alias("delay_count"),
            F.bool_or(~is_correct_quarter).alias("wrong_quarter"),
        )
    )


def compute_carrier_performance(flights: DataFrame) -> DataFrame:
    """Compute cancellations, delays and on-time rate by carrier and ``fl_month`` partition value."""
    return flights.groupBy("carrier", "fl_month").agg(
        F.count("*").alias("row_count"),
        F.count_if("cancelled").alias("cancelled_count"),
        F.count("arr_delay").alias("flights_cnt"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.max("arr_delay").alias("max_arr_delay"),
        F.avg((F.col("arr_delay") < ON_TIME_MINUTES).cast("int")).alias("ontime_share"),
    )


def estimate_delay_percentiles(
    flights: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per quarter and carrier, using one mergeable sketch per group."""
    estimates = F.percentile_approx(
        "arr_delay", list(_PERCENTILES.values()), int(1 / rank_error)
    )
    return (
        flights.filter(F.col("arr_delay").isNotNull())
        .groupBy("fl_year", "fl_quarter", "carrier")
        .agg(
            F.count("*").alias("flights_cnt"),
            *[estimates[i].alias(name) for i, name in enumerate(_PERCENTILES)]
        )
    )


def estimate_distinct_aircraft(
    flights: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct aircraft per airport and quarter, and per airport and year.

    The flights are scanned once: a year's HyperLogLog sketch is the union of its quarters' sketches.
    The default precision has a standard error of 0.8 percent.
    """
    quarterly_sketches = (
        flights.filter(F.isnotnull("origin") & F.isnotnull("tail_num"))
        .groupBy("origin", "fl_year", "fl_quarter")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("tail_num"), precision_bits).alias("sketch"),
        )
    )
    sketch = F.hll_union_agg("sketch")
    # Union the sketch with itself to discard its running estimate, which depends on row order.
    estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return (
        quarterly_sketches.withColumn("whole_year", F.explode(F.lit([False, True])))
        .withColumn("fl_quarter", F.when(~F.col("whole_year"), F.col("fl_quarter")))
        .groupBy("origin", "fl_year", "fl_quarter", "whole_year")
        .agg(F.sum("rows").alias("row_count"), estimate.alias("aircraft_estimate"))
    )
