"""Flight table partitioning, feed ingestion and statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.functions.dates import quarter_range
from hangarlake.operators import flights
from hangarlake.operators.joins import union_all
from hangarlake.operators.partitioning import repartition_if_small
from hangarlake.operators.views import DEFAULT_PERIOD, Period
from hangarlake.plans import sql_terms as sql
from hangarlake.session import run_concurrently
from hangarlake.sources.flight_feed import get_rejected_lines, good_lines
from hangarlake.sources.flight_layout import (
    is_partitioned,
    measure_scan,
    refresh_layout,
    write_partitioned_flights,
)
from hangarlake.sources.scratch import output_path
from hangarlake.sources.stored import overwrite_table
from hangarlake.sources.tables import read_table, stream_table, table_path
from hangarlake.streaming.deliveries import DeliveredFlights
from hangarlake.streaming.monthly_summary import MonthlySummary


def flights_by_label(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Return flights partitioned by their source labels, reading the input in place if already partitioned.

    Jobs with the same ``out_dir`` share the partitioned table, and each appends only new input files.
    """
    source_path = table_path(data_dir, "flights")
    if is_partitioned(spark, source_path):
        return read_table(spark, data_dir, "flights")
    return refresh_layout(
        spark, source_path, output_path(spark, out_dir, "flights_by_label")
    )


def flights_by_date(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Return flights partitioned by the year, quarter and month of the flight date, refreshed incrementally."""
    path = output_path(spark, out_dir, "flights_by_date")
    return refresh_layout(
        spark, table_path(data_dir, "flights"), path, flights.relabel_by_date
    )


def flight_partition_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition flights by the year, quarter and month of the flight date, and summarize each partition."""
    return flights.summarize_partitions(flights_by_date(spark, data_dir, out_dir))


FLIGHT_PARTITION_LAYOUT_SQL = f"""
select fl_year, fl_quarter, fl_month, count(*) as row_count, min(fl_date) as first_date, max(fl_date) as last_date,
    coalesce(sum(arr_delay), 0)::bigint as delay_sum
from {sql.FLIGHTS_BY_DATE} group by all"""


def partition_pruning_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compare one quarter's delay statistics and scan metrics under a partition filter and a date filter.

    The persisted ``pruning_comparison`` table also includes each scan's duration in seconds.
    """
    flights_df = flights_by_date(spark, data_dir, out_dir)
    filters = {
        "by_partition": flights.labelled(*period),
        "by_date": flights.date_range_filter(*quarter_range(*period)),
    }
    scan_results = [
        measure_scan(
            flights.compute_delay_stats(flights_df.filter(predicate)).select(
                F.lit(name).alias("access_path"), "*"
            )
        )
        for name, predicate in filters.items()
    ]
    return overwrite_table(
        union_all(scan_results), output_path(spark, out_dir, "pruning_comparison")
    ).drop("seconds")


def date_range_pruned_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = date(2018, 11, 15),
    end: date = date(2019, 2, 10),
) -> DataFrame:
    """Compute daily delay statistics for ``[start, end)``, pruning month partitions outside the range."""
    flights_df = flights_by_date(spark, data_dir, out_dir)
    return flights.compute_delay_stats(
        flights_df.filter(flights.date_range_filter_with_pruning(start, end)), "fl_date"
    )


DATE_RANGE_PRUNED_STATS_SQL = f"""
select fl_date, {sql.DELAY_STATS} from flights
where fl_date >= '2018-11-15' and fl_date < '2019-02-10' and arr_delay is not null group by all"""


def carrier_ontime_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2019
) -> DataFrame:
    """Compute monthly on-time performance per carrier from one year's partitions."""
    flights_df = flights_by_label(spark, data_dir, out_dir)
    return flights.compute_carrier_performance(
        flights_df.filter(F.col("fl_year") == year)
    )


CARRIER_ONTIME_MONTHLY_SQL = """
select carrier, fl_month, count(*) as row_count, count(*) filter (cancelled) as cancelled_count,
    count(arr_delay) as flights_cnt, avg(arr_delay) as avg_arr_delay, max(arr_delay) as max_arr_delay,
    count(*) filter (arr_delay < 15) / nullif(count(arr_delay), 0) as ontime_share
from flights where fl_year = 2019 group by all"""


def flight_external_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the feed's text files into a typed table with the same partitioning, and quarantine invalid lines."""
    valid_df = good_lines(
        repartition_if_small(
            read_table(spark, data_dir, "flight_feed"), "file_path", "line_no"
        )
    )
    flights_df, _ = run_concurrently(
        spark,
        lambda: write_partitioned_flights(
            valid_df, output_path(spark, out_dir, "delivered_flights")
        ),
        lambda: flight_feed_rejects(spark, data_dir, out_dir),
    )
    return flights_df


FLIGHT_EXTERNAL_LOAD_SQL = f"with {sql.VALID_LINES} from good_lines"


def flight_feed_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rejected feed lines with their file path, line number and rejection reason."""
    rejected_df = get_rejected_lines(read_table(spark, data_dir, "flight_feed"))
    return overwrite_table(
        rejected_df.hint("rebalance"),
        output_path(spark, out_dir, "flight_feed_rejects"),
    )


FLIGHT_FEED_REJECTS_SQL = rf"""with {sql.VALID_LINES}
select file_path, line_no, line_text,
    case when not regexp_full_match(file_path, 'year=\d{{4}}/quarter=Q\d/month=\d\d/[^/]+') then 'unlabelled_path'
        when coalesce(trim(line_text, ' '), '') = '' then 'blank'
        when len(string_split(line_text, ',')) <> 8 then 'field_count'
        else 'bad_value' end as reason
from flight_feed anti join good_lines using (file_path, line_no) where line_no <> 1"""


def flights_with_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Append each new valid feed line exactly once to the partitioned flight table, and return the table.

    ``feed`` is a stream of feed lines and defaults to the lake's ``flight_feed`` table.
    """
    feed = stream_table(spark, data_dir, "flight_feed") if feed is None else feed
    table = DeliveredFlights(
        feed, output_path(spark, out_dir, "flights_with_deliveries")
    )
    table.take_flights(table_path(data_dir, "flights"))
    return table.refreshed()


FLIGHTS_WITH_DELIVERIES_SQL = (
    f"with {sql.VALID_LINES} from flights union all by name from good_lines"
)


def flight_summary_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the monthly summary table, overwriting only the months affected by new flights and feed lines."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("flights", "flight_feed")
    )
    return MonthlySummary(
        *streams, output_path(spark, out_dir, "monthly_flight_summary")
    ).refreshed()


FLIGHT_SUMMARY_REFRESH_SQL = f"""with {sql.VALID_LINES}
select fl_year, fl_quarter, fl_month, {sql.DELAY_STATS}, count(file_path) as added_cnt
from (from flights union all by name from good_lines) where arr_delay is not null group by all"""


def quarter_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count and mean arrival delay per labelled quarter, for joining to documents."""
    return flights.summarize_quarters(read_table(spark, data_dir, "flights"))


QUARTER_DELAY_STATS_SQL = f"from {sql.quarter_summary('true')}"


def partition_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights whose partition labels do not match their date. These make the two final views differ."""
    return flights.count_partition_mismatches(read_table(spark, data_dir, "flights"))


PARTITION_LABEL_AUDIT_SQL = """
select fl_year, fl_quarter, fl_month, date_trunc('month', fl_date)::date as flown_month,
    count(*) as row_count, count(arr_delay) as delay_count,
    fl_date is null or fl_year <> year(fl_date) or fl_quarter <> 'Q' || quarter(fl_date) as wrong_quarter
from flights where wrong_quarter or fl_month <> month(fl_date) group by all"""


def delay_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of arrival delay per quarter and carrier."""
    return flights.estimate_delay_percentiles(read_table(spark, data_dir, "flights"))


def distinct_aircraft_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct aircraft count for each origin airport, per quarter and per year."""
    return flights.estimate_distinct_aircraft(read_table(spark, data_dir, "flights"))
