"""Build the curated damage dataset and its summaries.

One-to-many inputs are aggregated to one row per report before joining, which prevents fan-out
between repairs, files and flights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.functions.dates import quarter_label, utc_date
from hangarlake.functions.geo import is_valid_point
from hangarlake.functions.paths import file_url
from hangarlake.operators.flights import compute_delay_stats
from hangarlake.operators.joins import lookup, salted_join
from hangarlake.operators.media import (
    MEDIA_STAGES,
    filter_files_by_reports,
    summarize_media_by_report,
)
from hangarlake.operators.ranking import with_page_no


def curated_damage(
    reports: DataFrame, repairs: DataFrame, files: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one row per report and repair, enriched with location and latest media.

    A report without repairs is kept as a single row.
    """
    with_location = lookup(
        reports, airports.select("airport_code", "city", "province"), ["airport_code"]
    )
    enriched = with_location.join(summarize_media_by_report(files), "report_id", "left")
    transactions = repairs.select("report_id", "txn_id", "booked_at", "cost_cents")
    return salted_join(
        enriched, transactions, ["report_id"], "left", right_id="txn_id"
    ).select(
        "report_id",
        "txn_id",
        "reported_at",
        "cause",
        "tail_num",
        "airport_code",
        "finding_count",
        *[F.when(is_valid_point(), F.col(name)).alias(name) for name in ("lat", "lon")],
        "city",
        "province",
        "booked_at",
        "cost_cents",
        *[
            F.zeroifnull(f"{stage}_count").alias(f"{stage}_count")
            for stage in MEDIA_STAGES
        ],
        *[f"{stage}_path" for stage in MEDIA_STAGES],
        *[
            file_url(F.lit(stage), f"{stage}_path").alias(f"{stage}_url")
            for stage in MEDIA_STAGES
        ],
    )


def aggregate_report_context(curated: DataFrame) -> DataFrame:
    """Aggregate the curated dataset to one row per report."""
    report_columns = ("report_id", "cause", "airport_code", "city")
    media_counts = ("image_count", "video_count")
    return (
        curated.groupBy(*report_columns, *media_counts)
        .agg(
            F.count("txn_id").alias("repair_count"),
            F.zeroifnull(F.sum("cost_cents")).alias("cost_cents"),
        )
        .select(*report_columns, "repair_count", "cost_cents", *media_counts)
    )


def join_reports_to_repairs(reports: DataFrame, repairs: DataFrame) -> DataFrame:
    """Full outer join reports to repairs, marking each row ``linked``, ``no_repair`` or ``no_report``."""
    report_columns = ("cause", "reported_at")
    repair_columns = ("status", "booked_at", "cost_cents")
    flagged_reports = reports.select(
        "report_id", *report_columns, F.lit(True).alias("has_report")
    )
    transactions = repairs.select("report_id", "txn_id", *repair_columns)
    link_status = (
        F.when(F.isnull("txn_id"), "no_repair")
        .when(F.col("has_report"), "linked")
        .otherwise("no_report")
    )
    return salted_join(
        flagged_reports, transactions, ["report_id"], "full", right_id="txn_id"
    ).select(
        "report_id",
        "txn_id",
        link_status.alias("link_status"),
        *report_columns,
        *repair_columns,
    )


def build_cost_dashboard(
    reports: DataFrame, repairs: DataFrame, files: DataFrame
) -> DataFrame:
    """Aggregate report counts, repair counts, cost and media coverage by quarter and cause."""
    repair_totals = repairs.groupBy("report_id").agg(
        F.count("*").alias("repairs"), F.sum("cost_cents").alias("cents")
    )
    report_date = utc_date("reported_at")
    return (
        reports.join(repair_totals, "report_id", "left")
        .join(summarize_media_by_report(files), "report_id", "left")
        .groupBy(
            F.year(report_date).alias("report_year"),
            quarter_label(report_date).alias("report_quarter"),
            "cause",
        )
        .agg(
            F.count("*").alias("report_count"),
            F.sum(F.zeroifnull("repairs")).alias("repair_count"),
            F.sum(F.zeroifnull("cents")).alias("cost_cents"),
            F.max(F.zeroifnull("cents")).alias("max_report_cents"),
            *[
                F.count_if(F.col(f"{stage}_count") > 0).alias(f"with_{stage}")
                for stage in MEDIA_STAGES
            ],
        )
    )


def with_flight_context(reports: DataFrame, flights: DataFrame) -> DataFrame:
    """Join each report to the delay statistics of flights departing its airport in the same month."""
    join_keys = ["airport_code", "report_month"]
    keyed_reports = reports.select(
        "report_id", "airport_code", _month(utc_date("reported_at"))
    )
    delay_stats = compute_delay_stats(
        flights, F.col("origin").alias("airport_code"), _month("fl_date")
    )
    return lookup(keyed_reports, delay_stats, join_keys).select(
        "report_id", *join_keys, "flights_cnt", "avg_arr_delay"
    )


def compute_damage_rates(
    reports: DataFrame, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute reports per thousand departures for each known airport and year."""
    departures = (
        flights.filter(~F.col("cancelled").eqNullSafe(True))
        .groupBy(
            F.col("origin").alias("airport_code"), F.year("fl_date").alias("stat_year")
        )
        .agg(F.count("*").alias("departures"))
    )
    report_counts = reports.groupBy(
        "airport_code", F.year(utc_date("reported_at")).alias("stat_year")
    ).agg(F.count("*").alias("report_count"))
    counts = departures.join(
        report_counts, ["airport_code", "stat_year"], "full"
    ).filter(F.isnotnull("stat_year"))
    return (
        counts.fillna(0, ["departures", "report_count"])
        .join(airports, "airport_code")
        .select(
            "airport_code", "stat_year", "airport_name", "departures", "report_count"
        )
        .withColumn(
            "reports_per_1000",
            F.try_divide(1000.0 * F.col("report_count"), "departures"),
        )
    )


def nest_cases_and_files(
    cases: DataFrame, files: DataFrame, entries_per_page: int | None = None
) -> DataFrame:
    """Build one nested document per report with cases, containing its cases and its files grouped by stage.

    Each document is a single row, so all of a report's cases and file entries must fit in one row.
    Set ``entries_per_page`` to paginate each report into numbered documents with at most that many
    cases and that many files each.
    """

    def collect_sorted(*fields: Column | str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*fields)))

    keys = ["report_id"]
    case_fields = ["case_id", "severity", "approved_cents"]
    cases = (
        cases.filter(F.isnotnull("report_id"))
        .select("report_id", *case_fields)
        .distinct()
    )
    files = filter_files_by_reports(files, cases.select("report_id").distinct())
    if entries_per_page:
        cases = with_page_no(cases, keys, ["case_id"], entries_per_page)
        files = with_page_no(
            files, keys, ["stage_name", "relative_path"], entries_per_page
        )
        keys = ["report_id", "page_no"]
    case_lists = cases.groupBy(*keys).agg(collect_sorted(*case_fields).alias("cases"))
    stage_lists = (
        files.groupBy(*keys, "stage_name")
        .agg(
            collect_sorted(
                "relative_path", F.struct("file_size", "last_modified").alias("meta")
            ).alias("files")
        )
        .groupBy(*keys)
        .agg(collect_sorted("stage_name", "files").alias("stages"))
    )
    documents = case_lists.join(stage_lists, keys, "full")
    return documents.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("cases", "stages")}
    )


def _month(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month").alias("report_month")
