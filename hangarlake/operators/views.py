"""Final analytical views that join parsed documents to their cases and a quarterly flight summary.

The two views differ only in how they filter flights: by partition columns or by date range.
They are equivalent as long as every flight is stored in the partition that matches its flight date.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.functions.dates import JSON_TIMESTAMP_OPTIONS, quarter_range
from hangarlake.operators.catalog import with_pdf_metadata
from hangarlake.operators.flights import date_range_filter, labelled, summarize_quarters
from hangarlake.operators.joins import attach_summary, lookup, salted_join, union_all
from hangarlake.operators.media import MEDIA_STAGES, with_report_id

Period = tuple[int, str]

# Default (year, quarter) for the flight summary.
DEFAULT_PERIOD: Period = (2019, "Q1")

PARTITIONED_VIEW = "final_view_partitioned"
DATE_FILTER_VIEW = "final_view_date_filter"

DOCUMENT_COLUMNS = (
    "report_id",
    "file_name",
    "file_url",
    "file_size",
    "last_modified",
    "page_count",
    "char_count",
    "pdf_metadata",
    "pdf_body",
)
SUMMARY_COLUMNS = ("ontime_year", "ontime_quarter", "flights_cnt", "avg_arr_delay")


def join_document_cases(catalog: DataFrame, cases: DataFrame) -> DataFrame:
    """Join each document in a processed catalog to its report's cases, forming the base of both views."""
    # The nested parse result duplicates the body, so build it after the join to avoid shuffling it.
    documents = catalog.select(*DOCUMENT_COLUMNS, "metadata_lines", "change_id").drop(
        "pdf_metadata"
    )
    case_columns = [f"`{name}`" for name in cases.drop("report_id").columns]
    return with_pdf_metadata(left_join_cases(documents, cases)).select(
        *DOCUMENT_COLUMNS, *case_columns
    )


def build_partitioned_view(
    doc_cases: DataFrame, flights: DataFrame, period: Period
) -> DataFrame:
    """Add the flight summary for the ``period`` partition to ``doc_cases``; other partitions are pruned."""
    return attach_summary(
        doc_cases, summarize_quarters(flights.filter(labelled(*period)))
    )


def build_date_filter_view(
    doc_cases: DataFrame, flights: DataFrame, period: Period
) -> DataFrame:
    """Add summaries of the flights dated in ``period`` to ``doc_cases``, one per quarter partition."""
    return attach_summary(
        doc_cases,
        summarize_quarters(flights.filter(date_range_filter(*quarter_range(*period)))),
    )


def build_final_views(
    doc_cases: DataFrame, flights: DataFrame, period: Period
) -> dict[str, DataFrame]:
    """Build both views, keyed by their published names."""
    return {
        PARTITIONED_VIEW: build_partitioned_view(doc_cases, flights, period),
        DATE_FILTER_VIEW: build_date_filter_view(doc_cases, flights, period),
    }


def documents_in_context(
    catalog: DataFrame, reports: DataFrame, flights: DataFrame, period: Period
) -> DataFrame:
    """Return one row per document with a report id, enriched with its report and the period's flight summary.

    ``reports`` must be unique on ``report_id``.
    """
    columns = ("change_id", "file_name", "report_id", "page_count", "char_count")
    enriched = lookup(
        catalog.filter(F.isnotnull("report_id")).select(*columns),
        reports,
        ["report_id"],
    )
    enriched = enriched.select(*columns, *reports.drop("report_id").columns)
    return build_partitioned_view(enriched, flights, period).drop(
        "ontime_year", "ontime_quarter"
    )


def publish_view(view: DataFrame, name: str) -> DataFrame:
    """Register ``view`` as the temporary view ``name`` and return a DataFrame that reads from it."""
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)


def left_join_cases(documents: DataFrame, cases: DataFrame) -> DataFrame:
    """Left join documents to cases on ``report_id``, dropping documents with a null join key."""
    reserved = {
        name.lower()
        for name in (*documents.columns, *DOCUMENT_COLUMNS, *SUMMARY_COLUMNS)
    } - {"report_id"}
    if conflicts := [name for name in cases.columns if name.lower() in reserved]:
        raise ValueError(f"case columns clash with columns of the view: {conflicts}")
    # Exact duplicate case rows differ only by input partition, which is stable across retries.
    id_columns = (
        ["case_id"]
        if "case_id" in cases.columns
        else [cases[f"`{name}`"] for name in cases.columns]
    )
    case_row_id = F.struct(*id_columns, F.spark_partition_id())
    keyed_documents = documents.filter(F.col("report_id").isNotNull())
    return salted_join(
        keyed_documents,
        cases,
        ["report_id"],
        "left",
        left_id="change_id",
        right_id=case_row_id,
    )


def with_period_summaries(
    df: DataFrame, flights: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Repeat each row once per requested period, with that period's flight summary or nulls."""
    partition_filter = F.lit(False)
    for period in periods:
        partition_filter |= labelled(*period)
    period_structs = [
        F.struct(F.lit(year), F.lit(quarter)) for year, quarter in periods
    ]
    requested_periods = flights.sparkSession.tvf.inline(F.array(*period_structs)).toDF(
        "asked_year", "asked_quarter"
    )
    condition = (F.col("asked_year") == F.col("ontime_year")) & (
        F.col("asked_quarter") == F.col("ontime_quarter")
    )
    summaries = requested_periods.join(
        summarize_quarters(flights.filter(partition_filter)), condition, "left"
    )
    return attach_summary(df, summaries).select(
        *requested_periods.columns, *df.columns, *SUMMARY_COLUMNS
    )


def compare_views(
    first: DataFrame, second: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return a single row with the total and unmatched row counts of each view.

    Rows match one-to-one if ``avg_arr_delay`` is within ``tolerance`` and all other columns except
    ``file_url`` are identical. Row hashes are shuffled instead of full rows. Within a view, rows with
    the same hash belong to the same quarter and therefore have the same average delay.
    """

    def hash_rows(view: DataFrame, is_first: bool) -> DataFrame:
        row_struct = F.struct(*view.drop("file_url", "avg_arr_delay").columns)
        return view.select(
            digest(row_struct).alias("digest"),
            "avg_arr_delay",
            F.lit(is_first).alias("is_first"),
        )

    is_first = F.col("is_first")
    counts = [F.count_if(side) for side in (is_first, ~is_first)]
    first_mean, second_mean = (
        F.max(F.when(side, F.col("avg_arr_delay"))) for side in (is_first, ~is_first)
    )
    means_match = first_mean.eqNullSafe(second_mean) | (
        F.abs(first_mean - second_mean) <= tolerance
    )
    matched_count = F.when(means_match, F.least(*counts)).otherwise(0)
    totals = {
        "first_rows": counts[0],
        "second_rows": counts[1],
        "only_first": counts[0] - matched_count,
        "only_second": counts[1] - matched_count,
    }
    return (
        hash_rows(first, True)
        .union(hash_rows(second, False))
        .groupBy("digest")
        .agg(*[value.alias(name) for name, value in totals.items()])
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in totals])
    )


def hash_documents(catalog: DataFrame) -> DataFrame:
    """Hash the processed catalog columns used in view comparisons into a single ``document`` column."""
    hash_columns = [name for name in DOCUMENT_COLUMNS if name != "file_url"]
    return catalog.select(
        "change_id", "report_id", digest(F.struct(*hash_columns)).alias("document")
    )


def digest(value: Column) -> Column:
    """Return the SHA-256 hash of a struct, sensitive to nulls and microsecond timestamp differences."""
    return F.unhex(F.sha2(F.to_json(value, JSON_TIMESTAMP_OPTIONS), 256))


def predict_fanout(
    documents: DataFrame, cases: DataFrame, files: DataFrame
) -> DataFrame:
    """Compute each report's row count in the view and its fan-out if joined to unaggregated media files."""
    kinds = ("document", "case", *MEDIA_STAGES)
    tagged = union_all(
        [
            documents.select("report_id", F.lit("document").alias("kind")),
            cases.select("report_id", F.lit("case").alias("kind")),
            with_report_id(files, *MEDIA_STAGES).select(
                "report_id", F.col("stage_name").alias("kind")
            ),
        ]
    )
    case_rows, image_rows, video_rows = (
        F.greatest(f"{kind}_rows", F.lit(1)) for kind in kinds[1:]
    )
    return (
        tagged.filter(F.col("report_id").isNotNull())
        .groupBy("report_id")
        .agg(
            *[F.count_if(F.col("kind") == kind).alias(f"{kind}_rows") for kind in kinds]
        )
        .filter(F.col("document_rows") > 0)
        .withColumn("view_rows", F.col("document_rows") * case_rows)
        .withColumn(
            "media_join_rows",
            F.col("view_rows").cast("decimal(38,0)") * image_rows * video_rows,
        )
    )


def count_rows_per_report(view: DataFrame) -> DataFrame:
    """Aggregate a final view by report and quarter into total rows, rows with a case, and the flight summary."""
    return view.groupBy("report_id", "ontime_year", "ontime_quarter").agg(
        F.count("*").alias("view_rows"),
        F.count("case_id").alias("case_rows"),
        *(F.max(name).alias(name) for name in ("flights_cnt", "avg_arr_delay")),
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table, including empty tables."""
    row_count = F.count("*").alias("row_count")
    return union_all(
        [
            df.agg(F.lit(name).alias("check_name"), row_count)
            for name, df in tables.items()
        ]
    )
