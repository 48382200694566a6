"""Build and audit the raw and processed file catalogs.

The raw catalog has one row per insert into the PDF stage. The processed catalog adds the columns
parsed from the file. Both use the source ``change_id`` as their unique key.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hangarlake.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from hangarlake.functions.paths import file_url, extract_report_id
from hangarlake.operators import documents
from hangarlake.operators.documents import PARSED_COLUMNS, VERSION_KEY
from hangarlake.operators.joins import lookup
from hangarlake.operators.ranking import with_row_number
from hangarlake.operators.scoped_urls import compute_expiry, renew_urls, resolve_urls
from hangarlake.operators.stages import INSERT
from hangarlake.sources.folder import with_content
from hangarlake.sources.pdf import PageReader, decode_files
from hangarlake.sources.scratch import materialize

PDF_STAGE = "pdf"

# Takes rows with a relative_path and last_modified, and adds `readable` and the parsed columns to each.
FileParser = Callable[[DataFrame], DataFrame]

# For batches up to this size, broadcast an 8-byte hash per file to filter the page table.
_MOST_BROADCAST_FILES = 1_000_000
_MOST_COPIES_PER_TASK = 10_000
# Cap the number of date ranges per batch to keep the pushed-down filter short.
_MAX_DATE_RANGES = 16
_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def raw_rows(changes: DataFrame, stage: str = PDF_STAGE) -> DataFrame:
    """Return one raw catalog row per insert into ``stage``. Supports batch and streaming input."""
    return changes.filter(
        (F.col("stage_name") == stage) & (F.col("metadata_action") == INSERT)
    ).select(
        "change_id",
        F.col("relative_path").alias("file_name"),
        file_url("stage_name", "relative_path").alias("file_url"),
        "file_size",
        "last_modified",
        "registered_at",
    )


def build_processed_catalog(raw: DataFrame, parser: FileParser) -> DataFrame:
    """Add the report id and the columns parsed by ``parser`` to each raw catalog row."""
    parsed = parser(
        raw.withColumnRenamed("file_name", "relative_path")
    ).withColumnRenamed("relative_path", "file_name")
    return parsed.select(
        *raw.columns,
        extract_report_id("file_name").alias("report_id"),
        "readable",
        *PARSED_COLUMNS,
    )


def with_pdf_metadata(processed: DataFrame) -> DataFrame:
    """Add the parse result struct. It duplicates the body, so it is built on read rather than stored."""
    return processed.withColumn("pdf_metadata", documents.parse_result_struct())


def make_page_table_parser(pages: DataFrame) -> FileParser:
    """Create a parser backed by a table of page texts. Files without pages are unreadable and empty.

    The batch is profiled first, so a small batch reads only the row groups for its dates. Only its
    own pages are shuffled and used to decide whether long documents need chunked parsing.
    """

    def parse(files: DataFrame) -> DataFrame:
        batch_stats = _profile_batch(files)
        batch_pages = pages.filter(_build_modified_date_filter(batch_stats.days))
        if batch_stats.files <= _MOST_BROADCAST_FILES:
            version_hash = F.xxhash64(*VERSION_KEY)
            hashes = F.broadcast(files.select(version_hash.alias("version_hash")))
            batch_pages = batch_pages.join(
                hashes, version_hash == hashes.version_hash, "left_semi"
            )
        # Text can be far larger than its compressed size suggests, so it must never be broadcast.
        parsed = documents.parse_documents(batch_pages).hint("merge")
        # A plain join avoids reshuffling the parsed text; only heavily duplicated versions need skew handling.
        join = (
            lookup
            if batch_stats.most_copies > _MOST_COPIES_PER_TASK
            else DataFrame.join
        )
        return join(files, parsed, list(VERSION_KEY), "left").selectExpr(
            *files.columns,
            "page_count is not null as readable",
            "coalesce(page_count, 0) as page_count",
            "coalesce(char_count, 0) as char_count",
            "coalesce(metadata_lines, array()) as metadata_lines",
            "coalesce(pdf_body, '') as pdf_body",
        )

    return parse


def make_folder_parser(root: str, reader: PageReader | None = None) -> FileParser:
    """Create a parser that reads files from the stage folder ``root``. Paths are shuffled, contents are not."""

    def parse(files: DataFrame) -> DataFrame:
        # Set the partition count explicitly to prevent coalescing: paths are small, but their files are large.
        num_partitions = int(
            files.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        contents = with_content(files.repartition(num_partitions, *files.columns), root)
        return documents.parse_page_lists(decode_files(contents, reader))

    return parse


def make_scoped_url_parser(
    root: str,
    secret: str,
    now: Column,
    lifetime: timedelta,
    reader: PageReader | None = None,
) -> FileParser:
    """Create a parser that accesses files only through a validly signed, unexpired ``file_url``.

    Expired URLs are reissued as of ``now`` and their rows are marked ``renewed``. Rows with an
    otherwise invalid URL are treated as unreadable, and no file is opened for them.
    """

    def parse(files: DataFrame) -> DataFrame:
        requests = files.withColumnsRenamed(
            {"relative_path": "listed_path", "file_url": "scoped_url"}
        )
        resolved = resolve_urls(
            renew_urls(requests, secret, now, compute_expiry(now, lifetime)),
            secret,
            now,
        )
        authorized = resolved.withColumn(
            "relative_path",
            F.when(F.col("stage_name") == PDF_STAGE, F.col("relative_path")),
        )
        parsed = make_folder_parser(root, reader)(authorized).drop("relative_path")
        return parsed.withColumnsRenamed(
            {"listed_path": "relative_path", "scoped_url": "file_url"}
        )

    return parse


def order_by_latest_load(catalog: DataFrame) -> DataFrame:
    """Sort and number all catalog rows, most recently loaded first."""
    sorted_catalog = catalog.orderBy(F.desc("insert_ts"), F.desc("change_id"))
    return with_row_number(sorted_catalog, "list_position").orderBy("list_position")


def find_pending_files(stage_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Return stage files whose current version is not in the raw catalog, marked ``new`` or ``changed``."""
    loaded = raw.select(
        F.col("file_name").alias("relative_path"), "last_modified"
    ).distinct()
    known_paths = loaded.select(
        "relative_path", F.lit("changed").alias("reason")
    ).distinct()
    return (
        stage_files.join(loaded, list(VERSION_KEY), "left_anti")
        .join(known_paths, "relative_path", "left")
        .select(
            "relative_path",
            "file_size",
            "last_modified",
            F.coalesce("reason", F.lit("new")).alias("reason"),
        )
    )


def find_stale_rows(raw: DataFrame, stage_files: DataFrame) -> DataFrame:
    """Return raw rows whose file was ``removed`` or ``overwritten``, or that ``repeat`` an earlier load."""
    first_loads = raw.groupBy("file_name", "last_modified").agg(
        F.min("change_id").alias("first_change_id")
    )
    current_versions = (
        stage_files.select(F.col("relative_path").alias("file_name"), "last_modified")
        .join(first_loads, ["file_name", "last_modified"], "left")
        .withColumnRenamed("last_modified", "stored_modified")
    )
    reason = (
        F.when(F.col("stored_modified").isNull(), "removed")
        .when(F.col("stored_modified") != F.col("last_modified"), "overwritten")
        .when(F.col("first_change_id") < F.col("change_id"), "repeat")
    )
    return (
        lookup(raw, current_versions, ["file_name"])
        .select(
            "change_id",
            "file_name",
            "last_modified",
            "stored_modified",
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def audit_case_links(raw: DataFrame, cases: DataFrame) -> DataFrame:
    """Count the cases linked to each loaded file name, and give the reason when there are none."""
    file_names = (
        raw.select("file_name")
        .distinct()
        .withColumn("report_id", extract_report_id("file_name"))
    )
    case_counts = cases.groupBy("report_id").agg(
        F.count_distinct("case_id").alias("case_count")
    )
    link_status = (
        F.when(F.col("report_id").isNull(), "no_id")
        .when(F.col("case_count") > 0, "linked")
        .when(F.col("report_id").contains("/"), "in_folder")
        .when(~F.col("file_name").contains("_"), "no_underscore")
        .otherwise("no_case")
    )
    return lookup(file_names, case_counts, ["report_id"]).select(
        "file_name",
        "report_id",
        F.zeroifnull("case_count").alias("case_count"),
        link_status.alias("link_status"),
    )


def sample_pdf(stage_files: DataFrame, pages: DataFrame) -> DataFrame:
    """Parse the stage's first file matching ``*.pdf``, and count all matching files."""
    candidates = stage_files.filter(F.col("relative_path").ilike("%.pdf"))
    sample = candidates.agg(
        F.min(F.struct(*VERSION_KEY)).alias("file"),
        F.count("*").alias("candidate_count"),
    )
    sample = materialize(
        sample.filter(F.col("candidate_count") > 0).select("file.*", "candidate_count")
    )
    return make_page_table_parser(pages)(sample).select(
        *VERSION_KEY, "page_count", "candidate_count"
    )


def find_unparsed_rows(processed: DataFrame) -> DataFrame:
    """Return processed rows without text, marked ``unreadable`` (no pages) or ``no_text`` (blank pages)."""
    return processed.filter("char_count = 0").selectExpr(
        "change_id",
        "file_name",
        "last_modified",
        "page_count",
        "if(readable, 'no_text', 'unreadable') as reason",
    )


def _profile_batch(files: DataFrame) -> Row:
    """Return a batch's row count, maximum rows per version, and distinct days (few enough to collect)."""
    micros = "unix_micros(last_modified)"
    stats = (
        files.groupBy(*VERSION_KEY)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) as files",
            "coalesce(max(count), 0) as most_copies",
            f"sort_array(collect_set({micros} - pmod({micros}, {_MICROS_PER_DAY}))) as days",
        )
    )
    return stats.first()


def _build_modified_date_filter(days: list[int]) -> Column:
    """Build a range filter covering ``days``, given as sorted day starts in epoch microseconds.

    Ranges are split only at the largest gaps, so the filter may also match other days.
    """
    gaps = sorted((days[i] - days[i - 1], i) for i in range(1, len(days)))
    split_indices = sorted(
        i for gap, i in gaps[1 - _MAX_DATE_RANGES :] if gap > _MICROS_PER_DAY
    )
    index_ranges = zip([0, *split_indices], [*split_indices, len(days)]) if days else ()
    bounds = (
        (days[first], days[stop - 1] + _MICROS_PER_DAY - 1)
        for first, stop in index_ranges
    )
    clauses = (
        f"last_modified between timestamp_micros({start}) and timestamp_micros({end})"
        for start, end in bounds
    )
    return F.expr(" or ".join(clauses) or "false")
