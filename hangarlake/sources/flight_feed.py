"""Parse delivered flight text files line by line against a declared schema.

As in an external table, the year, quarter and month partition values come from the file path.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarlake.sources.filesystem import escape_glob, last_name, qualify_path
from hangarlake.sources.folder import list_folder, open_folder
from hangarlake.sources.text_files import iter_file_records, read_records
from hangarlake.sources.workers import register_pickle_by_value

# CSV field names and types, in file order.
FIELDS = {
    "fl_date": "date",
    "carrier": "string",
    "flight_num": "int",
    "tail_num": "string",
    "origin": "string",
    "dest": "string",
    "dep_delay": "int",
    "arr_delay": "int",
}

_TYPE_PATTERNS = {
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "int": r"(?:-?\d{1,9})?",
    "string": "[^,]*+",
}
_LINE_PATTERN = (
    "^" + ",".join(_TYPE_PATTERNS[data_type] for data_type in FIELDS.values()) + r"\z"
)
_PARTITION_PATH_PATTERN = r"^year=(\d{4})/quarter=(Q\d)/month=(\d\d)/[^/]+\z"
# File names that Spark's file sources treat as hidden, and characters that its CSV reader treats as blank.
_HIDDEN_FILE_PATTERN = r"/(_[^/=]*|\.[^/]*)\z"
_BLANK_CHARS = bytes(range(ord(" ") + 1)).decode()


def good_lines(feed: DataFrame) -> DataFrame:
    """Parse valid feed lines into typed flight records with partition columns. Supports batch and streaming."""
    return _typed(
        feed.filter(_is_valid_line()),
        "file_path",
        "line_no",
        *_partition_column_exprs(*_partition_value_exprs("file_path")),
    )


def read_external_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Read well-formed lines from ``year=/quarter=/month=`` partitions as an external table.

    Filters on the partition columns trigger partition pruning. The first line of each file is its header.

    Spark's CSV reader loads most of the data. Two things it skips are unioned back in: hidden files,
    and the line it mistakes for the header when a file's first line is blank.
    """
    partition_glob = "year=[0-9][0-9][0-9][0-9]/quarter=Q[0-9]/month=[0-9][0-9]"
    reader = spark.read.schema(
        "line_text string, year string, quarter string, month string"
    ).option("basePath", folder)
    paths = (
        [f"{escape_glob(folder)}/{partition_glob}"]
        if last_name(spark, folder, partition_glob)
        else []
    )
    # Read each line as a single field so that it is validated exactly like a line from the feed table.
    lines = reader.csv(paths, header=True, sep="\x1f\x1f\x1f", quote="")

    files = list_folder(spark, folder).filter(
        F.col("relative_path").rlike(_PARTITION_PATH_PATTERN)
    )
    is_hidden = F.col("relative_path").rlike(_HIDDEN_FILE_PATTERN)
    partition_exprs = _partition_value_exprs("relative_path")
    hidden_file_lines = read_records(
        files.filter(is_hidden), folder, F.lit(b"\n")
    ).filter("range_start > 0 or record_no > 0")
    misdetected_headers = files.filter(~is_hidden).withColumn(
        "text", _misdetected_header(qualify_path(spark, folder))
    )
    for skipped_lines in (hidden_file_lines, misdetected_headers):
        lines = lines.union(
            skipped_lines.selectExpr(r"explode(split(text, '\r'))", *partition_exprs)
        )
    return _typed(
        lines.filter(_is_well_formed()),
        *_partition_column_exprs("year", "quarter", "month"),
    )


def get_rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the non-header lines that :func:`good_lines` filters out, each with a rejection reason."""
    line = F.col("line_text")
    reason = (
        F.when(~F.col("file_path").rlike(_PARTITION_PATH_PATTERN), "unlabelled_path")
        .when(line.isNull() | (F.trim(line) == ""), "blank")
        .when(F.size(F.split(line, ",")) != len(FIELDS), "field_count")
        .otherwise("bad_value")
    )
    return feed.filter((F.col("line_no") != 1) & ~_is_valid_line()).withColumn(
        "reason", reason
    )


def _misdetected_header(root: str) -> Column:
    """Return the first non-blank line of a file that starts with a blank line.

    Uses a scalar UDF so that partition filters can still be pushed down.
    """

    @F.arrow_udf("string")
    def read_skipped_line(relative_paths: pa.Array) -> pa.Array:
        (file_system, base_path), skipped_lines = open_folder(root), []
        for path in relative_paths.to_pylist():
            lines = enumerate(
                iter_file_records(file_system, f"{base_path}/{path}", b"\n")
            )
            candidates = (
                line if index else None
                for index, line in lines
                if line is None or line.strip(_BLANK_CHARS)
            )
            skipped_lines.append(next(candidates, None))
        return pa.array(skipped_lines, pa.string())

    return read_skipped_line("relative_path")


def _partition_value_exprs(path_col: str) -> list[str]:
    return [
        f"regexp_extract({path_col}, r'{_PARTITION_PATH_PATTERN}', {group})"
        for group in (1, 2, 3)
    ]


def _is_valid_line() -> Column:
    return (
        F.expr(f"line_no > 1 and file_path rlike r'{_PARTITION_PATH_PATTERN}'")
        & _is_well_formed()
    )


def _is_well_formed() -> Column:
    is_valid_date = "try_cast(substring_index(line_text, ',', 1) as date) is not null"
    return F.expr(
        f"line_text is not null and line_text rlike r'{_LINE_PATTERN}' and {is_valid_date}"
    )


def _partition_column_exprs(year: str, quarter: str, month: str) -> list[str]:
    return [
        f"try_cast({year} as int) as fl_year",
        f"{quarter} as fl_quarter",
        f"try_cast({month} as int) as fl_month",
    ]


def _typed(lines: DataFrame, *leading_exprs: str) -> DataFrame:
    field_exprs = (
        f"try_cast(nullif(get(fields, {i}), '') as {FIELDS[name]}) as {name}"
        for i, name in enumerate(FIELDS)
    )
    return lines.withColumn("fields", F.split("line_text", ",")).selectExpr(
        *leading_exprs, *field_exprs
    )


register_pickle_by_value(__name__)
