"""Load a folder of JSON files as a document feed."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarlake.functions.json_fallback import (
    JSON_WHITESPACE,
    parse_strict_json,
    parse_json_value,
)
from hangarlake.operators.joins import lookup
from hangarlake.operators.ranking import with_row_number
from hangarlake.sources.folder import list_folder
from hangarlake.sources.scratch import materialize
from hangarlake.sources.text_files import read_records
from hangarlake.sources.workers import register_pickle_by_value

# Document delimiter for each file format: a line feed, none, or a record separator (RFC 7464).
SEPARATORS = {"lines": b"\n", "whole_file": None, "sequence": b"\x1e"}

_JSON_LINES_FILE_PATTERN = r"(?i)\.(jsonl|ndjson)(\.gz)?\z"
_ELEMENT_SEPARATOR_PATTERN = re.compile(f"[,{JSON_WHITESPACE}]*")
_SPLIT_KEY = ("last_modified", "relative_path", "range_start")


def read_json_stage(
    spark: SparkSession,
    folder: str,
    file_format: str | None = None,
    after_doc_id: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source_file``, ``loaded_at`` and ``payload`` for every document under ``folder``.

    If ``file_format`` is omitted, ``.jsonl`` and ``.ndjson`` files yield one document per line, a top-level
    JSON array yields one per element, and any other file is a single document. ``.gz`` files are decompressed.

    Payloads are kept as raw text so that malformed ones can be quarantined unchanged. Every file produces
    at least one row: a file with no documents yields an empty payload, and one that fails to decompress,
    contains invalid UTF-8 or was deleted after listing yields only the malformed payload U+FFFD.

    Ids increase monotonically from ``after_doc_id``, with gaps, ordered by modification time, file path
    and position within the file. Only the file splits are sorted to assign them, not the documents.
    """
    return read_json_files(
        list_folder(spark, folder), folder, file_format, after_doc_id
    )


def read_json_files(
    files: DataFrame, folder: str, file_format: str | None = None, after_doc_id: int = 0
) -> DataFrame:
    """Like :func:`read_json_stage`, but open only ``files``, a subset of the folder listing."""
    inferred_separator = F.when(
        F.col("relative_path").rlike(_JSON_LINES_FILE_PATTERN),
        F.lit(SEPARATORS["lines"]),
    )
    separator = (
        F.lit(SEPARATORS[file_format]).cast("binary")
        if file_format
        else inferred_separator
    )
    files = files.select("relative_path", "file_size", "last_modified")
    records = materialize(
        read_records(
            files, folder, separator, None if file_format else _split_json_array
        )
    )

    is_document = F.col("text").rlike(f"[^{JSON_WHITESPACE}]")
    file_window = Window.partitionBy("relative_path")
    split_stats = records.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("records"),
        F.max(F.bool_or(F.isnull("text"))).over(file_window).alias("undecodable"),
        F.max(F.bool_or(is_document)).over(file_window).alias("has_documents"),
    )
    split_stats = with_row_number(split_stats.orderBy(*_SPLIT_KEY), "block_no")
    id_offset = (
        after_doc_id
        + (F.col("block_no") - 1) * split_stats.agg(F.max("records")).scalar()
    )
    placeholder = F.when(F.col("undecodable"), "�").when(~F.col("has_documents"), "")
    is_first_record = (F.col("range_start") == 0) & (F.col("record_no") == 0)
    return (
        lookup(records, split_stats, _SPLIT_KEY)
        .filter(F.when(placeholder.isNull(), is_document).otherwise(is_first_record))
        .select(
            (id_offset + F.col("record_no") + 1).alias("doc_id"),
            F.col("relative_path").alias("source_file"),
            F.col("last_modified").alias("loaded_at"),
            F.coalesce(placeholder, "text").alias("payload"),
        )
    )


def _split_json_array(text: str) -> list[str]:
    """Split a strict JSON array into the raw text of its elements. Return any other text as a single item."""
    try:
        count = (
            len(parse_strict_json(text))
            if text.lstrip(JSON_WHITESPACE).startswith("[")
            else None
        )
    except ValueError:
        count = None
    if count is None:
        return [text]
    elements, end = [], text.index("[") + 1
    for _ in range(count):
        start = _ELEMENT_SEPARATOR_PATTERN.match(text, end).end()
        _, end = parse_json_value(text, start)
        elements.append(text[start:end])
    return elements or [""]


register_pickle_by_value(__name__)
