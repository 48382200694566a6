"""Parse page texts into documents with counts, header lines and a body.

A document is one version of a file. Its *full text* is its non-empty pages in order, joined by
newlines and trimmed. Its *lines* are the non-blank lines of that text, each trimmed. The first
lines are the *header*, and the rest, truncated to a fixed length, are the *body*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.functions import text
from hangarlake.functions.paths import extract_report_id
from hangarlake.operators.joins import lookup
from hangarlake.operators.partitioning import repartition_if_small

VERSION_KEY = ("relative_path", "last_modified")
PARSED_COLUMNS = ("page_count", "char_count", "metadata_lines", "pdf_body")

# Number of header lines, and maximum body length in characters.
HEADER_LINES = 10
BODY_CHARS = 150_000

_PAGE_NUMBER_BITS = 32
_BITS_PER_MERGE = 8


def parse_documents(pages: DataFrame, body_chars: int = BODY_CHARS) -> DataFrame:
    """Return one row per document with ``page_count``, ``char_count``, ``metadata_lines`` and ``pdf_body``.

    If all documents are short, each one's pages are collected into an array. Otherwise pages are
    merged in chunks, so that no task holds a very long document in memory.
    """
    if filter_high_page_numbers(pages).count():
        return _parse_in_chunks(pages, body_chars)
    return parse_page_lists(collect_pages(pages), body_chars).select(
        *VERSION_KEY, *PARSED_COLUMNS
    )


def filter_high_page_numbers(pages: DataFrame) -> DataFrame:
    """Return pages whose number suggests a long document. Parquet statistics let the scan skip the rest."""
    return pages.filter(~_is_low_page_number())


def collect_pages(pages: DataFrame) -> DataFrame:
    """Collect each document's pages into an ordered ``page_texts`` array, which must fit in one row."""
    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", "page_text")))
    return (
        repartition_if_small(pages, *VERSION_KEY)
        .groupBy(*VERSION_KEY)
        .agg(sorted_pages.getField("page_text").alias("page_texts"))
    )


def parse_page_lists(documents: DataFrame, body_chars: int = BODY_CHARS) -> DataFrame:
    """Replace ``page_texts`` with the parsed columns plus ``full_text``, ``line_count`` and ``body_cut``."""
    full_text = text.trim(F.expr(r"array_join(array_remove(page_texts, ''), '\n')"))
    return (
        documents.withColumn("full_text", full_text)
        .withColumn("lines", text.lines("full_text"))
        .selectExpr(
            "*",
            rf"array_join(slice(lines, {HEADER_LINES + 1}, size(lines)), '\n') as body",
        )
        .selectExpr(
            "* except (page_texts, lines, body)",
            "bigint(size(page_texts)) as page_count",
            "bigint(length(full_text)) as char_count",
            "bigint(size(lines)) as line_count",
            f"slice(lines, 1, {HEADER_LINES}) as metadata_lines",
            f"left(body, {body_chars}) as pdf_body",
            f"length(body) > {body_chars} as body_cut",
        )
    )


def parse_result_struct() -> Column:
    """Build a nested struct from the parsed columns of :func:`parse_documents`."""
    meta = "struct(page_count as pages, char_count as chars)"
    return F.expr(f"struct({meta} as meta, metadata_lines, pdf_body as body_text)")


def extract_result_fields(df: DataFrame, column: str) -> DataFrame:
    """Replace a :func:`parse_result_struct` stored as VARIANT with typed columns. Missing paths yield null."""

    def get_field(path: str, ddl_type: str) -> Column:
        return F.variant_get(column, path, ddl_type)

    return df.withColumns(
        {
            "page_count": get_field("$.meta.pages", "bigint"),
            "char_count": get_field("$.meta.chars", "bigint"),
            "header_count": F.array_size(
                get_field("$.metadata_lines", "array<string>")
            ).cast("long"),
            "first_line": get_field("$.metadata_lines[0]", "string"),
            "tenth_line": get_field("$.metadata_lines[9]", "string"),
            "pdf_body": get_field("$.body_text", "string"),
        }
    ).drop(column)


def search_bodies(documents: DataFrame, phrase: str) -> DataFrame:
    """Return parsed documents whose body contains ``phrase``, with the matching line count and first match."""
    matches = F.filter(
        F.split("pdf_body", "\n"), lambda line: text.contains_phrase(line, phrase)
    )
    matches_if_found = F.when(
        text.contains_phrase(F.col("pdf_body"), phrase), F.array(matches)
    )
    return (
        documents.select(*VERSION_KEY, F.explode(matches_if_found).alias("matches"))
        .filter(F.size("matches") > 0)
        .select(
            *VERSION_KEY,
            F.size("matches").cast("long").alias("match_lines"),
            F.get("matches", 0).alias("first_match"),
        )
    )


def reconcile_headers(documents: DataFrame, reports: DataFrame) -> DataFrame:
    """Check each header's report id and tail number against the report referenced by the file name."""
    extracted_ids = documents.select(
        *VERSION_KEY,
        extract_report_id("relative_path").alias("name_report_id"),
        text.extract_header_value(F.col("metadata_lines"), "report id").alias(
            "header_report_id"
        ),
        text.extract_header_value(F.col("metadata_lines"), "aircraft").alias(
            "header_tail_num"
        ),
    )
    aircraft = reports.select(
        F.col("report_id").alias("name_report_id"),
        F.col("tail_num").alias("report_tail_num"),
    )
    return lookup(extracted_ids, aircraft, ["name_report_id"]).select(
        *extracted_ids.columns,
        "report_tail_num",
        (F.col("header_report_id") == F.col("name_report_id")).alias("id_agrees"),
        (F.col("header_tail_num") == F.col("report_tail_num")).alias("tail_agrees"),
    )


def _is_low_page_number() -> Column:
    return F.expr(f"page_no between 0 and {2**_BITS_PER_MERGE - 1}")


def _parse_in_chunks(pages: DataFrame, body_chars: int) -> DataFrame:
    """Parse documents of any length in bounded memory.

    Each page is read in full and reduced within its partition to a *chunk*: its counts and only the
    text that could end up in the header or body. Adjacent chunks merge into a new chunk.
    Low-numbered pages take one shuffle; the rest first go through a tree merge, 256 at a time.
    """
    low_chunks, high_chunks = (
        _pages_to_chunks(
            repartition_if_small(page_subset, *VERSION_KEY, "page_no"), body_chars
        )
        for page_subset in (
            pages.filter(_is_low_page_number()),
            filter_high_page_numbers(pages),
        )
    )
    for bits in range(_BITS_PER_MERGE, _PAGE_NUMBER_BITS, _BITS_PER_MERGE):
        high_chunks = _merge_chunks(
            high_chunks, body_chars, F.shiftright("position", bits).alias("block")
        )
    merged = _merge_chunks(low_chunks.unionByName(high_chunks), body_chars)
    return merged.withColumn(
        "pieces", F.split("text", "\n", HEADER_LINES + 1)
    ).selectExpr(
        *VERSION_KEY,
        "pages as page_count",
        "greatest(chars - leading_space - trailing_space, 0) as char_count",
        f"array_remove(slice(pieces, 1, {HEADER_LINES}), '') as metadata_lines",
        f"coalesce(get(pieces, {HEADER_LINES}), '') as pdf_body",
    )


def _pages_to_chunks(pages: DataFrame, body_chars: int) -> DataFrame:
    """Convert each page to a chunk. Counts for non-empty pages include a trailing newline separator."""
    page = F.col("page")
    terminated_text = F.when(
        F.col("page_text") != "", F.concat("page_text", F.lit("\n"))
    ).otherwise("")
    chunks = pages.withColumn("page", terminated_text).select(
        *VERSION_KEY,
        F.col("page_no").alias("position"),
        F.lit(1).cast("long").alias("pages"),
        F.length(page).cast("long").alias("chars"),
        text.leading_space(page).cast("long").alias("leading_space"),
        text.trailing_space(page).cast("long").alias("trailing_space"),
        F.array_join(text.lines(page), "\n").alias("text"),
    )
    return chunks.withColumn("text", _truncate_chunk_text(body_chars))


def _merge_chunks(chunks: DataFrame, body_chars: int, *block_keys: Column) -> DataFrame:
    """Merge chunks in page order, grouped by document and any ``block_keys``."""
    sorted_chunks_sql = "sort_array(collect_list(struct(position, chars, leading_space, trailing_space, text)))"
    grouped = chunks.groupBy(*VERSION_KEY, *block_keys).agg(
        F.min("position").alias("position"),
        F.sum("pages").alias("pages"),
        F.sum("chars").alias("chars"),
        F.expr(sorted_chunks_sql).alias("parts"),
    )
    # Leading and trailing whitespace accumulates across blank chunks, up to the nearest chunk with text.
    merged = grouped.selectExpr(
        *VERSION_KEY,
        "position",
        "pages",
        "chars",
        "aggregate(reverse(parts), 0L, (run, p) -> p.leading_space + if(p.text = '', run, 0)) as leading_space",
        "aggregate(parts, 0L, (run, p) -> p.trailing_space + if(p.text = '', run, 0)) as trailing_space",
        r"array_join(array_remove(parts.text, ''), '\n') as text",
    )
    return merged.withColumn("text", _truncate_chunk_text(body_chars))


def _truncate_chunk_text(body_chars: int) -> Column:
    """Truncate a chunk's ``text`` to a full header plus body, the most it could contribute to a document."""
    header_length = F.length(F.substring_index("text", "\n", HEADER_LINES))
    truncated = F.substring("text", 1, header_length + 1 + body_chars)
    return F.when(F.octet_length("text") > body_chars, truncated).otherwise(
        F.col("text")
    )
