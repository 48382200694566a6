"""Decode, parse and search PDF text, and reconcile it with the damage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hangarlake.functions.paths import extract_report_id
from hangarlake.operators import documents
from hangarlake.operators.custom_parser import (
    HEADER_FIELD_TYPE,
    Parser,
    apply_parser,
    read_header_fields,
)
from hangarlake.operators.documents import VERSION_KEY
from hangarlake.operators.joins import lookup
from hangarlake.operators.partitioning import repartition_if_small
from hangarlake.plans import sql_terms as sql
from hangarlake.plans.feeds import read_reports
from hangarlake.sources.pdf import PageReader, decode_pages
from hangarlake.sources.scratch import output_path
from hangarlake.sources.stored import overwrite_table
from hangarlake.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file version in ``pdf_pages`` into counts, header and body."""
    return documents.parse_documents(read_table(spark, data_dir, "pdf_pages"))


def pdf_bytes_decode(
    spark: SparkSession, data_dir: str, reader: PageReader | None = None
) -> DataFrame:
    """Decode the binary content of uploaded PDFs into per-page text."""
    uploads = repartition_if_small(
        read_table(spark, data_dir, "pdf_uploads"), "relative_path"
    )
    return decode_pages(uploads.select("relative_path", "content"), reader)


def pdf_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each document's full text from its pages, and split it into header lines and a body."""
    return documents.parse_page_lists(
        documents.collect_pages(read_table(spark, data_dir, "pdf_pages"))
    ).select(
        *VERSION_KEY,
        "page_count",
        "full_text",
        "char_count",
        "line_count",
        "metadata_lines",
        F.col("pdf_body").alias("body_text"),
        "body_cut",
    )


PDF_TEXT_EXTRACT_SQL = f"""with {sql.DOCUMENTS}
select * exclude (whole_body, pdf_body), pdf_body as body_text, whole_body <> pdf_body as body_cut from documents"""

_HEADER_FIELDS_CTE = f"""{sql.DOCUMENTS}, header_fields as (
    select relative_path, last_modified,
        {sql.ascii_lower(sql.trim("split_part(line, ':', 1)"))} as field_name,
        nullif({sql.trim("line[strpos(line, ':') + 1:]")}, '') as field_value, line_no::int as line_no
    from (select *, unnest(metadata_lines) as line, generate_subscripts(metadata_lines, 1) as line_no from documents)
    where contains(line, ':') and field_name <> ''
    qualify row_number() over (partition by relative_path, last_modified, field_name order by line_no) = 1)"""


def pdf_custom_parser(
    spark: SparkSession,
    data_dir: str,
    parser: Parser = read_header_fields,
    record_type: StructType | str = HEADER_FIELD_TYPE,
) -> DataFrame:
    """Apply ``parser`` to each document's pages. The default parser extracts the header fields."""
    return apply_parser(read_table(spark, data_dir, "pdf_pages"), parser, record_type)


PDF_CUSTOM_PARSER_SQL = f"with {_HEADER_FIELDS_CTE} from header_fields"


def pdf_metadata_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each parse result as a VARIANT, then extract typed columns from it by path."""
    metadata_column = F.to_variant_object(documents.parse_result_struct()).alias(
        "pdf_metadata"
    )
    parse_results = read_documents(spark, data_dir).select(
        *VERSION_KEY, metadata_column
    )
    metadata_table = overwrite_table(
        parse_results, output_path(spark, out_dir, "pdf_metadata")
    )
    return documents.extract_result_fields(metadata_table, "pdf_metadata")


PDF_METADATA_PATHS_SQL = f"""with {sql.DOCUMENTS}
select relative_path, last_modified, page_count, char_count, len(metadata_lines) as header_count,
    metadata_lines[1] as first_line, metadata_lines[10] as tenth_line, pdf_body
from documents"""


def pdf_header_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each PDF header's report id and tail number against the report identified by its file name."""
    return documents.reconcile_headers(
        read_documents(spark, data_dir), read_reports(spark, data_dir, "tail_num")
    )


PDF_HEADER_RECONCILE_SQL = f"""with {_HEADER_FIELDS_CTE}, {sql.REPORTS}
select relative_path, last_modified, {sql.path_report_id("relative_path")} as name_report_id,
    id.field_value as header_report_id, aircraft.field_value as header_tail_num, tail_num as report_tail_num,
    header_report_id = name_report_id as id_agrees, header_tail_num = tail_num as tail_agrees
from documents
left join (from header_fields where field_name = 'report id') id using (relative_path, last_modified)
left join (from header_fields where field_name = 'aircraft') aircraft using (relative_path, last_modified)
left join reports on report_id = {sql.path_report_id("relative_path")}"""


def pdf_body_search(
    spark: SparkSession, data_dir: str, phrase: str = "belt loader"
) -> DataFrame:
    """Return the PDFs whose body contains ``phrase``, with the severity of their report's latest case."""
    keyed_documents = read_documents(spark, data_dir).filter(
        F.isnotnull(extract_report_id("relative_path"))
    )
    hits = documents.search_bodies(keyed_documents, phrase).withColumn(
        "report_id", extract_report_id("relative_path")
    )
    cases = read_table(spark, data_dir, "damage_cases")
    severities = cases.groupBy("report_id").agg(
        F.max_by("severity", "case_id").alias("severity")
    )
    return lookup(hits, severities, ["report_id"]).select(
        *VERSION_KEY, "report_id", "match_lines", "first_match", "severity"
    )


PDF_BODY_SEARCH_SQL = f"""with {sql.DOCUMENTS}, searched as (
    select *, {sql.path_report_id("relative_path")} as report_id,
        list_filter(string_split(pdf_body, chr(10)), lambda line: contains({sql.ascii_lower("line")}, 'belt loader'))
        as hits
    from documents)
select relative_path, last_modified, report_id, len(hits) as match_lines, hits[1] as first_match,
    (select severity from damage_cases c where c.report_id = searched.report_id order by case_id desc limit 1)
    as severity
from searched where len(hits) > 0 and report_id is not null"""
