"""Apply a user-defined Python parser to each document."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hangarlake.operators.documents import HEADER_LINES, VERSION_KEY
from hangarlake.sources.workers import register_pickle_by_value

Parser = Callable[[Iterator[str | None]], Iterable[Sequence]]

HEADER_FIELD_TYPE = "field_name string, field_value string, line_no int"

_RECORDS_PER_BATCH = 10_000
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def apply_parser(
    pages: DataFrame, parser: Parser, record_schema: StructType | str
) -> DataFrame:
    """Call ``parser`` once per document and return its records with the document's path and modification time.

    The parser receives an iterator of page texts in page order and returns tuples matching
    ``record_schema``. Spark sorts and streams the pages, so a whole document is held in memory only
    if the parser buffers it.
    """
    record_fields = (
        StructType.fromDDL(record_schema)
        if isinstance(record_schema, str)
        else record_schema
    )
    sorted_pages = (
        pages.repartition(*VERSION_KEY)
        .sortWithinPartitions(*VERSION_KEY, "page_no")
        .select(
            "relative_path",
            F.unix_micros("last_modified").alias("last_modified"),
            "page_text",
        )
    )
    schema = StructType([*sorted_pages.schema[: len(VERSION_KEY)], *record_fields])
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        records = (
            (*version_key, *record)
            for version_key, page_rows in groupby(rows, key=itemgetter(0, 1))
            for record in parser(map(itemgetter(2), page_rows))
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return sorted_pages.mapInArrow(parse_partition, schema).withColumn(
        "last_modified", F.timestamp_micros("last_modified")
    )


def read_header_fields(
    page_texts: Iterable[str | None],
) -> list[tuple[str, str | None, int]]:
    """A parser for the ``Name: value`` lines of a header. Of a repeated name, the first line counts."""
    stripped_lines = (
        line.strip() for page in page_texts if page for line in page.splitlines()
    )
    fields = {}
    for line_no, line in enumerate(
        islice(filter(None, stripped_lines), HEADER_LINES), start=1
    ):
        name, colon, value = line.partition(":")
        name = name.strip().translate(_ASCII_LOWER)
        if colon and name:
            fields.setdefault(name, (name, value.strip() or None, line_no))
    return list(fields.values())


register_pickle_by_value(__name__)
