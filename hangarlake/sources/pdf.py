"""Extract page text from binary PDF content.

The built-in reader supports simple PDFs: one cross-reference table, uncompressed or Flate content
streams, and Latin-1 strings shown with ``Tj``. More complex files require a reader backed by a PDF
library, such as :func:`read_with_pypdf`.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarlake.sources.workers import register_pickle_by_value

PageReader = Callable[[bytes], list[str]]

_REFERENCE_PATTERN = rb"(\d+)\s+\d+\s+R"
_ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
_STRING_OR_COMMENT_PATTERN = re.compile(rb"\(|%[^\r\n]*")
_PARENTHESIS_OR_ESCAPE_PATTERN = re.compile(rb"[()]|\\.", re.DOTALL)
_SHOW_TEXT_PATTERN = re.compile(rb"\s*Tj\b")


def decode_files(files: DataFrame, reader: PageReader | None = None) -> DataFrame:
    """Replace ``content`` with ``readable`` and ``page_texts`` columns, without a shuffle.

    A file that ``reader`` fails to parse is marked unreadable, with no pages, instead of failing the job.
    """
    read_pages = reader or read_simple_pdf

    def try_read_pages(content: bytes | None) -> list[str] | None:
        try:
            return read_pages(content or b"")
        except (ImportError, MemoryError):
            raise
        except Exception:
            return None

    @F.arrow_udf("array<string>")
    def decode(contents: pa.Array) -> pa.Array:
        return pa.array(
            [try_read_pages(content.as_py()) for content in contents],
            pa.list_(pa.string()),
        )

    decoded_df = files.withColumn("page_texts", decode("content")).drop("content")
    flagged_df = decoded_df.withColumn("readable", F.isnotnull("page_texts"))
    return flagged_df.withColumn("page_texts", F.coalesce("page_texts", F.array()))


def decode_pages(files: DataFrame, reader: PageReader | None = None) -> DataFrame:
    """Return one row per page, numbered from 1. An unreadable file yields one row with page 0 and null text."""
    pages = decode_files(files, reader).select(
        "*", F.posexplode_outer("page_texts").alias("index", "page_text")
    )
    page_no = F.coalesce(F.col("index") + 1, F.when(~F.col("readable"), 0))
    numbered_pages = pages.select(
        *files.drop("content").columns,
        page_no.alias("page_no"),
        "readable",
        "page_text",
    )
    return numbered_pages.filter(F.isnotnull("page_no"))


def read_with_pypdf(data: bytes) -> list[str]:
    """Extract page text from an arbitrary PDF. Requires the optional ``pypdf`` package on the executors."""
    from pypdf import PdfReader

    return [page.extract_text() for page in PdfReader(io.BytesIO(data)).pages]


def read_simple_pdf(data: bytes) -> list[str]:
    """Extract the text of each page in page tree order. Raises if the file is corrupt."""
    if not (data.startswith(b"%PDF-") and data.endswith((b"%%EOF\n", b"%%EOF\r\n"))):
        raise ValueError("not a complete PDF file")
    xref_table, _, trailer = data[
        int(data.rpartition(b"startxref")[2].split()[0]) :
    ].partition(b"trailer")
    objects = _parse_objects(data, xref_table)

    def parse_reference(dictionary: bytes, key: bytes) -> int:
        return int(re.search(key + rb"[\s\[]+" + _REFERENCE_PATTERN, dictionary)[1])

    pages = []
    stack = [parse_reference(objects[parse_reference(trailer, b"/Root")], b"/Pages")]
    while stack:
        # Remove visited nodes so that a cycle in the page tree raises instead of looping forever.
        node = objects.pop(stack.pop())
        if kids := re.search(rb"/Kids\s*\[([^\]]*)\]", node):
            stack.extend(
                int(object_number)
                for object_number in reversed(re.findall(_REFERENCE_PATTERN, kids[1]))
            )
        else:
            content = (
                _decode_stream(objects[parse_reference(node, b"/Contents")])
                if b"/Contents" in node
                else b""
            )
            pages.append(b"\n".join(_extract_text_strings(content)).decode("latin-1"))
    return pages


def _parse_objects(data: bytes, xref_table: bytes) -> dict[int, bytes]:
    offsets = sorted(
        int(offset) for offset in re.findall(rb"(\d{10}) \d{5} n", xref_table)
    )
    bodies = (data[start:end] for start, end in zip(offsets, [*offsets[1:], len(data)]))
    return {int(re.match(rb"(\d+)\s+\d+\s+obj", body)[1]): body for body in bodies}


def _decode_stream(body: bytes) -> bytes:
    dictionary, rest = re.split(rb"stream\r?\n", body, maxsplit=1)
    raw_stream = rest[: rest.rindex(b"endstream")]
    return zlib.decompress(raw_stream) if b"/Filter" in dictionary else raw_stream


def _extract_text_strings(content: bytes) -> Iterator[bytes]:
    position = 0
    while start_match := _STRING_OR_COMMENT_PATTERN.search(content, position):
        position = start_match.end()
        if start_match[0] != b"(":
            continue
        depth = 1
        while depth:
            token = _PARENTHESIS_OR_ESCAPE_PATTERN.search(content, position)
            depth += (token[0] == b"(") - (token[0] == b")")
            position = token.end()
        if _SHOW_TEXT_PATTERN.match(content, position):
            yield _ESCAPE_PATTERN.sub(
                _unescape, content[start_match.end() : position - 1]
            )


def _unescape(escape: re.Match) -> bytes:
    octal, character = escape.groups()
    return (
        bytes([int(octal, 8) % 256])
        if octal
        else _ESCAPE_SEQUENCES.get(character, character)
    )


register_pickle_by_value(__name__)
