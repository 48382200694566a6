import re

import pytest

from hangarlake.plans.documents import pdf_bytes_decode
from hangarlake.sources.pdf import decode_pages, read_simple_pdf
from hangarlake.sources.tables import read_table
from tests.lakes import create_df, rows_of
from tests.pdf_files import build_pdf, show

FILES_SCHEMA = "relative_path string, content binary"


@pytest.mark.parametrize("compress", [False, True])
def test_latin_1_text_round_trips_in_page_order(compress):
    pages = [
        ["".join(map(chr, range(256)))],
        [],
        [" padded ", "", ") Tj (", "% no comment"],
        [
            "endstream",
            "endobj",
            "9 0 obj",
            "/Kids [1 0 R]",
            "trailer",
            "startxref",
            "%%EOF",
        ],
    ]
    assert read_simple_pdf(build_pdf([show(*lines) for lines in pages], compress)) == [
        "\n".join(p) for p in pages
    ]


@pytest.mark.parametrize(
    "content, text",
    [
        (rb"(\351\0611\5) Tj", "é11\x05"),
        (rb"(a\n\r\t\b\f\q\\n) Tj", "a\n\r\t\b\fq\\n"),
        (b"(joined\\\n up) Tj", "joined up"),
        (b"(outer (inner) outer)Tj", "outer (inner) outer"),
        (b"% (comment) Tj\n/Span <</Alt (not shown)>> BDC (shown) Tj", "shown"),
    ],
)
def test_parses_pdf_string_literals(content, text):
    assert read_simple_pdf(build_pdf([content])) == [text]


def test_unreadable_files_yield_one_row_each_without_failing_job(spark):
    valid_pdf = build_pdf([show("one"), show("two")], compress=True)
    # These files are intentionally corrupted.
    corrupt_files = {
        "cut": valid_pdf[:-2],
        "cycle": valid_pdf.replace(b"/Kids [4 0 R]", b"/Kids [2 0 R]"),
        "empty": b"",
        "garbled": valid_pdf.replace(b"x\x9c", b"??"),
        "hollow": b"%PDF-1.4\n%%EOF\n",
        "image": b"\x89PNG\r\n",
    }
    pages_df = decode_pages(
        create_df(
            spark,
            [*corrupt_files.items(), ("whole", valid_pdf), ("no pages", build_pdf([]))],
            FILES_SCHEMA,
        )
    )
    readable_rows = [("whole", 1, True, "one"), ("whole", 2, True, "two")]
    assert (
        rows_of(pages_df)
        == [(name, 0, False, None) for name in corrupt_files] + readable_rows
    )


def test_missing_reader_library_fails_job_instead_of_marking_files_unreadable(spark):
    def failing_reader(_content):
        raise ImportError("no PDF library here")

    with pytest.raises(Exception, match="no PDF library here"):
        decode_pages(
            create_df(spark, [("a", b"")], FILES_SCHEMA), failing_reader
        ).collect()


def test_sample_files_decode_to_declared_page_counts(spark, sample_lake):
    declared_counts = {
        path: (
            max(map(int, re.findall(rb"/Count (\d+)", content)))
            if content.endswith(b"%%EOF\n")
            else 0
        )
        for path, content in rows_of(
            read_table(spark, sample_lake, "pdf_uploads"), "relative_path", "content"
        )
    }
    assert (
        dict(
            rows_of(
                pdf_bytes_decode(spark, sample_lake)
                .groupBy("relative_path")
                .max("page_no")
            )
        )
        == declared_counts
    )
