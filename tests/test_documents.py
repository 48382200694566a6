import random

import pytest

from hangarlake.operators.catalog import make_page_table_parser
from hangarlake.operators.custom_parser import apply_parser
from hangarlake.operators.documents import (
    PARSED_COLUMNS,
    parse_documents,
    search_bodies,
)
from hangarlake.plans.documents import pdf_metadata_paths
from hangarlake.sources.stored import StoredTable
from hangarlake.sources.tables import SCHEMAS
from tests import odd_rows
from tests.lakes import at, create_df, rows_of

MODIFIED_AT = at("2019-01-01")

# Synthetic page text mixes every kind of line break and whitespace with non-whitespace lookalikes.
LINE_BREAKS = [
    "\n",
    "\r\n",
    "\r",
    "\x0b",
    "\x0c",
    "\x1c",
    "\x1d",
    "\x1e",
    "\x85",
    "\u2028",
    "\u2029",
]
WHITESPACE_CHARS = [
    " ",
    "\t",
    "\x1f",
    "\xa0",
    "\u1680",
    "\u2000",
    "\u200a",
    "\u202f",
    "\u205f",
    "\u3000",
]
NON_WHITESPACE_FRAGMENTS = [
    "word",
    "\u200b",
    "\ufeff",
    "\u180e",
    "\x00",
    "e\u0301",
    "🛠",
]


def expected_parse(page_texts: list[str | None], body_chars: int) -> tuple:
    full_text = "\n".join(filter(None, page_texts)).strip()
    lines = list(filter(None, map(str.strip, full_text.splitlines())))
    return (
        len(page_texts),
        len(full_text),
        lines[:10],
        "\n".join(lines[10:])[:body_chars],
    )


def random_page(rng: random.Random) -> str | None:
    alphabet = rng.choice(
        [
            None,
            LINE_BREAKS + WHITESPACE_CHARS,
            LINE_BREAKS + WHITESPACE_CHARS + NON_WHITESPACE_FRAGMENTS * 2,
        ]
    )
    return alphabet and "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 40])))


@pytest.mark.parametrize(
    "page_numbers",
    [
        range(256),
        range(200, 1000),
        [-(2**31), -300, -1, 0, 1, 255, 256, 2**16, 2**16 + 1, 2**24, 2**30, 2**31 - 1],
    ],
    ids=["short", "long", "extreme"],
)
def test_parse_matches_python_string_semantics(spark, page_numbers):
    rng = random.Random(len(page_numbers))
    documents = {
        f"{n:03d}.pdf": [random_page(rng) for _ in range(rng.randint(1, 12))]
        for n in range(300)
    }
    pages = [
        (path, MODIFIED_AT, page_no, text)
        for path, texts in documents.items()
        for page_no, text in zip(sorted(rng.sample(page_numbers, len(texts))), texts)
    ]
    rng.shuffle(pages)
    parsed_df = parse_documents(
        create_df(spark, pages, SCHEMAS["pdf_pages"]), body_chars=50
    )
    expected = [(path, *expected_parse(texts, 50)) for path, texts in documents.items()]
    assert rows_of(parsed_df, "relative_path", *PARSED_COLUMNS) == expected


def test_parse_counts_all_pages_and_characters_of_long_document(spark):
    pages_df = spark.range(70_000).selectExpr(
        "'a.pdf' as relative_path",
        "timestamp(0) as last_modified",
        "int(id) as page_no",
        "' p' || id as page_text",
    )
    expected = expected_parse([f" p{n}" for n in range(70_000)], 150_000)
    assert rows_of(parse_documents(pages_df), *PARSED_COLUMNS) == [expected]


def test_large_batch_with_duplicate_versions_matches_small_batch_result(
    spark, monkeypatch
):
    parse = make_page_table_parser(
        create_df(spark, odd_rows.PDF_PAGES, SCHEMAS["pdf_pages"])
    )
    versions = [("R1_a.pdf", MODIFIED_AT)] * 3 + [("missing.pdf", MODIFIED_AT)]
    files_df = create_df(
        spark, versions, "relative_path string, last_modified timestamp"
    )
    small_batch_rows = rows_of(parse(files_df))
    monkeypatch.setattr("hangarlake.operators.catalog._MOST_BROADCAST_FILES", 1)
    monkeypatch.setattr("hangarlake.operators.catalog._MOST_COPIES_PER_TASK", 1)
    assert rows_of(parse(files_df)) == small_batch_rows
    assert len(small_batch_rows) == 4


def test_custom_parser_receives_all_pages_in_order(spark):
    rows = [
        ("a", MODIFIED_AT, 9, "last"),
        ("b", MODIFIED_AT, 1, "only"),
        ("a", MODIFIED_AT, 2, None),
        ("a", MODIFIED_AT, 1, ""),
    ]
    pages_df = create_df(spark, rows, SCHEMAS["pdf_pages"])
    parsed_df = apply_parser(
        pages_df, lambda texts: [(list(texts),)], "seen array<string>"
    )
    assert rows_of(parsed_df) == [
        ("a", MODIFIED_AT, ["", None, "last"]),
        ("b", MODIFIED_AT, ["only"]),
    ]


def test_search_matches_literal_phrase_and_ignores_only_ascii_case(spark):
    body = "a (B.C) é\na (bxc) é\na (b.c) É"
    documents_df = create_df(
        spark,
        [("a", MODIFIED_AT, body)],
        "relative_path string, last_modified timestamp, pdf_body string",
    )
    assert rows_of(
        search_bodies(documents_df, "(b.c) é"), "match_lines", "first_match"
    ) == [(1, "a (B.C) é")]


def test_parse_result_is_stored_as_variant(spark, odd_lake, out_dir):
    pdf_metadata_paths(spark, odd_lake, out_dir)
    assert ("pdf_metadata", "variant") in StoredTable(
        spark, f"{out_dir}/pdf_metadata"
    ).read().dtypes
