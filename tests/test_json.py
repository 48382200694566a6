import json

import pytest

from hangarlake.operators import flatten
from hangarlake.operators.json_profile import profile_json_paths
from hangarlake.operators.records import REPORTS
from hangarlake.plans import curation, feeds
from hangarlake.sources.stored import StoredTable
from hangarlake.sources.tables import SCHEMAS, read_table
from tests.comparison import assert_matches_sql
from tests.lakes import at, create_df, rows_of
from tests.plan_shapes import sum_shuffle_metric


def documents(spark, *payloads: str):
    rows = [
        (doc_id, "feed.json", at("2019-01-01"), payload)
        for doc_id, payload in enumerate(payloads)
    ]
    return create_df(spark, rows, SCHEMAS["report_docs"])


@pytest.mark.parametrize(
    "column, member, spellings",
    [
        (
            "cause",
            '"cause": %s',
            {'"5"': "5", '""': "", json.dumps("é🛠"): "é🛠", "5": None, '["a"]': None},
        ),
        (
            "revision",
            '"revision": %s',
            {
                "7": 7,
                '"-7"': -7,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "7.0": None,
                "7e0": None,
                '" 7"': None,
            },
        ),
        (
            "lat",
            '"location": {"site": {"coordinates": {"lat": %s}}}',
            {
                "1": 1.0,
                "0.30000000000000004": 0.1 + 0.2,
                '"1e-2"': 0.01,
                '"NaN"': None,
                '"1d"': None,
                "true": None,
            },
        ),
        (
            "reported_at",
            '"reported_at": %s',
            {
                '"2019-01-01T00:30:00+01:00"': at("2018-12-31T23:30"),
                '"2019-01-01T00:00:00.25Z"': at("2019-01-01T00:00:00.25"),
                '"2019-01-01T00:00:00"': None,
                '"2019-01-01"': None,
                '"2019-13-01T00:00:00Z"': None,
            },
        ),
    ],
)
def test_fields_are_parsed_as_declared_type(spark, column, member, spellings):
    docs_df = documents(
        spark, *[f'{{"report_id": "R", {member % literal}}}' for literal in spellings]
    )
    assert rows_of(REPORTS.valid(docs_df, "doc_id", column), "doc_id", column) == list(
        enumerate(spellings.values())
    )


def test_rejects_malformed_json_even_in_unselected_fields(spark):
    # These payloads are intentionally malformed.
    suffixes = [
        '"x": NaN}',
        "\"x\": 'a'}",
        '"x": [1,]}',
        '"x": "raw\nbreak"}',
        '"x": "\\q"}',
        '"x": .5}',
        '"x": +1}',
        '"x": 1 /* note */}',
        "x: 1}",
        '"x": 1}}',
        '"x": 1}{}',
        '"x": 1}]}',
        '"x": 1},{"_checksum":"0"}]}',
        '"x": 1}],"values":[{"report_id": "R"}',
    ]
    docs_df = documents(spark, *['{"report_id": "R", ' + suffix for suffix in suffixes])
    assert rows_of(REPORTS.valid(docs_df, "payload")) == []
    assert rows_of(REPORTS.rejects(docs_df), "reason") == [("malformed",)] * len(
        suffixes
    )


def test_ingest_writes_exactly_the_invalid_documents_to_rejects(
    spark, odd_lake, out_dir
):
    for _ in range(2):
        masters_df = feeds.report_json_ingest(spark, odd_lake, out_dir)
    assert_matches_sql(masters_df, feeds.REPORT_JSON_INGEST_SQL, odd_lake)

    raw_df = read_table(spark, odd_lake, "report_docs")
    invalid_df = raw_df.join(REPORTS.valid(raw_df, "doc_id"), "doc_id", "left_anti")
    rejects_df = StoredTable(spark, f"{out_dir}/report_docs_rejects").read()
    assert rows_of(rejects_df, "doc_id", "payload") == rows_of(
        invalid_df, "doc_id", "payload"
    )


def test_flattens_deeply_nested_component_tree(spark):
    depth, components = 100, []
    for _ in range(depth):
        components = [{"qty": 1, "components": components}]
    docs_df = documents(spark, json.dumps({"report_id": "R", "components": components}))
    nodes_df = flatten.flatten_components(REPORTS.current(docs_df, "components"))
    expected = [(level, 1, depth - level) for level in range(1, depth + 1)]
    assert rows_of(nodes_df, "depth", "total_qty", "descendant_count") == expected


def make_nested_components_json(depth: int) -> str:
    return '[{"qty": 1, "components": ' * depth + "[]" + "}]" * depth


JVM_PARSER_UNSUPPORTED_JSON = {
    "deep": f'"components": {make_nested_components_json(510)}',
    "bottomless": '"tags": ' + "[" * 50_000 + "]" * 50_000,
    "long number": f'"unread": {"9" * 5000}, "extra": [{"9" * 1100}, -1e999]',
    "long name": f'"extra": {{"{"n" * 60_000}": true}}',
    "repeated name": '"extra": {"a": 1, "a": 2}',
    "lone surrogate": '"extra": {"\\ud83d": "\\ud83d"}',
}


def test_all_jobs_use_latest_revision_even_if_unsupported_by_jvm_parser(spark):
    older = [
        f'{{"report_id": "{name}", "revision": 1, "extra": "replaced"}}'
        for name in JVM_PARSER_UNSUPPORTED_JSON
    ]
    newer = [
        f'{{"report_id": "{name}", "revision": 2, {field}}}'
        for name, field in JVM_PARSER_UNSUPPORTED_JSON.items()
    ]
    docs_df = documents(spark, *older, *newer)
    assert REPORTS.rejects(docs_df).isEmpty()
    for fields in ([], ["extra", "components", "tags"]):
        assert rows_of(REPORTS.current(docs_df, "revision", *fields), "revision") == [
            (2,)
        ] * len(newer)

    assert rows_of(
        flatten.flatten_json_leaves(
            REPORTS.current(docs_df, "extra"), "report_id", "extra"
        )
    ) == [
        ("lone surrogate", "/?", "string", "?", None, None),
        ("long name", "/" + "n" * 60_000, "boolean", None, None, True),
        ("long number", "/0", "number", None, float("inf"), None),
        ("long number", "/1", "number", None, float("-inf"), None),
        ("repeated name", "/a", "number", None, 2, None),
    ]
    nodes_df = flatten.flatten_components(REPORTS.current(docs_df, "components"))
    assert rows_of(nodes_df, "depth", "total_qty", "descendant_count") == [
        (n, 1, 510 - n) for n in range(1, 511)
    ]

    valid_df = REPORTS.valid(docs_df, "doc_id", "loaded_at", "payload").filter(
        "report_id != 'bottomless'"
    )
    doc_counts = dict(
        rows_of(
            profile_json_paths(valid_df).filter("value_type != 'object'"),
            "json_path",
            "doc_count",
        )
    )
    assert (
        doc_counts["/revision"],
        doc_counts["/extra/?"],
        doc_counts["/components/*" * 510 + "/qty"],
    ) == (10, 1, 1)


def test_invalid_documents_unsupported_by_jvm_parser_are_rejected_with_reason(spark):
    nested = make_nested_components_json(510)
    docs_df = documents(
        spark,
        f'{{"report_id": "R", "x": {nested}',
        f'{{"report_id": "R", "x": {nested}, "y": NaN}}',
        nested,
    )
    docs_df = docs_df.union(documents(spark, f'{{"x": {nested}}}'))
    assert REPORTS.valid(docs_df).isEmpty()
    assert rows_of(REPORTS.rejects(docs_df), "reason") == [
        ("malformed",),
        ("malformed",),
        ("no_id",),
        ("not_object",),
    ]


def test_oversized_fields_flatten_to_same_rows_as_regular_fields(spark, odd_lake):
    report = json.loads(
        rows_of(read_table(spark, odd_lake, "report_docs"), "doc_id", "payload")[0][1]
    )

    def flatten_with_key(key: str) -> list[list[tuple]]:
        fields = {
            "extra": report["extra"] | {key: 0},
            "components": [*report["components"], {key: 0}],
        }
        docs_df = documents(spark, json.dumps(report | fields))
        leaves_df = flatten.flatten_json_leaves(
            REPORTS.current(docs_df, "extra"), "report_id", "extra"
        )
        path_dfs = (
            df.filter("json_path not like '%/zz%'")
            for df in (leaves_df, profile_json_paths(docs_df))
        )
        return [
            *map(
                rows_of,
                (
                    *path_dfs,
                    flatten.flatten_components(REPORTS.current(docs_df, "components")),
                ),
            )
        ]

    assert flatten_with_key("z" * 60_000) == flatten_with_key("zz")


def test_profile_shuffles_each_document_once_without_string_values(spark):
    payload = json.dumps({f"note {n}": "long text " * 100 for n in range(20)})
    profile_df = profile_json_paths(documents(spark, *[payload] * 500).coalesce(2))
    assert {(row.value_count, row.doc_count) for row in profile_df.collect()} == {
        (500, 500)
    }
    assert 500 <= sum_shuffle_metric(profile_df, "shuffleRecordsWritten") < 2 * 500
    assert sum_shuffle_metric(profile_df, "dataSize") < 500 * len(payload) / 10


def test_profile_distinguishes_keys_from_json_like_string_values(spark):
    # These JSON fragments are synthetic test data.
    fragments = ['"', "\\", '\\"', '":', '", "a": "', ":", "", "$1", "{[", "é🛠\n "]
    report = {
        "named": {fragment: fragment for fragment in fragments},
        "listed": [*fragments, '"\\' * 100_000, 1, None],
    }
    payloads = json.dumps(report), json.dumps(
        report, separators=(" ,", " \r\n\t: "), ensure_ascii=False
    )
    profile_df = profile_json_paths(documents(spark, *payloads))
    assert rows_of(
        profile_df, "json_path", "value_type", "value_count", "doc_count"
    ) == [
        ("/listed", "array", 2, 2),
        ("/listed/*", "null", 2, 2),
        ("/listed/*", "number", 2, 2),
        ("/listed/*", "string", 2 * (len(fragments) + 1), 2),
        ("/named", "object", 2, 2),
        *[(f"/named/{fragment}", "string", 2, 2) for fragment in sorted(fragments)],
    ]


def test_profile_deduplicates_doc_count_by_id_and_load_time(spark):
    early, late = at("2019-01-01"), at("2019-01-02")
    nested_json = '{"a": 1, "deep": ' + "[" * 12 + "true, false" + "]" * 12 + "}"
    duplicate_key_json = '{"a": "replaced", "a": 1}'
    rows = [
        (1, early, nested_json),
        (1, early, nested_json),
        (1, early, duplicate_key_json),
        (1, late, nested_json),
        (None, early, '{"a": 1}'),
        (None, early, duplicate_key_json),
        (None, None, '{"b": null}'),
        (None, None, '{"b": null}'),
        (2, late, "{}"),
        (3, late, None),
    ]
    docs_df = create_df(
        spark, rows, "doc_id bigint, loaded_at timestamp, payload string"
    ).repartition(3)
    assert rows_of(profile_json_paths(docs_df).filter("value_type != 'array'")) == [
        ("/a", "number", 6, 3, early, late),
        ("/b", "null", 2, 1, None, None),
        ("/deep" + "/*" * 12, "boolean", 6, 2, early, late),
    ]
    assert rows_of(profile_json_paths(docs_df.limit(0))) == []


def test_export_is_idempotent_and_pagination_preserves_entries(
    spark, odd_lake, out_dir
):
    for _ in range(2):
        export_df = curation.nested_json_export(spark, odd_lake, out_dir)
    assert_matches_sql(export_df, curation.NESTED_JSON_EXPORT_SQL, odd_lake)
    pages_df = curation.nested_json_pages(spark, odd_lake, out_dir, entries_per_page=1)
    for array_expr in ("cases", "flatten(stages.files)"):
        assert pages_df.filter(f"size({array_expr}) > 1").isEmpty()
        paged, unpaged = (
            rows_of(df.selectExpr("report_id", f"inline({array_expr})"))
            for df in (pages_df, export_df)
        )
        assert paged == unpaged


def test_deeply_nested_quantities_preserve_json_type(spark):
    def make_report(report_id: str, qty: float) -> str:
        components = [{"qty": qty}]
        for _ in range(8):
            components = [{"qty": 1, "components": components}]
        return json.dumps({"report_id": report_id, "components": components})

    docs_df = documents(spark, make_report("fraction", 2.0), make_report("integer", 2))
    leaves_df = flatten.flatten_components(
        REPORTS.current(docs_df, "components")
    ).filter("depth = 9")
    assert rows_of(leaves_df, "report_id", "qty") == [
        ("fraction", None),
        ("integer", 2),
    ]


def test_flattens_wide_object_without_running_out_of_memory(spark):
    extra = {f"sensor {n}": [n] for n in range(40_000)}
    docs_df = documents(spark, json.dumps({"report_id": "R", "extra": extra}))
    leaves_df = flatten.flatten_json_leaves(
        REPORTS.current(docs_df, "extra"), "report_id", "extra"
    )
    assert rows_of(leaves_df, "number_value", "json_path") == [
        (n, f"/sensor {n}/0") for n in range(40_000)
    ]


def test_curated_build_overwrites_previous_output(spark, odd_lake, out_dir):
    for _ in range(2):
        curation.curated_damage_build(spark, odd_lake, out_dir)
    stored_df = StoredTable(spark, f"{out_dir}/curated_damage").read()
    assert_matches_sql(stored_df, curation.CURATED_DAMAGE_BUILD_SQL, odd_lake)
