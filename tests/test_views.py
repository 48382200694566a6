import re

import pytest

from hangarlake.operators.views import compare_views, left_join_cases
from hangarlake.plans import curation, documents, geo, stages, views
from hangarlake.plans.intake import build_document_intake
from hangarlake.sources.stored import StoredTable
from tests.comparison import assert_matches_sql
from tests.lakes import create_df, rows_of
from tests.plan_shapes import NO_BROADCASTS, get_final_plan

DOCUMENTS_SCHEMA = "change_id bigint, report_id string, file_name string"
# Matches the only Python UDF in the JSON queries: a fallback that receives only payloads the JVM parser rejected.
FALLBACK_PARSE_PATTERN = r"ArrowEvalPython \[read_refused\(CASE WHEN isnull\(_accepted#\d+\) THEN payload#\d+ END\)"


def test_left_join_cases_preserves_arbitrary_case_columns(spark):
    cases_df = create_df(
        spark,
        [("R1", "x", [1])],
        "report_id string, `odd.name` string, scores array<int>",
    )
    joined_df = left_join_cases(
        create_df(spark, [(1, "R1", "a")], DOCUMENTS_SCHEMA), cases_df
    )
    assert joined_df.columns == [
        "report_id",
        "change_id",
        "file_name",
        "odd.name",
        "scores",
    ]
    assert rows_of(joined_df) == [("R1", 1, "a", "x", [1])]


def test_left_join_cases_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="File_Name"):
        left_join_cases(
            create_df(spark, [], DOCUMENTS_SCHEMA),
            create_df(spark, [], "report_id string, File_Name string"),
        )


def test_views_are_compared_as_multisets_with_a_tolerance(spark):
    ddl = "name string, file_url string, avg_arr_delay double"
    left_df = create_df(
        spark, [("a", "u", 1.0)] * 3 + [(None, "u", None), ("c", "u", 1.0)], ddl
    )
    right_df = create_df(
        spark, [("a", "v", 1.0 + 1e-12)] * 2 + [(None, "v", None), ("c", "v", 1.1)], ddl
    )
    assert rows_of(compare_views(left_df, right_df)) == [(5, 4, 2, 1)]


def test_both_views_reuse_intake_catalog(spark, odd_lake, out_dir):
    for _ in range(2):
        partitioned_df = views.final_view_partitioned(spark, odd_lake, out_dir)
    assert_matches_sql(partitioned_df, views.FINAL_VIEW_PARTITIONED_SQL, odd_lake)
    date_filtered_df = views.final_view_date_filter(spark, odd_lake, out_dir)
    assert_matches_sql(date_filtered_df, views.FINAL_VIEW_DATE_FILTER_SQL, odd_lake)
    parse_runs_df = (
        build_document_intake(spark, odd_lake, out_dir).log.read().filter("step_no = 2")
    )
    assert rows_of(parse_runs_df, "cycle_no", "run_state") == [
        (1, "SUCCEEDED"),
        (2, "SKIPPED"),
        (3, "SKIPPED"),
    ]


@pytest.mark.parametrize(
    "query", [views.final_view_partitioned, views.final_view_date_filter]
)
def test_view_without_out_dir_reads_intake_and_full_schema_flights_table(
    spark, odd_lake, configure, query
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(query(spark, odd_lake))
    assert "/intake/catalogs/000000/processed/rows/" in plan
    assert (
        len(
            StoredTable(spark, re.search(r"file:[^\],]*/flights_by_label", plan)[0])
            .read()
            .columns
        )
        == 14
    )


def test_partitioned_view_prunes_flight_partitions_and_columns(
    spark, sample_lake, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        views.final_view_partitioned(spark, sample_lake).select(
            "case_id", "avg_arr_delay"
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*fl_year#\d+ = 2019[^]]*fl_quarter#\d+ = Q1", plan
    )
    assert "ReadSchema: struct<arr_delay:int>" in plan
    assert "pdf_body" not in plan and "assessor_note" not in plan


@pytest.mark.parametrize(
    "query",
    [
        views.final_view_date_filter,
        views.final_view_by_period,
        curation.master_transaction_join,
        curation.report_flight_context,
        documents.pdf_text_extract,
        geo.geo_nearest_airport,
        geo.geo_radius_context,
        geo.geo_zone_enrich,
    ],
)
def test_query_uses_equi_joins_in_jvm_when_broadcast_is_disabled(
    spark, sample_lake, configure, query
):
    configure(NO_BROADCASTS)
    plan = get_final_plan(query(spark, sample_lake))
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", re.sub(FALLBACK_PARSE_PATTERN, "", plan)
    )


def test_each_payload_is_parsed_once_and_only_for_required_fields(spark, sample_lake):
    plan = get_final_plan(geo.geo_extract(spark, sample_lake)).partition(
        "== Initial Plan =="
    )[0]
    parsed_columns = re.findall(r"from_json\(.*?xxhash64\((\w+)", plan)
    assert (
        sorted(parsed_columns) == ["_respelled", "payload"]
        and len(re.findall(FALLBACK_PARSE_PATTERN, plan)) == 1
    )
    assert "inspections" not in plan


def test_catalog_is_sorted_by_list_position(spark, sample_lake):
    positions = [
        row.list_position
        for row in stages.catalog_newest_first(spark, sample_lake).collect()
    ]
    assert positions == list(range(1, len(positions) + 1))
