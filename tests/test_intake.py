import re
import threading
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hangarlake.operators import task_history
from hangarlake.operators.catalog import order_by_latest_load, make_page_table_parser
from hangarlake.operators.views import DATE_FILTER_VIEW, PARTITIONED_VIEW
from hangarlake.plans import intake as jobs
from hangarlake.plans.views import (
    FINAL_VIEW_DATE_FILTER_SQL,
    FINAL_VIEW_PARTITIONED_SQL,
)
from hangarlake.sources.stored import StoredTable
from hangarlake.sources.tables import BATCH_BYTES_SETTING, read_table
from hangarlake.streaming.consumers import BatchConsumer
from hangarlake.streaming.intake import Step
from tests import odd_rows
from tests.comparison import assert_matches_sql
from tests.lakes import append_rows, at, change, create_df, rows_of, write_lake
from tests.plan_shapes import get_final_plan


@pytest.fixture
def lake(tmp_path) -> str:
    """Write the edge-case lake with an empty ``stage_changes`` table."""
    return write_lake(tmp_path / "lake", **{**odd_rows.TABLES, "stage_changes": []})


@pytest.fixture
def start_intake(spark, lake, out_dir):
    return lambda: jobs.build_document_intake(spark, lake, out_dir)


def read_log_rows(intake) -> list[tuple]:
    return rows_of(
        intake.log.read(), "cycle_no", "step_no", "run_state", "rows_written"
    )


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_incremental_loads_with_restarts_match_single_batch_views(
    spark, lake, start_intake
):
    for offset, steps in enumerate((Step, [Step.LOAD_RAW], Step)):
        append_rows(lake, "stage_changes", odd_rows.STAGE_CHANGES[offset::3])
        start_intake().run_once(steps)

    assert_matches_sql(spark.table(PARTITIONED_VIEW), FINAL_VIEW_PARTITIONED_SQL, lake)
    assert_matches_sql(spark.table(DATE_FILTER_VIEW), FINAL_VIEW_DATE_FILTER_SQL, lake)


def test_idle_cycle_writes_no_data_and_deletes_skip_parsing(
    lake, out_dir, start_intake
):
    intake = start_intake()
    append_rows(lake, "stage_changes", [change(1, "R1_a.pdf")])
    intake.run_once()
    files_before = list_data_files(out_dir)
    intake.run_once()
    assert list_data_files(out_dir) == files_before

    append_rows(lake, "stage_changes", [change(2, "R1_a.jpg", stage="image")])
    intake.run_once()
    append_rows(lake, "stage_changes", [change(3, "R1_a.pdf", action="DELETE")])
    intake.run_once()
    assert read_log_rows(intake) == [
        (1, 1, "SUCCEEDED", 1),
        (1, 2, "SUCCEEDED", 1),
        (1, 3, "SUCCEEDED", 0),
        (2, 1, "SKIPPED", 0),
        (3, 1, "SKIPPED", 0),
        (4, 1, "SUCCEEDED", 0),
        (4, 2, "SKIPPED", 0),
    ]


def test_idle_cycle_refreshes_views_with_new_cases_and_flights_and_keeps_partition_pruning(
    spark, lake, start_intake, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    intake = start_intake()
    append_rows(lake, "stage_changes", [change(1, "R77_a.pdf")])
    intake.run_once()
    append_rows(lake, "damage_cases", [(77, "R77")])
    append_rows(
        lake,
        "flights",
        [
            dict(
                fl_date=date(2019, 2, 1),
                fl_year=2019,
                fl_quarter="Q1",
                fl_month=2,
                arr_delay=9,
            )
        ],
    )
    intake.run_once()

    assert rows_of(spark.table(PARTITIONED_VIEW), "case_id") == [(77,)]
    assert_matches_sql(spark.table(PARTITIONED_VIEW), FINAL_VIEW_PARTITIONED_SQL, lake)
    assert_matches_sql(spark.table(DATE_FILTER_VIEW), FINAL_VIEW_DATE_FILTER_SQL, lake)
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2019[^]]*= Q1",
        get_final_plan(spark.table(PARTITIONED_VIEW)),
    )
    assert read_log_rows(intake)[3:] == [(2, 1, "SKIPPED", 0)]


def test_backlog_of_over_100_batches_is_fully_loaded_and_counted(
    lake, out_dir, start_intake, configure
):
    intake = start_intake()
    for change_id in range(105):
        append_rows(lake, "stage_changes", [change(change_id, f"R{change_id}_a.pdf")])
    configure({BATCH_BYTES_SETTING: "1"})
    intake.run_once([Step.LOAD_RAW])
    configure({BATCH_BYTES_SETTING: "100000"})
    intake.run_once([Step.PARSE])

    raw_commit_count, processed_commit_count = (
        len([*Path(out_dir).rglob(f"{name}/position/commits/[0-9]*")])
        for name in ("raw", "processed")
    )
    assert raw_commit_count >= 100 and processed_commit_count > 1
    assert read_log_rows(intake) == [(1, 1, "SUCCEEDED", 105), (2, 2, "SUCCEEDED", 105)]
    assert rows_of(intake.processed_catalog(), "change_id") == [
        (change_id,) for change_id in range(105)
    ]


def test_parser_pushes_down_batch_dates_and_ignores_long_documents_outside_batch(
    spark, empty_lake
):
    timestamps = [
        at("1960-01-01T23:59:59"),
        *(at("2019-01-01") + timedelta(days=3 * n) for n in range(30)),
    ]
    append_rows(
        empty_lake,
        "pdf_pages",
        [
            ("long.pdf", timestamps[1], 9000, "x"),
            *(("a.pdf", ts, 1, "text") for ts in timestamps),
        ],
    )
    files_df = create_df(
        spark,
        [("a.pdf", ts) for ts in timestamps],
        "relative_path string, last_modified timestamp",
    )
    parsed_df = make_page_table_parser(read_table(spark, empty_lake, "pdf_pages"))(
        files_df
    )
    assert rows_of(parsed_df, "char_count") == [(4,)] * len(timestamps)
    assert "shiftright" not in get_final_plan(parsed_df)
    assert re.search(r"PushedFilters: \[[^]]*Or\(", get_final_plan(parsed_df))


def test_file_with_late_arriving_pages_is_listed_as_unparsed(
    spark, lake, out_dir, start_intake
):
    append_rows(lake, "stage_changes", [change(1, "R1_late.pdf")])
    start_intake().run_once()
    append_rows(
        lake, "pdf_pages", [("R1_late.pdf", at("2019-01-01"), 1, "here at last")]
    )
    unparsed_df = jobs.unparsed_documents(spark, lake, out_dir)
    assert rows_of(unparsed_df, "file_name", "reason") == [
        ("R1_late.pdf", "unreadable")
    ]


def test_parse_task_failure_commits_nothing_and_is_retried_next_run(lake, start_intake):
    append_rows(lake, "stage_changes", [change(n, f"R{n}_a.pdf") for n in range(20)])
    failing_intake = start_intake()
    original_parser = failing_intake.stage.parser
    failing_expr = F.when(
        F.col("change_id") == 13, F.raise_error("cannot open file")
    ).otherwise(F.col("pdf_body"))
    failing_intake.stage.parser = (
        lambda files_df: original_parser(files_df)
        .repartition(4, "change_id")
        .withColumn("pdf_body", failing_expr)
    )
    with pytest.raises(StreamingQueryException):
        failing_intake.run_once()
    assert failing_intake.processed_catalog().isEmpty()

    append_rows(lake, "stage_changes", [change(20, "R20_a.pdf")])
    intake = start_intake()
    intake.run_once()
    assert rows_of(intake.processed_catalog(), "change_id") == [(n,) for n in range(21)]
    assert read_log_rows(intake)[1:4] == [
        (1, 2, "FAILED", 0),
        (2, 1, "SUCCEEDED", 1),
        (2, 2, "SUCCEEDED", 21),
    ]
    ((error,),) = rows_of(
        intake.log.read().dropna(subset="error_message"), "error_message"
    )
    assert "cannot open file" in error


def test_crash_between_batch_write_and_checkpoint_commit_does_not_duplicate_rows(
    lake, start_intake, monkeypatch
):
    original_append = StoredTable.append

    def append_then_crash(*args):
        original_append(*args)
        raise OSError("connection lost")

    append_rows(lake, "stage_changes", [change(1, "R1_a.pdf")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", append_then_crash)
        start_intake().run_once()

    intake = start_intake()
    intake.catch_up()
    assert rows_of(intake.processed_catalog(), "change_id") == [(1,)]


def test_setup_truncates_catalogs_and_skips_existing_changes(lake, start_intake):
    intake = start_intake()
    append_rows(lake, "stage_changes", [change(1, "R1_loaded.pdf")])
    intake.run_once()
    append_rows(lake, "stage_changes", [change(2, "R2_waiting.pdf")])
    files_before = list_data_files(lake)

    intake.set_up()
    assert list_data_files(lake) == files_before
    assert intake.raw_catalog().isEmpty() and intake.processed_catalog().isEmpty()

    append_rows(lake, "stage_changes", [change(3, "R3_old_but_new.pdf", "2001-01-01")])
    restarted_intake = start_intake()
    restarted_intake.run_once()
    assert rows_of(restarted_intake.processed_catalog(), "change_id") == [(3,)]


def test_setup_creates_a_missing_stage(spark, tmp_path, out_dir):
    jobs.build_document_intake(spark, str(tmp_path), out_dir).set_up()
    assert (tmp_path / "stage_changes.parquet").is_dir()


def test_counting_pending_changes_does_not_consume_them(lake, start_intake):
    intake = start_intake()
    append_rows(lake, "stage_changes", [change(1, "R1_a.pdf"), change(2, "_no_id.pdf")])
    assert intake.waiting_changes().count() == 2
    intake.run_once()
    append_rows(
        lake,
        "stage_changes",
        [change(3, "R2_a.pdf"), change(4, "R1_a.pdf", action="DELETE")],
    )

    assert rows_of(intake.waiting_counts(), "metadata_action", "file_count") == [
        ("DELETE", 1),
        ("INSERT", 1),
    ]
    assert dict(rows_of(jobs.intake_counts(intake, lake))) == {
        "stage_files": 5,
        "waiting_changes": 2,
        "raw_catalog": 2,
        "processed_catalog": 2,
        "view_partitioned": 3,
        "view_date_filter": 12,
    }
    intake.run_once()
    assert intake.raw_catalog().count() == 3
    assert intake.waiting_changes().isEmpty()


def test_load_timestamps_order_catalog_and_are_preserved_by_compaction(
    lake, start_intake, monkeypatch
):
    monkeypatch.setattr(BatchConsumer, "BATCHES_PER_COMPACTION", 2)
    intake = start_intake()
    for change_id in (2, 1):
        append_rows(lake, "stage_changes", [change(change_id, "R1_a.pdf")])
        intake.run_once()

    processed_df = intake.processed_catalog()
    assert len(processed_df.inputFiles()) == 1
    assert rows_of(processed_df, "change_id", "raw_insert_ts") == rows_of(
        intake.raw_catalog(), "change_id", "insert_ts"
    )
    assert processed_df.filter("insert_ts > raw_insert_ts").count() == 2
    assert [row.change_id for row in order_by_latest_load(processed_df).collect()] == [
        1,
        2,
    ]


def test_run_log_is_compatible_with_task_history(lake, start_intake):
    append_rows(lake, "stage_changes", [change(1, "R1_a.pdf")])
    intake = start_intake()
    intake.run_once()

    runs_df = intake.log.read()
    assert runs_df.filter("scheduled_time < completed_time").count() == 3
    assert rows_of(task_history.trace_lineage(runs_df), "depth", "task_name") == [
        (step - 1, step.task_name) for step in Step
    ]


def test_scheduled_intake_recovers_without_new_changes(lake, start_intake):
    append_rows(lake, "stage_changes", [change(1, "R1_a.pdf")])
    intake = start_intake()
    stop_event = threading.Event()
    attempts = []
    original_parser = intake.stage.parser

    def fail_once(files_df):
        attempts.append(files_df)
        if len(attempts) == 1:
            raise OSError("storage is briefly away")
        stop_event.set()
        return original_parser(files_df)

    intake.stage.parser = fail_once
    watchdog = threading.Timer(120, stop_event.set)
    watchdog.start()
    intake.run_every(timedelta(milliseconds=10), stop_event)
    watchdog.cancel()
    assert intake.processed_catalog().count() == 1


def test_lake_end_to_end_is_idempotent(spark, odd_lake, out_dir):
    jobs.lake_end_to_end(spark, odd_lake, out_dir)
    jobs.lake_end_to_end(spark, odd_lake, out_dir)
    assert_matches_sql(spark.table(jobs.LAKE_VIEW), jobs.LAKE_END_TO_END_SQL, odd_lake)
