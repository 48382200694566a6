import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hangarlake.plans import flights, intake, streams
from hangarlake.sources.stored import StoredTable
from hangarlake.sources.tables import stream_table
from hangarlake.streaming.consumers import Consumer
from tests import odd_rows
from tests.comparison import assert_matches_sql
from tests.lakes import append_rows, change, rows_of, write_lake

STREAMED_TABLES = ("stage_changes", "report_docs", "flight_feed", "flights")
STREAMING_JOBS = {
    streams.stream_change_counts: streams.STREAM_CHANGE_COUNTS_SQL,
    streams.stream_upload_lag: streams.STREAM_UPLOAD_LAG_SQL,
    streams.stream_flight_summary: streams.STREAM_FLIGHT_SUMMARY_SQL,
    streams.stream_report_upsert: streams.STREAM_REPORT_UPSERT_SQL,
    streams.stream_pdf_report_match: streams.STREAM_PDF_REPORT_MATCH_SQL,
    intake.processed_catalog_upsert: intake.PROCESSED_CATALOG_UPSERT_SQL,
    flights.flight_summary_refresh: flights.FLIGHT_SUMMARY_REFRESH_SQL,
}


def crash_after_next_write(patch: pytest.MonkeyPatch) -> None:
    for method in (StoredTable.append, StoredTable.replace):

        def write_then_crash(*args, write=method):
            write(*args)
            raise OSError("connection lost")

        patch.setattr(StoredTable, method.__name__, write_then_crash)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_result_is_unaffected_by_arrival_order_restarts_and_batch_replay(
    spark, tmp_path, out_dir, monkeypatch, job
):
    monkeypatch.setattr(Consumer, "BATCHES_PER_COMPACTION", 2)
    lake = write_lake(tmp_path / "lake", pdf_pages=odd_rows.PDF_PAGES)
    shuffled_tables = {
        name: random.Random(7).sample(rows := odd_rows.TABLES[name], len(rows))
        for name in STREAMED_TABLES
    }
    for batch_index in range(3):
        for name, rows in shuffled_tables.items():
            append_rows(lake, name, rows[batch_index::3])
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                crash_after_next_write(patch)
                job(spark, lake, out_dir)
        else:
            assert_matches_sql(job(spark, lake, out_dir), STREAMING_JOBS[job], lake)


def test_consumers_progress_independently_and_resume_without_data_loss(
    spark, empty_lake, out_dir
):
    consumers = streams.build_change_consumers(
        stream_table(spark, empty_lake, "stage_changes"), out_dir
    )
    append_rows(
        empty_lake,
        "stage_changes",
        [change(1, "a.pdf"), change(2, "b.jpg", stage="image")],
    )
    query = consumers["audit"].start(every="100 milliseconds")
    query.processAllAvailable()
    query.stop()

    append_rows(
        empty_lake,
        "stage_changes",
        [change(3, "c.pdf"), change(4, "a.pdf", action="DELETE")],
    )
    assert rows_of(consumers["catalog"].refreshed(), "change_id") == [(1,), (3,)]
    assert rows_of(consumers["audit"].read(), "change_id") == [(1,), (2,)]
    assert rows_of(consumers["audit"].refreshed(), "change_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_peek_does_not_stop_active_consumer(spark, empty_lake, out_dir):
    changes_df = stream_table(spark, empty_lake, "stage_changes")
    consumer = streams.build_change_consumers(changes_df, out_dir)["audit"]
    query = consumer.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert consumer.peek(changes_df).isEmpty()
        assert query.isActive
    finally:
        query.stop()


def test_file_with_old_modification_time_is_processed(spark, empty_lake, out_dir):
    streams.stream_change_counts(spark, empty_lake, out_dir)
    existing_paths = set(Path(empty_lake).rglob("*"))
    append_rows(empty_lake, "stage_changes", [change(1, "a.pdf")])
    (new_file,) = set(Path(empty_lake).rglob("*")) - existing_paths
    os.utime(new_file, (10**9, 10**9))
    assert rows_of(
        streams.stream_change_counts(spark, empty_lake, out_dir), "file_count"
    ) == [(1,)]


def test_monthly_summary_does_not_double_count_files(
    spark, tmp_path, out_dir, monkeypatch
):
    lake = write_lake(tmp_path / "lake", flights=odd_rows.FLIGHTS)
    flights.flight_summary_refresh(spark, lake, out_dir)
    append_rows(lake, "flight_feed", odd_rows.FLIGHT_FEED)

    def crash(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        patch.setattr("hangarlake.sources.stored.MergedTable.merge", crash)
        flights.flight_summary_refresh(spark, lake, out_dir)
    for _ in range(2):
        summary_df = flights.flight_summary_refresh(spark, lake, out_dir)
        assert_matches_sql(summary_df, flights.FLIGHT_SUMMARY_REFRESH_SQL, lake)


DELIVERY_JOBS = {
    flights.flight_summary_refresh: flights.FLIGHT_SUMMARY_REFRESH_SQL,
    flights.flights_with_deliveries: flights.FLIGHTS_WITH_DELIVERIES_SQL,
}


@pytest.mark.parametrize("job", DELIVERY_JOBS)
def test_redelivered_rows_are_deduplicated_and_idle_run_writes_nothing(
    spark, tmp_path, out_dir, monkeypatch, job
):
    lake = write_lake(
        tmp_path / "lake",
        flights=odd_rows.FLIGHTS,
        flight_feed=odd_rows.FLIGHT_FEED[::2],
    )
    job(spark, lake, out_dir)
    append_rows(lake, "flight_feed", odd_rows.FLIGHT_FEED * 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_next_write(patch)
        job(spark, lake, out_dir)
    deduplicated_lake = write_lake(
        tmp_path / "once", flights=odd_rows.FLIGHTS, flight_feed=odd_rows.FLIGHT_FEED
    )
    assert_matches_sql(job(spark, lake, out_dir), DELIVERY_JOBS[job], deduplicated_lake)

    output_paths = set(Path(out_dir).rglob("*"))
    result_files = job(spark, lake, out_dir).inputFiles()
    assert set(Path(out_dir).rglob("*")) == output_paths
    append_rows(lake, "flight_feed", odd_rows.FLIGHT_FEED)
    assert set(job(spark, lake, out_dir).inputFiles()) == set(result_files)


def test_feed_rows_are_retained_after_flights_table_is_rewritten(
    spark, tmp_path, out_dir
):
    lake = write_lake(
        tmp_path / "lake", flights=odd_rows.FLIGHTS, flight_feed=odd_rows.FLIGHT_FEED
    )
    flights.flights_with_deliveries(spark, lake, out_dir)
    next(Path(lake, "flights.parquet").iterdir()).unlink()
    append_rows(lake, "flights", odd_rows.FLIGHTS[:2])
    assert_matches_sql(
        flights.flights_with_deliveries(spark, lake, out_dir),
        flights.FLIGHTS_WITH_DELIVERIES_SQL,
        lake,
    )
