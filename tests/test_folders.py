import gzip
import os
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from hangarlake.operators.records import REPORTS
from hangarlake.operators.stages import build_current_directory
from hangarlake.plans.stages import stage_directory_refresh
from hangarlake.sources.flight_feed import read_external_flights
from hangarlake.sources.folder import _walk, list_folder
from hangarlake.sources.json_stage import read_json_stage
from hangarlake.sources.stored import StoredTable
from hangarlake.sources.tables import SCHEMAS, read_table
from hangarlake.streaming.intake import Step, build_folder_intake
from tests import odd_rows
from tests.lakes import append_rows, at, change, create_df, rows_of, write_lake
from tests.pdf_files import build_pdf, show
from tests.plan_shapes import get_final_plan


def place(
    folder: Path, relative_path: str, content: bytes, modified_at: str = "2019-01-01"
) -> None:
    file = folder / relative_path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    os.utime(file, (0, at(modified_at).timestamp()))


def test_listing_includes_hidden_empty_and_special_character_files_in_wide_tree(
    spark, tmp_path
):
    folder = tmp_path / "my stage 100%"
    files = {path: content for path, _, content in odd_rows.PDF_UPLOADS} | {
        f"{n}/{n}/f": b"x" for n in range(60)
    }
    for path, content in files.items():
        place(folder, path, content)
    (folder / "no files").mkdir()
    expected = sorted(
        (path, len(content), at("2019-01-01")) for path, content in files.items()
    )
    assert rows_of(list_folder(spark, os.path.relpath(folder))) == expected


def test_listing_splits_large_flat_folder_across_tasks(spark, tmp_path):
    for number in range(25_000):
        (tmp_path / str(number)).touch()
    assert rows_of(
        list_folder(spark, str(tmp_path)).selectExpr("int(relative_path)")
    ) == [(n,) for n in range(25_000)]


def test_walk_supports_remote_filesystem(tmp_path, monkeypatch):
    place(tmp_path, "bucket/a/b.pdf", b"abc")
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(
        "hangarlake.sources.folder.open_folder", lambda root: (remote_fs, root)
    )
    assert list(_walk("bucket", [""])) == [
        ("a/b.pdf", 3, at("2019-01-01").timestamp() * 10**6)
    ]


def test_listing_missing_folder_raises(spark, tmp_path):
    with pytest.raises(Exception, match="NotADirectoryError"):
        list_folder(spark, str(tmp_path / "not mounted"))


def test_folder_intake_processes_each_version_exactly_once_across_restarts(
    spark, tmp_path, out_dir
):
    folder = tmp_path / "stage"
    for path, _, content in odd_rows.PDF_UPLOADS:
        place(folder, path, content)
    build_folder_intake(spark, str(folder), out_dir).run_once()
    place(folder, "R1_a.pdf", build_pdf([show("new")]), "2018-01-01")
    build_folder_intake(spark, str(folder), out_dir).run_once([Step.LOAD_RAW])

    intake = build_folder_intake(spark, str(folder), out_dir)
    intake.catch_up()
    assert rows_of(
        intake.processed_catalog(),
        "report_id",
        "readable",
        "page_count",
        "char_count",
        "pdf_body",
    ) == [
        ("R1", True, 1, 3, ""),
        ("R1", True, 3, 24, "k\né"),
        ("a/b/c/d/R2", False, 0, 0, ""),
        ("k=v/R3", False, 0, 0, ""),
        (None, True, 1, 3, ""),
    ]


def test_file_deleted_before_parsing_is_marked_unreadable(spark, tmp_path, out_dir):
    place(tmp_path / "stage", "R1_a.pdf", build_pdf([show("text")]))
    intake = build_folder_intake(spark, str(tmp_path / "stage"), out_dir)
    intake.run_once([Step.LOAD_RAW])
    (tmp_path / "stage" / "R1_a.pdf").unlink()
    intake.run_once()
    assert rows_of(intake.processed_catalog(), "file_name", "readable") == [
        ("R1_a.pdf", False)
    ]


def test_refresh_syncs_directory_with_storage_and_is_idempotent(
    spark, odd_lake, out_dir
):
    assert not stage_directory_refresh(spark, odd_lake, out_dir).isEmpty()
    assert stage_directory_refresh(spark, odd_lake, out_dir).isEmpty()

    stage_files_df = read_table(spark, odd_lake, "stage_files")
    change_log_df = read_table(spark, odd_lake, "stage_changes").union(
        spark.read.parquet(f"{out_dir}/new_stage_changes")
    )
    assert change_log_df.count() == change_log_df.select("change_id").distinct().count()
    assert rows_of(
        build_current_directory(change_log_df), *stage_files_df.columns
    ) == rows_of(stage_files_df)
    assert rows_of(StoredTable(spark, f"{out_dir}/stage_directory").read()) == rows_of(
        stage_files_df
    )


def test_refresh_resumes_from_stored_directory_and_reads_only_new_changes(
    spark, tmp_path, out_dir
):
    files = [(name, "pdf", 101, at("2019-01-01")) for name in ("a.pdf", "b.pdf")]
    lake = write_lake(
        tmp_path / "lake", stage_files=files, stage_changes=[change(1, "a.pdf")]
    )
    assert rows_of(stage_directory_refresh(spark, lake, out_dir), "relative_path") == [
        ("b.pdf",)
    ]
    paths_before = set(Path(out_dir).rglob("*"))
    assert (
        stage_directory_refresh(spark, lake, out_dir).isEmpty()
        and set(Path(out_dir).rglob("*")) == paths_before
    )

    # Corrupt the already processed log file while preserving its size and modification time.
    (processed_file,) = Path(lake, "stage_changes.parquet").iterdir()
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_rows(lake, "stage_changes", [change(7, "a.pdf", action="DELETE")])
    assert rows_of(stage_directory_refresh(spark, lake, out_dir), "relative_path") == [
        ("a.pdf",)
    ]
    assert rows_of(spark.read.parquet(f"{out_dir}/new_stage_changes"), "change_id") == [
        (2,),
        (8,),
    ]


def test_refresh_crash_before_directory_write_does_not_duplicate_changes(
    spark, odd_lake, out_dir, monkeypatch
):
    def crash(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "replace", crash)
        stage_directory_refresh(spark, odd_lake, out_dir)
    assert stage_directory_refresh(spark, odd_lake, out_dir).isEmpty()
    assert StoredTable(spark, f"{out_dir}/stage_directory").read().count() == len(
        odd_rows.STAGE_FILES
    )


def test_refresh_ignores_uncommitted_files_from_killed_run(spark, odd_lake, out_dir):
    change_log_path = f"{out_dir}/new_stage_changes"
    uncommitted_df = create_df(
        spark, [change(19, "R7_new.pdf.tmp")], SCHEMAS["stage_changes"]
    )
    uncommitted_df.write.parquet(
        f"{change_log_path}/_temporary/0/task_201901010000_0001_m_000000"
    )
    emitted_df = stage_directory_refresh(spark, odd_lake, out_dir)
    assert spark.read.parquet(change_log_path).count() == emitted_df.count()


def test_external_flights_derive_partition_values_from_paths_and_prune_partitions(
    spark, tmp_path
):
    # The truncated line is synthetic test data.
    csv_content = (
        b'2019-01-01,HEAD,1,T,A,B,1,1\n2018-12-31, "C" ,1,T,A,B,,-4\n\n2019-01-01,cut\n'
    )
    for path in (
        "year=2019/quarter=Q1/month=01/a.csv",
        "year=2020/quarter=Q2/month=04/a.csv",
        "incoming/a.csv",
    ):
        place(tmp_path, path, csv_content)
    flights_df = read_external_flights(spark, str(tmp_path))
    assert rows_of(
        flights_df,
        "fl_year",
        "fl_quarter",
        "fl_month",
        "carrier",
        "dep_delay",
        "arr_delay",
    ) == [
        (2019, "Q1", 1, ' "C" ', None, -4),
        (2020, "Q2", 4, ' "C" ', None, -4),
    ]
    assert (
        "= 2019"
        in get_final_plan(flights_df.filter("fl_year = 2019"))
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )


def test_external_flights_read_all_rows_from_hidden_files_and_after_blank_headers(
    spark, tmp_path, configure
):
    def build_csv(*flight_nums: int | None) -> bytes:
        return b"".join(
            b"2019-01-01,C,%d,T,A,B,1,1\r\n" % flight_num if flight_num else b" \r\n"
            for flight_num in flight_nums
        )

    files = {
        "a.csv": build_csv(-1, 1),
        "_b.csv": build_csv(-1, *range(2, 20)),
        ".c.csv": build_csv(None, 20),
        "d.csv": build_csv(None, 21, 22),
        "e.csv": build_csv(None, None, 23),
        "f.csv.gz": gzip.compress(build_csv(None, 24, 25)),
        "_g=1.csv": build_csv(-1, 26),
        "empty.csv": b"",
    }
    for name, content in files.items():
        place(tmp_path, f"year=2019/quarter=Q1/month=01/{name}", content)
    configure({"spark.sql.files.maxPartitionBytes": str(4 * len(build_csv(10)))})
    assert rows_of(read_external_flights(spark, str(tmp_path)), "flight_num") == [
        (flight_num,) for flight_num in range(1, 27)
    ]


def test_external_flights_do_not_open_files_in_pruned_partitions(spark, tmp_path):
    for year in (2019, 2020):
        place(
            tmp_path,
            f"year={year}/quarter=Q1/month=01/a.csv",
            b"\n2019-01-01,C,1,T,A,B,1,1",
        )
    flights_df = read_external_flights(spark, str(tmp_path))
    (tmp_path / "year=2020/quarter=Q1/month=01/a.csv").unlink()
    assert flights_df.filter("fl_year = 2019").count() == 1


def test_json_stage_includes_every_file_regardless_of_name_or_format(spark, tmp_path):
    # The corrupt files are synthetic test data.
    files = {
        "_b.json": (b'\xef\xbb\xbf{"report_id": "B"}', ['{"report_id": "B"}']),
        "array.json": (b' [ {"a": "],"} ,2e1,[] ]\n', ['{"a": "],"}', "2e1", "[]"]),
        "blank.ndjson": (b"\n \r\n", [""]),
        "cut.json": (b"[1, 2", ["[1, 2"]),
        "cut.jsonl.gz": (gzip.compress(b"1\n2")[:-3], ["\ufffd"]),
        "empty.json": (b"", [""]),
        "latin.jsonl": (b'1\n"\xe9"', ["\ufffd"]),
        "none.json": (b"[]", [""]),
        "sub/lines.JSONL.GZ": (
            gzip.compress('1\r\n\n"\u2028"'.encode()),
            ["1\r", '"\u2028"'],
        ),
    }
    for name, (content, _) in files.items():
        place(tmp_path, name, content)
    documents_df = read_json_stage(spark, str(tmp_path))
    loaded_payloads = [(name, payload) for _, name, _, payload in rows_of(documents_df)]
    assert loaded_payloads == [
        (name, payload) for name, (_, payloads) in files.items() for payload in payloads
    ]
    validation_counts = rows_of(REPORTS.verdicts_per_file(documents_df))
    assert {
        ("_b.json", "valid", 1),
        ("empty.json", "empty", 1),
        ("latin.jsonl", "malformed", 1),
    } <= set(validation_counts)


@pytest.mark.parametrize(
    "file_format, separator", [("lines", "\n"), ("sequence", "\n\x1e")]
)
def test_json_stage_assigns_doc_ids_in_load_order(
    spark, tmp_path, configure, file_format, separator
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    payloads = [f'{{"report_id": "R1", "cause": "{n}"}}' for n in range(100)]
    place(
        tmp_path, "z/first.json", separator.join(payloads[:60]).encode(), "2019-01-01"
    )
    place(
        tmp_path, "a_later.json", separator.join(payloads[60:]).encode(), "2019-01-02"
    )
    documents_df = read_json_stage(spark, str(tmp_path), file_format, after_doc_id=10)
    doc_ids, loaded_payloads = zip(
        *rows_of(documents_df.select("doc_id", F.btrim("payload", F.lit("\n"))))
    )
    assert list(loaded_payloads) == payloads
    assert doc_ids[0] == 11 and len(set(doc_ids)) == len(doc_ids)
    assert rows_of(REPORTS.current(documents_df, "cause")) == [("R1", "99")]


def test_json_stage_reads_one_multiline_document_per_file(spark, tmp_path):
    place(tmp_path, "a.json", b'{\n  "report_id": "R1"\n}\n')
    assert rows_of(
        REPORTS.current(read_json_stage(spark, str(tmp_path), "whole_file"))
    ) == [("R1",)]
