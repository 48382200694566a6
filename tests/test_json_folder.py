"""Test that each version of each JSON file in a watched folder is ingested exactly once."""

import pytest
from pyspark.errors import StreamingQueryException

from hangarlake.sources.stored import StoredTable
from hangarlake.streaming.json_folder import load_json_folder
from hangarlake.streaming.stage import FolderStage
from tests.lakes import rows_of
from tests.test_folders import place


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "stage"


@pytest.fixture
def load(spark, folder, out_dir):
    """Provide a function that runs the load and returns (source_file, payload) rows ordered by doc_id."""

    def run_load() -> list[tuple]:
        rows = rows_of(
            load_json_folder(spark, str(folder), out_dir),
            "doc_id",
            "source_file",
            "payload",
        )
        assert len({row[0] for row in rows}) == len(rows)
        return [row[1:] for row in rows]

    return run_load


def test_only_new_and_overwritten_files_are_read(folder, tmp_path, load):
    place(folder, "a.jsonl", b"1\n2\n")
    place(folder, "b.json", b"[3]")
    initial_rows = load()
    assert initial_rows == [("a.jsonl", "1"), ("a.jsonl", "2"), ("b.json", "3")]

    output_files = set((tmp_path / "out").rglob("*.parquet"))
    place(folder, "a.jsonl", b"8\n9\n")
    assert (
        load() == initial_rows
    ), "a file of unchanged size and time is not opened again"
    assert set((tmp_path / "out").rglob("*.parquet")) == output_files

    place(folder, "b.json", b"[4]", "2019-02-01")
    place(folder, "late/_c.json", b"5", "2018-01-01")
    assert load() == [*initial_rows, ("late/_c.json", "5"), ("b.json", "4")]


def test_crash_after_write_does_not_duplicate_rows(folder, load, monkeypatch):
    original_append = StoredTable.append

    def append_then_crash(*args):
        original_append(*args)
        raise OSError("interrupted")

    place(folder, "a.json", b"1")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", append_then_crash)
        load()
    place(folder, "b.json", b"2")
    assert load() == [("a.json", "1"), ("b.json", "2")]


def test_file_deleted_before_read_is_recorded_without_blocking_load(
    folder, load, monkeypatch
):
    original_refresh = FolderStage.refresh

    def refresh_then_delete_file(stage):
        original_refresh(stage)
        (folder / "a.json").unlink()

    place(folder, "a.json", b"1")
    place(folder, "b.json", b"2")
    monkeypatch.setattr(FolderStage, "refresh", refresh_then_delete_file)
    assert load() == [("a.json", "\ufffd"), ("b.json", "2")]
