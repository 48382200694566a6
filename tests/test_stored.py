from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hangarlake.operators.ranking import latest_per_key
from hangarlake.sources import filesystem
from hangarlake.sources.folder import open_folder
from hangarlake.sources.scratch import create_scratch_folder, scratch_scope
from hangarlake.sources.stored import MergedTable, StoredTable
from tests.lakes import rows_of


def test_replace_overwrites_rows_but_existing_reader_keeps_snapshot(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert rows_of(StoredTable(spark, out_dir).read()) == [(5,)]
    assert snapshot_df.count() == 3
    assert len(table.superseded_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(0, 100, 1, 4).filter(
                "if(id = 99, raise_error('bad row'), true)"
            )
        )
    assert rows_of(table.read()) == [(0,)]


def test_append_is_idempotent_per_batch_id_even_after_compaction(spark, out_dir):
    table = StoredTable(spark, out_dir, "id bigint")
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    table.compact()
    table.append(spark.range(1, 2), 1)
    assert rows_of(table.read()) == [(0,), (1,)]


def test_compaction_skips_large_batches(spark, out_dir):
    table = StoredTable(spark, out_dir)
    large_batch_df = table.append(spark.range(100_000))
    for start in (100_000, 100_001):
        table.append(spark.range(start, start + 1))
    table.compact(below_bytes=100_000)
    assert set(large_batch_df.inputFiles()) < set(table.read().inputFiles())
    assert len(table.superseded_folders()) == 2
    assert table.read().count() == table.read().distinct().count() == 100_002


def test_filesystem_call_count_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    original_locate, calls = filesystem._locate, []
    monkeypatch.setattr(
        filesystem,
        "_locate",
        lambda *args: calls.append(args) or original_locate(*args),
    )

    def count_filesystem_calls(num_old_versions: int) -> int:
        table_dir = tmp_path / str(num_old_versions)
        table = StoredTable(spark, str(table_dir), "id bigint")
        table.replace(spark.range(1))
        manifest = (table_dir / "_manifests/000/000/001").read_text()
        for version in range(2, num_old_versions + 2):
            (table_dir / f"0-0-{version}").mkdir()
            (table_dir / f"0-0-{version}/_SUCCESS").touch()
            (table_dir / f"_manifests/000/{version // 1000:03d}").mkdir(exist_ok=True)
            (
                table_dir / f"_manifests/000/{version // 1000:03d}/{version % 1000:03d}"
            ).write_text(manifest)
        calls.clear()
        table.append(spark.range(1, 2))
        assert rows_of(table.read()) == [(0,), (1,)]
        assert not any("_SUCCESS" in path for _, path in calls)
        return len(calls)

    assert count_filesystem_calls(5000) == count_filesystem_calls(10)


def test_crash_before_manifest_commit_leaves_table_unchanged(
    spark, out_dir, monkeypatch
):
    def crash(*_):
        Path(out_dir, "_manifests/000/001").mkdir()
        raise OSError("connection lost")

    table = StoredTable(spark, out_dir)
    table.append(spark.range(1), 0, {"seen": 0})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "publish_text", crash)
        table.append(spark.range(1, 2), 1, {"seen": 1})
    assert (rows_of(table.read()), table.notes()) == ([(0,)], {"seen": 0})
    table.append(spark.range(1, 2), 1)
    assert (rows_of(table.read()), table.notes()) == ([(0,), (1,)], {"seen": 0})


def test_discovers_batch_folders_written_without_manifest(spark, out_dir):
    for name, value in (("0-0-a", 1), ("0-1-b", 2), ("2-2-c", 3)):
        spark.range(value, value + 1).write.parquet(f"{out_dir}/{name}")
    StoredTable(spark, out_dir).append(spark.range(4, 5))
    assert rows_of(StoredTable(spark, out_dir).read()) == [(2,), (3,), (4,)]


def test_append_and_compaction_preserve_partitioning(spark, out_dir):
    df = spark.range(4).selectExpr("id", "int(id % 2) as part")
    StoredTable(spark, out_dir, partition_by=["part"]).replace(df)
    table = StoredTable(spark, out_dir)
    for operation in (lambda: table.append(df), table.compact):
        operation()
        assert rows_of(table.read()) == rows_of(df.union(df))
        assert all("/part=" in file for file in table.read().inputFiles())


def test_reading_missing_table_without_schema_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out_dir).read()


def test_small_merge_does_not_rewrite_a_large_table(spark, out_dir):
    deduplicate = partial(latest_per_key, keys=["id"], order=["version"])
    table = MergedTable(spark, out_dir, "id bigint, version int", deduplicate)
    table.merge(spark.range(100_000).withColumn("version", F.lit(1)))
    table.merge(spark.range(99_999, 100_001).withColumn("version", F.lit(2)))
    assert table.superseded_folders() == []
    assert rows_of(table.read().groupBy("version").count()) == [(1, 99_999), (2, 2)]

    table.merge(spark.range(50_000).withColumn("version", F.lit(3)))
    assert len(table.superseded_folders()) == 3
    assert rows_of(table.read().groupBy("version").count()) == [
        (1, 49_999),
        (2, 2),
        (3, 50_000),
    ]


def test_small_merges_are_compacted_without_rewriting_base_files(spark, out_dir):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("seen").alias("seen"))

    table = MergedTable(spark, out_dir, "id bigint, seen bigint", sum_by_id)
    table.MOST_WAITING_BATCHES = 2
    table.merge(spark.range(100_000).selectExpr("id", "1L as seen"))
    base_files = set(table.read().inputFiles())
    for _ in range(3):
        table.merge(spark.range(1).selectExpr("id", "1L as seen"))
    assert len(table.superseded_folders()) == 3 and base_files < set(
        table.read().inputFiles()
    )
    assert rows_of(table.read().filter("seen > 1")) == [(0, 4)]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = Path(open_folder(create_scratch_folder(spark))[1])
    with scratch_scope():
        scoped_dir = Path(open_folder(create_scratch_folder(spark))[1])
        assert scoped_dir.is_dir()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.is_dir() and not scoped_dir.exists()
