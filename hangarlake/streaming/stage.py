"""Ingestion stages, each combining an append-only file change log with a file parser."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hangarlake.operators.catalog import (
    PDF_STAGE,
    FileParser,
    make_folder_parser,
    make_page_table_parser,
    raw_rows,
    make_scoped_url_parser,
)
from hangarlake.operators.joins import union_all
from hangarlake.operators.ranking import with_row_number
from hangarlake.operators.scoped_urls import compute_expiry, issue_urls
from hangarlake.operators.stages import INSERT, build_current_directory, diff_directory
from hangarlake.sources import filesystem
from hangarlake.sources.folder import list_folder
from hangarlake.sources.pdf import PageReader
from hangarlake.sources.scratch import scratch_scope
from hangarlake.sources.source_files import SourceFiles
from hangarlake.sources.stored import StoredTable
from hangarlake.sources.tables import SCHEMAS, read_table, stream_parquet, table_path

_CHANGE_SCHEMA = SCHEMAS["stage_changes"]
# At one refresh per minute, a full directory snapshot is written about once an hour.
_LOG_FILES_PER_DIRECTORY = 60


class Stage:
    """A stage whose change log at ``changes_path`` is maintained externally."""

    def __init__(
        self,
        spark: SparkSession,
        changes_path: str,
        parser: FileParser,
        name: str = PDF_STAGE,
    ):
        self.spark = spark
        self.changes_path = changes_path
        self.parser = parser
        self.name = name

    def create(self) -> None:
        """Create the stage if it does not already exist."""
        filesystem.make_folder(self.spark, self.changes_path)

    def refresh(self) -> None:
        """Sync the change log with the files. This is a no-op for externally maintained logs."""

    def changes(self) -> DataFrame:
        """Return this stage's changes as a streaming DataFrame."""
        return stream_parquet(self.spark, self.changes_path, _CHANGE_SCHEMA).filter(
            F.col("stage_name") == self.name
        )

    def raw_rows(self, changes: DataFrame) -> DataFrame:
        """Return the raw catalog rows for ``changes``. The processed catalog inherits all their columns."""
        return raw_rows(changes, self.name)


class FolderStage(Stage):
    """A folder-backed stage. Each refresh lists the folder and logs added, overwritten and removed files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        changes_path: str,
        reader: PageReader | None = None,
        name: str = PDF_STAGE,
    ):
        super().__init__(spark, changes_path, make_folder_parser(folder, reader), name)
        self.folder = folder

    def create(self) -> None:
        super().create()
        filesystem.make_folder(self.spark, self.folder)

    def refresh(self) -> None:
        with scratch_scope():
            file_listing = list_folder(self.spark, self.folder).withColumn(
                "stage_name", F.lit(self.name)
            )
            snapshot_path = f"{self.changes_path}_directory"
            sync_change_log(
                file_listing,
                self.changes_path,
                snapshot_path,
                most_uncovered_files=_LOG_FILES_PER_DIRECTORY,
            )


class ScopedFolderStage(FolderStage):
    """A folder-backed stage whose files are cataloged and accessed only through signed, expiring URLs.

    The raw and processed catalogs gain ``expires_at`` and ``renewed``. Pass ``now`` to freeze the clock for a replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        changes_path: str,
        secret: str,
        ttl: timedelta = timedelta(hours=24),
        reader: PageReader | None = None,
        now: datetime | None = None,
    ):
        super().__init__(spark, folder, changes_path, reader)
        current_time = F.lit(now) if now else F.current_timestamp()
        self.parser = make_scoped_url_parser(folder, secret, current_time, ttl, reader)
        self._secret = secret
        self._expires_at = compute_expiry(current_time, ttl)

    def raw_rows(self, changes: DataFrame) -> DataFrame:
        unsigned = super().raw_rows(changes)
        files = unsigned.withColumns(
            {"stage_name": F.lit(self.name), "relative_path": F.col("file_name")}
        )
        signed = issue_urls(files, self._secret, self._expires_at).withColumn(
            "file_url", F.col("scoped_url")
        )
        return signed.select(
            *unsigned.columns, "expires_at", F.lit(False).alias("renewed")
        )


def create_lake_stage(
    spark: SparkSession, data_dir: str, changes_path: str | None = None
) -> Stage:
    """Create a PDF stage that reads page text from the lake's ``pdf_pages`` table."""

    def parse(files: DataFrame) -> DataFrame:
        return make_page_table_parser(read_table(spark, data_dir, "pdf_pages"))(files)

    return Stage(spark, changes_path or table_path(data_dir, "stage_changes"), parse)


def sync_change_log(
    file_listing: DataFrame,
    changes_path: str,
    snapshot_path: str,
    history_path: str | None = None,
    most_uncovered_files: int = 0,
) -> DataFrame:
    """Append and return the changes needed to sync the change log with ``file_listing``.

    ``history_path`` holds externally logged changes. A refresh starts from the directory snapshot and
    replays only the log files added since, so after an interruption it emits only the missing changes.
    The snapshot is rewritten once the number of those log files exceeds ``most_uncovered_files``.
    An idle refresh writes nothing.
    """
    spark = file_listing.sparkSession
    filesystem.make_folder(spark, changes_path)
    snapshot = StoredTable(spark, snapshot_path, SCHEMAS["stage_files"])
    log_paths = {"log": changes_path} | (
        {"history": history_path} if history_path else {}
    )
    logs = {
        name: SourceFiles(spark, path, _CHANGE_SCHEMA, snapshot_path)
        for name, path in log_paths.items()
    }
    metadata, snapshot_rows = snapshot.notes(), snapshot.read().withColumn(
        "metadata_action", F.lit(INSERT)
    )
    new_log_files = {
        name: log.added_since(metadata.get(name)) for name, log in logs.items()
    }
    if None in new_log_files.values():
        new_log_files, metadata, snapshot_rows = (
            dict.fromkeys(logs),
            {},
            snapshot_rows.limit(0),
        )
    changes_since_snapshot = union_all(
        [log.read(new_log_files[name]) for name, log in logs.items()]
    )

    # Snapshot rows have no change ID, so any later change to the same file takes precedence.
    registered_files = build_current_directory(
        changes_since_snapshot.unionByName(snapshot_rows, allowMissingColumns=True)
    )
    changes = with_row_number(
        diff_directory(registered_files, file_listing), "position"
    )
    change_count = changes.count()
    is_snapshot_stale = (
        not metadata
        or sum(map(len, new_log_files.values())) + bool(change_count)
        > most_uncovered_files
    )
    last_id = max(
        metadata.get("last_id", 0),
        changes_since_snapshot.agg(F.zeroifnull(F.max("change_id"))).first()[0],
    )
    if change_count:
        _append_to_change_log(
            changes.withColumn("change_id", last_id + F.col("position")), changes_path
        )
        logs["log"] = SourceFiles(spark, changes_path, _CHANGE_SCHEMA, snapshot_path)
    if is_snapshot_stale:
        snapshot.replace(
            file_listing,
            {name: log.remember() for name, log in logs.items()}
            | {"last_id": last_id + change_count},
        )
    return changes.drop("position")


def _append_to_change_log(changes: DataFrame, changes_path: str) -> None:
    entries = changes.withColumn("registered_at", F.current_timestamp()).select(
        StructType.fromDDL(_CHANGE_SCHEMA).names
    )
    # Committer v2 publishes files on task commit. By default, a failed job's files stay hidden until the next append commits them.
    entries.write.mode("append").option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2"
    ).parquet(changes_path)
