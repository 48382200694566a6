"""Incrementally load a folder of JSON files, reading only new files on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hangarlake.operators.stages import build_current_directory
from hangarlake.sources.json_stage import read_json_files
from hangarlake.sources.scratch import scratch_scope
from hangarlake.sources.stored import StoredTable
from hangarlake.sources.tables import SCHEMAS
from hangarlake.streaming.consumers import Consumer
from hangarlake.streaming.stage import FolderStage


def load_json_folder(
    spark: SparkSession, folder: str, base_dir: str, file_format: str | None = None
) -> DataFrame:
    """Append documents from new and overwritten files to the table under ``base_dir`` and return the full table.

    Each file version is loaded exactly once, even if a run is interrupted, and a run with no new files
    writes nothing. Later runs assign higher ``doc_id`` values, so revision ties resolve to the latest
    delivery. Documents are retained when their source file is deleted or overwritten. For supported formats
    and handling of unreadable files, see :func:`hangarlake.sources.json_stage.read_json_stage`.
    """
    stage = FolderStage(spark, folder, f"{base_dir}/stage_changes", name="json")
    stage.refresh()
    return _DocumentLoader(stage, base_dir, file_format).refreshed()


class _DocumentLoader(Consumer):
    """Loads JSON documents, committing the last assigned ID with the data to avoid scanning earlier batches."""

    def __init__(self, stage: FolderStage, base_dir: str, file_format: str | None):
        super().__init__(stage.changes(), base_dir)
        self._table = StoredTable(self.spark, self.rows_path, SCHEMAS["report_docs"])
        self._folder = stage.folder
        self._file_format = file_format

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._load)

    def _load(self, changes_df: DataFrame, batch_id: int) -> None:
        files_df = build_current_directory(changes_df)
        if batch_id > self._table.last_number() and not files_df.isEmpty():
            with scratch_scope():
                last_id = self._table.notes().get("last_id", 0)
                documents_df = read_json_files(
                    files_df, self._folder, self._file_format, last_id
                )
                self._table.append(
                    documents_df,
                    batch_id,
                    {"last_id": documents_df.agg(F.max("doc_id")).first()[0]},
                )
        self._compact_when_due(batch_id, self._table)
