"""Persistent run history for ingestion steps, compatible with the ``task_runs`` schema."""

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hangarlake.sources import filesystem
from hangarlake.sources.tables import SCHEMAS

SCHEMA = f"{SCHEMAS['task_runs']}, cycle_no int, step_no int, rows_written bigint"

_RUN_IDS_PER_CYCLE = 10


class RunLog:
    """Log with one small JSON file per step run, grouped in daily folders that can be expired as a unit.

    Entries are written without a Spark job, so cluster failures can still be logged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._cycle_no = 0
        self._previous_run_id = None

    def begin_cycle(self) -> None:
        """Start a new cycle of step runs, incrementing the last logged cycle number."""
        last_day = filesystem.last_name(self.spark, self.path, "[0-9]*")
        last_entry = (
            filesystem.last_name(self.spark, f"{self.path}/{last_day}", "*.json") or "0"
        )
        self._cycle_no = int(last_entry.removesuffix(".json")) // _RUN_IDS_PER_CYCLE + 1
        self._previous_run_id = None

    def record(
        self,
        step_no: int,
        task_name: str,
        scheduled_time: datetime,
        state: str,
        rows_written: int = 0,
        error: str | None = None,
    ) -> None:
        """Append the outcome of a step that has just finished."""
        run_id = self._cycle_no * _RUN_IDS_PER_CYCLE + step_no
        entry = {
            "run_id": run_id,
            "task_name": task_name,
            "run_state": state,
            "error_message": error,
            "scheduled_time": scheduled_time.isoformat(),
            "completed_time": datetime.now(timezone.utc).isoformat(),
            "after_run_id": self._previous_run_id,
            "cycle_no": self._cycle_no,
            "step_no": step_no,
            "rows_written": rows_written,
        }
        entry_path = f"{self.path}/{scheduled_time.date()}/{run_id:012d}.json"
        filesystem.write_text(self.spark, entry_path, json.dumps(entry) + "\n")
        self._previous_run_id = run_id

    def read(self) -> DataFrame:
        """Return all logged step runs, dropping entries truncated by a crash."""
        filesystem.make_folder(self.spark, self.path)
        return self.spark.read.schema(SCHEMA).json(
            self.path, mode="DROPMALFORMED", recursiveFileLookup=True
        )
