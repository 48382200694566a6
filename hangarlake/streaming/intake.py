"""Document ingestion pipeline: file changes -> raw catalog -> processed catalog -> published views.

The first two steps are streams with independent checkpoints, so either can fail, stop or lag
without causing data loss or duplicates in the other.
"""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta, timezone
from enum import IntEnum
from functools import cached_property
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hangarlake.operators.catalog import build_processed_catalog, with_pdf_metadata
from hangarlake.operators.stages import INSERT, count_changes
from hangarlake.operators.task_history import FAILED, SKIPPED, SUCCEEDED
from hangarlake.operators.views import publish_view
from hangarlake.sources import filesystem
from hangarlake.sources.pdf import PageReader
from hangarlake.streaming.consumers import AppendConsumer, BatchConsumer
from hangarlake.streaming.run_log import RunLog
from hangarlake.streaming.stage import FolderStage, Stage

logger = logging.getLogger(__name__)

# Takes the processed catalog and returns the views to publish, keyed by name.
ViewBuilder = Callable[[DataFrame], Mapping[str, DataFrame]]

# Columns that the processed catalog adds to the raw catalog schema.
_PARSED_SCHEMA = (
    "report_id string, readable boolean, page_count bigint, char_count bigint, metadata_lines array<string>,"
    " pdf_body string, insert_ts timestamp"
)

_SET_UP_MARKER = "_SET_UP"


class Step(IntEnum):
    LOAD_RAW = 1
    PARSE = 2
    PUBLISH = 3

    @property
    def task_name(self) -> str:
        return f"INTAKE_T{self.value}_{self.name}"


CATALOG_STEPS = (Step.LOAD_RAW, Step.PARSE)


class Intake:
    """Ingestion pipeline for one stage, with its catalogs, checkpoints and run log under ``base_dir``.

    A new pipeline starts from the stage's first change. Reusing a ``base_dir`` resumes from its checkpoints.
    """

    def __init__(
        self,
        stage: Stage,
        base_dir: str,
        view_builder: ViewBuilder = lambda catalog: {},
    ):
        self.spark = stage.spark
        self.stage = stage
        self.log = RunLog(self.spark, f"{base_dir}/run_log")
        self._views = view_builder
        self._setups = f"{base_dir}/catalogs"
        self._setup = max(
            filesystem.list_folders_with_marker(
                self.spark, self._setups, _SET_UP_MARKER
            ),
            default=_setup_name(0),
        )

    def set_up(self) -> None:
        """Reset the pipeline so both catalogs are empty and only subsequent changes are loaded.

        Creates the stage if it does not exist and preserves it otherwise. The previous catalogs stay
        active until the new checkpoints are committed, so an interrupted setup has no effect.
        """
        self.stage.create()
        self.stage.refresh()
        setup_id = _setup_name(
            int(filesystem.last_name(self.spark, self._setups, "[0-9]*") or 0) + 1
        )
        empty_stream = self._raw_stream.filter(F.lit(False))
        AppendConsumer(empty_stream, f"{self._setups}/{setup_id}/raw").catch_up()
        filesystem.touch(self.spark, f"{self._setups}/{setup_id}/{_SET_UP_MARKER}")
        self._setup = setup_id

    def run_once(self, steps: Iterable[Step] = Step) -> None:
        """Run one cycle. Each step runs only if the previous one succeeded; failures are logged and re-raised.

        Cases and flights can arrive without a new staged file, so the views are refreshed even when
        there is nothing to parse. That refresh is not logged as a step.
        """
        steps = list(steps)
        self.log.begin_cycle()
        if (
            any(self._run_step(step) == SKIPPED for step in steps)
            and Step.PUBLISH in steps
        ):
            self.publish_views()

    def catch_up(self, steps: Iterable[Step] = Step) -> None:
        """Run one cycle, continuing past skipped steps. Use this to resume after an interruption."""
        self.log.begin_cycle()
        for step in steps:
            self._run_step(step)

    def run_every(
        self,
        interval: timedelta = timedelta(minutes=1),
        stop_event: Event | None = None,
    ) -> None:
        """Run a cycle every ``interval`` until ``stop_event`` is set. Failed work is retried in the next cycle."""
        stop_event = stop_event or Event()
        run_cycle = self.catch_up
        while not stop_event.is_set():
            next_run_time = time.monotonic() + interval.total_seconds()
            try:
                run_cycle()
                run_cycle = self.run_once
            except Exception:
                logger.exception("the intake cycle failed and will be tried again")
                run_cycle = self.catch_up
            stop_event.wait(max(next_run_time - time.monotonic(), 0))

    def raw_catalog(self) -> DataFrame:
        return self._raw().read()

    def processed_catalog(self) -> DataFrame:
        return with_pdf_metadata(self._processed().read())

    def waiting_changes(self) -> DataFrame:
        """Return the stage changes pending for the raw load step, without consuming them."""
        return self._raw().peek(self.stage.changes())

    def waiting_counts(self) -> DataFrame:
        """Count the changes pending for the raw load step by action, without consuming them."""
        return count_changes(self.waiting_changes()).drop("stage_name")

    def publish_views(self) -> None:
        """Publish the views from the current catalog and their other source tables, without modifying the catalogs."""
        for name, view in self._views(self.processed_catalog()).items():
            publish_view(view, name)

    def _run_step(self, step: Step) -> str:
        handler = {
            Step.LOAD_RAW: self._load_raw,
            Step.PARSE: self._parse,
            Step.PUBLISH: self._publish,
        }[step]
        scheduled_time = datetime.now(timezone.utc)
        try:
            state, rows_written = handler()
        except Exception as error:
            self.log.record(
                step,
                step.task_name,
                scheduled_time,
                FAILED,
                error=f"{type(error).__name__}: {error}",
            )
            raise
        self.log.record(step, step.task_name, scheduled_time, state, rows_written)
        return state

    def _load_raw(self) -> tuple[str, int]:
        self.stage.refresh()
        metrics = self._raw().catch_up_observing()
        return SUCCEEDED if any(row.changes for row in metrics) else SKIPPED, sum(
            row.inserts for row in metrics
        )

    def _parse(self) -> tuple[str, int]:
        consumer = self._processed()
        consumer.catch_up()
        return SUCCEEDED if consumer.rows_consumed else SKIPPED, consumer.rows_consumed

    def _publish(self) -> tuple[str, int]:
        self.publish_views()
        return SUCCEEDED, 0

    @cached_property
    def _raw_stream(self) -> DataFrame:
        changes = self.stage.changes().observe(
            "arrivals",
            F.count("*").alias("changes"),
            F.count_if(F.col("metadata_action") == INSERT).alias("inserts"),
        )
        return _with_insert_ts(self.stage.raw_rows(changes))

    def _raw(self) -> AppendConsumer:
        return AppendConsumer(self._raw_stream, f"{self._setups}/{self._setup}/raw")

    def _processed(self) -> BatchConsumer:
        def parse_batch(batch_df: DataFrame) -> DataFrame:
            return _with_insert_ts(build_processed_catalog(batch_df, self.stage.parser))

        raw_stream = (
            self._raw().follow().withColumnRenamed("insert_ts", "raw_insert_ts")
        )
        schema = StructType([*raw_stream.schema, *StructType.fromDDL(_PARSED_SCHEMA)])
        return BatchConsumer(
            raw_stream, f"{self._setups}/{self._setup}/processed", schema, parse_batch
        )


def build_folder_intake(
    spark: SparkSession, folder: str, base_dir: str, reader: PageReader | None = None
) -> Intake:
    """Build a pipeline that watches ``folder`` and parses the binary content of each new file."""
    return Intake(
        FolderStage(spark, folder, f"{base_dir}/stage_changes", reader), base_dir
    )


def _with_insert_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("insert_ts", F.current_timestamp())


def _setup_name(version: int) -> str:
    return f"{version:06d}"
