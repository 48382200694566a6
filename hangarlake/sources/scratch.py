"""Store intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hangarlake.sources import filesystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application or the current scope."""
    folder = filesystem.TemporaryFolder(spark, _get_scratch_root(spark))
    if scope := _scope.get():
        scope.callback(folder.close)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the scratch folders this thread created in the block. Intended for recurring work."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def output_path(spark: SparkSession, out_dir: str | None, table_name: str) -> str:
    """Return the path for ``table_name`` under ``out_dir``, defaulting to a new scratch folder."""
    return f"{out_dir or create_scratch_folder(spark)}/{table_name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to truncate the lineage."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but in Spark's internal row format, since Parquet changes VARIANT numeric types."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(
            filesystem.TemporaryFolder(spark, _get_scratch_root(spark)).path
        )
    return rows.checkpoint()


def materialize_and_count(
    rows: DataFrame,
    condition: Column,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` using ``keep`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = keep(
        rows.observe(observation, F.count_if(condition).alias("matches"))
    )
    return materialized_df, observation.get.get("matches", 0)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir or tempfile.gettempdir()
