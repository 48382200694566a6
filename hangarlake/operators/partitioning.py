"""Repartition small inputs so that expensive per-row work runs on all cores."""

from pyspark.sql import DataFrame

# Below this size a shuffle costs more than it saves.
_MIN_BYTES = 512 * 1024
# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` if it has too few files and bytes for its scan to use every core.

    Sizes come from the file listing, so no job runs. Large tables and streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if (
        _MIN_BYTES < size_bytes < num_cores * _ROW_GROUP_BYTES
        and len(df._jdf.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores, *keys)
    return df
