"""Draw bounded, deterministic samples for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OVERSAMPLING_FACTOR = 3


def draw_sample(df: DataFrame, size: int, row_count: int) -> DataFrame:
    """Deterministically sample at most ``size`` of approximately ``row_count`` rows by hashing their values.

    Rows are pre-filtered within each partition, since a limit alone would fetch ``size`` rows from every partition.
    """
    row_hash = F.xxhash64(*df.columns)
    return (
        df.filter(
            row_hash % max(1, row_count // max(1, _OVERSAMPLING_FACTOR * size)) == 0
        )
        .orderBy(row_hash)
        .limit(size)
    )
