"""Skew-resistant joins for data where one key holds a large share of the rows.

Neither join forces a broadcast of its inputs: Spark broadcasts a side whose size is under its
threshold, and shuffles otherwise.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS_PER_SLICE_SETTING = "spark.hangarlake.join.pairsPerSlice"
_DEFAULT_PAIRS_PER_SLICE = 10_000
_SLICES_PER_PARTITION = 4
_MAX_SALTED_KEYS = 50_000
_MAX_SUMMARY_ROWS = 100_000


def lookup(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts that may be skewed on one key, or on null, to a dimension with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition of ``facts`` across tasks, but only if
    both sides come directly from a shuffle and nothing downstream relies on the join's partitioning.
    A dimension just aggregated by the join key breaks the first condition. Joining on the key's hash
    as well as the key guarantees both, with no extra pass over the facts.
    """
    _require_matching_key_types(facts, dimension, on)
    key_hash = F.xxhash64(*on)
    joined = facts.withColumn("_route", key_hash).join(
        dimension.withColumn("_route", key_hash), [*on, "_route"], how
    )
    return joined.drop("_route")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    right_id: Column | str,
    left_id: Column | str | None = None,
) -> DataFrame:
    """Run an inner, left or full join, salting keys that are hot on either or both sides.

    This handles skew that AQE cannot split: full joins, skew on the nullable side of an outer join,
    and keys with small inputs but a large cross product. The rows of a hot key are hashed by id into
    slices (salt buckets), and each pair of left and right slices is joined independently.

    Omit ``left_id`` if the left side has one row per key. The keys of a side with an id are
    counted first, so that side should be cheap to scan twice.
    """
    _require_matching_key_types(left, right, on)
    keys = _hash_join_keys(right, on, is_left=False)
    if left_id is not None:
        keys = keys.union(_hash_join_keys(left, on, is_left=True))
    slice_counts = F.broadcast(_compute_hot_key_slices(keys))
    left_salted = _salt_and_replicate(
        left,
        on,
        slice_counts,
        F.lit(0) if left_id is None else left_id,
        "left",
        "right",
    )
    right_salted = _salt_and_replicate(
        right, on, slice_counts, right_id, "right", "left"
    )
    joined = left_salted.join(right_salted, [*on, "_left_slice", "_right_slice"], how)
    # A replicated row always has a match in some slice, so drop replicas that joined to an empty slice.
    is_unmatched_replica = F.expr(
        "_left_copied and _right_copied is null or _right_copied and _left_copied is null"
    )
    return joined.filter(~is_unmatched_replica).drop(
        "_left_slice", "_right_slice", "_left_copied", "_right_copied"
    )


def attach_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``summary``, keeping each row once with nulls if ``summary`` is empty.

    ``summary`` is a small aggregate, such as one row per calendar quarter. It is computed once as a
    scalar subquery and exploded for each row, so ``df`` is never shuffled. Its size is checked before
    it is sent to the tasks: an oversized summary fails the query to prevent a row explosion.
    """
    summary_rows = F.sort_array(F.collect_list(F.struct(*summary.columns)))
    size_error = F.raise_error(
        f"a summary of over {_MAX_SUMMARY_ROWS} rows cannot be attached to every row"
    )
    checked_rows = F.when(F.count("*") <= _MAX_SUMMARY_ROWS, summary_rows).otherwise(
        size_error
    )
    subquery = summary.limit(_MAX_SUMMARY_ROWS + 1).agg(checked_rows).scalar()
    return (
        df.withColumn("_summary", subquery)
        .select("*", F.inline_outer("_summary"))
        .drop("_summary")
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def _require_matching_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    """Raise if join key types differ, since equal values would hash differently and silently fail to match."""
    if mismatched_keys := [
        key
        for key in on
        if left.select(key).dtypes[0][1] != right.select(key).dtypes[0][1]
    ]:
        raise TypeError(
            f"join keys differ in type between the two sides: {mismatched_keys}"
        )


def _hash_join_keys(df: DataFrame, on: Sequence[str], is_left: bool) -> DataFrame:
    return df.dropna(subset=list(on)).select(
        F.xxhash64(*on).alias("_key"), F.expr(f"{is_left} as is_left")
    )


def _compute_hot_key_slices(keys: DataFrame) -> DataFrame:
    """Return the left and right slice counts for the most skewed keys.

    The result has three numeric columns and a bounded row count, so it is safe to broadcast.
    All other keys are joined as a single slice.
    """
    conf = keys.sparkSession.conf
    pairs_per_slice = int(
        conf.get(PAIRS_PER_SLICE_SETTING, str(_DEFAULT_PAIRS_PER_SLICE))
    )
    max_slices = _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))

    def slice_count_expr(side: str, other_side: str) -> str:
        rows_per_slice = (
            f"greatest(sqrt({pairs_per_slice}), {pairs_per_slice} / {other_side}_rows)"
        )
        return f"least(ceil({side}_rows / {rows_per_slice}), {max_slices}) as _{side}_slices"

    key_counts = keys.groupBy("_key").agg(
        F.expr("greatest(count_if(is_left), 1) as left_rows"),
        F.expr("greatest(count_if(not is_left), 1) as right_rows"),
    )
    pair_count = F.expr("double(left_rows) * right_rows")
    hot_keys = (
        key_counts.filter(pair_count > pairs_per_slice)
        .orderBy(pair_count.desc(), "_key")
        .limit(_MAX_SALTED_KEYS)
    )
    return hot_keys.selectExpr(
        "_key", slice_count_expr("left", "right"), slice_count_expr("right", "left")
    )


def _salt_and_replicate(
    df: DataFrame,
    on: Sequence[str],
    slice_counts: DataFrame,
    row_id: Column | str,
    side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row to one slice of its own side and replicate it for every slice of the other side."""
    own_slices, other_slices = (
        f"coalesce(_{name}_slices, 1)" for name in (side, other_side)
    )
    # Rows with a null join key never match, so they can be spread across any partitions.
    has_null_key = " or ".join(f"`{key}` is null" for key in on)
    hashed = df.withColumns({"_key": F.xxhash64(*on), "_row": F.xxhash64(row_id)}).join(
        slice_counts, "_key", "left"
    )
    return hashed.selectExpr(
        "* except (_key, _row, _left_slices, _right_slices)",
        f"if({has_null_key}, _row, pmod(_row, {own_slices})) as _{side}_slice",
        f"{other_slices} > 1 as _{side}_copied",
        f"explode(sequence(0, {other_slices} - 1)) as _{other_side}_slice",
    )
