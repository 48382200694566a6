"""Flatten the nested arrays and trees in reports and repairs into rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hangarlake.functions.json_fallback import get_wrapped_json
from hangarlake.functions.json_members import (
    reencode_variant,
    json_type,
    escape_pointer_token,
    cast_variant,
)
from hangarlake.operators import oversized_json
from hangarlake.operators.joins import union_all
from hangarlake.operators.records import line_cents
from hangarlake.sources.scratch import checkpoint, materialize_and_count

_COMPONENT_LIST_TYPE = (
    "array<struct<stock_no: string, qty: bigint, components: variant>>"
)
_LEVELS_PER_PASS = 6


def findings(reports: DataFrame, keep_childless: bool = False) -> DataFrame:
    """Return one row per finding, with its inspection, its area and the array positions of all three.

    With ``keep_childless``, a report, inspection or area that has no children is kept as one row.
    """
    explode = F.posexplode_outer if keep_childless else F.posexplode
    return (
        reports.select(
            "report_id", explode("inspections").alias("inspection_pos", "inspection")
        )
        .select("*", explode("inspection.areas").alias("area_pos", "inspected"))
        .select("*", explode("inspected.findings").alias("finding_pos", "finding"))
        .select(
            "report_id",
            "inspection_pos",
            "area_pos",
            "finding_pos",
            "inspection.inspection_id",
            "inspection.inspector",
            "inspected.area",
            "finding.kind",
            "finding.extent.*",
        )
    )


def repair_lines(repairs: DataFrame) -> DataFrame:
    """Return one row per job line item, with its cost, transaction id and report id."""
    return (
        repairs.select(
            "txn_id", "report_id", F.posexplode("jobs").alias("job_pos", "job")
        )
        .select("*", F.posexplode("job.lines").alias("line_pos", "line"))
        .select(
            "txn_id",
            "job_pos",
            "line_pos",
            "report_id",
            "job.job_code",
            "line.stock_no",
            "line.qty",
            "line.price.unit_cents",
            line_cents(F.col("line.qty"), F.col("line.price.unit_cents")).alias(
                "line_cents"
            ),
        )
    )


def explode_sibling_arrays(
    df: DataFrame, key: str, arrays: Mapping[str, str]
) -> DataFrame:
    """Explode the named array columns into one row per element, avoiding a Cartesian product."""
    tagged = F.array(
        *[
            F.struct(
                F.lit(name).alias("list_name"), F.col(arrays[name]).alias("values")
            )
            for name in arrays
        ]
    )
    return (
        df.select(key, F.inline(tagged))
        .withColumn("list_size", F.size("values"))
        .select("*", F.posexplode("values").alias("element_pos", "element_value"))
        .select(key, "list_name", "element_pos", "list_size", "element_value")
    )


def flatten_json_leaves(df: DataFrame, key: str, column: str) -> DataFrame:
    """Flatten a VARIANT column of unknown schema into one row per leaf, with its JSON Pointer and typed value."""
    node = F.col("node")

    def expand_containers(level: DataFrame) -> DataFrame:
        path_token = F.coalesce(
            escape_pointer_token(F.col("child.key")), F.col("child.pos").cast("string")
        )
        return level.lateralJoin(
            df.sparkSession.tvf.variant_explode_outer(node.outer()).alias("child")
        ).select(
            "owner",
            F.concat_ws("/", "json_path", path_token).alias("json_path"),
            F.coalesce("child.value", node).alias("node"),
            F.isnotnull("child.pos").alias("is_open"),
        )

    def cast_if_type(value_type: str, spark_type: str) -> Column:
        return F.when(
            F.col("value_type") == value_type, node.try_cast(spark_type)
        ).alias(f"{value_type}_value")

    df = checkpoint(df.select(key, column).filter(F.isnotnull(column)))
    roots = df.select(
        F.col(key).alias("owner"),
        F.lit("").alias("json_path"),
        F.col(column).alias("node"),
    )
    leaves = _expand_nested_levels(
        roots.filter(get_wrapped_json(node).isNull()), "node", expand_containers
    )
    typed = leaves.withColumn("value_type", json_type(node)).select(
        F.col("owner").alias(key),
        "json_path",
        "value_type",
        cast_if_type("string", "string"),
        cast_if_type("number", "double"),
        cast_if_type("boolean", "boolean"),
    )
    return typed.union(
        oversized_json.traverse_json_column(
            df, get_wrapped_json(column), oversized_json.leaves, typed
        )
    )


def flatten_components(reports: DataFrame) -> DataFrame:
    """Return one row per component at any depth, with quantities multiplied along the path from the root."""
    child_list = cast_variant("below", DataType.fromDDL(_COMPONENT_LIST_TYPE))
    # Emit each node with its subtree cleared so it is not expanded again, followed by its children.
    node_and_children = """
        inline(array_prepend(
            transform(coalesce(children, array()), (child, position) -> struct(
                array_append(positions, position) as positions,
                child.stock_no as stock_no,
                stock_no as parent_stock_no,
                child.qty as qty,
                try_multiply(total_qty, child.qty) as total_qty,
                child.components as below)),
            struct(positions, stock_no, parent_stock_no, qty, total_qty, cast(null as variant) as below)))
    """

    def expand_children(level: DataFrame) -> DataFrame:
        expanded = level.withColumn("children", child_list).selectExpr(
            "report_id", node_and_children
        )
        return expanded.withColumn("is_open", F.isnotnull("below"))

    trees = checkpoint(
        reports.select("report_id", "components").filter(F.isnotnull("components"))
    )
    roots = trees.filter(get_wrapped_json("components").isNull()).selectExpr(
        "report_id",
        "cast(array() as array<int>) as positions",
        "string(null) as stock_no",
        "string(null) as parent_stock_no",
        "bigint(null) as qty",
        "1L as total_qty",
        "components as below",
    )
    nodes = _with_descendant_counts(
        _expand_nested_levels(roots, "below", expand_children).filter(
            F.size("positions") > 0
        )
    )
    return nodes.union(
        oversized_json.traverse_json_column(
            trees, get_wrapped_json("components"), oversized_json.components, nodes
        )
    )


def _with_descendant_counts(nodes: DataFrame) -> DataFrame:
    """Add each node's descendant count. Counts are partially aggregated per ancestor before the shuffle."""

    def to_path(positions: Column) -> Column:
        return F.array_join(positions.cast("array<string>"), ".").alias("node_path")

    depth = F.size("positions")
    descendant_counts = (
        nodes.filter(depth > 1)
        .select(
            "report_id",
            "positions",
            F.explode(F.sequence(F.lit(1), depth - 1)).alias("ancestor_depth"),
        )
        .groupBy("report_id", to_path(F.slice("positions", 1, F.col("ancestor_depth"))))
        .count()
    )
    nodes_with_paths = nodes.select(
        "report_id",
        to_path(F.col("positions")),
        depth.alias("depth"),
        "stock_no",
        "parent_stock_no",
        "qty",
        "total_qty",
    )
    return nodes_with_paths.join(
        descendant_counts, ["report_id", "node_path"], "left"
    ).select(*nodes_with_paths.columns, F.zeroifnull("count").alias("descendant_count"))


def _expand_nested_levels(
    df: DataFrame, variant_col: str, expand_level: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``expand_level`` until no row has ``is_open`` set, however deeply ``variant_col`` is nested.

    Several levels run as one narrow stage; only rows that still need expanding go on to the next pass.
    """
    finished = []
    pending_count = 1
    while pending_count:
        for _ in range(_LEVELS_PER_PASS):
            df = expand_level(df)
        df = df.withColumn(variant_col, reencode_variant(variant_col))
        df, pending_count = materialize_and_count(df, F.col("is_open"), keep=checkpoint)
        finished.append(df.filter(~F.col("is_open")))
        df = df.filter("is_open")
    return union_all(finished)
