"""Infer the observed schema of a JSON feed by profiling its documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarlake.functions.json_members import (
    reencode_variant,
    json_type,
    escape_pointer_token,
)
from hangarlake.operators.joins import union_all
from hangarlake.operators.oversized_json import values_by_shape, traverse_json_column
from hangarlake.sources.scratch import checkpoint, materialize_and_count

_LEVELS_PER_PASS = 10
_DOCUMENT_KEY = ("doc_id", "loaded_at")
# A task holds a count for every path of each of its documents, which takes far more space than the stored documents.
_TASKS_PER_INPUT_PARTITION = 8

_STRING_PATTERN = r'(?>"[^"\\]*(?:\\.[^"\\]*)*+")'
# Matches from the end of the previous match through the next string value, skipping unquoted text and member names.
_NEXT_STRING_VALUE_PATTERN = rf'\G((?:[^"]+|{_STRING_PATTERN}\s*:)*+){_STRING_PATTERN}'


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Return counts and first and last load times for each path and JSON type in the valid ``documents``.

    Array indexes are normalized to ``*``. Rows with the same id and load time count as one document.

    String values are blanked and documents are shuffled before being exploded, so their many paths
    are counted per document within a task. Each pass expands several nesting levels in one narrow
    stage. Only deeper nodes are checkpointed, as the input to the next pass.
    """
    stripped_payload = F.regexp_replace("payload", _NEXT_STRING_VALUE_PATTERN, '$1""')
    parsed = documents.select(
        *_DOCUMENT_KEY, "payload", F.try_parse_json(stripped_payload).alias("node")
    )
    parsed = checkpoint(
        parsed.withColumn("payload", F.when(F.isnull("node"), F.col("payload")))
    )
    nodes = parsed.filter(F.isnotnull("node")).selectExpr(
        *_DOCUMENT_KEY, "'' as json_path", "node"
    )
    pending_count = 1
    pass_inputs = []
    while pending_count:
        pass_inputs.append(nodes)
        unexpanded = _expand_levels(nodes).filter(F.isnotnull("node"))
        next_nodes = unexpanded.select(
            *_DOCUMENT_KEY, "json_path", reencode_variant("node").alias("node")
        )
        nodes, pending_count = materialize_and_count(
            next_nodes, F.lit(True), keep=checkpoint
        )

    num_partitions = _TASKS_PER_INPUT_PARTITION * max(parsed.rdd.getNumPartitions(), 1)
    expanded = _expand_levels(
        union_all(pass_inputs).repartition(num_partitions, *_DOCUMENT_KEY)
    )
    values = expanded.select(*_DOCUMENT_KEY, F.inline("visited")).filter(
        "json_path != ''"
    )
    # A union stays partitioned by document only if both of its inputs are.
    oversized = traverse_json_column(
        parsed, F.col("payload"), values_by_shape, values
    ).repartition(num_partitions, *_DOCUMENT_KEY)
    return (
        union_all([values, oversized])
        .groupBy(*_DOCUMENT_KEY, "json_path", "value_type")
        .count()
        .groupBy("json_path", "value_type")
        .agg(
            F.sum("count").alias("value_count"),
            F.count("*").alias("doc_count"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )


def _expand_levels(nodes: DataFrame) -> DataFrame:
    """Expand the next levels of ``nodes``, recording paths and types in ``visited`` and leaving the rest in ``node``."""
    nodes = nodes.withColumn(
        "visited",
        F.array().cast("array<struct<json_path: string, value_type: string>>"),
    )
    for _ in range(_LEVELS_PER_PASS):
        nodes = _expand_one_level(nodes)
    return nodes


def _expand_one_level(nodes: DataFrame) -> DataFrame:
    """Explode each node into its children, or null if it has none. Only its first output row inherits ``visited``."""
    node = F.col("node")
    key = F.col("child.key")
    position = F.col("child.pos")
    value_type = (
        F.when(key.isNotNull(), "object")
        .when(position.isNotNull(), "array")
        .otherwise(json_type(node))
    )
    updated_visited = F.array_append(
        "visited", F.struct("json_path", value_type.alias("value_type"))
    )
    return nodes.lateralJoin(
        nodes.sparkSession.tvf.variant_explode_outer(node.outer()).alias("child")
    ).select(
        *_DOCUMENT_KEY,
        F.when(
            position >= 0,
            F.concat_ws("/", "json_path", F.nvl(escape_pointer_token(key), F.lit("*"))),
        ).alias("json_path"),
        F.col("child.value").alias("node"),
        F.when(node.isNull(), F.col("visited"))
        .when(position > 0, F.array())
        .otherwise(updated_visited)
        .alias("visited"),
    )
