"""Graph algorithms that handle paths of any length in a few passes over shared storage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarlake.operators.joins import lookup, union_all
from hangarlake.sources.scratch import materialize_and_count
from hangarlake.sources.workers import register_pickle_by_value

_TILE_GROWTH_BITS = 4


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given rows of ``node`` and ``parent``.

    A root is a node whose parent is null or not in the input. Nodes that lead into a cycle are dropped.
    Uses pointer jumping: each pass advances a node to its ancestor's pointer, doubling the distance
    covered. The unresolved node closest to a root always resolves next, so a pass that resolves
    none proves that only cycles remain.
    """
    state = edges.selectExpr("node", "node as reached", "parent as next", "0L as depth")
    is_pending = F.isnotnull("next")
    resolved = [state.filter(~is_pending)]
    pending = state.filter(is_pending)
    previous_pending_count = None
    while True:
        ancestors = union_all([*resolved, pending]).selectExpr(
            "node as next",
            "reached as its_reached",
            "next as its_next",
            "depth as its_depth",
        )
        next_state = lookup(pending, ancestors, ["next"]).selectExpr(
            "node",
            "coalesce(its_reached, reached) as reached",
            "its_next as next",
            "depth + coalesce(its_depth + 1, 0) as depth",
        )
        state, pending_count = materialize_and_count(next_state, is_pending)
        resolved.append(state.filter(~is_pending))
        if pending_count in (0, previous_pending_count):
            return union_all(resolved).selectExpr("node", "reached as root", "depth")
        pending = state.filter(is_pending)
        previous_pending_count = pending_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a spatial graph with its ``component``, the smallest node id in that component.

    ``edges`` has integer endpoints ``a`` and ``b`` and non-negative tile indices ``tile_y`` and ``tile_x``.
    Each tile is processed independently and must fit in one task. Only boundary nodes with conflicting
    labels across tiles produce edges for the next pass, whose tiles are sixteen times as wide.
    """
    components = None
    conflict_count = 1
    while conflict_count:
        labels = edges.groupBy("tile_y", "tile_x").applyInArrow(
            _label_tile, "node bigint, label bigint, tile_y bigint, tile_x bigint"
        )
        # A node has one row per tile containing its edges, so these window partitions are tiny.
        labels = labels.withColumn(
            "smallest", F.min("label").over(Window.partitionBy("node"))
        )
        has_conflict = F.col("label") != F.col("smallest")
        labels, conflict_count = materialize_and_count(labels, has_conflict)
        min_labels = labels.select("node", "smallest").distinct()
        if components is None:
            components = min_labels.withColumnRenamed("smallest", "component")
        else:
            components = lookup(
                components,
                min_labels.withColumnRenamed("node", "component"),
                ["component"],
            ).select("node", F.coalesce("smallest", "component").alias("component"))
        edges = labels.filter(has_conflict).select(
            F.col("label").alias("a"),
            F.col("smallest").alias("b"),
            *[
                F.shiftright(axis, _TILE_GROWTH_BITS).alias(axis)
                for axis in ("tile_y", "tile_x")
            ],
        )
    return components


def find_local_components(edges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list (``a``, ``b``) and the smallest node in each one's component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    a, b = np.split(endpoint_indices, 2)
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        np.minimum.at(
            label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        )
        while (label != label[label]).any():
            label = label[label]
    return nodes, nodes[label]


def _label_tile(tile: tuple[pa.Scalar, ...], edges: pa.Table) -> pa.Table:
    nodes, labels = find_local_components(edges)
    tile_y, tile_x = (np.full(len(nodes), axis.as_py()) for axis in tile)
    return pa.table(
        {"node": nodes, "label": labels, "tile_y": tile_y, "tile_x": tile_x}
    )


register_pickle_by_value(__name__)
