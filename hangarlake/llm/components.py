"""Connected components of an arbitrary graph, using alternating large-star and small-star steps."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarlake.operators.graphs import find_local_components
from hangarlake.operators.joins import lookup
from hangarlake.sources.scratch import materialize, materialize_and_count

_LINKS_PER_TASK = 500_000


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` must be a materialized edge list with columns ``a`` and ``b``. Nodes that are their
    own root are omitted from the result.

    Edges are repartitioned evenly into bounded partitions, and each partition is contracted into stars
    locally. Global iterations then reattach edges to smaller nodes, without increasing the edge count,
    until only stars centred on the roots remain (Kiveris et al., 2014). A path of n nodes takes about
    log n iterations. Neighbours are aggregated to their minimum before each shuffle to avoid skew from
    high-degree nodes.
    """
    num_partitions = max(1, math.ceil(input_edges.count() / _LINKS_PER_TASK))
    edges = materialize(
        input_edges.repartition(num_partitions)
        .mapInArrow(_contract_local_components, "node bigint, root bigint")
        .filter("node != root")
    )
    changed = num_partitions > 1
    while changed:
        large_star = lookup(
            edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), ["root"]
        ).selectExpr(
            "node", "coalesce(lowest, root) as root", "lowest is not null as moved"
        )
        small_star = lookup(
            large_star, _min_root_per_node(large_star), ["node"]
        ).selectExpr(
            "if(root = lowest, node, root) as node",
            "lowest as root",
            "moved or root != lowest as moved",
        )
        deduplicated = small_star.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        edges, changed = materialize_and_count(deduplicated, F.col("moved"))
        edges = edges.drop("moved")
    return edges


def with_root(docs: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
    """Add the component root of each ``doc_id`` as ``output_col``, given ``roots`` from :func:`find_component_roots`."""
    joined = lookup(docs, roots.withColumnRenamed("node", "doc_id"), ["doc_id"])
    return joined.withColumn(output_col, F.coalesce("root", "doc_id")).drop("root")


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        yield pa.record_batch(
            [*find_local_components(pa.Table.from_batches(edge_batches))],
            ["node", "root"],
        )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
