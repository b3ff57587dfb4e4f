"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, and converges in few steps even for long chains. Between steps,
each partition's edges are contracted locally into stars, which eliminates most iterations.

Every edge points from a ``node`` to a ``parent`` with a smaller ID.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from gridgauge.operators.joins import splittable_join
from gridgauge.operators.tasks import register_pickle_by_value
from gridgauge.storage.workspace import materialize

register_pickle_by_value(__name__)

_MAX_BUFFERED_BATCHES = 200


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``, omitting that root node."""
    edges = pairs.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    while True:
        # Rebalancing co-locates a parent's edges unless there are too many for one partition.
        rebalanced = edges.hint("rebalance", "parent")
        edges = materialize(
            rebalanced.mapInArrow(_contract_partition_edges, edges.schema)
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    parent = coalesce("smallest", "parent").alias("parent")
    return splittable_join(edges, grandparents, ["parent"], "left").select(
        "node", parent
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    node = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = splittable_join(edges, _find_min_parents(edges), ["node"])
    return joined.select(node.alias("node"), col("smallest").alias("parent")).distinct()


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "end")
    is_unconverged = bool_or(col("role") == "node") & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars in bounded chunks, preserving connectivity."""
    while buffered_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        yield _contract_to_stars(pa.Table.from_batches(buffered_batches))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    node_ids = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    node, parent = (
        pc.index_in(edges[name], node_ids).to_numpy() for name in ("node", "parent")
    )

    root = np.arange(len(node_ids))
    while (root[node] != root[parent]).any():
        endpoint_roots = root[node], root[parent]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.record_batch(
        [node_ids.take(leaves), node_ids.take(root[leaves])], schema=edges.schema
    )
