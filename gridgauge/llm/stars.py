"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from gridgauge.llm.tables import Materializer, store
from gridgauge.operators.joins import splittable_join


def find_connected_components(
    input_edges: DataFrame, materialize: Materializer = store
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable over edges ``a``-``b``.

    Roots have no output row. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    Adjacency lists are never collected: the minimum neighbour is aggregated and joined back with a
    splittable join, so even a hub with a third of all edges is spread over many tasks. Steps that
    would not change any edge are skipped to avoid their shuffles.
    """
    edges = input_edges.filter(col("a") != col("b"))
    edges = edges.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    edges = materialize(edges.distinct())
    while any(violations := _count_star_violations(edges)):
        if violations.chains:
            edges = materialize(_large_star(edges))
        # Large-star preserves each node's number of edges to smaller nodes, so it adds no forks.
        if violations.forks:
            edges = materialize(_small_star(edges))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined_df = splittable_join(edges, min_neighbour_df, ["low"], "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined_df = splittable_join(edges, min_neighbour_df, ["high"])
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _count_star_violations(edges: DataFrame) -> Row:
    """Count the nodes that prevent a component from being a star centred on its smallest node.

    ``chains`` have both a smaller and a larger neighbour; ``forks`` have several smaller ones.
    """
    endpoints_df = edges.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, down, up)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("down").alias("down"), F.sum("up").alias("up")
    )
    return degrees_df.selectExpr(
        "count_if(down > 0 AND up > 0) AS chains", "count_if(down > 1) AS forks"
    ).first()
