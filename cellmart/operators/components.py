"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of steps grows with the logarithm of a component's size, and the number of edges never grows. Each
step is an aggregation and a join, so no task holds a node's adjacency list in memory.

The joins are null-safe even though node ids are never null. This makes Spark shuffle both sides for the
join itself, which its skew join optimization requires when a high-degree node has a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.operators.joins import join_null_safe
from cellmart.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node id in its component.

    ``input_edges`` has two columns of node ids. The result has the columns ``node`` and ``component`` and
    omits the minimum node of each component.
    """
    src, dst = input_edges.columns
    edges = input_edges.filter(F.col(src) != F.col(dst))
    edges = edges.select(
        *alias_columns(high=F.greatest(src, dst), low=F.least(src, dst))
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.select(*alias_columns(node="high", component="low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbor, if smaller."""
    min_neighbors = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = join_null_safe(edges, min_neighbors, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of those neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_null_safe(edges, min_neighbors, ["high"])
        .select(*alias_columns(high=new_high, low="least"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("goes_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(down=F.sum("goes_down"), links=F.count("*"))
    )
    return degrees.filter((F.col("down") > 0) & (F.col("links") > 1)).isEmpty()
