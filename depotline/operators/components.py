"""Distributed connected components using the large-star/small-star algorithm.

Both steps redirect edges to smaller nodes while preserving connectivity, until every component is
a star centred on its smallest node (Kiveris et al., 2014). This converges in a logarithmic number
of iterations, even on long chains. Adjacency lists are never collected: each step is a per-node
minimum, partially aggregated before the shuffle, and a join that Spark can split on skewed nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.operators.grouping import aggregate_by_key
from depotline.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, its smallest reachable node.

    The smallest node of each component is omitted. Self-loops and edges with a null endpoint are
    ignored.
    """
    endpoints = [F.col(name) for name in edges.columns]
    edges = edges.filter(endpoints[0] != endpoints[1])
    edges = materialize(
        edges.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
    )
    while True:
        next_edges = _small_star(_large_star(edges))
        edges, metrics = materialize_with_metrics(next_edges, moved=F.count_if("moved"))
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["high"], least=F.min("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("low") == F.col("least")
    redirected_edges = edges.join(_get_min_neighbours(edges), "high").select(
        F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | ~is_min_neighbour).alias("moved"),
    )
    return redirected_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
