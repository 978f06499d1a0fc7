"""Cycle-safe traversals of parent-child hierarchies and bill-of-materials graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.operators.grouping import aggregate_by_key, stack
from depotline.sources.scratch import materialize_with_count, materialize_with_metrics


def get_ancestors(nodes: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Pair each node of a lookup hierarchy with itself and its ancestors, as ``ancestor_id``."""
    links = nodes.select(
        F.col(key_col).alias("node"), F.col(parent_col).alias("parent")
    )
    ancestors = nodes.sparkSession.sql(
        """
        WITH RECURSIVE walk(node, reached, next, visited) MAX RECURSION LEVEL 100000 AS (
            SELECT node, node, parent, array(node) FROM {links}
            UNION ALL
            SELECT walk.node, up.node, up.parent, concat(visited, array(up.node))
            FROM walk JOIN {links} AS up ON up.node = walk.next
            WHERE NOT array_contains(visited, up.node)
        )
        SELECT node, reached FROM walk
        """,
        links=links,
    )
    return ancestors.toDF(key_col, "ancestor_id")


def compute_heights(
    edges: DataFrame, parent_col: str, child_col: str
) -> tuple[DataFrame, int]:
    """Return each parent's ``height`` (its longest outgoing path length) and the maximum height.

    The height is null for a node that is on a cycle or can reach one. Each iteration prunes the
    edges that point to leaf nodes, so a node's height is the number of iterations in which it
    still has an edge. Edges that are never pruned lead into cycles.
    """
    remaining = edges.select(parent_col, child_col)
    edge_count = edges.count()
    level_dfs = []
    while True:
        inner_nodes = aggregate_by_key(remaining, [parent_col]).withColumnRenamed(
            parent_col, child_col
        )
        inner_edges, inner_count = materialize_with_count(
            remaining.join(inner_nodes, child_col, "left_semi")
        )
        if inner_count == edge_count:
            break
        level_dfs.append(
            remaining.select(parent_col, F.lit(len(level_dfs) + 1).alias("height"))
        )
        remaining, edge_count = inner_edges, inner_count

    cyclic_nodes = remaining.select(parent_col, F.lit(None).cast("int").alias("height"))
    height = F.when(F.every(F.col("height").isNotNull()), F.max("height"))
    nodes = (
        stack([*level_dfs, cyclic_nodes])
        .groupBy(parent_col)
        .agg(height.alias("height"))
    )
    heights, metrics = materialize_with_metrics(nodes, greatest=F.max("height"))
    return heights, metrics["greatest"] or 0
