"""Graph traversal to any depth in a logarithmic number of joins.

Every iteration is materialized to shared storage. This truncates the lineage and gives the next iteration's joins
accurate size statistics instead of estimates that compound across iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from churnhouse.operators.joins import lookup_join
from churnhouse.scratch import materialize


def resolve_chain_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node to the root of its chain using pointer jumping.

    Every iteration replaces a node's target with its target's target, which doubles the distance covered.

    Args:
        edges: One row per `node`, with the `target` it points to. A root is a target that never appears as a `node`.

    Returns:
        `node`, its root as `target`, and `hops`. The last two are null if the chain leads into a cycle.
    """
    chains = materialize(
        edges.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    unresolved_count = chains.count()
    while unresolved_count:
        next_hops = chains.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        # Iteration stops once the longest chain is resolved, so hop counts within a cycle cannot overflow.
        chains = materialize(
            lookup_join(chains, next_hops, ["target"], spread_by=["node"]).selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        )
        previous_count = unresolved_count
        unresolved_count = chains.filter("NOT ended").count()
        if unresolved_count == previous_count:
            break
    return chains.selectExpr(
        "node", "IF(ended, target, NULL) AS target", "IF(ended, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges `a`, `b`.

    Every iteration contracts each node into its smallest neighbour and keeps only the edges between different
    components, so the graph shrinks geometrically.

    Returns:
        `node` and `root`, the smallest node in its component. Roots themselves have no row.
    """
    merges = edges.selectExpr("a AS node", "b AS target").limit(0)
    edges = _canonicalize_edges(edges)
    iterations = 0
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("target"))
        roots = resolve_chain_roots(parents).drop("hops")
        merges = merges.union(roots)
        relabelled = edges
        for src, dst in (("a", "b"), ("b", "a")):
            joined = lookup_join(
                relabelled,
                roots.withColumnRenamed("node", src),
                [src],
                spread_by=[dst],
                probe=edges,
            )
            relabelled = joined.withColumn(f"new_{src}", coalesce("target", src)).drop(
                "target"
            )
        edges = _canonicalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
        iterations += 1
    return (resolve_chain_roots(merges) if iterations > 1 else merges).selectExpr(
        "node", "target AS root"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    return materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
