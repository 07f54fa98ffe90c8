"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Every round is a
pair of aggregations and joins over the edge list, needs O(log^2 n) rounds, and
never gathers a component in one task. Each round's edges are checkpointed to
the session's reliable checkpoint folder, so the lineage stays short and a lost
executor costs one round at most. Rounds join by shuffling: a round has many joins,
and the edges that each would broadcast add up in the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _normalized(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, without loops or repeats."""
    return pairs.where(F.col("x") != F.col("y")).select(
        F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges)
    m = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalized(nb.join(m.hint("merge"), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("x"), F.col("m").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = nb.groupBy("u").agg(F.min("v").alias("m"))
    spokes = nb.join(m.hint("merge"), "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    centre = m.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return _normalized(spokes.unionByName(centre))


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two edge lists without repeats are equal."""
    sides = a.select("a", "b", F.lit(1).alias("n")).unionByName(b.select("a", "b", F.lit(-1).alias("n")))
    return sides.groupBy("a", "b").agg(F.sum("n").alias("n")).where("n <> 0").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b`` of
    the same type. Returns (node, component). Raises if the rounds do not settle
    within ``max_rounds``.
    """
    checkpoint_dir(nodes.sparkSession)
    current = _normalized(edges.select(F.col("a").alias("x"), F.col("b").alias("y"))).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        if _same(current, nxt):
            break
        current = nxt
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    # Settled edges form stars: every node points at the smallest node of its component.
    parent = current.groupBy("a").agg(F.min("b").alias("component"))
    return nodes.distinct().join(parent.hint("merge"), nodes["node"] == parent["a"], "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
