"""Connected components of any edge table, in about a logarithmic number of rounds.

Every round lets each node follow its neighbour (or itself) of lowest priority, a
fixed hash of the node, and then contracts the graph: edges are renamed to the
nodes their ends follow, and loops and repeats go. Long chains and giant stars
both shrink by a constant factor a round at least, because priorities are spread
at random along a chain and a star's leaves all follow the star's best neighbour
within two rounds. The rounds' renamings are then undone from the smallest to the
largest, so no table is ever carried whole through all rounds.

Every table between rounds is stored (:func:`revhist.functions.lineage.stage`).
Skewed nodes are no trouble: minima are partially aggregated in every task, and the
renaming joins are plain inner joins whose hot partitions Spark splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.lineage import stage


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("p"), F.col(node).alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (its first two columns).

    ``component`` is the smallest node reachable from ``node``, itself included.
    Both columns have one type; edges with a null end are left out. A node with
    only a loop is a component of its own, and an empty table gives an empty one.
    """
    a, b = edges.columns[:2]
    known = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    current = stage(known.distinct(), "component-edges")
    rounds = []
    while not current.isEmpty():
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(_ranked("b")).alias("near"))
        follow = best.select(F.col("a").alias("node"), F.least(_ranked("a"), "near")["v"].alias("to"))
        follow = stage(follow, "component-steps")
        rounds.append(follow)
        left = follow.select(F.col("node").alias("a"), F.col("to").alias("x"))
        right = follow.select(F.col("node").alias("b"), F.col("to").alias("y"))
        moved = current.join(left, "a").join(right, "b").where("x <> y")
        current = stage(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "component-edges")
    if not rounds:
        return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = rounds.pop()
    roots = roots.select("node", F.col("to").alias("root"))
    for follow in reversed(rounds):
        later = roots.select(F.col("node").alias("to"), "root")
        roots = follow.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    roots = stage(roots, "component-roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
