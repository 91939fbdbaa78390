"""Connected components of an undirected graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from textwatch.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Columns (id, component) for every id that an edge (a, b) names.

    Each round, every vertex joins the neighbour (or itself) that comes first in an order which
    is drawn anew, and edges inside a merged vertex go. A constant share of the vertices goes
    each round, whatever the graph's shape; the rounds' mappings are then followed backwards.
    The component is one of its members' ids. Loops are ignored; an empty table has no components.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "graph")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda c: F.xxhash64(F.lit(len(rounds)), F.col(c))
        both = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(order("b").alias("rank"), F.col("b").alias("id")))
        parents = both.groupBy("a").agg(first.alias("best"))
        own = F.struct(order("a").alias("rank"), F.col("a").alias("id"))
        parents = stored(parents.select(F.col("a").alias("id"), F.least("best", own)["id"].alias("parent")), "graph")
        rounds.append(parents)
        edges = edges.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b").where("pa <> pb")
        edges = stored(edges.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "graph")
    if not rounds:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.toDF("parent", "root")
        found = rounds.pop().join(later, "parent", "left").select("id", F.coalesce("root", "parent").alias("parent"))
    return found.withColumnRenamed("parent", "component")
