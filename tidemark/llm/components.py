"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``, hashed ids).

    In each round every node joins its smallest neighbour and the edges are
    drawn between those. With hashed ids about half of the nodes are left each
    time, so the rounds grow with the logarithm of the longest path.
    """
    edges = stored(edges.where("a != b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "component-step")
        rounds.append(step)
        edges = stored(
            edges.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b")
            .where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0].toDF("node", "component")
    for step in rounds[1:]:
        found = (found.join(step.toDF("component", "to"), "component", "left")
                 .select("node", F.coalesce("to", "component").alias("component")))
    return stored(found, "components")
