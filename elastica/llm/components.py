"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elastica.llm.common import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Join every edge ``a - b`` with ``low``, the smallest of ``a`` and all its neighbours.

    The minima are written first: then both sides of the join are plain tables,
    and Spark can split a node with very many edges over several tasks.
    """
    lows = written(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "component-minima")
    return edges.join(lows, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for all nodes in ``edges`` (``a``, ``b``: long).

    The component is its smallest node. Alternates two steps until nothing
    changes: link larger neighbours of each node to its smallest neighbour, then
    link smaller ones. The number of edges never grows, and the number of
    passes grows with the logarithm of the longest path.
    """
    current = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    state = _state(current)
    while state[0]:
        both = current.union(current.select("b", "a"))
        large = _to_smallest(both).where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        linked = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low")).where("a <> b")
        current = written(linked.distinct(), "component-edges")
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
