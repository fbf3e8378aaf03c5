"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.store import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with a node of its component: node, root.

    Each round sends every node to the neighbour (or itself) that comes first in a random order of
    that round, and merges the nodes so joined. That removes a fixed share of the nodes on average,
    whatever the graph's shape, so the rounds grow with the logarithm of its size. Sides are
    aggregated before they are joined, so a node with very many links needs no task of its own. Merges
    hold a row for each node, so they are never broadcast, however small their files are.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "edges")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("draw"), F.col(c).alias("node"))
        to = written(
            edges.groupBy("a").agg(F.min(order("b")).alias("best"))
            .select(F.col("a").alias("old"), F.least(F.col("best"), order("a"))["node"].alias("new")),
            "merges",
        ).hint("merge")
        labels = written(
            labels.join(to, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root")),
            "labels",
        )
        edges = edges.join(to, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        edges = edges.join(to, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
        edges = written(edges.filter("a <> b").distinct(), "edges")
    return labels
