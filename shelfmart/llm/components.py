"""Connected components of a graph by repeated shuffles, for graphs larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.storage import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or else its smaller) neighbours to the least of its neighbourhood."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    if larger:
        tied = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")
    else:
        tied = both.join(least, "a").select(F.col("least").alias("a"), "b").union(least.select(F.col("least"), "a"))
    return tied.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected ``edges`` (a, b) with the least node of its component.

    Returns doc_id and class_id for the nodes that have an edge. Each round ties neighbours to the
    least node known to them, first the larger and then the smaller ones, until every component is a
    star. The rounds grow with the logarithm of the longest path. A node with very many edges is
    aggregated before the shuffle, and adaptive execution can split its join.
    """
    edges = saved(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "edges")
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return edges.select(F.col("b").alias("doc_id"), F.col("a").alias("class_id")).union(
                edges.select("a", "a").distinct())
        state = mark
        edges = saved(_stars(saved(_stars(edges, larger=True), "edges"), larger=False), "edges")
