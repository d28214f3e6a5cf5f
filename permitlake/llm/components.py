"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of ``edges`` (columns a, b of one orderable type) with the smallest node
    it is connected to: columns node, component.

    Alternates two steps until nothing changes: every node points its larger neighbours, then its
    smaller ones, at the smallest node it sees. Paths shorten by about half each time, so the number
    of passes grows with the logarithm of the longest path. A hub with very many neighbours costs
    one partially aggregated minimum and a join that Spark can split. Self-loops, repeated edges and
    NULL ends are allowed; a NULL end makes no edge. Each pass is written to the checkpoint folder.
    """
    edges = materialize(edges.where("a is not null and b is not null").selectExpr(
        "greatest(a, b) a", "least(a, b) b").distinct())
    nodes = edges.selectExpr("a node").union(edges.selectExpr("b node")).distinct()
    links = edges.where("a <> b")
    state = None
    while True:
        both = links.union(links.selectExpr("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        large = both.where("b > a").join(least, "a").selectExpr("b a", "m b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = materialize(small.selectExpr("b a", "m b").union(least.selectExpr("a", "m b"))
                            .where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links.selectExpr("a node", "b component"), "node", "left").selectExpr(
        "node", "coalesce(component, node) component")
