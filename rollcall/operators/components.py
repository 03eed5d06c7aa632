"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the least of them: the larger ones, or the smaller ones and the node itself."""
    if larger:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    near = links.join(least, "a")
    if larger:
        found = near.where("b > a").select("b", "least")
    else:
        found = near.select("b", "least").union(least)
    return found.toDF("a", "b").where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that a chain of links leads to.

    ``links`` has two columns of nodes, in any order and as often as they like; nodes
    without a link to another are left out.  Every round links nodes to the least of
    their neighbours, which shortens chains about by half.  Each round is written, and
    nodes with many links are reduced before they are joined.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = written(links, "links")
    before = state(links)
    while True:
        links = written(_star(_star(links, larger=True), larger=False), "links")
        after = state(links)
        if after == before:
            least = links.select(F.col("b").alias("a"), "b").distinct()
            return links.union(least).toDF("node", "component")
        before = after
