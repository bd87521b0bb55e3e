"""Connected components of a large graph, as a loop of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyflow.llm.tables import kept


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node among them and itself.

    ``larger``: all larger neighbours; otherwise the node and its smaller neighbours.
    """
    both = links if not larger else links.union(links.select("b", "a"))
    # a is the node. In links a > b, so without the mirrored rows b are its smaller neighbours.
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    near = both.join(least, "a")
    if larger:
        return near.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return near.filter(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node can reach.

    ``links`` has two integer columns ``a, b`` without nulls.  Every round turns the graph
    into flatter stars around its smallest nodes and writes it to the checkpoint folder;
    the loop ends when a round changes nothing.  The number of rounds grows with the
    logarithm of the longest chain, and no round has more links than the input.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = kept(links.distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now
        links = kept(_star(_star(links, larger=True).distinct(), larger=False).distinct(), "links")
