"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papersift.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; nodes share a root when a path joins them.

    In each step every node points at the neighbour (or itself) with the smallest pseudo-random
    priority, and links are rewritten between the nodes pointed at. That shrinks chains and stars
    alike by a constant factor, so the steps grow with the logarithm of the largest component. Only
    sums and equi-joins run over the links: a node with very many links is combined before the
    shuffle, and its join partition can be split. Nulls and self-links are ignored.
    """
    edges = links.select("a", "b").where("a <> b")
    hops: list[DataFrame] = []
    for step in count():
        edges = materialise(edges.distinct(), "links")
        if edges.isEmpty():
            break
        both = edges.union(edges.select("b", "a"))
        priority = lambda c: F.struct(F.xxhash64(F.lit(step), F.col(c)).alias("p"), F.col(c).alias("n"))
        nearest = both.groupBy("a").agg(F.min(priority("b")).alias("best"))
        hop = materialise(
            nearest.select(F.col("a").alias("node"), F.least("best", priority("a"))["n"].alias("root")), "hops"
        )
        hops.append(hop)
        edges = (
            edges.join(hop.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(hop.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
        )
    if not hops:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    labels = hops[0]
    for hop in hops[1:]:
        onward = hop.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = labels.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return labels
