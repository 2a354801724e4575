"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import stored


def _towards_smallest(links: DataFrame, among: DataFrame) -> DataFrame:
    """Link each neighbour in ``links`` (a, b) to the smallest of a and its neighbours in ``among``.

    The smallest ones are written first, since Spark splits a node with very many links only in joins of
    tables, not in those of an aggregate on the same key.
    """
    least = stored(among.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")), "least-neighbours")
    return links.join(least, links["a"] == least["of"]).select("b", F.least("a", "m").alias("m"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``) but the smallest of a component: ``node``, ``smallest``.

    Alternates two steps until nothing changes: nodes link their larger neighbours, then their
    smaller ones, to the smallest node that they know. Both keep components whole and turn
    each into a star in a few rounds, even a long chain. Links are written after each round.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_smallest(both.where("b > a"), both).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.distinct(), "links")
        least = stored(larger.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        seen = state
