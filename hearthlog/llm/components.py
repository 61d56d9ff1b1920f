"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.staging import staged


def _lowest(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("node").agg(F.min("root").alias("low")), "node")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (columns a, b), the root being the
    smallest node that can be reached. Roots themselves have no row.

    Each round hangs the larger neighbours of a node on its smallest neighbour,
    then the smaller ones, until every component is a star around its root. The
    number of rounds grows with the logarithm of the longest path. Links with a
    null end or between a node and itself are ignored.
    """
    stars = staged(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where("node > root and a is not null and b is not null").distinct(),
        "links",
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen or not state[0]:
            return stars
        seen = state
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = _lowest(both).where("root > node").select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
        small = _lowest(large.distinct())
        stars = staged(
            small.select("node", F.col("low").alias("root"))
            .union(small.where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root")))
            .distinct(),
            "links",
        )
