"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Chains
    shrink to stars in a number of rounds that grows with the logarithm of
    their length.  Each round works by sums and joins per node, so Spark can
    split the links of a node that has very many, and is written to a folder of
    its own in ``work_dir``, so that a lost executor repeats one round at most.
    """
    rounds = count()

    def written(edges: DataFrame) -> DataFrame:
        path = f"{work_dir}/round-{next(rounds)}"
        edges.write.parquet(path)
        return edges.sparkSession.read.schema(edges.schema).parquet(path)

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links = written(links)
    before, now = None, state(links)
    while now != before and now[0]:
        both = links.union(links.select("b", "a"))
        larger = (smallest(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
                  .distinct())
        known = smallest(larger)
        links = written(known.select("a", F.col("low").alias("b")).union(known.filter("b != low").select("b", "low"))
                        .distinct())
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
