"""Connected components of a graph of links, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of `links` (long columns `a`, `b`) the smallest node it is connected with.

    Returns one row per node that has a link: `node`, `component`. Each step hangs a node's larger
    neighbours, then its smaller ones, under its smallest neighbour, until nothing moves. Links never
    grow in number, a component of n nodes takes about log n steps, and every step is checkpointed in
    the shared folder. A null end or a link of a node to itself says nothing and is left out."""
    shared_dir(links.sparkSession)
    links = (
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(links)
    while state[0]:
        links = _hang_smaller(_hang_larger(links)).checkpoint()
        now = _fingerprint(links)
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.hash("u", "v"))).first()
    return tuple(row)
