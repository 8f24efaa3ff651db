"""Connected components of a link table, as repeated joins and aggregates.

Alternates two steps that hang every node on the smallest node it knows of:
first the larger neighbours of each node, then the smaller ones. Links shrink
to stars around the smallest node of each component in a number of steps that
grows with the logarithm of the component's size. No component is ever held in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.sources.tables import materialize

def _hang_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours with the smallest node in its reach."""
    ways = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = ways.groupBy("a").agg(F.min("b").alias("low"))
    low = low.select("a", F.least("a", "low").alias("low"))
    return ways.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours with the smallest of these."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``component``) per node that has a link.

    ``links`` holds two columns of one orderable type; direction, repeats,
    nulls and links of a node with itself do not matter. ``component`` is the
    smallest node that can be reached.
    """
    first, second = links.columns
    pairs = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links = materialize(pairs.filter(F.col(first).isNotNull() & F.col(second).isNotNull() & F.expr("a > b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            roots = links.select(F.col("b").alias("node")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component"))
            )
        seen = state
        links = materialize(_hang_smaller(_hang_larger(links)), "links")
