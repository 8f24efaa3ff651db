"""Households: customers who share a loyalty card or code, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.components import connected_components


def _node(column: str, kind: int) -> Column:
    """Customers are even nodes and codes odd ones."""
    return F.col(column) * 2 + kind


def household_groups(sales: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per customer of ``sales``: ``household_id``, its smallest customer, and ``members``.

    A customer holds the codes on its lines, a code the cards listed with it
    (``cards.customer_id`` is a code); who shares one belongs together, through any
    number of steps. NULL codes and cards link nobody, nor do customer ids below 1.
    """
    lines = sales.where(F.col("customer_id") > 0).select("customer_id", "customer_code").distinct()
    held = lines.select(_node("customer_id", 0).alias("a"), _node("customer_code", 1).alias("b"))
    listed = cards.where(F.col("card_number").isNotNull()).select("card_number", F.col("customer_id").alias("code")).distinct()
    # Every code of a card is linked with the smallest one; all pairs would say the same.
    firsts = listed.groupBy("card_number").agg(F.min("code").alias("first"))
    shared = listed.join(firsts, "card_number").where("code > first").select(_node("code", 1), _node("first", 1))
    groups = connected_components(held.union(shared))
    people = lines.select("customer_id").distinct().withColumn("node", _node("customer_id", 0)).join(groups, "node", "left")
    people = people.select("customer_id", F.coalesce("component", "node").alias("component"))
    sizes = people.groupBy("component").agg(F.min("customer_id").alias("household_id"), F.count("*").alias("members"))
    return people.join(sizes, "component").select("customer_id", "household_id", "members")
