"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.operators.channels import eligible_sales
from storepulse.sources.star import Star
from storepulse.sources.tables import materialize

PAIRS_PER_TASK = 1_000_000


def cross_sell_companions(star: Star, cfg: KpiConfig = DEFAULT_CONFIG, top: int = 10) -> DataFrame:
    """The ``top`` products most often on a ticket with each product.

    ``confidence`` is the share of the product's tickets that hold the companion,
    ``lift`` how many times that exceeds the companion's share of all tickets. Ties go
    to the smaller companion id. A ticket is a set of products, however many lines it
    has, so a pair is formed once per ticket. The number of pairs sets the number of
    tasks that form and sum them, so a task's share does not grow with the sales.
    """
    baskets = materialize(
        eligible_sales(star, cfg)
        .groupBy("customer_id", "transaction_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products")),
        "baskets",
    )
    size = F.size("products").cast("long")
    all_tickets, all_pairs = baskets.agg(F.count("*"), F.coalesce(F.sum(size * (size - 1) / 2), F.lit(0)).cast("long")).first()
    tickets = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("tickets"))
    others = F.slice("products", F.col("pos") + 2, F.size("products"))
    pairs = (
        baskets.where(F.size("products") > 1)
        .select("products", F.posexplode("products").alias("pos", "first"))
        .select("first", F.explode(others).alias("second"))
        .repartition(1 + all_pairs // PAIRS_PER_TASK, "first", "second")
        .groupBy("first", "second")
        .agg(F.count("*").alias("tickets_together"))
    )
    both_ways = F.array(
        F.struct(F.col("first").alias("product_id"), F.col("second").alias("companion_id")),
        F.struct(F.col("second").alias("product_id"), F.col("first").alias("companion_id")),
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("tickets_together"), "companion_id")
    best = (
        pairs.select("tickets_together", F.inline(both_ways))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
    )
    of_companion = tickets.select(F.col("product_id").alias("companion_id"), F.col("tickets").alias("companion_tickets"))
    together = F.col("tickets_together").cast("double")
    return (
        best.join(tickets, "product_id")
        .join(of_companion, "companion_id")
        .select(
            "product_id",
            "rank",
            "companion_id",
            "tickets_together",
            (together / F.col("tickets")).alias("confidence"),
            # Written so that both directions of a pair give the same number.
            (together * all_tickets / (F.col("tickets").cast("double") * F.col("companion_tickets"))).alias("lift"),
        )
    )
