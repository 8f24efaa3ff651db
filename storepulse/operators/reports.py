"""Ticket, daily and store reports over the counted lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import Stretches, windows
from storepulse.functions.money import cents, from_cents
from storepulse.operators.channels import eligible_sales, explode_windows
from storepulse.operators.cohorts import ratio
from storepulse.sources.star import Star

MONEY = "decimal(28,2)"


def ticket_summary(lines: DataFrame) -> DataFrame:
    """One row per ticket (customer_id, transaction_id) of counted lines.

    First and last day, lines (each copy), items, revenue and online revenue.
    """
    amount = F.col("net_amount")
    return lines.groupBy("customer_id", "transaction_id").agg(
        F.min("date_value").alias("first_date"),
        F.max("date_value").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("items"),
        F.sum(amount).alias("revenue"),
        F.sum(F.when(F.col("is_online"), amount).otherwise(0)).alias("online_revenue"),
    )


def daily_revenue_by_channel(lines: DataFrame) -> DataFrame:
    """Online and offline revenue, tickets, items and buyers per day.

    Lines are first reduced per (day, customer, ticket), so the day totals
    are sums over tickets and one busy day is spread over many tasks.
    """
    amount = cents(F.col("net_amount"))
    per_ticket = lines.groupBy("date_value", "customer_id", "transaction_id").agg(
        F.sum(F.when(F.col("is_online"), amount).otherwise(0)).alias("online"),
        F.sum(F.when(~F.col("is_online"), amount).otherwise(0)).alias("offline"),
        F.sum("quantity").alias("items"),
    )
    return per_ticket.groupBy("date_value").agg(
        from_cents(F.sum("online")).alias("online_revenue"),
        from_cents(F.sum("offline")).alias("offline_revenue"),
        F.count(F.lit(1)).alias("tickets"),
        F.sum("items").cast("bigint").alias("items"),
        F.count_distinct("customer_id").alias("customers"),
    )


def store_channel_revenue(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue, tickets, items and buyers per store in each regular window of ``as_of``."""
    ws = [w for w in windows(as_of, cfg) if w.scope == "regular"]
    lo, hi = min(w.start for w in ws), max(w.end for w in ws)
    stretches = Stretches([(w.start, w.end) for w in ws])
    sums = (
        eligible_sales(star, cfg, between=(lo, hi))
        .groupBy("store_id", "customer_id", "transaction_id", stretches.of(F.col("date_value")).alias("stretch"))
        .agg(
            F.max("is_online").alias("is_online"),
            F.sum("net_amount").alias("revenue"),
            F.sum("quantity").alias("items"),
        )
    )
    per_ticket = (
        explode_windows(sums, ws, stretches)
        .groupBy("store_id", "period", "year", "customer_id", "transaction_id")
        .agg(
            F.max("is_online").alias("is_online"),
            F.sum("revenue").alias("revenue"),
            F.sum("items").alias("items"),
        )
    )
    return per_ticket.groupBy("store_id", "period", "year").agg(
        F.max("is_online").alias("is_online"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("tickets"),
        F.sum("items").cast("bigint").alias("items"),
        F.count_distinct("customer_id").alias("customers"),
    )


def product_mix(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue, items and revenue per item by department and age band in each regular window.

    Lines are summed per product before the products are looked up; unknown
    products form a group of their own, with NULL as department and age band.
    """
    ws = [w for w in windows(as_of, cfg) if w.scope == "regular"]
    stretches = Stretches([(w.start, w.end) for w in ws])
    per_product = (
        eligible_sales(star, cfg, between=(min(w.start for w in ws), max(w.end for w in ws)))
        .groupBy("product_id", stretches.of(F.col("date_value")).alias("stretch"))
        .agg(F.sum(cents(F.col("net_amount"))).alias("cents"), F.sum("quantity").alias("items"))
    )
    products = star.products.select("product_id", "department_code", "category_age_desc")
    mix = (
        explode_windows(per_product.join(star.broadcast_from("products", products), "product_id", "left"), ws, stretches)
        .groupBy("period", "year", "department_code", "category_age_desc")
        .agg(from_cents(F.sum("cents")).alias("revenue"), F.sum("items").alias("items"))
    )
    return mix.select(
        "*",
        ratio(F.col("revenue"), F.col("items")).alias("revenue_per_item"),
        ratio(F.col("items"), F.sum("items").over(Window.partitionBy("period", "year"))).alias("item_share"),
    )
