"""First-season profile of new customers.

A customer of the main base is *qualifying* when any single ticket bought in
the season of their first purchase is worth at least the threshold; a later
return does not undo it. The first-season profile then sums that season's
lines at main stores with known products, leaving out lines whose loyalty
code is the highest code of a shared card. Customers keep a profile row only
when its total revenue is positive; they are the valid new customers.

Joins follow the size of their sides: parts of a dimension are broadcast
when the whole dimension passes a row check (``Star.broadcast_from``) and
are otherwise joined by shuffle, with the fact pre-aggregated to ticket
level first so that one heavy customer cannot hold up a task. Sides derived
from the fact (card screen, profiles) are left to adaptive execution, which
broadcasts them once their real size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.labels import channel_label, family_segment as family_letters
from storepulse.operators.channels import FACT_COLUMNS
from storepulse.sources.star import Star

MONEY = "decimal(28,2)"


def card_duplicates(cards: DataFrame) -> DataFrame:
    """Card numbers on more than one row, with the highest code and the row count.

    Card numbers are compared exactly and all NULL numbers form one group, so
    one code listed twice on its own card is flagged too.
    """
    return (
        cards.groupBy("card_number")
        .agg(F.max("customer_id").alias("dedupe_id"), F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def customer_seasons(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Main-source customers whose first purchase falls in a season from the floor on.

    Columns ``customer_id, first_purchase_date_key, first_season_id``.
    """
    seasons = star.dates.where(F.col("season_id") >= cfg.earliest_first_season).select(
        F.col("date_key").alias("first_purchase_date_key"), F.col("season_id").alias("first_season_id")
    )
    return (
        star.customers.where((F.col("customer_id") > 0) & (F.col("data_source") == F.lit(cfg.main_source)))
        .select("customer_id", "first_purchase_date_key")
        .join(star.broadcast_from("dates", seasons), "first_purchase_date_key")
        .select("customer_id", "first_purchase_date_key", "first_season_id")
    )


def _season_days(star: Star, cfg: KpiConfig) -> DataFrame:
    return star.dates.where(F.col("season_id") >= cfg.earliest_first_season).select(
        F.col("date_key").alias("transaction_date_key"), "season_id"
    )


def _season_match(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    return lines.join(seasons.withColumn("season_id", F.col("first_season_id")), ["customer_id", "season_id"])


def first_season_tickets(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Net total of each ticket in the season of the customer's first purchase.

    All copies of a line count; quantity sign, line source, store and product
    do not matter. One row per (customer_id, transaction_id).
    """
    lines = star.sales.where(F.col("customer_id") > 0).select(
        "customer_id", "transaction_id", "transaction_date_key", "net_amount"
    )
    lines = lines.join(star.broadcast_from("dates", _season_days(star, cfg)), "transaction_date_key")
    seasons = customer_seasons(star, cfg)
    keys = ["customer_id", "transaction_id", "first_purchase_date_key", "first_season_id"]
    per_ticket = lines.groupBy("customer_id", "transaction_id", "season_id").agg(F.sum("net_amount").alias("net_total"))
    tickets = _season_match(per_ticket, star.broadcast_from("customers", seasons))
    return tickets.select(*keys, "net_total")


def new_customer_first_ticket(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Value and channel of each validated new customer's first ticket, and its largest one.

    Tickets of the first season are taken by day, then number; those that only
    return goods are passed over. A customer with no other has NULLs.
    """
    amount, online = F.col("net_amount"), F.col("store_id").startswith(cfg.first_season_online_prefix)
    lines = star.sales.where(F.col("customer_id") > 0).join(
        star.broadcast_from("dates", _season_days(star, cfg)), "transaction_date_key"
    )
    per_ticket = lines.groupBy("customer_id", "transaction_id", "season_id").agg(
        F.min("transaction_date_key").alias("ticket_date_key"),
        F.sum("net_amount").alias("net_total"),
        F.sum(F.when(online, amount).otherwise(0)).alias("online"),
        F.sum(F.when(online, 0).otherwise(amount)).alias("offline"),
        F.coalesce(F.max(F.col("quantity") > 0), F.lit(False)).alias("bought"),
    )
    first = F.struct("ticket_date_key", "transaction_id", "net_total", "online", "offline")
    per_customer = (
        _season_match(per_ticket, star.broadcast_from("customers", customer_seasons(star, cfg)))
        .groupBy("customer_id")
        .agg(F.min(F.when(F.col("bought"), first)).alias("first"), F.max("net_total").alias("largest_net_total"))
    )
    valid = first_season_activity(star, cfg).select("customer_id").distinct()
    return per_customer.join(valid, "customer_id", "left_semi").select(
        "customer_id",
        "first.transaction_id",
        "first.ticket_date_key",
        "first.net_total",
        channel_label(F.col("first.online"), F.col("first.offline")).alias("channel"),
        "largest_net_total",
    )


def qualifying_new_customers(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct customers with at least one first-season ticket at or above the threshold."""
    return (
        first_season_tickets(star, cfg)
        .where(F.col("net_total") >= F.lit(cfg.min_first_ticket))
        .select("customer_id")
        .distinct()
    )


def first_season_candidates(
    star: Star, cfg: KpiConfig = DEFAULT_CONFIG, qualified_only: bool = True
) -> DataFrame:
    """First-season lines of qualifying customers at main stores with known products.

    Everything of the first-season rule except the shared-card screen. Adds
    ``first_purchase_date_key``, ``first_season_id``, ``department_code`` and
    ``category_age_desc``. With ``qualified_only=False`` the lines of every
    main-source customer are kept, for profiles kept up to date before the
    customer qualifies.
    """
    main_stores = star.stores.where(F.col("data_source") == F.lit(cfg.main_source)).select("store_id")
    products = star.products.select("product_id", "department_code", "category_age_desc")
    lines = star.sales.where(F.col("customer_id") > 0).join(
        star.broadcast_from("dates", _season_days(star, cfg)), "transaction_date_key"
    )
    if not qualified_only:
        lines = lines.join(star.broadcast_from("stores", main_stores), "store_id", "left_semi")
    lines = _season_match(lines, star.broadcast_from("customers", customer_seasons(star, cfg)))
    if qualified_only:
        # Few lines are left here. Tickets are summed over all their stores and
        # products, so qualification comes before the choice of those.
        ticket = F.sum("net_amount").over(Window.partitionBy("customer_id", "transaction_id", "season_id"))
        best = F.max("_ticket").over(Window.partitionBy("customer_id"))
        lines = (
            lines.repartition("customer_id")
            .withColumn("_ticket", ticket)
            .withColumn("_best", best)
            .where(F.col("_best") >= F.lit(cfg.min_first_ticket))
            .join(star.broadcast_from("stores", main_stores), "store_id", "left_semi")
        )
    lines = lines.join(star.broadcast_from("products", products), "product_id")
    return lines.select(
        *FACT_COLUMNS,
        "first_purchase_date_key",
        "first_season_id",
        "department_code",
        "category_age_desc",
    )


def _dedupe_ids(star: Star) -> DataFrame:
    return card_duplicates(star.cards).select(F.col("dedupe_id").alias("customer_code")).distinct()


def first_season_lines(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-season candidates minus lines whose code is a shared card's highest code.

    A NULL code never matches and is kept. Keeps ``first_purchase_date_key``.
    """
    return first_season_candidates(star, cfg).join(_dedupe_ids(star), "customer_code", "left_anti")


def first_season_sales(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """The counted first-season lines: ten fact columns plus season and product fields."""
    return first_season_lines(star, cfg).select(
        *FACT_COLUMNS, "first_season_id", "department_code", "category_age_desc"
    )


def card_exclusion_impact(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-season lines and revenue removed by the shared-card screen, per code and customer."""
    removed = first_season_candidates(star, cfg).join(_dedupe_ids(star), "customer_code", "left_semi")
    return removed.groupBy(F.col("customer_code").alias("dedupe_id"), "customer_id").agg(
        F.count(F.lit(1)).alias("removed_lines"),
        F.sum("net_amount").cast(MONEY).alias("removed_revenue"),
    )


def first_season_activity(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-season profile per (customer_id, customer_code), kept when revenue is positive.

    A NULL code is its own group, so a customer with two codes gets two rows.
    Online revenue is that of store codes starting with
    ``cfg.first_season_online_prefix``.
    """
    amount = F.col("net_amount")

    def part(cond):
        return F.sum(F.when(cond, amount).otherwise(0)).alias

    online = F.col("store_id").startswith(cfg.first_season_online_prefix)
    dept = F.col("department_code")
    return (
        first_season_lines(star, cfg)
        .groupBy("customer_id", "customer_code", "first_purchase_date_key", "first_season_id")
        .agg(
            F.min("transaction_date_key").alias("first_season_purchase_key"),
            F.max("transaction_date_key").alias("last_season_purchase_key"),
            F.sum(amount).alias("first_season_revenue"),
            part(online)("revenue_online"),
            part(~online)("revenue_offline"),
            part(F.col("category_age_desc").contains(cfg.baby_marker))("baby_revenue"),
            part(dept == F.lit(cfg.kids_department))("kids_revenue"),
            part(dept == F.lit(cfg.womens_department))("womens_revenue"),
            part(dept == F.lit(cfg.mens_department))("mens_revenue"),
        )
        .where(F.col("first_season_revenue") > 0)
        .select(
            "customer_id",
            "customer_code",
            "first_purchase_date_key",
            F.col("first_season_id").alias("first_purchase_season"),
            "first_season_purchase_key",
            "last_season_purchase_key",
            "first_season_revenue",
            "revenue_online",
            "revenue_offline",
            "baby_revenue",
            "kids_revenue",
            "womens_revenue",
            "mens_revenue",
        )
    )


def with_segments(activity: DataFrame) -> DataFrame:
    """Adds ``family_segment`` and ``omni_segment`` to first-season activity rows."""
    return activity.withColumns(
        {
            "family_segment": family_letters(
                F.col("kids_revenue"), F.col("womens_revenue"), F.col("mens_revenue")
            ),
            "omni_segment": channel_label(F.col("revenue_online"), F.col("revenue_offline")),
        }
    )


def family_segment(activity: DataFrame) -> DataFrame:
    """Departments (K, W, M, in that order) with positive first-season revenue, or NULL."""
    return with_segments(activity).select("customer_id", "customer_code", "family_segment")


def omni_segment(activity: DataFrame) -> DataFrame:
    """First-season channel: Omni, Online, Offline, or NULL when neither side is positive."""
    return with_segments(activity).select("customer_id", "customer_code", "omni_segment")


def valid_new_customers(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every dimension customer with its first-season profile and valid-new flag.

    One row per dimension customer without a profile and one per profile row
    otherwise (two codes give two rows, so ``customer_id`` is not a key).
    """
    profile = with_segments(first_season_activity(star, cfg)).select(
        "customer_id",
        "first_purchase_season",
        "first_season_purchase_key",
        "first_season_revenue",
        "family_segment",
        "omni_segment",
        "baby_revenue",
        F.lit(1).alias("_valid"),
    )
    return star.customers.select("customer_id", "first_purchase_date").join(
        profile, "customer_id", "left"
    ).select(
        "customer_id",
        "first_purchase_date",
        "first_purchase_season",
        "first_season_purchase_key",
        "first_season_revenue",
        "family_segment",
        "omni_segment",
        "baby_revenue",
        F.coalesce(F.col("_valid"), F.lit(0)).alias("is_valid_new_customer"),
    )


def new_customer_mix(valid: DataFrame) -> DataFrame:
    """Validated new customers and first-season revenue by season and segments.

    NULL segments form their own groups; a two-code customer adds both rows'
    revenue and may count in two groups.
    """
    return (
        valid.where(F.col("is_valid_new_customer") == 1)
        .groupBy("first_purchase_season", "family_segment", "omni_segment")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("first_season_revenue").cast(MONEY).alias("first_season_revenue"),
            F.sum("baby_revenue").cast(MONEY).alias("baby_revenue"),
        )
    )
