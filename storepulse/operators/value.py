"""Customer value: segmentation scores, win-backs and the worth of acquisition cohorts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import add_months, fiscal_year_col
from storepulse.functions.labels import channel_label
from storepulse.functions.money import cents, from_cents
from storepulse.operators.acquisition import first_season_activity
from storepulse.operators.channels import eligible_sales
from storepulse.operators.cohorts import ratio
from storepulse.sources.star import Star
from storepulse.sources.tables import materialize

# Width of the value ranges over which customers are counted before they are ordered.
RANGE = 10_000


def fifth_bounds(values: DataFrame) -> dict[str, list[int]]:
    """For each ``measure``, the values above which customers leave the lowest 1 to 4 fifths.

    ``values`` has one row per customer and measure with a whole ``value``, higher
    being better. Equal values are counted together, then ranges of values, so no
    task orders all customers. The result is four numbers a measure.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("range", F.floor(F.col("value") / RANGE))
    upwards = Window.partitionBy("measure").orderBy("range")
    ranges = (
        counts.groupBy("measure", "range")
        .agg(F.sum("n").alias("in_range"))
        .select(
            "measure",
            "range",
            (F.sum("in_range").over(upwards) - F.col("in_range")).alias("below"),
            F.sum("in_range").over(Window.partitionBy("measure")).alias("total"),
        )
    )
    within = Window.partitionBy("measure", "range").orderBy("value")
    placed = counts.join(ranges, ["measure", "range"]).withColumn("up_to", F.col("below") + F.sum("n").over(within))
    bounds = placed.groupBy("measure").agg(
        F.array(
            *[F.min(F.when(F.col("up_to") * 5 >= F.col("total") * k, F.col("value"))) for k in range(1, 5)]
        ).alias("bounds")
    )
    return {r["measure"]: r["bounds"] for r in bounds.collect()}


def rfm_scores(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) of the last 12 months' buyers.

    A score is 1 plus the number of whole fifths of all buyers that are strictly
    worse, so customers with equal values share it.
    """
    lines = eligible_sales(star, cfg, between=(add_months(as_of, -12), as_of))
    per_ticket = lines.groupBy("customer_id", "transaction_id").agg(
        F.max("date_value").alias("last_day"), F.sum(cents(F.col("net_amount"))).alias("cents")
    )
    buyers = materialize(
        per_ticket.groupBy("customer_id").agg(
            F.date_diff(F.lit(as_of), F.max("last_day")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("cents").alias("cents"),
        ),
        "rfm_buyers",
    )
    better = {"r": -F.col("recency_days").cast("long"), "f": F.col("frequency"), "m": F.col("cents")}
    every = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in better.items()])
    bounds = fifth_bounds(buyers.select(F.inline(every)))

    def score(name: str) -> Column:
        above = [(better[name] > F.lit(bound)).cast("int") for bound in bounds.get(name, [])]
        return sum(above, F.lit(1)).alias(f"{name}_score")

    return buyers.select(
        "customer_id",
        "recency_days",
        "frequency",
        from_cents(F.col("cents")).alias("monetary"),
        *[score(name) for name in better],
    )


def winback_episodes(lines: DataFrame, dormant_months: int = 12) -> DataFrame:
    """Returns of customers after more than ``dormant_months`` without a purchase.

    One row per return, with the days since the last purchase, the channel of the
    return day, and revenue and tickets from that day to 12 months later. Two
    returns of a customer lie more than 12 months apart, so a line belongs to the
    latest return before it or to none, and one ordered pass finds all of them.
    """
    amount = cents(F.col("net_amount"))
    tickets = lines.groupBy("customer_id", "transaction_id", "date_value").agg(
        F.sum(F.when(F.col("is_online"), amount).otherwise(0)).alias("on"),
        F.sum(F.when(~F.col("is_online"), amount).otherwise(0)).alias("off"),
    )
    day = F.col("date_value")
    in_time = Window.partitionBy("customer_id").orderBy(F.unix_date(day))
    earlier = in_time.rangeBetween(Window.unboundedPreceding, -1)
    so_far = in_time.rangeBetween(Window.unboundedPreceding, 0)
    returned = day > F.add_months(F.col("previous"), dormant_months)
    on_return = day == F.col("return_date")
    return (
        tickets.withColumn("previous", F.max("date_value").over(earlier))
        .withColumn("return_date", F.max(F.when(returned, day)).over(so_far))
        .withColumn("last_purchase_date", F.max(F.when(returned, F.col("previous"))).over(so_far))
        .where(day <= F.add_months(F.col("return_date"), 12))
        .groupBy("customer_id", "last_purchase_date", "return_date")
        .agg(
            channel_label(
                F.sum(F.when(on_return, F.col("on")).otherwise(0)), F.sum(F.when(on_return, F.col("off")).otherwise(0))
            ).alias("return_channel"),
            from_cents(F.sum(F.col("on") + F.col("off"))).alias("revenue_12m"),
            F.count_distinct("transaction_id").alias("tickets_12m"),
        )
        .select(
            "customer_id",
            "last_purchase_date",
            "return_date",
            F.date_diff("return_date", "last_purchase_date").alias("dormant_days"),
            "return_channel",
            "revenue_12m",
            "tickets_12m",
        )
    )


def _half_year(season_id: Column) -> Column:
    """Seasons numbered without gaps: 201601 and 201602 are neighbours, as are 201602 and 201701."""
    return (F.floor(season_id / 100) * 2 + season_id % 100 - 1).cast("int")


def _season_id(half_year: Column) -> Column:
    return (F.floor(half_year / 2) * 100 + half_year % 2 + 1).cast("int")


def cohort_lifetime_value(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Retention and cumulative revenue of each acquisition season's new customers.

    One row per cohort and season from its own to the latest with any counted
    line, also where nobody bought.
    """
    day = F.col("date_value")
    summer = (F.month(day) >= cfg.summer_start_month) & (F.month(day) < cfg.winter_start_month)
    lines = eligible_sales(star, cfg).withColumn(
        "half_year", (fiscal_year_col(day, cfg) * 2 + F.when(summer, 0).otherwise(1)).cast("int")
    )
    members = (
        first_season_activity(star, cfg)
        .select("customer_id", _half_year(F.col("first_purchase_season")).alias("cohort"))
        .distinct()
    )
    bought = (
        lines.groupBy("customer_id", "half_year")
        .agg(F.sum(cents(F.col("net_amount"))).alias("cents"))
        .join(members, "customer_id")
        .groupBy("cohort", "half_year")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("cents").alias("cents"))
    )
    latest = lines.agg(F.max("half_year")).scalar()
    seasons = (
        members.groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("new_customers"))
        .withColumn("latest", latest)
        .where(F.col("latest") >= F.col("cohort"))
        .select("cohort", "new_customers", F.explode(F.sequence("cohort", "latest")).alias("half_year"))
    )
    so_far = Window.partitionBy("cohort").orderBy("half_year")
    spent = F.coalesce(F.col("cents"), F.lit(0))
    active = F.coalesce(F.col("active_customers"), F.lit(0))
    cumulative = from_cents(F.sum(spent).over(so_far))
    return seasons.join(bought, ["cohort", "half_year"], "left").select(
        _season_id(F.col("cohort")).alias("first_purchase_season"),
        _season_id(F.col("half_year")).alias("season_id"),
        (F.col("half_year") - F.col("cohort")).alias("seasons_since"),
        "new_customers",
        active.alias("active_customers"),
        from_cents(spent).alias("revenue"),
        cumulative.alias("cumulative_revenue"),
        ratio(active, F.col("new_customers")).alias("retention_rate"),
        ratio(cumulative, F.col("new_customers")).alias("value_per_customer"),
    )
