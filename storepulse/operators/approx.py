"""Sketch-based estimates for interactive use.

HLL sketches (``hll_sketch_agg``, Apache DataSketches) with ``2^14``
buckets: a sketch never exceeds a few kilobytes whatever the number of
customers, partial sketches merge before the shuffle, and an empty input
gives exactly 0. Small groups stay in the sketch's list and set modes,
which keep 26-bit hashes, so they are counted almost exactly; large groups
have a relative standard error of about 0.8 %.

Theta sketches, of the same size, can also be intersected and subtracted. KLL
sketches estimate quantiles; with ``KLL_SIZE`` the rank of an answer is off by less
than half a percent of the rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import Stretches, period_years, windows
from storepulse.functions.labels import CHANNELS, OFFLINE, ONLINE, channel_label
from storepulse.functions.money import cents
from storepulse.operators.channels import eligible_sales, explode_windows
from storepulse.operators.cohorts import period_year_grid
from storepulse.sources.star import Star
from storepulse.sources.tables import materialize

# log2 of the number of sketch buckets.
LG_BUCKETS = 14


def estimate_distinct(col, lg_buckets: int = LG_BUCKETS):
    """Estimated number of distinct non-NULL values of ``col`` (a double)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_buckets)).cast("double")


def active_known_approx(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Estimated active and known customers per (period, year): one global pass."""
    pairs = period_years(as_of, cfg)
    lo, hi = min(p.known_start for p in pairs), max(p.end for p in pairs)
    lines = eligible_sales(star, cfg, between=(lo, hi))
    day = F.col("date_value")
    aggs = []
    for p in pairs:
        aggs.append(
            estimate_distinct(
                F.when(day.between(F.lit(p.regular_start), F.lit(p.end)), F.col("customer_id")), lg_buckets
            ).alias(f"active_{p.key}")
        )
        aggs.append(
            estimate_distinct(
                F.when(day.between(F.lit(p.known_start), F.lit(p.end)), F.col("customer_id")), lg_buckets
            ).alias(f"known_{p.key}")
        )
    wide = lines.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(p.period).alias("period"),
                F.lit(p.year).alias("year"),
                F.col(f"active_{p.key}").cast("double").alias("active_estimate"),
                F.col(f"known_{p.key}").cast("double").alias("known_estimate"),
            )
            for p in pairs
        ]
    )
    estimates = wide.select(F.inline(rows))
    return F.broadcast(period_year_grid(star.sales.sparkSession)).join(estimates, ["period", "year"], "left")


def daily_customers_approx(lines: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Estimated distinct buying customers per day of counted lines."""
    return lines.groupBy("date_value").agg(
        estimate_distinct(F.col("customer_id"), lg_buckets).alias("customers_estimate")
    )


#: Accuracy of quantile sketches.
KLL_SIZE = 800
QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}


def ticket_value_distribution(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tickets and estimated quartiles and 90th percentile of their value, per period, year and channel.

    A ticket's value is that of its lines in the window, and its channel the label of
    its customer over the same window; ``All`` also has tickets of customers without one.
    """
    regular = [w for w in windows(as_of, cfg) if w.scope == "regular"]
    stretches, amount = Stretches([(w.start, w.end) for w in regular]), cents(F.col("net_amount"))
    lines = eligible_sales(star, cfg, between=(min(w.start for w in regular), max(w.end for w in regular)))
    sums = lines.groupBy("customer_id", "transaction_id", stretches.of(F.col("date_value")).alias("stretch")).agg(
        F.sum(F.when(F.col("is_online"), amount).otherwise(0)).alias("on"),
        F.sum(F.when(~F.col("is_online"), amount).otherwise(0)).alias("off"),
    )
    tickets = explode_windows(sums, regular, stretches).groupBy("customer_id", "transaction_id", "period", "year")
    tickets = tickets.agg(F.sum("on").alias("on"), F.sum("off").alias("off"))
    label = channel_label(*(F.expr(f"sum({side}) OVER (PARTITION BY customer_id, period, year)") for side in ("on", "off")))
    labelled = tickets.select("period", "year", label.alias("label"), F.expr("(on + off) / 100D").alias("value"))
    placed = labelled.select("period", "year", F.explode(F.array(F.lit("All"), "label")).alias("channel"), "value")
    found = placed.where("channel IS NOT NULL").groupBy("period", "year", "channel").agg(
        F.count("*").alias("tickets"), F.kll_sketch_agg_double("value", KLL_SIZE).alias("sketch")
    )
    channels = F.explode(F.array(*map(F.lit, ("All", *CHANNELS)))).alias("channel")
    grid = period_year_grid(star.sales.sparkSession).select("period", "year", channels)
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()]
    return grid.join(found, ["period", "year", "channel"], "left").select(
        "period", "year", "channel", F.coalesce("tickets", F.lit(0)).alias("tickets"), *values
    )


def buyer_sketches(lines: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """A theta sketch of the buyers of each month and channel; sketches of several loads can be united."""
    channel = F.when(F.col("is_online"), ONLINE).otherwise(OFFLINE).alias("channel")
    groups = lines.groupBy(F.trunc("date_value", "month").alias("month"), channel)
    return groups.agg(F.theta_sketch_agg("customer_id", lg_buckets).alias("buyers"))


def cohort_overlap_sketches(lines: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Estimated buyers in either, in both and in only one of any two groups of ``buyer_sketches``.

    Groups are months times channels, some hundred rows of bounded size, however many lines there are.
    """
    groups = materialize(buyer_sketches(lines, lg_buckets), "buyer_sketches")
    first, second = (
        groups.select(*(F.col(c).alias(f"{side}_{c}") for c in groups.columns)) for side in ("first", "second")
    )
    later = F.struct("first_month", "first_channel") < F.struct("second_month", "second_channel")
    one, other, lg = F.col("first_buyers"), F.col("second_buyers"), F.lit(lg_buckets)
    estimates = {
        "either": F.theta_union(one, other, lg),
        "both": F.theta_intersection(one, other),
        "first_only": F.theta_difference(one, other),
        "second_only": F.theta_difference(other, one),
    }
    return first.join(F.broadcast(second), later).select(
        "first_month",
        "first_channel",
        "second_month",
        "second_channel",
        *(F.theta_sketch_estimate(sketch).cast("double").alias(f"{name}_estimate") for name, sketch in estimates.items()),
    )
