"""Per-customer activity history and the cohort counts of the dashboard.

For an as-of day and each of the 8 (period, year) pairs a customer is

* active: a counted line in the regular window;
* known: a counted line in the known window (the regular window extended 12
  months back);
* new: the stored first purchase day lies in the regular window and the
  customer has a valid first-season profile;
* reactivated: active, nothing from the known start to the day before the
  regular start, and a line before the known start (from the whole history);
* lost: known but not active.

These cohort definitions (and counting revenue before returns) are the
model's decisions, as the dashboard only names the measures.

Every window is a run of whole stretches of the calendar, so lines are summed
per ticket and stretch, then per customer and stretch, and only those sums (18
rows a customer at most) are copied into the windows. All shuffles carry a few
narrow columns, and a measure reads only the sums that it asks for.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import PERIODS, YEARS, PeriodYear, Stretches, period_years
from storepulse.functions.labels import channel_label
from storepulse.functions.money import cents, from_cents
from storepulse.operators.acquisition import first_season_activity
from storepulse.operators.channels import eligible_sales
from storepulse.sources.star import Star


def _regular_and_known(pairs: list[PeriodYear]) -> Stretches:
    return Stretches([(start, p.end) for p in pairs for start in (p.known_start, p.regular_start)])


def customer_stretches(lines: DataFrame, pairs: list[PeriodYear]) -> DataFrame:
    """Counted lines summed per customer and stretch of the windows of ``pairs``.

    ``on``, ``off`` (cents) and ``items``, and per year the column
    ``tickets_<year>``: tickets whose last stretch within that year's windows is
    this one. Summed over a window they count each of its tickets once, also
    tickets with lines on several days.
    """
    stretches = _regular_and_known(pairs)
    day, amount = F.col("date_value"), cents(F.col("net_amount"))
    # Lines before every window only tell that there was a purchase.
    ticket = F.when(day >= F.lit(stretches.cuts[0]), F.col("transaction_id"))
    per_ticket = (
        lines.where(day <= F.lit(max(p.end for p in pairs)))
        .groupBy("customer_id", ticket.alias("ticket"), stretches.of(day).alias("stretch"))
        .agg(
            F.sum(F.when(F.col("is_online"), amount).otherwise(0)).alias("on"),
            F.sum(F.when(~F.col("is_online"), amount).otherwise(0)).alias("off"),
            F.sum("quantity").alias("items"),
        )
    )
    following = F.lead("stretch").over(Window.partitionBy("customer_id", "ticket").orderBy("stretch"))
    ends = {p.year: stretches.after(p.end) for p in pairs}
    tickets = [
        F.count_if((F.col("stretch") < end) & (F.coalesce(F.col("following"), F.lit(end)) >= end)).alias(f"tickets_{year}")
        for year, end in ends.items()
    ]
    return (
        per_ticket.withColumn("following", following)
        .groupBy("customer_id", "stretch")
        .agg(F.sum("on").alias("on"), F.sum("off").alias("off"), F.sum("items").alias("items"), *tickets)
    )


def period_activity(lines: DataFrame, pairs: list[PeriodYear], newcomers: DataFrame | None = None) -> DataFrame:
    """Activity history rows of counted ``lines`` for each (period, year) in ``pairs``.

    ``newcomers`` holds ``customer_id, first_purchase_date`` of validated new
    customers; without it ``is_new`` is false everywhere. Keeps rows that are
    known or new.
    """
    stretches = _regular_and_known(pairs)
    sums = customer_stretches(lines, pairs).withColumn("newcomer", F.lit(False))
    if newcomers is not None:
        first = newcomers.select(
            "customer_id", stretches.of(F.col("first_purchase_date")).alias("stretch"), F.lit(True).alias("newcomer")
        )
        sums = sums.unionByName(first, allowMissingColumns=True)
    windows = F.array(
        *[
            F.struct(
                F.lit(p.period).alias("period"),
                F.lit(p.year).alias("year"),
                F.lit(stretches.starting(p.known_start)).alias("_known"),
                F.lit(stretches.starting(p.regular_start)).alias("_regular"),
                F.lit(stretches.after(p.end)).alias("_after"),
            )
            for p in pairs
        ]
    )
    at, bought = F.col("stretch"), ~F.col("newcomer")
    regular = at >= F.col("_regular")
    known = at >= F.col("_known")
    tickets = F.coalesce(*[F.when(F.col("year") == y, F.col(f"tickets_{y}")) for y in dict.fromkeys(p.year for p in pairs)])

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    # A customer has few rows by now; placed together, they need no further shuffle.
    totals = (
        sums.repartition("customer_id")
        .select("*", F.inline(windows))
        .where(at < F.col("_after"))
        .groupBy("customer_id", "period", "year")
        .agg(
            F.max(bought & regular).alias("is_active"),
            F.max(bought & known).alias("is_known"),
            F.max(~bought & regular).alias("is_new"),
            F.max(bought & known & ~regular).alias("gap"),
            F.max(bought & ~known).alias("before"),
            total(regular, F.col("on")).alias("on"),
            total(regular, F.col("off")).alias("off"),
            total(known, F.col("on")).alias("known_on"),
            total(known, F.col("off")).alias("known_off"),
            total(regular, tickets).alias("tickets"),
            total(regular, F.col("items")).alias("items"),
        )
    )
    return totals.where(F.col("is_known") | F.col("is_new")).select(
        "customer_id",
        "period",
        "year",
        "is_active",
        "is_known",
        "is_new",
        (F.col("is_active") & ~F.col("gap") & F.col("before")).alias("is_reactivated"),
        (F.col("is_known") & ~F.col("is_active")).alias("is_lost"),
        channel_label(F.col("on"), F.col("off")).alias("channel"),
        channel_label(F.col("known_on"), F.col("known_off")).alias("known_channel"),
        from_cents(F.col("on") + F.col("off")).alias("revenue"),
        "tickets",
        "items",
    )


def valid_new_ids(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers with at least one valid first-season profile row."""
    return first_season_activity(star, cfg).select("customer_id").distinct()


def customer_activity_history(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (customer, period, year) that is known or new at ``as_of``.

    Five cohort flags, the regular-window ``channel`` and the known-window
    ``known_channel`` labels, and the regular window's revenue, tickets
    (distinct transaction ids) and items (units), 0 when none.
    """
    pairs = period_years(as_of, cfg)
    first_new = min(p.regular_start for p in pairs)
    last_new = max(p.end for p in pairs)
    newcomers = (
        star.customers.where(
            (F.col("customer_id") > 0) & F.col("first_purchase_date").between(F.lit(first_new), F.lit(last_new))
        )
        .select("customer_id", "first_purchase_date")
        .join(valid_new_ids(star, cfg), "customer_id", "left_semi")
    )
    return period_activity(eligible_sales(star, cfg), pairs, newcomers)


def buyer_activity(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """The activity history without new and reactivated customers.

    Those two flags need the first-season profile and all earlier lines; every
    other column is that of ``customer_activity_history`` and comes from one scan
    of the lines dated in the windows.
    """
    pairs = period_years(as_of, cfg)
    span = min(p.known_start for p in pairs), max(p.end for p in pairs)
    return period_activity(eligible_sales(star, cfg, between=span), pairs).drop("is_new", "is_reactivated")


def period_year_grid(spark: SparkSession) -> DataFrame:
    """The 8 (period, year) pairs."""
    return spark.createDataFrame([(p, y) for p in PERIODS for y in YEARS], "period string, year string")


def per_period_year(history: DataFrame, aggs: list[Column], zero: dict[str, object]) -> DataFrame:
    """Aggregate ``history`` per (period, year) and return all 8 pairs.

    Pairs without rows get the values in ``zero``.
    """
    counted = history.groupBy("period", "year").agg(*aggs)
    grid = F.broadcast(period_year_grid(history.sparkSession))
    out = grid.join(counted, ["period", "year"], "left")
    return out.fillna(zero) if zero else out


def _flag_count(history: DataFrame, flag: str, name: str) -> DataFrame:
    return per_period_year(history, [F.count_if(F.col(flag)).alias(name)], {name: 0})


def active_customers(history: DataFrame) -> DataFrame:
    """Active customers per period and year."""
    return _flag_count(history, "is_active", "active_customers")


def known_customers(history: DataFrame) -> DataFrame:
    """Known customers per period and year."""
    return _flag_count(history, "is_known", "known_customers")


def new_customers(history: DataFrame) -> DataFrame:
    """Validated new customers per period and year."""
    return _flag_count(history, "is_new", "new_customers")


def reactivated_customers(history: DataFrame) -> DataFrame:
    """Reactivated customers per period and year."""
    return _flag_count(history, "is_reactivated", "reactivated_customers")


def lost_customers(history: DataFrame) -> DataFrame:
    """Lost (known, not active) customers per period and year."""
    return _flag_count(history, "is_lost", "lost_customers")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL on a zero or NULL denominator."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def loyalty_rate(history: DataFrame) -> DataFrame:
    """Active over known customers per period and year."""
    counts = per_period_year(
        history,
        [
            F.count_if(F.col("is_active")).alias("active_customers"),
            F.count_if(F.col("is_known")).alias("known_customers"),
        ],
        {"active_customers": 0, "known_customers": 0},
    )
    return counts.withColumn("loyalty_rate", ratio(F.col("active_customers"), F.col("known_customers")))


def cohort_customer_lists(history: DataFrame) -> DataFrame:
    """New, reactivated and lost customers per period and year, for campaigns.

    ``channel`` is the known-window label for the lost cohort and the
    regular-window label otherwise; ``revenue`` is the regular-window revenue.
    """
    cohorts = F.array(
        F.struct(F.lit("new").alias("cohort"), F.col("is_new").alias("member"), F.col("channel").alias("label")),
        F.struct(
            F.lit("reactivated").alias("cohort"),
            F.col("is_reactivated").alias("member"),
            F.col("channel").alias("label"),
        ),
        F.struct(F.lit("lost").alias("cohort"), F.col("is_lost").alias("member"), F.col("known_channel").alias("label")),
    )
    return (
        history.select("customer_id", "period", "year", "revenue", F.inline(cohorts))
        .where(F.col("member"))
        .select("customer_id", "period", "year", "cohort", F.col("label").alias("channel"), "revenue")
    )


def retention_by_first_season(star: Star, history: DataFrame, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Of each first season's validated new customers, how many are active in CY L12M."""
    seasons = first_season_activity(star, cfg).select("customer_id", "first_purchase_season").distinct()
    active = (
        history.where((F.col("period") == "L12M") & (F.col("year") == "CY") & F.col("is_active"))
        .select("customer_id")
        .withColumn("_active", F.lit(1))
    )
    return (
        seasons.join(active, "customer_id", "left")
        .groupBy("first_purchase_season")
        .agg(
            F.count_distinct("customer_id").alias("new_customers"),
            F.count_distinct(F.when(F.col("_active") == 1, F.col("customer_id"))).alias("active_l12m"),
        )
        .withColumn("retention_rate", ratio(F.col("active_l12m"), F.col("new_customers")))
    )


def top_customers_by_revenue(history: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest-revenue active customers of each period and year.

    Ordered by revenue descending, then customer id; Spark keeps only the
    top ``n`` of each pair per task before the shuffle.
    """
    order = Window.partitionBy("period", "year").orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return (
        history.where(F.col("is_active"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("period", "year", F.col("rank").cast("int"), "customer_id", "revenue", "channel")
    )
