"""Dashboard measures over the activity history.

All measures read one table, the activity history, so a KPI and its channel
label share one population. Under a channel choice, active, new and
reactivated customers and revenue, tickets and items keep rows whose
regular-window ``channel`` equals the choice; known and lost customers keep
rows whose ``known_channel`` does; ``All`` filters nothing. Ratios are
computed from summed numerators and denominators, never averaged across
rows, and a zero denominator gives NULL.

Every measure is one aggregate over the history with conditional sums per
channel, so the 4 channels cost one pass; results are reshaped on the small
per-(period, year) output.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import period_years
from storepulse.functions.labels import CHANNELS
from storepulse.operators.channels import eligible_sales
from storepulse.operators.cohorts import per_period_year, period_activity, period_year_grid, ratio
from storepulse.sources.star import Star

MONEY = "decimal(28,2)"
ALL = "All"
CHANNEL_CHOICES = (ALL,) + CHANNELS
KPIS = (
    "active_customers",
    "known_customers",
    "loyalty_rate",
    "new_customers",
    "reactivated_customers",
    "lost_customers",
    "total_revenue",
    "revenue_per_active",
    "tickets_per_active",
    "revenue_per_ticket",
    "items_per_ticket",
    "revenue_per_item",
)
SEGMENT_MEASURES = (
    "customers",
    "revenue",
    "tickets",
    "items",
    "revenue_per_customer",
    "revenue_per_ticket",
    "items_per_ticket",
)
COHORT_FLAGS = {"new": "is_new", "reactivated": "is_reactivated", "lost": "is_lost", "known": "is_known"}


def _choice(column: str, choice: str) -> Column:
    return F.lit(True) if choice == ALL else F.coalesce(F.col(column) == F.lit(choice), F.lit(False))


def _sum(cond: Column, value: str, cast: str | None = None) -> Column:
    total = F.sum(F.when(cond, F.col(value)).otherwise(0))
    return total.cast(cast) if cast else total


def long_by_channel(wide: DataFrame, choices, fields: list[str], keys=("period", "year")) -> DataFrame:
    """Turn ``<choice>__<field>`` columns into one row per choice."""
    structs = [
        F.struct(F.lit(c).alias("channel"), *[F.col(f"{c}__{f}").alias(f) for f in fields]) for c in choices
    ]
    return wide.select(*keys, F.inline(F.array(*structs)))


def _kpi_aggregates(choice: str) -> list[Column]:
    reg = _choice("channel", choice)
    known = _choice("known_channel", choice)
    p = f"{choice}__"
    return [
        F.count_if(F.col("is_active") & reg).alias(p + "active_customers"),
        F.count_if(F.col("is_known") & known).alias(p + "known_customers"),
        F.count_if(F.col("is_new") & reg).alias(p + "new_customers"),
        F.count_if(F.col("is_reactivated") & reg).alias(p + "reactivated_customers"),
        F.count_if(F.col("is_lost") & known).alias(p + "lost_customers"),
        _sum(reg, "revenue", MONEY).alias(p + "total_revenue"),
        _sum(reg, "tickets", "bigint").alias(p + "tickets"),
        _sum(reg, "items", "bigint").alias(p + "items"),
    ]


_COUNTS = ["active_customers", "known_customers", "new_customers", "reactivated_customers", "lost_customers"]
_SUMS = ["total_revenue", "tickets", "items"]


def _with_ratios(df: DataFrame) -> DataFrame:
    c = F.col
    return df.select(
        *[x for x in df.columns if x not in _COUNTS + _SUMS],
        "active_customers",
        "known_customers",
        ratio(c("active_customers"), c("known_customers")).alias("loyalty_rate"),
        "new_customers",
        "reactivated_customers",
        "lost_customers",
        "total_revenue",
        ratio(c("total_revenue"), c("active_customers")).alias("revenue_per_active"),
        ratio(c("tickets"), c("active_customers")).alias("tickets_per_active"),
        ratio(c("total_revenue"), c("tickets")).alias("revenue_per_ticket"),
        ratio(c("items"), c("tickets")).alias("items_per_ticket"),
        ratio(c("total_revenue"), c("items")).alias("revenue_per_item"),
    )


def all_channel_kpis(history: DataFrame) -> DataFrame:
    """The twelve KPIs for every (period, year) and channel choice: 32 rows."""
    aggs = [a for choice in CHANNEL_CHOICES for a in _kpi_aggregates(choice)]
    zero = {f"{c}__{f}": 0 for c in CHANNEL_CHOICES for f in _COUNTS + _SUMS}
    wide = per_period_year(history, aggs, zero)
    long = long_by_channel(wide, CHANNEL_CHOICES, _COUNTS + _SUMS)
    return _with_ratios(long).select("period", "year", "channel", *KPIS)


def channel_kpis(history: DataFrame, channel: str = ALL) -> DataFrame:
    """The twelve KPIs per (period, year) under one channel choice (8 rows)."""
    if channel not in CHANNEL_CHOICES:
        raise ValueError(f"channel must be one of {CHANNEL_CHOICES}")
    wide = per_period_year(history, _kpi_aggregates(channel), {f"{channel}__{f}": 0 for f in _COUNTS + _SUMS})
    long = long_by_channel(wide, (channel,), _COUNTS + _SUMS)
    return _with_ratios(long).select("period", "year", *KPIS)


def total_revenue(history: DataFrame) -> DataFrame:
    """Revenue of active customers per (period, year) and channel (32 rows).

    ``All`` takes every active row, so rows with a NULL label count there only.
    """
    aggs = [
        _sum(F.col("is_active") & _choice("channel", c), "revenue", MONEY).alias(f"{c}__revenue")
        for c in CHANNEL_CHOICES
    ]
    wide = per_period_year(history, aggs, {f"{c}__revenue": 0 for c in CHANNEL_CHOICES})
    return long_by_channel(wide, CHANNEL_CHOICES, ["revenue"]).select(
        "period", "year", "channel", F.col("revenue").cast(MONEY).alias("revenue")
    )


def _basket(history: DataFrame, num: str, den: str, name: str) -> DataFrame:
    sums = {
        "revenue": F.sum("revenue").cast(MONEY),
        "tickets": F.sum("tickets").cast("bigint"),
        "items": F.sum("items").cast("bigint"),
        "active_customers": F.count_if(F.col("is_active")),
    }
    out = per_period_year(history, [sums[num].alias(num), sums[den].alias(den)], {num: 0, den: 0})
    return out.select("period", "year", num, den, ratio(F.col(num), F.col(den)).alias(name))


def revenue_per_active(history: DataFrame) -> DataFrame:
    """Revenue over active customers per (period, year), all channels."""
    return _basket(history, "revenue", "active_customers", "revenue_per_active")


def tickets_per_active(history: DataFrame) -> DataFrame:
    """Tickets over active customers per (period, year), all channels."""
    return _basket(history, "tickets", "active_customers", "tickets_per_active")


def revenue_per_ticket(history: DataFrame) -> DataFrame:
    """Revenue over tickets per (period, year), all channels."""
    return _basket(history, "revenue", "tickets", "revenue_per_ticket")


def items_per_ticket(history: DataFrame) -> DataFrame:
    """Units over tickets per (period, year), all channels."""
    return _basket(history, "items", "tickets", "items_per_ticket")


def revenue_per_item(history: DataFrame) -> DataFrame:
    """Revenue over units per (period, year), all channels."""
    return _basket(history, "revenue", "items", "revenue_per_item")


def _variance(kpis: DataFrame, keys: list[str], names: tuple[str, ...] = KPIS) -> DataFrame:
    long = kpis.select(
        *keys,
        "year",
        F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value")) for k in names])),
    )
    pivoted = long.groupBy(*keys, "kpi").agg(
        F.max(F.when(F.col("year") == "CY", F.col("value"))).alias("cy"),
        F.max(F.when(F.col("year") == "PY", F.col("value"))).alias("py"),
    )
    return pivoted.select(
        *keys,
        "kpi",
        "cy",
        "py",
        (F.col("cy") - F.col("py")).alias("difference"),
        F.when(F.col("py") != 0, 100 * (F.col("cy") - F.col("py")) / F.col("py")).alias("pct_change"),
    )


def yoy_variance(kpis: DataFrame) -> DataFrame:
    """CY against PY for each KPI of one channel's ``channel_kpis``: 48 rows."""
    return _variance(kpis, ["period"])


def kpi_scorecard(history: DataFrame, periods: tuple[str, ...] | None = None) -> DataFrame:
    """The dashboard as one table: period x channel x KPI with CY, PY and variance.

    192 rows for the four periods; ``periods`` keeps only the given ones.
    """
    kpis = all_channel_kpis(history)
    if periods is not None:
        kpis = kpis.where(F.col("period").isin(*periods))
    return _variance(kpis, ["period", "channel"])


def segment_kpis(history: DataFrame, cohort: str = "reactivated") -> DataFrame:
    """Size, revenue and basket measures of one cohort per (period, year) and channel.

    Named channels filter on ``known_channel`` for the lost and known cohorts
    and on ``channel`` otherwise; ``All`` keeps every cohort row.
    """
    if cohort not in COHORT_FLAGS:
        raise ValueError(f"cohort must be one of {tuple(COHORT_FLAGS)}")
    label = "known_channel" if cohort in ("lost", "known") else "channel"
    rows = history.where(F.col(COHORT_FLAGS[cohort]))
    aggs = []
    for c in CHANNEL_CHOICES:
        cond = _choice(label, c)
        aggs += [
            F.count_if(cond).alias(f"{c}__customers"),
            _sum(cond, "revenue", MONEY).alias(f"{c}__revenue"),
            _sum(cond, "tickets", "bigint").alias(f"{c}__tickets"),
            _sum(cond, "items", "bigint").alias(f"{c}__items"),
        ]
    fields = ["customers", "revenue", "tickets", "items"]
    wide = per_period_year(rows, aggs, {f"{c}__{f}": 0 for c in CHANNEL_CHOICES for f in fields})
    return _segment_measures(long_by_channel(wide, CHANNEL_CHOICES, fields), ["period", "year", "channel"])


def _segment_measures(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(
        *keys,
        F.col("customers").cast("bigint").alias("customers"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("tickets").cast("bigint").alias("tickets"),
        F.col("items").cast("bigint").alias("items"),
        ratio(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
        ratio(F.col("revenue"), F.col("tickets")).alias("revenue_per_ticket"),
        ratio(F.col("items"), F.col("tickets")).alias("items_per_ticket"),
    )


def segment_totals(history: DataFrame) -> DataFrame:
    """Customers, revenue, tickets and items per segment, channel, period and year.

    Segments are ``all`` (every row), ``active`` and the drill-down cohorts. The
    history is read once and summed per combination of flags and labels, a few
    hundred rows; only those are copied into the segments and channels they belong
    to. Groups without customers have zeros.
    """
    sums = ["customers", "revenue", "tickets", "items"]
    flags = {"all": F.lit(True), "active": F.col("is_active")} | {s: F.col(f) for s, f in COHORT_FLAGS.items()}
    cells = history.groupBy("period", "year", "is_active", *COHORT_FLAGS.values(), "channel", "known_channel").agg(
        F.count(F.lit(1)).alias("customers"), *[F.sum(c).alias(c) for c in sums[1:]]
    )
    segments = [
        F.struct(
            F.lit(name).alias("segment"),
            flag.alias("member"),
            F.col("known_channel" if name in ("lost", "known") else "channel").alias("label"),
        )
        for name, flag in flags.items()
    ]
    members = (
        cells.select("period", "year", *sums, F.inline(F.array(*segments)))
        .where("member")
        .select("period", "year", "segment", F.explode(F.array_compact(F.array(F.lit(ALL), "label"))).alias("channel"), *sums)
    )
    groups = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(c).alias("channel")) for s in flags for c in CHANNEL_CHOICES])
    empty = period_year_grid(history.sparkSession).select("period", "year", F.inline(groups), *[F.lit(0).alias(c) for c in sums])
    return members.unionByName(empty).groupBy("segment", "period", "year", "channel").agg(*[F.sum(c).alias(c) for c in sums])


def dashboard_pages(history: DataFrame) -> DataFrame:
    """Every dashboard page in one table: 640 rows with CY, PY and variance.

    Segment ``all`` holds the twelve KPIs of ``kpi_scorecard``, the segments ``new``,
    ``reactivated``, ``lost`` and ``known`` the measures of ``segment_kpis``.
    """
    totals = segment_totals(history)
    sizes = {name: F.sum(F.when(F.col("segment") == name.removesuffix("_customers"), F.col("customers"))) for name in _COUNTS}
    sums = {"total_revenue": "revenue", "tickets": "tickets", "items": "items"}
    overall = totals.groupBy("period", "year", "channel").agg(
        *[size.alias(name) for name, size in sizes.items()],
        *[F.sum(F.when(F.col("segment") == "all", F.col(c))).alias(name) for name, c in sums.items()],
    )
    keys = ["segment", "period", "channel"]
    cohorts = _segment_measures(totals.where(F.col("segment").isin(*COHORT_FLAGS)), [*keys, "year"])
    return _variance(_with_ratios(overall).withColumn("segment", F.lit("all")), keys).unionByName(
        _variance(cohorts, keys, SEGMENT_MEASURES)
    ).select("segment", "period", "channel", "kpi", "cy", "py", "difference", "pct_change")


def intraweek_kpis(star: Star, labels: DataFrame, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current measures from the daily fact under the last weekly snapshot's labels.

    ``labels`` is a snapshot (``customers_kpi`` or ``label_snapshot``); a
    customer's channel for a (period, year) is its regular label of that pair.
    Measures come from counted lines in the regular windows of ``as_of``.
    Customers absent from the snapshot or without a label count in ``All``
    only. 32 rows, zero for empty groups.
    """
    pairs = period_years(as_of, cfg)
    lo, hi = min(p.regular_start for p in pairs), max(p.end for p in pairs)
    return intraweek_kpis_of(eligible_sales(star, cfg, between=(lo, hi)), labels, as_of, cfg)


def intraweek_kpis_of(lines: DataFrame, labels: DataFrame, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """``intraweek_kpis`` of given eligible lines, or of their sums per ticket."""
    pairs = period_years(as_of, cfg)
    activity = period_activity(lines, pairs).where(F.col("is_active"))
    label_cols = {p: ("py_" if p.year == "PY" else "") + f"channel_{p.period.lower()}" for p in pairs}
    snap = labels.select("customer_id", *label_cols.values()).dropDuplicates(["customer_id"])
    label = F.coalesce(
        *[F.when((F.col("period") == p.period) & (F.col("year") == p.year), F.col(c)) for p, c in label_cols.items()]
    )
    rows = activity.join(snap, "customer_id", "left").select(
        "period", "year", label.alias("label"), "revenue", "tickets", "items"
    )
    aggs = []
    for c in CHANNEL_CHOICES:
        cond = _choice("label", c)
        aggs += [
            F.count_if(cond).alias(f"{c}__active_customers"),
            _sum(cond, "revenue", MONEY).alias(f"{c}__revenue"),
            _sum(cond, "tickets", "bigint").alias(f"{c}__tickets"),
            _sum(cond, "items", "bigint").alias(f"{c}__items"),
        ]
    fields = ["active_customers", "revenue", "tickets", "items"]
    wide = per_period_year(rows, aggs, {f"{c}__{f}": 0 for c in CHANNEL_CHOICES for f in fields})
    return long_by_channel(wide, CHANNEL_CHOICES, fields).select(
        "period",
        "year",
        "channel",
        F.col("active_customers").cast("bigint"),
        F.col("revenue").cast(MONEY),
        F.col("tickets").cast("bigint"),
        F.col("items").cast("bigint"),
    )
