"""Lines that count, revenue per window and the period channel labels.

A line counts towards channel labels and KPIs when it has an identified
customer (id above 0), a positive quantity (so return lines never count), a
source that is set and not the excluded feed, a known calendar day and a
store code found exactly in the store dimension.

Labels of one as-of day are computed in a single pass over the lines: one
``groupBy(customer_id)`` with two conditional sums per window (online and
offline), after the lines have been cut to the smallest interval holding the
requested windows. The cut is also applied to the fact's date key, so it is
pushed to the Parquet scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import PERIODS, Stretches, Window, windows
from storepulse.functions.labels import channel_label
from storepulse.functions.money import cents, from_cents
from storepulse.sources.star import FACT_SALES, Star

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]

# (year, scope) groups of labels, in snapshot column order.
CY_REGULAR = ("CY", "regular")
PY_REGULAR = ("PY", "regular")
CY_KNOWN = ("CY", "known")
PY_KNOWN = ("PY", "known")
LABEL_GROUPS = (CY_REGULAR, PY_REGULAR, CY_KNOWN, PY_KNOWN)


def label_columns(group: tuple[str, str]) -> list[str]:
    """The four snapshot label columns of one (year, scope) group."""
    year, scope = group
    prefix = ("py_" if year == "PY" else "") + ("known_" if scope == "known" else "")
    return [f"{prefix}channel_{p.lower()}" for p in PERIODS]


ALL_LABEL_COLUMNS = [c for g in LABEL_GROUPS for c in label_columns(g)]


def valid_days(dates: DataFrame) -> DataFrame:
    """Calendar days that lines can match: ``(transaction_date_key, date_value)``."""
    return dates.where(F.col("date_value").isNotNull()).select(
        F.col("date_key").alias("transaction_date_key"), "date_value"
    )


def _date_key_bounds(days: DataFrame) -> tuple[int | None, int | None]:
    row = days.agg(F.min("transaction_date_key"), F.max("transaction_date_key")).first()
    return row[0], row[1]


def restrict_to_days(sales: DataFrame, days: DataFrame, first: date, last: date) -> tuple[DataFrame, DataFrame]:
    """Cut lines and days to ``[first, last]``.

    The day cut is exact; the line cut uses the least and greatest date key
    of the remaining days, a necessary condition that Parquet can test on
    row-group statistics.
    """
    days = days.where(F.col("date_value").between(F.lit(first), F.lit(last)))
    lo, hi = _date_key_bounds(days)
    if lo is None:
        return sales.where(F.lit(False)), days
    return sales.where(F.col("transaction_date_key").between(lo, hi)), days


def eligible_sales(star: Star, cfg: KpiConfig = DEFAULT_CONFIG, between: tuple[date, date] | None = None) -> DataFrame:
    """Fact lines that count towards labels and KPIs.

    Every stored copy of a line is kept (repeated loads count each time).
    Adds ``date_value`` of the matched day and ``is_online`` (store code in
    ``cfg.online_stores``). With ``between``, only lines dated in that
    inclusive interval are returned.
    """
    sales = star.sales.where(
        (F.col("customer_id") > 0)
        & (F.col("quantity") > 0)
        & F.col("data_source").isNotNull()
        & (F.col("data_source") != F.lit(cfg.excluded_source))
    )
    days = valid_days(star.dates)
    if between is not None:
        sales, days = restrict_to_days(sales, days, *between)
    stores = star.stores.select("store_id").distinct()
    lines = sales.join(star.broadcast_from("dates", days), "transaction_date_key").join(
        star.broadcast_from("stores", stores), "store_id", "left_semi"
    )
    return lines.select(
        *FACT_COLUMNS,
        "date_value",
        F.col("store_id").isin(*cfg.online_stores).alias("is_online"),
    )


def _in(window: Window) -> Column:
    return F.col("date_value").between(F.lit(window.start), F.lit(window.end))


def explode_windows(sums: DataFrame, ws: list[Window], stretches: Stretches) -> DataFrame:
    """One row per row of ``sums`` and window holding its ``stretch`` (adds period, year, scope)."""
    every = F.array(
        *[
            F.struct(
                F.lit(w.period).alias("period"),
                F.lit(w.year).alias("year"),
                F.lit(w.scope).alias("scope"),
                F.lit(stretches.starting(w.start)).alias("_first"),
                F.lit(stretches.after(w.end)).alias("_after"),
            )
            for w in ws
        ]
    )
    inside = (F.col("stretch") >= F.col("_first")) & (F.col("stretch") < F.col("_after"))
    return sums.select("*", F.inline(every)).where(inside).drop("stretch", "_first", "_after")


def period_sales(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Online and offline revenue per customer in each of the 16 windows.

    One row per (customer_id, period, year, scope) with at least one counted
    line in the window; a line counts in every window holding its day. Sums
    are 0.00 for a side without lines; non-positive totals are kept.
    """
    ws = windows(as_of, cfg)
    stretches = Stretches([(w.start, w.end) for w in ws])
    first, last = min(w.start for w in ws), max(w.end for w in ws)
    amount = cents(F.col("net_amount"))
    sums = (
        eligible_sales(star, cfg, between=(first, last))
        .groupBy("customer_id", stretches.of(F.col("date_value")).alias("stretch"))
        .agg(
            F.sum(F.when(F.col("is_online"), amount).otherwise(0)).alias("on"),
            F.sum(F.when(~F.col("is_online"), amount).otherwise(0)).alias("off"),
        )
    )
    return (
        explode_windows(sums, ws, stretches)
        .groupBy("customer_id", "period", "year", "scope")
        .agg(
            from_cents(F.sum("on")).alias("online_revenue"),
            from_cents(F.sum("off")).alias("offline_revenue"),
        )
    )


def _group_windows(as_of: date, group: tuple[str, str], cfg: KpiConfig) -> list[Window]:
    year, scope = group
    by_period = {w.period: w for w in windows(as_of, cfg) if w.year == year and w.scope == scope}
    return [by_period[p] for p in PERIODS]


def presence_column(group: tuple[str, str]) -> str:
    return f"has_{group[0].lower()}_{group[1]}"


def channel_sums(
    star: Star,
    as_of: date,
    groups: tuple[tuple[str, str], ...] = LABEL_GROUPS,
    cfg: KpiConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Online and offline revenue in cents per buyer and window: the label inputs.

    One row per customer with a counted line in any requested window, with
    ``on__<label column>`` and ``off__<label column>`` (``long`` cents) per
    window and the boolean ``has_<year>_<scope>`` per group (a line in the
    widest window of the group). The sums are additive over sets of lines.
    """
    group_windows = {g: _group_windows(as_of, g, cfg) for g in groups}
    every = [w for ws in group_windows.values() for w in ws]
    first, last = min(w.start for w in every), max(w.end for w in every)
    lines = eligible_sales(star, cfg, between=(first, last)).withColumn("cents", cents(F.col("net_amount")))
    amount = F.col("cents")
    online = F.col("is_online")
    sums = []
    for ws in group_windows.values():
        for w in ws:
            sums.append(F.sum(F.when(_in(w) & online, amount).otherwise(0)).alias(f"on__{w.label_column}"))
            sums.append(F.sum(F.when(_in(w) & ~online, amount).otherwise(0)).alias(f"off__{w.label_column}"))
    for g, ws in group_windows.items():
        lo, hi = min(w.start for w in ws), max(w.end for w in ws)
        sums.append(
            F.max(F.col("date_value").between(F.lit(lo), F.lit(hi))).alias(presence_column(g))
        )
    return lines.groupBy("customer_id").agg(*sums)


def labels_from_sums(sums: DataFrame, groups: tuple[tuple[str, str], ...] = LABEL_GROUPS) -> DataFrame:
    """Label columns (and presence flags, when present) from ``channel_sums`` rows."""
    out = [F.col("customer_id")]
    for g in groups:
        for name in label_columns(g):
            out.append(channel_label(F.col(f"on__{name}"), F.col(f"off__{name}")).alias(name))
    out += [F.col(presence_column(g)) for g in groups if presence_column(g) in sums.columns]
    return sums.select(*out)


def channel_labels(
    star: Star,
    as_of: date,
    groups: tuple[tuple[str, str], ...] = LABEL_GROUPS,
    cfg: KpiConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Channel labels of every buyer for the requested (year, scope) groups.

    One row per customer with a counted line in any requested window:
    ``customer_id``, the label columns of each group in snapshot order and a
    boolean ``has_<year>_<scope>`` telling whether the customer has a line in
    the widest window of that group. One aggregate computes everything.
    """
    return labels_from_sums(channel_sums(star, as_of, groups, cfg), groups)


def _label_group(star: Star, as_of: date, group: tuple[str, str], cfg: KpiConfig) -> DataFrame:
    labels = channel_labels(star, as_of, (group,), cfg)
    return labels.where(F.col(presence_column(group))).select("customer_id", *label_columns(group))


def channel_current(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """CY regular labels (L12M, FYTD, STD, YTD) of every buyer in the CY L12M window."""
    return _label_group(star, as_of, CY_REGULAR, cfg)


def channel_prior_year(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """PY regular labels of every buyer in the PY L12M window."""
    return _label_group(star, as_of, PY_REGULAR, cfg)


def known_channel_current(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """CY known labels of every buyer in the CY known L12M window (24 months)."""
    return _label_group(star, as_of, CY_KNOWN, cfg)


def known_channel_prior_year(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """PY known labels of every buyer in the PY known L12M window."""
    return _label_group(star, as_of, PY_KNOWN, cfg)
