"""The weekly customer snapshot and the reports read from it.

``customers_kpi`` joins every dimension customer's first-season profile with
the 16 channel labels of one as-of day. The labels come from one aggregate
over the counted lines; the join is a left join, so customers without a
counted line keep NULL labels. A customer with two loyalty codes has two
profile rows, and both carry the same labels.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import PERIODS, SCOPES, YEARS, windows
from storepulse.functions.labels import CHANNELS, pack_labels, packed_label
from storepulse.functions.literals import timestamp_ntz
from storepulse.operators.acquisition import valid_new_customers
from storepulse.operators.channels import ALL_LABEL_COLUMNS, CY_REGULAR, LABEL_GROUPS, channel_labels, label_columns
from storepulse.sources.star import Star

PROFILE_COLUMNS = [
    "customer_id",
    "first_purchase_date",
    "first_purchase_season",
    "first_season_purchase_key",
    "first_season_revenue",
    "family_segment",
    "omni_segment",
    "baby_revenue",
    "is_valid_new_customer",
]
SNAPSHOT_COLUMNS = PROFILE_COLUMNS + ALL_LABEL_COLUMNS + ["last_updated"]


def label_window(column: str) -> tuple[str, str, str]:
    """(period, year, scope) of a snapshot label column such as ``py_known_channel_std``."""
    year = "PY" if column.startswith("py_") else "CY"
    scope = "known" if "known_" in column else "regular"
    return column.rsplit("_", 1)[1].upper(), year, scope


def customers_kpi(star: Star, as_of: date, run_ts: datetime, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """The weekly snapshot: 26 columns for every dimension customer.

    ``last_updated`` is ``run_ts`` on every row. The first-season columns do
    not depend on ``as_of``.
    """
    labels = channel_labels(star, as_of, LABEL_GROUPS, cfg).select("customer_id", *ALL_LABEL_COLUMNS)
    return (
        valid_new_customers(star, cfg)
        .join(labels, "customer_id", "left")
        .select(*PROFILE_COLUMNS, *ALL_LABEL_COLUMNS, timestamp_ntz(run_ts).alias("last_updated"))
    )


def label_snapshot(star: Star, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """The label part of the snapshot: one row per dimension customer.

    Same labels as ``customers_kpi`` without computing the first-season
    profile, for reports that read labels only.
    """
    labels = channel_labels(star, as_of, LABEL_GROUPS, cfg).select("customer_id", *ALL_LABEL_COLUMNS)
    # customer_id is the dimension's key, so no de-duplication is needed.
    return star.customers.select("customer_id").join(labels, "customer_id", "left")


def latest_kpi_rows(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently updated rows; ties go to the smallest customer id,
    then to the other columns in order, ascending with NULL first."""
    others = [c for c in snapshot.columns if c not in ("last_updated", "customer_id")]
    order = [F.col("last_updated").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in others]
    return snapshot.orderBy(*order).limit(n)


def refresh_audit(
    snapshot: DataFrame,
    as_of: date,
    started_at: datetime,
    ended_at: datetime,
    cfg: KpiConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One log row: rows written, the CY period starts, run times and duration.

    The duration is whole seconds between the two times cut to the second;
    minutes are those seconds divided by 60, rounded down.
    """
    starts = {w.period: w.start for w in windows(as_of, cfg) if w.year == "CY" and w.scope == "regular"}
    seconds = int((ended_at.replace(microsecond=0) - started_at.replace(microsecond=0)).total_seconds())
    return snapshot.agg(F.count(F.lit(1)).alias("rows_written")).select(
        "rows_written",
        F.lit(as_of).alias("as_of"),
        F.lit(starts["L12M"]).alias("cy_l12m_start"),
        F.lit(starts["FYTD"]).alias("cy_fytd_start"),
        F.lit(starts["STD"]).alias("cy_std_start"),
        F.lit(starts["YTD"]).alias("cy_ytd_start"),
        timestamp_ntz(started_at).alias("started_at"),
        timestamp_ntz(ended_at).alias("ended_at"),
        F.lit(seconds).cast("bigint").alias("duration_seconds"),
        F.lit(seconds // 60).cast("bigint").alias("duration_minutes"),
    )


def _label_structs(columns=ALL_LABEL_COLUMNS, prefix: str = ""):
    out = []
    for c in columns:
        period, year, scope = label_window(c)
        out.append(
            F.struct(
                F.lit(period).alias("period"),
                F.lit(year).alias("year"),
                F.lit(scope).alias("scope"),
                F.col(prefix + c).alias("channel"),
            )
        )
    return out


def snapshot_labels_long(snapshot: DataFrame) -> DataFrame:
    """The 16 label columns as rows ``(customer_id, period, year, scope, channel)``.

    NULL labels give no row; identical rows are kept once.
    """
    return (
        snapshot.select("customer_id", F.inline(F.array(*_label_structs())))
        .where(F.col("channel").isNotNull())
        .distinct()
    )


def _window_grid(spark: SparkSession) -> DataFrame:
    rows = [(p, y, s, c) for p in PERIODS for y in YEARS for s in SCOPES for c in CHANNELS]
    return spark.createDataFrame(rows, "period string, year string, scope string, channel string")


def channel_breakdown(snapshot: DataFrame) -> DataFrame:
    """Customers per channel label in each of the 16 windows (48 rows, 0 if none)."""
    counts = snapshot_labels_long(snapshot).groupBy("period", "year", "scope", "channel").agg(
        F.count(F.lit(1)).alias("customers")
    )
    keys = ["period", "year", "scope", "channel"]
    return (
        F.broadcast(_window_grid(snapshot.sparkSession))
        .join(counts, keys, "left")
        .select(*keys, F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"))
    )


def _distinct_labels(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("customer_id", *ALL_LABEL_COLUMNS).distinct()


def channel_migration(snapshot: DataFrame) -> DataFrame:
    """Customers per (period, scope, PY label, CY label); NULL is a value of its own.

    Customers with both labels NULL for a window pair are left out.
    """
    pairs = []
    for period in PERIODS:
        p = period.lower()
        for scope, cy, py in (
            ("regular", f"channel_{p}", f"py_channel_{p}"),
            ("known", f"known_channel_{p}", f"py_known_channel_{p}"),
        ):
            pairs.append(
                F.struct(
                    F.lit(period).alias("period"),
                    F.lit(scope).alias("scope"),
                    F.col(py).alias("py_channel"),
                    F.col(cy).alias("cy_channel"),
                )
            )
    moves = _distinct_labels(snapshot).select(F.inline(F.array(*pairs)))
    return (
        moves.where(F.col("py_channel").isNotNull() | F.col("cy_channel").isNotNull())
        .groupBy("period", "scope", "py_channel", "cy_channel")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers whose label changed between two snapshots, per column and change.

    Only customers present in both snapshots count; NULL is a value of its own.
    """
    o = _distinct_labels(old).select("customer_id", *[F.col(c).alias(f"old__{c}") for c in ALL_LABEL_COLUMNS])
    n = _distinct_labels(new).select("customer_id", *[F.col(c).alias(f"new__{c}") for c in ALL_LABEL_COLUMNS])
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("label_column"),
                F.col(f"old__{c}").alias("old_label"),
                F.col(f"new__{c}").alias("new_label"),
            )
            for c in ALL_LABEL_COLUMNS
        ]
    )
    return (
        o.join(n, "customer_id")
        .select(F.inline(changes))
        .where(~F.col("old_label").eqNullSafe(F.col("new_label")))
        .groupBy("label_column", "old_label", "new_label")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def family_segment_channel_mix(snapshot: DataFrame) -> DataFrame:
    """Validated new customers by first-season family segment and CY L12M channel."""
    return (
        snapshot.where(F.col("is_valid_new_customer") == 1)
        .groupBy("family_segment", "channel_l12m")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("first_season_revenue").cast("decimal(28,2)").alias("first_season_revenue"),
        )
    )


def snapshot_history_trend(history: DataFrame) -> DataFrame:
    """Customers per channel label, window and as-of day of a stored snapshot history.

    48 rows per as-of day: the count, its share of the window's labelled customers
    (NULL without any) and the change since the as-of day before.
    """
    labels = pack_labels([F.col(c) for c in ALL_LABEL_COLUMNS])
    customers = (
        history.select("as_of", "customer_id", labels.alias("labels"))
        .where("labels != 0")
        .dropDuplicates(["as_of", "customer_id"])
        .groupBy("as_of", "labels")
        .agg(F.count("*").alias("n"))
    )
    # As-of days on which nobody has a label count as well.
    days = history.select("as_of").distinct().select("as_of", F.lit(0).cast("long").alias("labels"), F.lit(0).alias("n"))
    counts = customers.unionByName(days).groupBy("as_of").agg(
        *[
            F.sum(F.when(packed_label(F.col("labels"), at) == label, F.col("n")).otherwise(0)).alias(f"{c}__{label}")
            for at, c in enumerate(ALL_LABEL_COLUMNS)
            for label in CHANNELS
        ]
    )
    rows = []
    for c in ALL_LABEL_COLUMNS:
        window = [F.lit(value).alias(name) for name, value in zip(("period", "year", "scope"), label_window(c))]
        labelled = sum((F.col(f"{c}__{label}") for label in CHANNELS), F.lit(0))
        for label in CHANNELS:
            n = F.col(f"{c}__{label}")
            share = F.when(labelled > 0, n.cast("double") / labelled).alias("share")
            rows.append(F.struct(*window, F.lit(label).alias("channel"), n.alias("customers"), share))
    over_time = Window.partitionBy("period", "year", "scope", "channel").orderBy("as_of")
    return counts.select("as_of", F.inline(F.array(*rows))).withColumn(
        "change", F.col("customers") - F.lag("customers").over(over_time)
    )


def channel_label_history(history: DataFrame) -> DataFrame:
    """From when to when each customer had which current-year label, per period.

    One row per longest run of successive as-of days with the same label; an as-of
    day without a label ends a run.
    """
    # One row per as-of day, so ordering them in one task is cheap.
    days = history.select("as_of").distinct()
    numbered = days.select(
        "as_of",
        F.row_number().over(Window.orderBy("as_of")).alias("number"),
        (F.lead("as_of").over(Window.orderBy("as_of"))).isNull().alias("newest"),
    )
    columns = label_columns(CY_REGULAR)
    day = F.struct("number", "labels")
    over_time = Window.partitionBy("customer_id").orderBy("number")
    held = (
        history.select("as_of", "customer_id", pack_labels([F.col(c) for c in columns]).alias("labels"))
        .where("labels != 0")
        .join(F.broadcast(numbered), "as_of")
        .withColumn("before", F.lag(day).over(over_time))
        .where("before IS NULL OR before.number < number")
        .withColumn("after", F.lead(day).over(over_time))
    )
    # Labels of the as-of days next to this one; a day without labels has no row.
    before = F.when(F.col("before.number") == F.col("number") - 1, F.col("before.labels"))
    after = F.when(F.col("after.number") == F.col("number") + 1, F.col("after.labels"))
    ends = []
    for at, c in enumerate(columns):
        channel = packed_label(F.col("labels"), at)
        ends.append(
            F.struct(
                F.lit(label_window(c)[0]).alias("period"),
                channel.alias("channel"),
                (~channel.eqNullSafe(packed_label(before, at))).alias("begins"),
                (~channel.eqNullSafe(packed_label(after, at))).alias("ends"),
            )
        )
    # Only the first and the last day of each run are left, the last one right after the first.
    runs = (
        held.where(~F.col("labels").eqNullSafe(before) | ~F.col("labels").eqNullSafe(after))
        .select("customer_id", "as_of", "number", "newest", F.inline(F.array(*ends)))
        .where("channel IS NOT NULL AND (begins OR ends)")
    )
    last = F.struct("as_of", "number", "newest")
    following = F.lead(last).over(Window.partitionBy("customer_id", "period").orderBy("number"))
    return (
        runs.withColumn("last", F.when(F.col("ends"), last).otherwise(following))
        .where("begins")
        .select(
            "customer_id",
            "period",
            F.col("as_of").alias("valid_from"),
            F.col("last.as_of").alias("valid_to"),
            "channel",
            (F.col("last.number") - F.col("number") + 1).cast("long").alias("snapshots"),
            F.col("last.newest").alias("is_current"),
        )
    )
