"""What each run could report when it ran against what the sales show now.

The final figures come from one sweep over the as-of days. Reported figures are not
computed anew: they differ from the final ones only by lines loaded after the run
started, so only those lines are looked at run by run and taken off.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import windows
from storepulse.functions.labels import channel_label
from storepulse.functions.money import cents, from_cents
from storepulse.operators.channels import eligible_sales
from storepulse.plans.multiday import sweep_windows
from storepulse.sources.star import Star

SUMS = ["on", "off", "lines"]
COLUMNS = (
    "run_id bigint, as_of date, run_ts timestamp_ntz, reported_customers bigint, final_customers bigint, "
    "reported_revenue decimal(28,2), final_revenue decimal(28,2), relabelled_customers bigint"
)


def kpi_restatement(star: Star, schedule: DataFrame, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers and revenue of the last 12 months per run, as reported and as final.

    ``relabelled_customers`` have another channel label now than the run gave them, or
    none at one of the two times. Lines without a load time were never reported. The
    schedule is a small table of weekly runs and is read on the driver.
    """
    spark = schedule.sparkSession
    runs = schedule.select("run_id", "as_of", "run_ts").collect()
    if not runs:
        return spark.createDataFrame([], COLUMNS)
    as_ofs = sorted({r.as_of for r in runs})
    year = [next(w for w in windows(a, cfg) if (w.period, w.year, w.scope) == ("L12M", "CY", "regular")) for a in as_ofs]
    starts, ends = [w.start for w in year], [w.end for w in year]
    listed = [(i, as_ofs.index(r.as_of), r.run_id, r.as_of, r.run_ts) for i, r in enumerate(runs)]
    listed = spark.createDataFrame(listed, "run int, idx int, run_id bigint, as_of date, run_ts timestamp_ntz")

    amount = cents(F.col("net_amount"))
    sums = [
        F.sum(F.when(F.col("is_online"), amount).otherwise(0)).alias("on"),
        F.sum(F.when(~F.col("is_online"), amount).otherwise(0)).alias("off"),
        F.count(F.lit(1)).alias("lines"),
    ]
    sold = eligible_sales(star, cfg, between=(starts[0], ends[-1]))
    days = sold.groupBy("customer_id", "date_value").agg(*sums)
    totals = sweep_windows(star, days, len(as_ofs), {"year": (starts, ends)}, SUMS).select(
        "customer_id", "idx", "until", F.struct(*[F.col(f"year__{c}").alias(c) for c in SUMS]).alias("final")
    )

    late = _late_sums(sold, _runs_by_day(runs, starts, ends, as_ofs, spark), sums).join(
        F.broadcast(listed.select("run", "idx")), "run"
    )
    # Totals of a customer hold until the next ones, so each late sum takes the last before it.
    order = Window.partitionBy("customer_id").orderBy("idx", F.col("run").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    compared = (
        late.unionByName(totals.drop("until"), allowMissingColumns=True)
        .withColumn("final", F.last("final", ignorenulls=True).over(order))
        .where(F.col("run").isNotNull())
    )
    final_label = channel_label(F.col("final.on"), F.col("final.off"))
    reported_label = channel_label(F.col("final.on") - F.col("on"), F.col("final.off") - F.col("off"))
    changes = compared.groupBy("run").agg(
        F.count_if(F.col("final.lines") == F.col("lines")).alias("unseen"),
        F.sum(F.col("on") + F.col("off")).alias("late"),
        F.count_if(~final_label.eqNullSafe(reported_label)).alias("relabelled"),
    )
    # At most one row per pair of as-of days is left before the ranges are spread.
    final = (
        totals.where("final.lines > 0")
        .groupBy("idx", "until")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum(F.expr("final.on + final.off")).alias("revenue"))
        .select(F.explode(F.sequence("idx", "until")).alias("idx"), "customers", "revenue")
        .groupBy("idx")
        .agg(F.sum("customers").alias("customers"), F.sum("revenue").alias("revenue"))
    )
    figures = listed.join(final, "idx", "left").join(changes, "run", "left").na.fill(0)
    return figures.select(
        "run_id",
        "as_of",
        "run_ts",
        (F.col("customers") - F.col("unseen")).alias("reported_customers"),
        F.col("customers").alias("final_customers"),
        from_cents(F.col("revenue") - F.col("late")).alias("reported_revenue"),
        from_cents(F.col("revenue")).alias("final_revenue"),
        F.col("relabelled").alias("relabelled_customers"),
    )


def _runs_by_day(runs, starts, ends, as_ofs, spark) -> DataFrame:
    """Per calendar day the runs whose window holds it, in the order in which they started."""
    bounds = dict(zip(as_ofs, zip(starts, ends)))
    ordered = sorted((r.run_ts, i, *bounds[r.as_of]) for i, r in enumerate(runs))
    rows = []
    for n in range((ends[-1] - starts[0]).days + 1):
        day = starts[0] + timedelta(days=n)
        rows.append((day, [(ts, i) for ts, i, start, end in ordered if start <= day <= end]))
    return spark.createDataFrame(rows, "date_value date, runs array<struct<run_ts: timestamp_ntz, run: int>>")


def _late_sums(sold: DataFrame, by_day: DataFrame, sums: list) -> DataFrame:
    """Sums per customer and run over the lines loaded after the run had started.

    The runs that miss a line are the first ones of its day's list. Lines of a
    customer and day are summed per number of such runs before they are copied into them.
    """
    loaded = F.col("loaded_at")
    missed = F.size(F.filter("runs", lambda r: F.coalesce(r["run_ts"] < loaded, F.lit(True))))
    by_day = F.broadcast(by_day)
    return (
        sold.join(by_day, "date_value")
        .withColumn("missed", missed)
        .where("missed > 0")
        .groupBy("customer_id", "date_value", "missed")
        .agg(*sums)
        .join(by_day, "date_value")
        .select("customer_id", *SUMS, F.explode(F.slice("runs.run", F.lit(1), F.col("missed"))).alias("run"))
        .groupBy("customer_id", "run")
        .agg(*[F.sum(c).alias(c) for c in SUMS])
    )
