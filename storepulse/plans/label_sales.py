"""Sales under the channel label that each customer had when buying.

Labels hold from one weekly snapshot to the next. The changes of a customer's labels
and the customer's sales are put in one order, and each sale takes the last change
before it: one pass per customer, without pairing sales with periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import PERIODS, windows
from storepulse.functions.labels import OFFLINE, ONLINE, packed_label
from storepulse.functions.money import cents, from_cents
from storepulse.operators.channels import eligible_sales
from storepulse.plans.multiday import customer_days, label_days_span, label_ranges, sweep_windows
from storepulse.sources.star import Star


def label_changes(star: Star, as_ofs: list, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per customer the snapshots (``idx`` in ``as_ofs``) from which new ``labels`` hold, packed in the order of the periods."""
    current = [{w.period: w for w in windows(a, cfg) if (w.year, w.scope) == ("CY", "regular")} for a in as_ofs]
    bounds = {p: ([ws[p].start for ws in current], [ws[p].end for ws in current]) for p in PERIODS}
    days = customer_days(star, *label_days_span(as_ofs, cfg), cfg)
    changes = label_ranges(sweep_windows(star, days, len(as_ofs), bounds, ["on", "off"]), list(PERIODS), len(as_ofs))
    in_snapshot = star.broadcast_from("customers", star.customers.select("customer_id"))
    return changes.select("customer_id", "idx", "labels").join(in_snapshot, "customer_id", "left_semi")


def sales_by_label_in_force(star: Star, schedule: DataFrame, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers, tickets and revenue per month, period, label in force and sale channel.

    The label is that of the latest snapshot of ``schedule`` before the sale day, NULL
    where the customer had none. Earlier sales are left out.
    """
    as_ofs = sorted(r.as_of for r in schedule.select("as_of").distinct().collect())
    if not as_ofs:
        raise ValueError("the refresh schedule is empty")
    listed = F.array(*map(F.lit, as_ofs)).cast("array<date>")
    day = F.col("date_value")
    snapshots = star.dates.select("date_value").where("date_value IS NOT NULL").distinct()
    snapshots = snapshots.withColumn("idx", F.size(F.filter(listed, lambda a: a < day)) - 1).where("idx >= 0")
    channel = F.when(F.col("is_online"), ONLINE).otherwise(OFFLINE)
    sale = F.struct(F.trunc("date_value", "month").alias("month"), channel.alias("sale_channel"), "transaction_id")
    sold = (
        eligible_sales(star, cfg)
        .join(star.broadcast_from("dates", snapshots), "date_value")
        .groupBy("customer_id", "idx", sale.alias("sale"))
        .agg(F.sum(cents(F.col("net_amount"))).alias("amount"))
    )
    events = sold.unionByName(label_changes(star, as_ofs, cfg), allowMissingColumns=True)
    # Each sale becomes a row per period; all sums per customer are made in the task that holds the customer.
    events = star.by_customer(events, len(PERIODS))
    # A change of labels has no sale, so it comes before the sales of its snapshot.
    in_force = "last(labels, true) OVER (PARTITION BY customer_id ORDER BY idx, sale IS NOT NULL ROWS UNBOUNDED PRECEDING)"
    labelled = events.withColumn("force", F.expr(in_force)).where("sale IS NOT NULL")
    periods = F.inline(F.array(*[F.struct(F.lit(p).alias("period"), packed_label(F.col("force"), at).alias("label")) for at, p in enumerate(PERIODS)]))
    group = ["month", "period", "label", "sale_channel"]
    return (
        labelled.select("customer_id", "amount", "sale.*", periods)
        .groupBy(*group, "customer_id", "transaction_id")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*group, "customer_id")
        .agg(F.count("*").alias("tickets"), F.sum("amount").alias("amount"))
        .groupBy(*group)
        .agg(F.count("*").alias("customers"), F.sum("tickets").alias("tickets"), from_cents(F.sum("amount")).alias("revenue"))
    )
