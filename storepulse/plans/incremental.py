"""The customer snapshot kept current as fact lines arrive, batch by batch.

Every input of the snapshot that depends on fact lines is additive, so the
job keeps it as state and adds each batch to it:

* ``tickets``: first-season net total per (customer, ticket), in cents; a
  customer qualifies once any of its tickets reaches the threshold;
* ``profile``: first-season sums per (customer, loyalty code) over the
  counted first-season lines, for every main-source customer, qualified or
  not yet (cents, least and greatest day key);
* ``labels``: online and offline cents per customer and reporting window
  of the fixed as-of day.

A run copies the new lines once, by batch, so a batch reads only its own lines.
Its contributions are aggregated and stored as one more part of the three
states; earlier parts stay as they are. The snapshot rows of the customers with
lines in the batch are rebuilt from their rows in all parts and merged into the
stored snapshot (their rows replaced, all others kept). The first batch also
inserts every dimension customer. Once a state has ``MOST_PARTS`` parts, the
next batch sums them into one.

Each batch writes new parts of the states and a new version of the snapshot,
then a progress row naming them together with the batch number and the greatest
``loaded_at`` processed. Only versions named by the last progress row are
read, so a stop anywhere leaves a consistent state, a restart resumes after
the last committed batch, and a replayed batch recomputes the same rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.literals import timestamp_ntz
from storepulse.functions.money import cents, from_cents
from storepulse.operators.acquisition import first_season_candidates, first_season_tickets, with_segments
from storepulse.operators.channels import ALL_LABEL_COLUMNS, LABEL_GROUPS, channel_sums, labels_from_sums
from storepulse.operators.snapshot import PROFILE_COLUMNS, SNAPSHOT_COLUMNS
from storepulse.sources.star import Star, read_star
from storepulse.sources.tables import committed_versions, materialize, read_version, write_version

TICKET_KEYS = ["customer_id", "transaction_id"]
PROFILE_KEYS = ["customer_id", "customer_code", "first_purchase_date_key", "first_season_id"]
STATES = ["tickets", "profile", "labels", "screen", "snapshot"]
PROFILE_SUMS = ["revenue", "online", "offline", "baby", "kids", "womens", "mens"]
#: Parts of a state that are read together before a batch sums them into one.
MOST_PARTS = 16


def ticket_contributions(star: Star, cfg: KpiConfig) -> DataFrame:
    """First-season cents per (customer, ticket) of the star's lines."""
    return first_season_tickets(star, cfg).select(
        *TICKET_KEYS, cents(F.col("net_total")).alias("net")
    )


def profile_contributions(star: Star, cfg: KpiConfig) -> DataFrame:
    """First-season profile sums per (customer, code) of the star's lines.

    Neither qualification nor the shared-card screen is applied yet: both can
    change for lines that are already in the state.
    """
    lines = first_season_candidates(star, cfg, qualified_only=False)
    amount = cents(F.col("net_amount"))
    online = F.col("store_id").startswith(cfg.first_season_online_prefix)
    dept = F.col("department_code")

    def part(cond, name):
        return F.sum(F.when(cond, amount).otherwise(0)).alias(name)

    return lines.groupBy(*PROFILE_KEYS).agg(
        F.min("transaction_date_key").alias("first_key"),
        F.max("transaction_date_key").alias("last_key"),
        F.sum(amount).alias("revenue"),
        part(online, "online"),
        part(~online, "offline"),
        part(F.col("category_age_desc").contains(cfg.baby_marker), "baby"),
        part(dept == F.lit(cfg.kids_department), "kids"),
        part(dept == F.lit(cfg.womens_department), "womens"),
        part(dept == F.lit(cfg.mens_department), "mens"),
    )


def shared_card_codes(star: Star) -> DataFrame:
    """Codes that the shared-card screen excludes from the first-season profile."""
    return (
        star.cards.groupBy("card_number")
        .agg(F.max("customer_id").alias("customer_code"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("customer_code")
        .distinct()
    )


def label_contributions(star: Star, as_of: date, cfg: KpiConfig) -> DataFrame:
    """Online and offline cents per customer and window of ``as_of``."""
    sums = channel_sums(star, as_of, LABEL_GROUPS, cfg)
    return sums.select("customer_id", *[c for c in sums.columns if c.startswith(("on__", "off__"))])


def summed(parts: DataFrame, state: str) -> DataFrame:
    """The rows of a state's parts added up: one row per key of the state."""
    keys = {"tickets": TICKET_KEYS, "profile": PROFILE_KEYS, "labels": ["customer_id"]}[state]
    ends = {"first_key": F.min, "last_key": F.max}
    return parts.groupBy(*keys).agg(*[ends.get(c, F.sum)(c).alias(c) for c in parts.columns if c not in keys])


def read_parts(spark: SparkSession, paths: str) -> DataFrame:
    """All stored parts of a state; ``paths`` has one on each line."""
    parts = paths.split("\n")
    return spark.read.option("basePath", parts[0].rsplit("/", 1)[0]).parquet(*parts)


def add_part(spark: SparkSession, delta: DataFrame, paths: str | None, target: str, state: str) -> str:
    """Store a batch's contributions to a state; returns the paths of all its parts."""
    if paths and paths.count("\n") + 1 >= MOST_PARTS:
        delta, paths = summed(read_parts(spark, paths).unionByName(delta), state), None
    part = write_version(delta, f"{target}/{state}")
    return f"{paths}\n{part}" if paths else part


def snapshot_rows(
    customers: DataFrame, tickets: DataFrame, profile: DataFrame, labels: DataFrame, run_ts: datetime, cfg: KpiConfig
) -> DataFrame:
    """Snapshot rows of ``customers`` (dimension rows) from their rows in the three states."""
    qualified = (
        tickets.groupBy("customer_id")
        .agg(F.max("net").alias("best"))
        .where(F.col("best") >= F.lit(int(cfg.min_first_ticket * 100)))
        .select("customer_id")
    )
    activity = (
        profile.join(qualified, "customer_id", "left_semi")
        .where(F.col("revenue") > 0)
        .select(
            "customer_id",
            F.col("first_season_id").alias("first_purchase_season"),
            F.col("first_key").alias("first_season_purchase_key"),
            from_cents(F.col("revenue")).alias("first_season_revenue"),
            from_cents(F.col("online")).alias("revenue_online"),
            from_cents(F.col("offline")).alias("revenue_offline"),
            from_cents(F.col("baby")).alias("baby_revenue"),
            from_cents(F.col("kids")).alias("kids_revenue"),
            from_cents(F.col("womens")).alias("womens_revenue"),
            from_cents(F.col("mens")).alias("mens_revenue"),
        )
    )
    activity = with_segments(activity).select(
        "customer_id",
        "first_purchase_season",
        "first_season_purchase_key",
        "first_season_revenue",
        "family_segment",
        "omni_segment",
        "baby_revenue",
        F.lit(1).alias("_valid"),
    )
    label_rows = labels_from_sums(labels)
    rows = customers.select("customer_id", "first_purchase_date").join(activity, "customer_id", "left")
    rows = rows.withColumn("is_valid_new_customer", F.coalesce(F.col("_valid"), F.lit(0)))
    return rows.join(label_rows, "customer_id", "left").select(
        *PROFILE_COLUMNS, *ALL_LABEL_COLUMNS, timestamp_ntz(run_ts).alias("last_updated")
    )


def loaded_at_batches(sales: DataFrame, months: int = 12) -> list[datetime]:
    """Upper bounds (exclusive) of consecutive loaded_at batches of ``months`` months each."""
    span = sales.agg(F.min("loaded_at").cast("string"), F.max("loaded_at").cast("string")).first()
    if span[0] is None:
        return []
    lo, hi = datetime.fromisoformat(span[0]), datetime.fromisoformat(span[1])
    bounds = []
    cursor = datetime(lo.year, 1, 1)
    while True:
        total = cursor.year * 12 + cursor.month - 1 + months
        cursor = datetime(total // 12, total % 12 + 1, 1)
        bounds.append(cursor)
        if cursor > hi:
            return bounds


def lines_by_batch(sales: DataFrame, bounds: list[datetime]) -> tuple[DataFrame, dict[int, str]]:
    """The lines below the last bound, stored by ``batch``, and the greatest ``loaded_at`` of each batch with lines."""
    uppers = [F.lit(upper.isoformat(sep=" ")).cast("timestamp_ntz") for upper in bounds]
    number = sum((F.col("loaded_at") >= upper).cast("int") for upper in uppers)
    lines = materialize(sales.where(F.col("loaded_at") < uppers[-1]).withColumn("batch", number), "new-lines", ["batch"])
    marks = lines.groupBy("batch").agg(F.max("loaded_at").cast("string").alias("mark")).collect()
    return lines, {row["batch"]: row["mark"] for row in marks}


def progress(spark: SparkSession, target: str) -> dict | None:
    """The last committed progress row of an incremental target, or None."""
    versions = committed_versions(spark, f"{target}/_progress")
    if not versions:
        return None
    return spark.read.parquet(versions[-1]).first().asDict()


def kpi_snapshot_incremental(
    spark: SparkSession,
    star_path: str,
    target: str,
    as_of: date,
    run_ts: datetime,
    cfg: KpiConfig = DEFAULT_CONFIG,
    batch_months: int = 12,
    max_batches: int | None = None,
) -> DataFrame:
    """Add all lines loaded since the last run to ``target`` and return the stored snapshot.

    A run takes the lines whose ``loaded_at`` lies above the recorded mark, in
    batches of ``batch_months``, and rebuilds the customers they touch. With them
    it rebuilds customers that are new in the dimension and those with a loyalty
    code whose cards have become shared or stopped being so. With nothing new it
    writes nothing. ``max_batches`` stops after that many batches; the next call
    goes on from there.
    """
    target = target.rstrip("/")
    star = read_star(spark, star_path)
    state = progress(spark, target) or {"batch": 0, "max_loaded_at": None}
    snapshot = read_version(spark, state["snapshot"]) if state.get("snapshot") else None
    sales = star.sales
    if state["max_loaded_at"]:
        sales = sales.where(F.col("loaded_at") > F.lit(state["max_loaded_at"]).cast("timestamp_ntz"))
    bounds = loaded_at_batches(sales, batch_months)[:max_batches]
    lines, marks = lines_by_batch(sales, bounds) if bounds else (sales.withColumn("batch", F.lit(0)), {0: None})
    screen = None
    for number, mark in sorted(marks.items()):
        batch = lines.where(F.col("batch") == number).drop("batch")
        changed = batch.where(F.col("customer_id") > 0).select("customer_id")
        profiled = batch
        if snapshot is None:
            changed = changed.unionByName(star.customers.select("customer_id"))
        elif screen is None:
            # Customers and cards stay the same during a run, so its first batch takes all their changes.
            codes, before = shared_card_codes(star), read_version(spark, state["screen"])
            added = star.customers.join(snapshot, "customer_id", "left_anti").select("customer_id")
            turned = codes.exceptAll(before).union(before.exceptAll(codes))
            turned = read_parts(spark, state["profile"]).join(turned, "customer_code", "left_semi").select("customer_id")
            changed = changed.unionByName(added).unionByName(turned)
            if not added.isEmpty():
                # Their earlier lines had no first purchase to be compared with until now.
                below = F.col("loaded_at") <= F.lit(state["max_loaded_at"]).cast("timestamp_ntz")
                earlier = star.sales.where(below).join(added, "customer_id", "left_semi")
                profiled = batch.unionByName(earlier)
        changed = materialize(changed.distinct(), "changed-customers")
        if mark is None and changed.isEmpty():
            break
        screen = screen or write_version(shared_card_codes(star), f"{target}/screen")
        part = star.with_sales(profiled)
        deltas = {
            "tickets": ticket_contributions(part, cfg),
            "profile": profile_contributions(part, cfg),
            "labels": label_contributions(star.with_sales(batch), as_of, cfg),
        }
        paths = {k: add_part(spark, delta, state.get(k), target, k) for k, delta in deltas.items()}
        tickets, profile, labels = (
            summed(read_parts(spark, paths[k]).join(changed, "customer_id", "left_semi"), k) for k in deltas
        )
        customers = star.customers.join(changed, "customer_id", "left_semi")
        counted = profile.join(read_version(spark, screen), "customer_code", "left_anti")
        fresh = snapshot_rows(customers, tickets, counted, labels, run_ts, cfg)
        if snapshot is not None:
            fresh = snapshot.join(changed, "customer_id", "left_anti").unionByName(fresh)
        paths |= {"screen": screen, "snapshot": write_version(fresh.select(*SNAPSHOT_COLUMNS), f"{target}/snapshot")}
        state = {"batch": state["batch"] + 1, "max_loaded_at": mark or state["max_loaded_at"], **paths}
        columns = ["batch", "max_loaded_at", *STATES]
        write_version(
            spark.createDataFrame(
                [tuple(state[c] for c in columns)], "batch int, " + ", ".join(f"{c} string" for c in columns[1:])
            ),
            f"{target}/_progress",
        )
        snapshot = read_version(spark, paths["snapshot"])
    if snapshot is None:
        raise FileNotFoundError(f"no snapshot under {target}")
    return snapshot
