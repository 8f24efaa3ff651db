"""Load checks and data-quality screens of the star.

Days, stores and products are looked up while the lines are read. Customers are
many, so the fact is first reduced to its customer ids (a hot id costs nothing
extra), and only the ids missing from the dimension are joined to the lines.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.sizing import bounded_broadcast
from storepulse.operators.channels import FACT_COLUMNS, valid_days
from storepulse.sources.star import Star
from storepulse.sources.tables import materialize

MONEY = "decimal(28,2)"
BUSINESS_COLUMNS = [c for c in FACT_COLUMNS if c != "loaded_at"]
# Leading or trailing white space, Unicode spaces included.
PADDED = r"(?U)(^\s|\s$)"
UNKNOWN_CHECKS = ("unknown_date", "unknown_store", "unknown_product", "unknown_customer")


def padded(col: Column) -> Column:
    return F.coalesce(col.rlike(PADDED), F.lit(False))


def missing_customers(star: Star) -> DataFrame:
    """Customer ids of the fact without a dimension row, stored for the checks that share them."""
    ids = star.sales.where(F.col("customer_id") > 0).select("customer_id").distinct()
    return materialize(ids.join(star.customers, "customer_id", "left_anti"), "missing_customers")


def checked_lines(star: Star, missing: DataFrame) -> DataFrame:
    """Every fact line with one boolean per unknown_ check; ``missing`` are ``missing_customers``."""

    def known(table: str, keys: DataFrame, name: str) -> DataFrame:
        return star.broadcast_from(table, keys.distinct().withColumn(name, F.lit(True)))

    # Lines without a customer match nothing; their tickets spread them over the tasks.
    person = F.when(F.col("customer_id") > 0, F.col("customer_id")).otherwise(-F.abs("transaction_id"))
    strangers = missing.select(F.col("customer_id").alias("_person"), F.lit(True).alias("_stranger"))
    return (
        star.sales.join(
            known("dates", valid_days(star.dates).select("transaction_date_key"), "_day"), "transaction_date_key", "left"
        )
        .join(known("stores", star.stores.select("store_id"), "_store"), "store_id", "left")
        .join(known("products", star.products.select("product_id"), "_product"), "product_id", "left")
        .withColumn("_person", person)
        .join(bounded_broadcast(strangers), "_person", "left")
        .select(
            *FACT_COLUMNS,
            F.col("_day").isNull().alias("unknown_date"),
            F.col("_store").isNull().alias("unknown_store"),
            F.col("_product").isNull().alias("unknown_product"),
            F.col("_stranger").isNotNull().alias("unknown_customer"),
        )
    )


def quarantined_lines(star: Star, missing: DataFrame | None = None) -> DataFrame:
    """Fact lines failing an unknown_ check, with the array ``failed_checks``."""
    lines = checked_lines(star, missing_customers(star) if missing is None else missing)
    names = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in UNKNOWN_CHECKS]))
    return lines.select(*FACT_COLUMNS, names.alias("failed_checks")).where(F.size("failed_checks") > 0)


def star_load_validation(star: Star, missing: DataFrame | None = None) -> DataFrame:
    """Offending rows per (table, check): always the same 11 rows.

    fact_sales: unknown_date, unknown_store, unknown_product,
    unknown_customer, repeated_row (copies beyond the first of identical
    rows), padded_text (store or source code). dim_customer:
    unknown_first_purchase_day (a key with no calendar day, the unknown-day
    row included), padded_text. customer_cards: null_card_number,
    shared_card (rows of a non-NULL card on several rows), padded_text.
    """
    lines = checked_lines(star, missing_customers(star) if missing is None else missing)
    bad = {c: F.col(c) for c in UNKNOWN_CHECKS} | {"padded_text": padded(F.col("store_id")) | padded(F.col("data_source"))}
    line_checks = lines.agg(*[F.count_if(condition).alias(name) for name, condition in bad.items()]).select(
        F.inline(F.array(*[F.struct(F.lit("fact_sales"), F.lit(name), F.col(name).alias("bad_rows")) for name in bad]))
    )
    repeated = (
        star.sales.groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.lit("fact_sales"), F.lit("repeated_row"), F.sum(F.col("copies") - 1))
    )
    days = valid_days(star.dates).select(F.col("transaction_date_key").alias("first_purchase_date_key"))
    first_day = (
        star.customers.where(F.col("first_purchase_date_key").isNotNull())
        .join(star.broadcast_from("dates", days), "first_purchase_date_key", "left_anti")
        .agg(F.lit("dim_customer"), F.lit("unknown_first_purchase_day"), F.count(F.lit(1)))
    )
    customer_padded = star.customers.agg(
        F.lit("dim_customer"), F.lit("padded_text"), F.count_if(padded(F.col("data_source")))
    )
    null_cards = star.cards.agg(
        F.lit("customer_cards"), F.lit("null_card_number"), F.count_if(F.col("card_number").isNull())
    )
    shared = (
        star.cards.where(F.col("card_number").isNotNull())
        .groupBy("card_number")
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.lit("customer_cards"), F.lit("shared_card"), F.sum(F.when(F.col("rows") > 1, F.col("rows"))))
    )
    card_padded = star.cards.agg(
        F.lit("customer_cards"), F.lit("padded_text"), F.count_if(padded(F.col("card_number")))
    )
    out = line_checks.toDF("table_name", "check_name", "bad_rows")
    for part in [repeated, first_day, customer_padded, null_cards, shared, card_padded]:
        out = out.unionByName(part.toDF("table_name", "check_name", "bad_rows"))
    return out.select(
        "table_name", "check_name", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows")
    )


def dropped_line_report(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines and amount per reason why fact lines do not count (always 7 rows).

    A line counts under every reason it meets; ``eligible`` lines meet none.
    """
    days = valid_days(star.dates).select("transaction_date_key").withColumn("_day", F.lit(True))
    stores = star.stores.select("store_id").distinct().withColumn("_store", F.lit(True))
    lines = star.sales.join(star.broadcast_from("dates", days), "transaction_date_key", "left").join(
        star.broadcast_from("stores", stores), "store_id", "left"
    )
    source = F.col("data_source")
    reasons = {
        "anonymous": F.col("customer_id") <= 0,
        "non_positive_quantity": F.col("quantity") <= 0,
        "excluded_source": source.isNull() | (source == F.lit(cfg.excluded_source)),
        "unknown_date": F.col("_day").isNull(),
        "unknown_store": F.col("_store").isNull(),
    }
    any_reason = F.lit(False)
    for cond in reasons.values():
        any_reason = any_reason | cond
    named = {"all": F.lit(True), **reasons, "eligible": ~any_reason}
    amount = F.col("net_amount")
    wide = lines.agg(
        *[F.count_if(c).alias(f"{n}__lines") for n, c in named.items()],
        *[F.sum(F.when(c, amount).otherwise(0)).alias(f"{n}__amount") for n, c in named.items()],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("reason"),
                F.col(f"{n}__lines").cast("bigint").alias("lines"),
                F.coalesce(F.col(f"{n}__amount"), F.lit(0)).cast(MONEY).alias("net_amount"),
            )
            for n in named
        ]
    )
    return wide.select(F.inline(rows))


def duplicate_fact_lines(sales: DataFrame) -> DataFrame:
    """Lines occurring more than once in the nine business columns (NULL equals NULL).

    ``loads`` = distinct load times; a group loaded once is an exact double load.
    """
    return (
        sales.groupBy(*BUSINESS_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("loaded_at").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") > 1)
    )


def first_purchase_mismatch(star: Star) -> DataFrame:
    """Customers whose stored first purchase day differs from their earliest sale.

    ``kind``: missing (stored NULL), later, earlier, or no_sales (no dated
    sale on record). Any line with a calendar day counts.
    """
    observed = (
        star.sales.where(F.col("customer_id") > 0)
        .join(star.broadcast_from("dates", valid_days(star.dates)), "transaction_date_key")
        .groupBy("customer_id")
        .agg(F.min("date_value").alias("observed_first_purchase_date"))
    )
    stored, seen = F.col("stored_first_purchase_date"), F.col("observed_first_purchase_date")
    kind = (
        F.when(stored.isNull() & seen.isNotNull(), F.lit("missing"))
        .when(stored.isNotNull() & seen.isNull(), F.lit("no_sales"))
        .when(stored > seen, F.lit("later"))
        .when(stored < seen, F.lit("earlier"))
    )
    return (
        star.customers.where(F.col("customer_id") > 0)
        .select("customer_id", F.col("first_purchase_date").alias("stored_first_purchase_date"))
        .join(observed, "customer_id", "left")
        .select("customer_id", "stored_first_purchase_date", "observed_first_purchase_date", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def online_rule_conflicts(star: Star, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store codes on which the prefix rule and the web-shop list disagree."""
    sold = star.sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net_amount")
    )
    listed = star.stores.select("store_id").distinct().withColumn("in_dim_store", F.lit(True))
    code = F.col("store_id")
    return (
        listed.join(sold, "store_id", "full")
        .select(
            "store_id",
            F.coalesce(F.col("in_dim_store"), F.lit(False)).alias("in_dim_store"),
            code.startswith(cfg.first_season_online_prefix).alias("prefix_online"),
            code.isin(*cfg.online_stores).alias("list_online"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.col("net_amount"), F.lit(0)).cast(MONEY).alias("net_amount"),
        )
        .where(F.col("prefix_online") != F.col("list_online"))
    )


def _run_lookup_tables(spark, runs: list[tuple[int, date, datetime]]):
    """Small per-day tables that narrow each line to its candidate runs.

    Runs are indexed by start time. ``first_run`` maps a sale day to the
    lowest index among runs describing that day or later and to the earliest
    as-of day from it on (``described``); ``load_runs`` maps
    a load day to the number of runs started before it and the runs started
    on it. Both have one row per day between the first and the last run, so
    their size is bounded by the schedule's calendar span.
    """
    ordered = sorted(runs, key=lambda r: (r[2], r[0]))
    first_day = min(min(r[1] for r in ordered), min(r[2].date() for r in ordered))
    last_day = max(max(r[1] for r in ordered), max(r[2].date() for r in ordered))
    by_as_of = sorted(((r[1], i) for i, r in enumerate(ordered)), reverse=True)
    suffix_min: list[tuple[date, int]] = []
    best = None
    for as_of, i in by_as_of:
        best = i if best is None else min(best, i)
        suffix_min.append((as_of, best))
    suffix_min.reverse()
    first_rows, load_rows = [], []
    pointer = 0
    started = 0
    day = first_day
    while day <= last_day:
        while pointer < len(suffix_min) and suffix_min[pointer][0] < day:
            pointer += 1
        if pointer < len(suffix_min):
            first_rows.append((day, suffix_min[pointer][1], suffix_min[pointer][0]))
        todays = []
        while started + len(todays) < len(ordered) and ordered[started + len(todays)][2].date() == day:
            todays.append(ordered[started + len(todays)][2].strftime("%Y-%m-%d %H:%M:%S.%f"))
        load_rows.append((day, started, todays))
        started += len(todays)
        day += timedelta(days=1)
    first_run = spark.createDataFrame(first_rows, "date_value date, first_run int, described date")
    load_runs = spark.createDataFrame(load_rows, "load_day date, runs_before int, day_runs array<string>")
    indexed = spark.createDataFrame(
        [(i, r[0], r[1]) for i, r in enumerate(ordered)], "run_index int, run_id bigint, as_of date"
    )
    return first_run, load_runs, indexed, first_day, last_day, len(ordered)


def late_arriving_lines(star: Star, schedule: DataFrame) -> DataFrame:
    """Per snapshot run, lines dated on or before its as-of day loaded after it started.

    Each line is narrowed to the index range of runs that can count it late
    (runs describing its day or later, started before it was loaded) with two
    broadcast lookups on day keys. For lines loaded the next night the range is
    empty. The others are summed per customer and range before they are copied
    into its runs, so reloading the whole fact stays cheap. The
    schedule is a small table of weekly runs and is read on the driver.
    """
    spark = schedule.sparkSession
    runs = [
        (r["run_id"], r["as_of"], datetime.fromisoformat(r["run_ts"]))
        for r in schedule.select("run_id", "as_of", F.col("run_ts").cast("string").alias("run_ts")).collect()
    ]
    out_cols = ["run_id", "as_of", "run_ts"]
    if runs:
        first_run, load_runs, indexed, first_day, last_day, n_runs = _run_lookup_tables(spark, runs)
        lines = (
            star.sales.join(star.broadcast_from("dates", valid_days(star.dates)), "transaction_date_key")
            .select("customer_id", "net_amount", "date_value", "loaded_at")
            .join(F.broadcast(first_run), "date_value", "left")
            # Days before the schedule can be late for every run.
            .withColumn(
                "first_run",
                F.coalesce(F.col("first_run"), F.when(F.col("date_value") < F.lit(first_day), F.lit(0))),
            )
            .withColumn("described", F.coalesce("described", F.lit(first_day)))
            .withColumn("load_day", F.to_date("loaded_at"))
            .join(F.broadcast(load_runs), "load_day", "left")
        )
        loaded = F.col("loaded_at")
        before = F.coalesce(
            F.col("runs_before")
            + F.size(F.filter("day_runs", lambda t: t.cast("timestamp_ntz") < loaded)),
            F.when(F.col("load_day") > F.lit(last_day), F.lit(n_runs)).otherwise(F.lit(0)),
        )
        ranges = (
            lines.withColumn("runs_started", before)
            .where(F.col("runs_started") > F.col("first_run"))
            .groupBy("customer_id", "described", "first_run", "runs_started")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net_amount"))
        )
        late = (
            ranges.withColumn("run_index", F.explode(F.sequence(F.col("first_run"), F.col("runs_started") - 1)))
            .join(F.broadcast(indexed), "run_index")
            .where(F.col("described") <= F.col("as_of"))
        )
        per_run = late.groupBy("run_id").agg(
            F.sum("lines").alias("late_lines"),
            F.sum("net_amount").alias("late_net_amount"),
            F.count_distinct(F.when(F.col("customer_id") > 0, F.col("customer_id"))).alias("late_customers"),
        )
        base = schedule.select(*out_cols).join(per_run, "run_id", "left")
    else:
        base = schedule.select(*out_cols).withColumns(
            {"late_lines": F.lit(None), "late_net_amount": F.lit(None), "late_customers": F.lit(None)}
        )
    return base.select(
        *out_cols,
        F.coalesce(F.col("late_lines"), F.lit(0)).cast("bigint").alias("late_lines"),
        F.coalesce(F.col("late_net_amount"), F.lit(0)).cast(MONEY).alias("late_net_amount"),
        F.coalesce(F.col("late_customers"), F.lit(0)).cast("bigint").alias("late_customers"),
    )


def customer_code_conflicts(sales: DataFrame) -> DataFrame:
    """Customers whose lines carry two or more distinct loyalty codes."""
    return (
        sales.where((F.col("customer_id") > 0) & F.col("customer_code").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("customer_code").alias("codes"),
            F.min("customer_code").alias("min_code"),
            F.max("customer_code").alias("max_code"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("codes") >= 2)
    )
