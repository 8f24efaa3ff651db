"""Streaming jobs over fact lines landing as Parquet files.

The landing folder receives fact_sales files in arrival (``loaded_at``)
order, repeated and months-late lines included. The calendar, stores and
snapshot labels are static. No lateness cut-off is applied: every line
counts.

Distinct tickets and buyers are exact. Each micro-batch adds its lines, summed
per ticket, to a stored table (see ``sinks``), and they are counted from there
once all landed files are read. So a stream keeps no ticket in memory between
batches, and no batch reads or rewrites what earlier ones stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import period_years, windows
from storepulse.functions.labels import channel_label
from storepulse.operators.channels import CY_REGULAR, eligible_sales, label_columns
from storepulse.operators.measures import intraweek_kpis_of
from storepulse.operators.reports import daily_revenue_by_channel
from storepulse.sources.star import FACT_SALES, read_star
from storepulse.sources.tables import read_version, write_version
from storepulse.streaming.sinks import all_batches, append_sums, latest_batch_table, refresh_groups, upsert_into

#: What a stored ticket row is summed by. A ticket can have several rows, as its lines may come in several batches.
TICKET = ["date_value", "customer_id", "transaction_id", "is_online"]
TICKET_SCHEMA = (
    "date_value date, customer_id bigint, transaction_id bigint, is_online boolean, net_amount decimal(28,2), quantity bigint"
)


def fact_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fact lines landing under ``landing`` as a stream with the declared schema."""
    reader = spark.readStream.schema(FACT_SALES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(query_builder, checkpoint: str, spark: SparkSession, state_partitions: int | None) -> None:
    """Process everything landed so far, then stop.

    ``state_partitions`` sets the number of shuffle partitions of a new
    query (Spark keeps it in the checkpoint for later runs); by default the
    session's shuffle partition count applies.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _store_tickets(lines: DataFrame, target: str, spark: SparkSession, state_partitions: int | None) -> None:
    """Add the landed lines, summed per ticket, to ``<target>/tickets``.

    The result has the columns of eligible lines that revenue, tickets, items and
    buyers are taken from, so it can stand for the lines.
    """
    sink = append_sums(f"{target}/tickets", TICKET, ["net_amount", "quantity"])
    query = lines.select(*TICKET, "net_amount", "quantity").writeStream.foreachBatch(sink)
    _run(query, f"{target}/tickets_checkpoint", spark, state_partitions)


def daily_revenue_stream(
    spark: SparkSession,
    star_path: str,
    landing: str,
    target: str,
    cfg: KpiConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Daily online and offline revenue, tickets, items and buyers, kept current.

    Processes every file landed since the last checkpoint, then returns the
    stored daily table. Late lines update their own day.
    """
    target = target.rstrip("/")
    star = read_star(spark, star_path)
    lines = eligible_sales(star.with_sales(fact_stream(spark, landing, max_files_per_trigger)), cfg)
    _store_tickets(lines, target, spark, state_partitions)
    refresh_groups(spark, f"{target}/tickets", f"{target}/days", "date_value", _per_day)
    table = latest_batch_table(spark, f"{target}/days")
    if table is None:
        raise FileNotFoundError(f"no daily table under {target}")
    return table


def _per_day(tickets: DataFrame) -> DataFrame:
    # All rows of a customer's day meet in one task, so its tickets and the customer are counted there.
    return daily_revenue_by_channel(tickets.repartition("date_value", "customer_id"))


def channel_labels_stream(
    spark: SparkSession,
    star_path: str,
    landing: str,
    target: str,
    as_of: date,
    cfg: KpiConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """CY regular channel labels per customer, upserted as lines stream in.

    A streaming aggregation keeps each customer's online and offline sums per
    window; every micro-batch upserts the customers whose sums changed. A
    late line can change a label in either direction.
    """
    target = target.rstrip("/")
    star = read_star(spark, star_path)
    ws = [w for w in windows(as_of, cfg) if (w.year, w.scope) == CY_REGULAR]
    lo, hi = min(w.start for w in ws), max(w.end for w in ws)
    lines = eligible_sales(star.with_sales(fact_stream(spark, landing, max_files_per_trigger)), cfg, between=(lo, hi))
    amount, online, day = F.col("net_amount"), F.col("is_online"), F.col("date_value")
    sums = []
    for w in ws:
        inside = day.between(F.lit(w.start), F.lit(w.end))
        sums.append(F.sum(F.when(inside & online, amount).otherwise(0)).alias(f"on__{w.label_column}"))
        sums.append(F.sum(F.when(inside & ~online, amount).otherwise(0)).alias(f"off__{w.label_column}"))
    totals = lines.groupBy("customer_id").agg(*sums)
    names = label_columns(CY_REGULAR)

    def to_labels(batch: DataFrame) -> DataFrame:
        return batch.select(
            "customer_id", *[channel_label(F.col(f"on__{c}"), F.col(f"off__{c}")).alias(c) for c in names]
        )

    sink = upsert_into(f"{target}/labels", ["customer_id"], to_labels)
    _run(totals.writeStream.outputMode("update").foreachBatch(sink), f"{target}/_checkpoint", spark, state_partitions)
    table = latest_batch_table(spark, f"{target}/labels")
    if table is None:
        raise FileNotFoundError(f"no label table under {target}")
    return table.select("customer_id", *names)


def intraweek_kpi_stream(
    spark: SparkSession,
    star_path: str,
    landing: str,
    target: str,
    labels: DataFrame,
    as_of: date,
    cfg: KpiConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Intraweek KPIs per (period, year, channel) kept current as lines stream in.

    ``labels`` is the last weekly snapshot (or its label part); a customer's
    channel for a pair is its regular label for that pair, and customers
    without one count in ``All`` only. Returns the 32 current rows.
    """
    target = target.rstrip("/")
    star = read_star(spark, star_path)
    pairs = period_years(as_of, cfg)
    lo, hi = min(p.regular_start for p in pairs), max(p.end for p in pairs)
    lines = eligible_sales(star.with_sales(fact_stream(spark, landing, max_files_per_trigger)), cfg, between=(lo, hi))
    _store_tickets(lines, target, spark, state_partitions)
    tickets = all_batches(spark, f"{target}/tickets")
    if tickets is None:
        tickets = spark.createDataFrame([], TICKET_SCHEMA)
    kpis = intraweek_kpis_of(tickets, labels, as_of, cfg)
    return read_version(spark, write_version(kpis, f"{target}/kpis"))
