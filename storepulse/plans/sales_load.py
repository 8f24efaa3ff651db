"""The daily load: arriving fact lines are added to the stored sales table once.

Copies of a line have the same sale day, so a batch is compared only with the stored
months that it has sales in, and only new lines are written. Nothing stored is written
again. A load counts once its log is committed; what a stopped load has written
before is never read, and the next load takes its days anew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.operators.quality import UNKNOWN_CHECKS, checked_lines, missing_customers, quarantined_lines
from storepulse.sources.star import FACT_SALES, Star
from storepulse.sources.tables import committed_versions, new_version_name, write_version

BUSINESS_COLUMNS = [c for c in FACT_SALES.names if c != "loaded_at"]
STORED = T.StructType([*FACT_SALES, T.StructField("load", T.StringType()), T.StructField("sale_month", T.IntegerType())])
QUARANTINED = T.StructType([*FACT_SALES, T.StructField("failed_checks", T.ArrayType(T.StringType())), T.StructField("load", T.StringType())])


def _load_day() -> Column:
    return F.to_date("loaded_at")


def _sale_month() -> Column:
    return F.expr("transaction_date_key div 100").cast("int")


def load_log(spark: SparkSession, target: str) -> DataFrame | None:
    """Per loaded day the lines read, stored, rejected and dropped as copies, and its ``load``."""
    logs = committed_versions(spark, f"{target}/log")
    return spark.read.parquet(*logs) if logs else None


def _committed(spark: SparkSession, target: str, table: str, schema: T.StructType) -> DataFrame:
    loads = [path.rsplit("/", 1)[1] for path in committed_versions(spark, f"{target}/log")]
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/{table}").where(F.col("load").isin(loads))


def stored_sales(spark: SparkSession, target: str) -> DataFrame:
    """The stored fact lines; ``sale_month`` (yyyymm) selects files."""
    return _committed(spark, target, "lines", STORED).drop("load")


def quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The rejected fact lines with the names of the checks they failed."""
    return _committed(spark, target, "quarantine", QUARANTINED).drop("load")


def new_lines(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per line that is not stored yet, with the time when it first arrived.

    Copies agree in all business columns; NULL equals NULL.
    """
    both = accepted.select(*FACT_SALES.names, F.lit(False).alias("known")).union(
        stored.select(*FACT_SALES.names, F.lit(True))
    )
    lines = both.groupBy(*BUSINESS_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"), F.max("known").alias("known"))
    return lines.where(~F.col("known")).select(*FACT_SALES.names)


def daily_sales_load(star: Star, target: str, until: date | None = None) -> DataFrame:
    """Add the days of ``star.sales`` (by ``loaded_at``) that are not loaded yet; return the stored table.

    With ``until``, later days wait. Days are loaded in order: several at a time
    give the same table as one by one. Lines of an unknown day, store, product or
    customer go to the quarantine. Loading a day again changes nothing.
    """
    spark, log = star.sales.sparkSession, load_log(star.sales.sparkSession, target)
    lines = star.sales if until is None else star.sales.where(_load_day() <= F.lit(until))
    if log is not None:  # a row per calendar day
        lines = lines.join(F.broadcast(log.select("load_day")), F.col("load_day") == _load_day(), "left_anti")
    months = [r[0] for r in lines.select(_sale_month()).distinct().collect()]
    if months:
        load, batch = new_version_name(), star.with_sales(lines)
        missing = missing_customers(batch)
        quarantined_lines(batch, missing).write.parquet(f"{target}/quarantine/load={load}")
        accepted = checked_lines(batch, missing).where(~F.greatest(*UNKNOWN_CHECKS))
        fresh = new_lines(accepted, stored_sales(spark, target).where(F.col("sale_month").isin(months)))
        placed = fresh.withColumn("sale_month", _sale_month()).repartitionByRange("transaction_date_key", "customer_id")
        placed.write.partitionBy("sale_month").parquet(f"{target}/lines/load={load}")
        write_version(_day_counts(lines, load, target), f"{target}/log", version=load)
    return stored_sales(spark, target).select(*FACT_SALES.names)


def _day_counts(lines: DataFrame, load: str, target: str) -> DataFrame:
    spark = lines.sparkSession
    written = spark.read.schema(STORED).parquet(f"{target}/lines").where(F.col("load") == load)
    rejected = spark.read.schema(QUARANTINED).parquet(f"{target}/quarantine").where(F.col("load") == load)
    kinds = {"rows_read": lines, "rows_stored": written, "rows_rejected": rejected}
    parts = [df.select(_load_day().alias("load_day"), F.lit(kind).alias("kind")) for kind, df in kinds.items()]
    listed = parts[0].union(parts[1]).union(parts[2])
    counts = listed.groupBy("load_day").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    dropped = F.col("rows_read") - F.col("rows_stored") - F.col("rows_rejected")
    return counts.withColumns({"rows_dropped": dropped, "load": F.lit(load)})
