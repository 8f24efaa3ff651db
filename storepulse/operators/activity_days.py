"""Purchase days as bit sets: one number per customer and month says on which days it bought.

The sets of new lines are joined to stored ones bit by bit, so a day's load needs
only that day's lines, in any order and any number of times. Customers of any period
are counted from the sets, without the sales fact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import PeriodYear, period_years
from storepulse.sources.tables import committed_versions, write_version

ALL_DAYS = 2**31 - 1


def activity_bitmaps(lines: DataFrame) -> DataFrame:
    """Per customer and ``month`` of counted lines, ``day_bits``: bit d - 1 stands for day d."""
    bit = F.expr("shiftleft(1, day(date_value) - 1)")
    return lines.groupBy("customer_id", F.trunc("date_value", "month").alias("month")).agg(F.bit_or(bit).alias("day_bits"))


def add_activity(lines: DataFrame, target: str) -> None:
    """Add the purchase days of newly loaded lines to the sets stored at ``target``."""
    write_version(activity_bitmaps(lines), target)


def stored_activity(spark: SparkSession, target: str) -> DataFrame:
    """The stored sets, one row per customer and month."""
    parts = spark.read.parquet(*committed_versions(spark, target))
    return parts.groupBy("customer_id", "month").agg(F.bit_or("day_bits").alias("day_bits"))


def bought_between(first: date | None, last: date) -> Column:
    """Whether a row of ``activity_bitmaps`` has a day from ``first`` (None: ever) to ``last``."""
    until = F.when(F.col("month") == F.lit(last.replace(day=1)), (1 << last.day) - 1).otherwise(ALL_DAYS)
    inside, days = F.col("month") <= F.lit(last), F.col("day_bits").bitwiseAND(until)
    if first is not None:
        opening = first.replace(day=1)
        since = F.when(F.col("month") == F.lit(opening), ALL_DAYS - ((1 << (first.day - 1)) - 1)).otherwise(ALL_DAYS)
        inside, days = inside & (F.col("month") >= F.lit(opening)), days.bitwiseAND(since)
    return inside & (days != 0)


def customers_by_activity(bitmaps: DataFrame, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active, known, reactivated and lost customers per period and year, from the bit sets alone."""

    def flags(p: PeriodYear) -> Column:
        gap_end, before_end = (date.fromordinal(day.toordinal() - 1) for day in (p.regular_start, p.known_start))
        spans = {"active": (p.regular_start, p.end), "gap": (p.known_start, gap_end), "before": (None, before_end)}
        return F.struct(*[F.max(bought_between(*span)).alias(name) for name, span in spans.items()]).alias(p.key)

    pairs = period_years(as_of, cfg)
    people = bitmaps.groupBy("customer_id").agg(*map(flags, pairs))

    def counts(p: PeriodYear) -> Column:
        active, gap, before = (F.col(f"{p.key}.{name}") for name in ("active", "gap", "before"))
        kinds = {"active": active, "known": active | gap, "reactivated": active & ~gap & before, "lost": gap & ~active}
        numbers = [F.count_if(condition).alias(f"{kind}_customers") for kind, condition in kinds.items()]
        return F.struct(F.lit(p.period).alias("period"), F.lit(p.year).alias("year"), *numbers)

    return people.agg(F.array(*map(counts, pairs)).alias("rows")).select(F.inline("rows"))
