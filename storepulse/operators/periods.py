"""Reporting windows and the retail calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import (
    PERIODS,
    YEARS,
    date_key_col,
    fiscal_year_col,
    period_start_col,
    windows,
)

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("period", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)


def period_windows(anchors: DataFrame, cfg: KpiConfig = DEFAULT_CONFIG, as_of_col: str = "as_of") -> DataFrame:
    """The 16 windows of every distinct as-of day in ``anchors``.

    Output ``(as_of, period, year, scope, start_date, end_date)``; the PY
    anchor is the as-of day minus 12 months, the known start is the regular
    start minus ``cfg.known_lookback_months``. Computed with column
    expressions, so it scales to any number of as-of days.
    """
    days = anchors.select(F.col(as_of_col).cast("date").alias("as_of")).where(F.col("as_of").isNotNull()).distinct()
    structs = []
    for period in PERIODS:
        for year in YEARS:
            anchor = F.col("as_of") if year == "CY" else F.add_months(F.col("as_of"), -12)
            regular = period_start_col(period, anchor, cfg)
            known = F.add_months(regular, -cfg.known_lookback_months)
            for scope, start in (("regular", regular), ("known", known)):
                structs.append(
                    F.struct(
                        F.lit(period).alias("period"),
                        F.lit(year).alias("year"),
                        F.lit(scope).alias("scope"),
                        start.alias("start_date"),
                        anchor.alias("end_date"),
                    )
                )
    return days.select("as_of", F.inline(F.array(*structs)))


def windows_frame(spark: SparkSession, as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 16 windows of one as-of day as a small literal DataFrame."""
    rows = [(as_of, w.period, w.year, w.scope, w.start, w.end) for w in windows(as_of, cfg)]
    return spark.createDataFrame(rows, WINDOW_SCHEMA)


def retail_calendar(dates: DataFrame, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fiscal year, season name and season id of every calendar day.

    The fiscal year starts on 1 February, so January belongs to the previous
    fiscal year; Summer runs February to July (id ``fiscal_year*100+1``) and
    Winter August to January (``+2``). Only ``date_value`` is read.
    """
    day = F.col("date_value")
    fiscal = fiscal_year_col(day, cfg)
    summer = (F.month(day) >= cfg.summer_start_month) & (F.month(day) < cfg.winter_start_month)
    return (
        dates.select("date_value")
        .where(day.isNotNull())
        .distinct()
        .select(
            day,
            date_key_col(day).alias("date_key"),
            fiscal.alias("fiscal_year"),
            F.when(summer, F.lit("Summer")).otherwise(F.lit("Winter")).alias("season_name"),
            (fiscal * 100 + F.when(summer, 1).otherwise(2)).cast("int").alias("season_id"),
        )
    )

