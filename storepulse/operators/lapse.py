"""How likely each active customer is to buy nothing for a year.

The risk on a day is learned from the year before it: what customers looked like
twelve months earlier, and whether they have bought since. No later line is used, so a
past day can be scored as it would have been then and compared with what happened.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.functions.calendar import add_months
from storepulse.operators.channels import eligible_sales
from storepulse.sources.star import Star
from storepulse.sources.tables import materialize

# Keeps weights finite where a feature separates the classes of a small customer base.
PENALTY = 0.001
NO_HISTORY_PROBABILITY = 0.5
SCALED = ["known_days", "days", "days_year_before"]


def _habits(as_of: date) -> Column:
    """What the purchase days of a customer up to ``as_of`` look like, and the first one after it."""
    day = F.col("date_value")
    until = day <= F.lit(as_of)
    year_before = (day > F.lit(add_months(as_of, -24))) & (day <= F.lit(add_months(as_of, -12)))
    return F.struct(
        F.lit(as_of).alias("as_of"),
        F.max(F.when(until, day)).alias("latest"),
        F.min(F.when(until, day)).alias("earliest"),
        F.count_if(until).alias("days"),
        F.count_if(year_before).alias("days_year_before"),
        F.min(F.when(~until, day)).alias("next"),
    )


def purchase_habits(star: Star, as_ofs: list[date], cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per as-of day and customer with a counted line in the twelve months up to it.

    ``lapsed`` tells whether nothing followed within twelve months. It is NULL where
    that year ends after the last as-of day; later lines are not read.
    """
    last = max(as_ofs)
    days = eligible_sales(star, cfg).where(F.col("date_value") <= F.lit(last)).select("customer_id", "date_value").distinct()
    rows = days.groupBy("customer_id").agg(F.array(*map(_habits, as_ofs)).alias("habits")).select("customer_id", F.inline("habits"))
    year_end = F.add_months("as_of", 12)
    return rows.where(F.col("latest") >= F.add_months("as_of", -12)).select(
        "as_of",
        "customer_id",
        F.date_diff("as_of", "latest").alias("recency_days"),
        F.date_diff("as_of", "earliest").alias("known_days"),
        "days",
        "days_year_before",
        F.when(year_end <= F.lit(last), F.coalesce(F.col("next") > year_end, F.lit(True))).alias("lapsed"),
    )


def _with_features(scaled: DataFrame) -> DataFrame:
    columns = ["recency_days", "log_recency", *SCALED]
    return VectorAssembler(inputCols=columns, outputCol="features").transform(
        scaled.withColumn("log_recency", F.log2(F.col("recency_days") + 1))
    )


def _bands(scaled: DataFrame) -> DataFrame:
    """Customers with nearly equal habits as one row with their number.

    There are 27 fortnights of recency and some 20 steps of each other habit, so one
    task holds all bands of any customer base, and fitting takes no pass over customers.
    """
    bands = {"recency_days": F.floor(F.col("recency_days") / 14) * 14 + 6.5} | {c: F.round(F.col(c) * 2) / 2 for c in SCALED}
    counted = scaled.withColumns(bands).groupBy(*bands, F.col("lapsed").cast("double").alias("label"))
    return counted.agg(F.count(F.lit(1)).cast("double").alias("customers")).coalesce(1)


def lapse_risk(star: Star, as_ofs: list[date], cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Probability that each active customer buys nothing in the twelve months after an as-of day.

    One logistic regression per as-of day, fitted on every customer who was active a
    year earlier. Where nobody was, the probability is one half.
    """
    year_before = {a: add_months(a, -12) for a in as_ofs}
    # As-of days are scored and learned from, so their habits are stored once.
    habits = materialize(purchase_habits(star, sorted({*as_ofs, *year_before.values()}), cfg), "lapse_habits")
    # Counts differ between customers by factors, not by steps.
    scaled = habits.withColumns({c: F.log2(F.col(c) + 1) for c in SCALED})
    scored = []
    for as_of in as_ofs:
        customers = scaled.where(F.col("as_of") == F.lit(as_of))
        seen = _with_features(_bands(scaled.where(F.col("as_of") == F.lit(year_before[as_of]))))
        if seen.isEmpty():
            probability = F.lit(NO_HISTORY_PROBABILITY)
        else:
            customers = LogisticRegression(regParam=PENALTY, weightCol="customers").fit(seen).transform(_with_features(customers))
            probability = vector_to_array("probability")[1]
        scored.append(customers.select("as_of", "customer_id", "recency_days", probability.alias("lapse_probability"), "lapsed"))
    return reduce(DataFrame.unionByName, scored)
