"""Sketch estimates stay within 5 % of the exact counts."""

import os

from pyspark.sql import functions as F

from storepulse.config import DEFAULT_AS_OF
from storepulse.operators import approx, channels, cohorts, reports
from storepulse.sources.star import read_star
from tests.conftest import data_root


def test_active_known_estimates(spark):
    star = read_star(spark, os.path.join(data_root(), "sf0.01"))
    history = cohorts.customer_activity_history(star, DEFAULT_AS_OF)
    exact = {
        (r["period"], r["year"]): (r["active_customers"], r["known_customers"])
        for r in cohorts.loyalty_rate(history).collect()
    }
    for r in approx.active_known_approx(star, DEFAULT_AS_OF).collect():
        active, known = exact[(r["period"], r["year"])]
        assert abs(r["active_estimate"] - active) <= 0.05 * active
        assert abs(r["known_estimate"] - known) <= 0.05 * known


def test_daily_customer_estimates(spark):
    star = read_star(spark, os.path.join(data_root(), "sf0.01"))
    lines = channels.eligible_sales(star)
    exact = reports.daily_revenue_by_channel(lines).select("date_value", "customers")
    joined = approx.daily_customers_approx(lines).join(exact, "date_value", "full")
    assert joined.where(F.col("customers").isNull() | F.col("customers_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("customers_estimate") - F.col("customers")) > 0.05 * F.col("customers")).count() == 0
