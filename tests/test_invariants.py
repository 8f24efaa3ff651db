"""Laws that tie the operators together."""

import os
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_AS_OF, DEFAULT_RUN_TS
from storepulse.functions.calendar import windows
from storepulse.functions.labels import channel_label
from storepulse.operators import channels, cohorts, measures
from storepulse.operators.snapshot import customers_kpi
from storepulse.sources.star import read_star
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows_of_spark


@settings(max_examples=200, deadline=None)
@given(st.dates(min_value=date(2001, 1, 1), max_value=date(2060, 12, 31)))
def test_current_known_start_is_prior_regular_start(as_of):
    ws = {(w.period, w.year, w.scope): w for w in windows(as_of)}
    for period in ("L12M", "FYTD", "STD", "YTD"):
        assert ws[(period, "CY", "known")].start == ws[(period, "PY", "regular")].start


def test_period_sales_give_the_same_labels(spark):
    star = read_star(spark, os.path.join(data_root(), "sf0.01"))
    sums = channels.period_sales(star, DEFAULT_AS_OF).where((F.col("year") == "CY") & (F.col("scope") == "regular"))
    from_sums = sums.groupBy("customer_id").agg(
        *[
            F.max(
                F.when(F.col("period") == p, channel_label(F.col("online_revenue"), F.col("offline_revenue")))
            ).alias(f"channel_{p.lower()}")
            for p in ("L12M", "FYTD", "STD", "YTD")
        ]
    )
    assert_same_rows(rows_of_spark(from_sums), rows_of_spark(channels.channel_current(star, DEFAULT_AS_OF)))


def test_results_do_not_depend_on_partitioning(spark):
    path = os.path.join(data_root(), "sf0.001")
    default = rows_of_spark(customers_kpi(read_star(spark, path), DEFAULT_AS_OF, DEFAULT_RUN_TS))
    history_default = rows_of_spark(measures.kpi_scorecard(cohorts.customer_activity_history(read_star(spark, path), DEFAULT_AS_OF)))
    keys = {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        star = read_star(spark, path)
        assert_same_rows(rows_of_spark(customers_kpi(star, DEFAULT_AS_OF, DEFAULT_RUN_TS)), default)
        assert_same_rows(
            rows_of_spark(measures.kpi_scorecard(cohorts.customer_activity_history(star, DEFAULT_AS_OF))), history_default
        )
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
