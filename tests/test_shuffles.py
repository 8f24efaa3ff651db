"""What is shuffled: narrow rows, once, in tasks whose size does not follow the input."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from storepulse.operators import baskets
from storepulse.operators.acquisition import first_season_sales, valid_new_customers
from storepulse.operators.channels import ALL_LABEL_COLUMNS
from storepulse.operators.snapshot import channel_label_history, snapshot_history_trend
from storepulse.plans.label_sales import sales_by_label_in_force
from storepulse.sources.star import read_star
from tests.conftest import data_root


@pytest.fixture(scope="module")
def star(spark):
    return read_star(spark, os.path.join(data_root(), "sf0.001"))


def exchanges(df):
    """The shuffles in the plan of ``df``, as text."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_sales_by_label_are_not_shuffled_once_per_period(spark, star):
    schedule = spark.createDataFrame([(date(2020, 8, 3),), (date(2021, 2, 1),)], "as_of date")
    assert not any("period" in line and "customer_id" in line for line in exchanges(sales_by_label_in_force(star, schedule)))


@pytest.mark.parametrize("report", [snapshot_history_trend, channel_label_history])
def test_history_reports_shuffle_packed_labels(spark, report):
    history = spark.range(3).select(
        F.lit(date(2021, 1, 4)).alias("as_of"),
        F.col("id").alias("customer_id"),
        *[F.when(F.col("id") > 0, "Omni").alias(c) for c in ALL_LABEL_COLUMNS],
    )
    plan = report(history)._jdf.queryExecution().executedPlan().toString()
    assert "first(channel_l12m" not in plan and not any("channel#" in line and "customer_id" in line for line in exchanges(report(history)))


def test_first_season_lines_are_read_once(star):
    plan = first_season_sales(star)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("fact_sales.parquet") == 1


def test_pairs_are_dealt_by_their_number(star, monkeypatch):
    whole = {tuple(r) for r in baskets.cross_sell_companions(star).collect()}
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 100)
    dealt = baskets.cross_sell_companions(star)
    assert any("REPARTITION_BY_NUM" in line for line in exchanges(dealt))
    assert {tuple(r) for r in dealt.collect()} == whole
