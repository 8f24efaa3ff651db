"""Sales by the label in force against looking each sale's snapshot up."""

import os
from collections import defaultdict
from datetime import date

import pytest

from storepulse.functions.calendar import PERIODS
from storepulse.operators.channels import channel_current, eligible_sales
from storepulse.plans.label_sales import sales_by_label_in_force
from storepulse.sources.star import read_star
from tests.conftest import data_root

AS_OFS = [date(2020, 1, 6), date(2020, 8, 3), date(2021, 2, 1)]


@pytest.fixture(scope="module")
def found(spark):
    schedule = spark.createDataFrame([(a,) for a in [*AS_OFS, AS_OFS[0]]], "as_of date")
    return sales_by_label_in_force(read_star(spark, os.path.join(data_root(), "sf0.001")), schedule)


def test_every_sale_has_the_label_of_the_snapshot_before_it(spark, found):
    star = read_star(spark, os.path.join(data_root(), "sf0.001"))
    known = {r.customer_id for r in star.customers.collect()}
    labels = {a: {r.customer_id: tuple(r)[1:] for r in channel_current(star, a).collect() if r.customer_id in known} for a in AS_OFS}
    groups = defaultdict(lambda: [set(), set(), 0])
    for r in eligible_sales(star).collect():
        before = [a for a in AS_OFS if a < r.date_value]
        if before:
            own = labels[before[-1]].get(r.customer_id, [None] * 4)
            for period, label in zip(PERIODS, own):
                group = groups[r.date_value.replace(day=1), period, label, "Online" if r.is_online else "Offline"]
                group[0].add(r.customer_id)
                group[1].add((r.customer_id, r.transaction_id))
                group[2] += r.net_amount
    want = {key: (len(people), len(tickets), revenue) for key, (people, tickets, revenue) in groups.items()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()} == want


def test_no_join_forms_pairs(found):
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
