"""Lapse risk: past outcomes against SQL, no look ahead, and better order than recency alone."""

import os
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from storepulse.operators import reference_sql
from storepulse.operators.lapse import NO_HISTORY_PROBABILITY, lapse_risk
from storepulse.sources.star import read_star
from tests import hand_star
from tests.conftest import data_root
from tests.helpers import duck

PAST, CURRENT = date(2020, 10, 15), date(2021, 10, 15)


def chance_higher(rows, value) -> float:
    """Chance that a lapsed customer has a higher value than another one; ties count half."""
    total, others = 0.0, 0
    for _, same in groupby(sorted(rows, key=value), key=value):
        lapsed = [r.lapsed for r in same]
        stayed = len(lapsed) - sum(lapsed)
        total += sum(lapsed) * (others + stayed / 2)
        others += stayed
    return total / (others * (len(rows) - others))


@pytest.fixture(scope="module")
def scored(spark):
    return lapse_risk(read_star(spark, os.path.join(data_root(), "sf0.1")), [PAST, CURRENT]).collect()


def test_rows_and_outcomes_equal_the_sales(scored):
    con = duck(os.path.join(data_root(), "sf0.1"))
    con.execute(f"CREATE TABLE days AS SELECT DISTINCT customer_id, date_value AS d FROM ({reference_sql('eligible_sales')})")
    want = set()
    for a in (PAST, CURRENT):
        want |= set(
            con.execute(
                """SELECT $a, customer_id, date_diff('day', max(d) FILTER (d <= $a), $a),
                          CASE WHEN $a = DATE '2020-10-15' THEN count(*) FILTER (d > $a AND d <= $a + INTERVAL 12 MONTH) = 0 END
                   FROM days GROUP BY customer_id HAVING max(d) FILTER (d <= $a) >= $a - INTERVAL 12 MONTH""",
                {"a": a},
            ).fetchall()
        )
    assert len(scored) == len(want)
    assert {(r.as_of, r.customer_id, r.recency_days, r.lapsed) for r in scored} == want


def test_risk_orders_customers_better_than_recency_and_meets_the_share(scored):
    past = [r for r in scored if r.as_of == PAST]
    assert all(0 <= r.lapse_probability <= 1 for r in scored)
    by_risk = chance_higher(past, lambda r: r.lapse_probability)
    assert by_risk >= chance_higher(past, lambda r: r.recency_days) + 0.01
    mean = sum(r.lapse_probability for r in past) / len(past)
    assert abs(mean - sum(r.lapsed for r in past) / len(past)) < 0.05


def test_later_lines_change_no_probability(spark):
    star = read_star(spark, os.path.join(data_root(), "sf0.001"))
    cut = star.with_sales(star.sales.where(F.col("transaction_date_key") <= 20201015))
    full, past = ({r.customer_id: r.lapse_probability for r in lapse_risk(s, [PAST]).collect()} for s in (star, cut))
    assert full == pytest.approx(past, abs=1e-9) and full


def test_small_histories(spark):
    star = hand_star.build(spark)
    empty = lapse_risk(star.with_sales(star.sales.limit(0)), [PAST])
    assert empty.count() == 0
    # Nobody bought in the year up to 2015-06-01; one customer did by 2016-06-01.
    first = lapse_risk(star, [date(2016, 6, 1)]).collect()
    assert [(r.customer_id, r.lapse_probability) for r in first] == [(9, NO_HISTORY_PROBABILITY)]
    # That one customer had lapsed a year later, all there is to learn from; nobody is left to score.
    assert lapse_risk(star, [date(2017, 6, 1)]).count() == 0
