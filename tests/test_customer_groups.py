"""Purchase-day bit sets, households, ticket spreads and overlaps against exact results."""

import os
from collections import Counter, defaultdict
from datetime import date

import pytest
from storepulse.operators import activity_days, households, reference_sql
from storepulse.operators.channels import eligible_sales
from storepulse.plans import runs
from storepulse.sources.star import CUSTOMER_CARDS, read_star
from tests.conftest import data_root
from tests.helpers import duck


@pytest.fixture(scope="module")
def star_path():
    return os.path.join(data_root(), "sf0.001")


def test_bit_sets_have_a_bit_per_day(spark):
    days = ["2021-01-01", "2021-01-03", "2021-01-03", "2021-01-31", "2021-02-28"]
    lines = spark.createDataFrame([(1, date.fromisoformat(d)) for d in days], "customer_id long, date_value date")
    found = {r.month.month: r.day_bits for r in activity_days.activity_bitmaps(lines).collect()}
    assert found == {1: 1 + 4 + 2**30, 2: 2**27}


def plain_households(sales, cards):
    parent = {}

    def root(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for customer, code in sales:
        root(("customer", customer))
        if code is not None:
            parent[root(("customer", customer))] = root(("code", code))
    for card, code in cards:
        if card is not None and code is not None:
            parent[root(("card", card))] = root(("code", code))
    groups = defaultdict(list)
    for customer in {customer for customer, _ in sales}:
        groups[root(("customer", customer))].append(customer)
    return {customer: (min(group), len(group)) for group in groups.values() for customer in group}


def test_households_equal_plain_union_find(spark, star_path):
    star = read_star(spark, star_path)
    sales = {(r.customer_id, r.customer_code) for r in star.sales.select("customer_id", "customer_code").distinct().collect()}
    cards = [(r.card_number, r.customer_id) for r in star.cards.collect()]
    found = {r.customer_id: (r.household_id, r.members) for r in runs.run_household_groups(spark, star_path).collect()}
    want = plain_households([s for s in sales if s[0] > 0], cards)
    assert found == want and max(members for _, members in want.values()) > 1


def test_households_reach_through_codes_that_never_bought(spark):
    """Made-up cards: 1 and 2 meet through code 30; 3 and 4 share only NULLs."""
    sales = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, None), (-1, 10)], "customer_id long, customer_code long")
    cards = [("A", 10, None), ("A", 30, None), ("B", 30, None), ("B", 20, None), (None, 10, None), (None, 40, None), ("C ", 40, None), ("C", 50, None)]
    found = households.household_groups(sales, spark.createDataFrame(cards, CUSTOMER_CARDS)).collect()
    assert {r.customer_id: (r.household_id, r.members) for r in found} == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1)}


def test_ticket_quantiles_are_within_two_percent_of_ranks(spark, star_path):
    found = runs.run_ticket_value_distribution(spark, star_path).collect()
    assert len({tuple(r)[:3] for r in found}) == len(found) == 32
    sql = f"""
        SELECT customer_id, transaction_id, sum(net_amount)::DOUBLE FROM ({reference_sql('eligible_sales')})
        WHERE date_value BETWEEN DATE '2020-10-15' AND DATE '2021-10-15' GROUP BY ALL
    """
    values = [value for *_, value in duck(star_path).sql(sql).fetchall()]
    row = next(r for r in found if tuple(r)[:3] == ("L12M", "CY", "All"))
    assert row.tickets == len(values)
    for rank, answer in zip((0.25, 0.5, 0.75, 0.9), tuple(row)[4:]):
        slack = max(1, 0.02 * len(values))
        assert sum(v < answer for v in values) <= rank * len(values) + slack
        assert sum(v > answer for v in values) <= (1 - rank) * len(values) + slack
    for row in found:
        assert (row.median is None) == (row.tickets == 0) and (not row.tickets or row.p25 <= row.median <= row.p75 <= row.p90)


def test_overlaps_are_within_five_percent_of_the_union(spark, star_path):
    groups = defaultdict(set)
    for r in eligible_sales(read_star(spark, star_path)).select("customer_id", "date_value", "is_online").collect():
        groups[r.date_value.replace(day=1), "Online" if r.is_online else "Offline"].add(r.customer_id)
    found = runs.run_cohort_overlap_sketches(spark, star_path).collect()
    assert len(found) == len(groups) * (len(groups) - 1) // 2
    assert max(Counter(tuple(r)[:4] for r in found).values()) == 1
    for r in found:
        one, other = groups[r.first_month, r.first_channel], groups[r.second_month, r.second_channel]
        exact = (len(one | other), len(one & other), len(one - other), len(other - one))
        assert (r.first_month, r.first_channel) < (r.second_month, r.second_channel)
        assert all(e >= 0 and abs(e - x) <= 0.05 * exact[0] for e, x in zip(tuple(r)[4:], exact))
