"""The weekly snapshot and the cohorts on the hand-built star (as of 2020-10-15)."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from storepulse.operators import acquisition, cohorts, measures
from storepulse.operators.snapshot import ALL_LABEL_COLUMNS, customers_kpi
from tests import hand_star

CODES = {"N": "Online", "F": "Offline", "X": "Omni", "-": None}

# customer: valid, season, revenue, baby, family, omni, CY, PY, known, PY known
EXPECTED = [
    (0, 0, None, None, None, None, None, "----", "----", "----", "----"),
    (1, 1, 202002, "20.00", "12.00", "KW", "Online", "NNNN", "----", "NNNN", "----"),
    (2, 0, None, None, None, None, None, "XXXX", "----", "XXXX", "----"),
    (3, 1, 202001, "30.00", "0.00", "M", "Online", "FF-F", "----", "FFFF", "----"),
    (4, 1, 201902, "25.00", "0.00", "W", "Offline", "F---", "FFFF", "FFFF", "FFFF"),
    (5, 0, None, None, None, None, None, "FFFF", "----", "FFFF", "----"),
    (6, 1, 202002, "40.00", "0.00", None, "Offline", "FFFF", "----", "FFFF", "----"),
    (7, 0, None, None, None, None, None, "FFFF", "----", "FFFF", "----"),
    (8, 1, 202002, "40.00", "0.00", "WM", "Omni", "----", "----", "----", "----"),
    (9, 0, None, None, None, None, None, "XFFX", "----", "XXXX", "----"),
    (10, 0, None, None, None, None, None, "FFFF", "----", "FFFF", "----"),
    (11, 1, 202002, "30.00", "0.00", "K", "Offline", "----", "----", "----", "----"),
    (12, 1, 202002, "30.00", "0.00", "W", "Offline", "XXXX", "----", "XXXX", "----"),
    (12, 1, 202002, "5.00", "0.00", "M", "Online", "XXXX", "----", "XXXX", "----"),
    (13, 0, None, None, None, None, None, "----", "----", "----", "----"),
    (14, 1, 201901, "30.00", "0.00", "W", "Online", "----", "NN-N", "NN-N", "NNNN"),
    (15, 0, None, None, None, None, None, "----", "----", "----", "----"),
    (16, 0, None, None, None, None, None, "FFFF", "----", "FFFF", "----"),
    (17, 0, None, None, None, None, None, "FFFF", "----", "FFFF", "----"),
    (18, 1, 202002, "30.00", "0.00", "KM", "Offline", "FFFF", "----", "FFFF", "----"),
]


def expected_rows():
    rows = []
    for cust, valid, season, revenue, baby, family, omni, *groups in EXPECTED:
        labels = tuple(CODES[ch] for g in groups for ch in g)
        rows.append(
            (cust, valid, season, Decimal(revenue) if revenue else None, Decimal(baby) if baby else None, family, omni)
            + labels
        )
    return Counter(rows)


def test_snapshot_matches_hand_expectations(spark):
    star = hand_star.build(spark)
    kpi = customers_kpi(star, hand_star.AS_OF, datetime(2020, 10, 15, 6))
    got = Counter(
        tuple(r)
        for r in kpi.select(
            "customer_id",
            "is_valid_new_customer",
            "first_purchase_season",
            "first_season_revenue",
            "baby_revenue",
            "family_segment",
            "omni_segment",
            *ALL_LABEL_COLUMNS,
        ).collect()
    )
    assert got == expected_rows()
    assert kpi.where(F.col("last_updated") != F.lit("2020-10-15 06:00:00").cast("timestamp_ntz")).count() == 0


def test_card_screen_and_qualification(spark):
    star = hand_star.build(spark)
    dups = {r["card_number"]: (r["dedupe_id"], r["duplicate_count"]) for r in acquisition.card_duplicates(star.cards).collect()}
    assert dups == {"C1": (1007, 2), "C2": (1017, 2)}
    qualifying = {r[0] for r in acquisition.qualifying_new_customers(star).collect()}
    # 1 reaches exactly 20.00 over two lines; 5 qualifies before the return; 10 and 15 qualify
    # although their stores do not count in the profile; 2 and 13 never reach the threshold.
    assert qualifying == {1, 3, 4, 5, 6, 7, 8, 10, 11, 12, 14, 15, 17, 18}


def test_cohorts_of_current_year_l12m(spark):
    star = hand_star.build(spark)
    history = cohorts.customer_activity_history(star, hand_star.AS_OF)
    l12m = history.where((F.col("period") == "L12M") & (F.col("year") == "CY"))
    rows = {r["customer_id"]: r for r in l12m.collect()}
    assert sum(r["is_active"] for r in rows.values()) == 14
    assert sum(r["is_known"] for r in rows.values()) == 15
    assert {c for c, r in rows.items() if r["is_new"]} == {1, 3, 4, 6, 8, 12, 18}
    assert {c for c, r in rows.items() if r["is_reactivated"]} == {9}
    assert {c for c, r in rows.items() if r["is_lost"]} == {14}
    assert not rows[8]["is_active"]
    assert sum(r["revenue"] for r in rows.values()) == Decimal("419.98")
    assert sum(r["tickets"] for r in rows.values()) == 18
    assert sum(r["items"] for r in rows.values()) == 19


def test_scorecard_laws(spark):
    star = hand_star.build(spark)
    history = cohorts.customer_activity_history(star, hand_star.AS_OF)
    kpis = {(r["period"], r["year"], r["channel"]): r for r in measures.all_channel_kpis(history).collect()}
    assert len(kpis) == 32
    for (period, year, channel), r in kpis.items():
        if channel == "All":
            assert r["known_customers"] == r["active_customers"] + r["lost_customers"]
            named = [kpis[(period, year, c)]["total_revenue"] for c in ("Online", "Offline", "Omni")]
            assert sum(named) <= r["total_revenue"]
    scorecard = measures.kpi_scorecard(history)
    assert scorecard.count() == 192
    yoy = measures.yoy_variance(measures.channel_kpis(history, "All"))
    all_rows = scorecard.where(F.col("channel") == "All").drop("channel")
    assert Counter(map(tuple, all_rows.collect())) == Counter(map(tuple, yoy.collect()))
