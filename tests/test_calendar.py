"""Reporting windows and the retail calendar."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.functions.calendar import add_months, period_start, windows
from storepulse.operators.periods import period_windows, retail_calendar
from storepulse.sources.star import read_table
from tests.conftest import data_root

# as_of -> CY regular starts (L12M, FYTD, STD, YTD) and the PY anchor.
CASES = {
    date(2020, 10, 15): ("2019-10-15", "2020-02-01", "2020-08-01", "2020-01-01", "2019-10-15"),
    date(2020, 1, 1): ("2019-01-01", "2019-02-01", "2019-08-01", "2020-01-01", "2019-01-01"),
    date(2020, 1, 31): ("2019-01-31", "2019-02-01", "2019-08-01", "2020-01-01", "2019-01-31"),
    date(2020, 2, 1): ("2019-02-01", "2020-02-01", "2020-02-01", "2020-01-01", "2019-02-01"),
    date(2020, 2, 29): ("2019-02-28", "2020-02-01", "2020-02-01", "2020-01-01", "2019-02-28"),
    date(2020, 7, 31): ("2019-07-31", "2020-02-01", "2020-02-01", "2020-01-01", "2019-07-31"),
    date(2020, 8, 1): ("2019-08-01", "2020-02-01", "2020-08-01", "2020-01-01", "2019-08-01"),
    date(2021, 2, 28): ("2020-02-28", "2021-02-01", "2021-02-01", "2021-01-01", "2020-02-28"),
}


@pytest.mark.parametrize("as_of", list(CASES))
def test_calendar_cases(as_of):
    expected = CASES[as_of]
    starts = tuple(period_start(p, as_of).isoformat() for p in ("L12M", "FYTD", "STD", "YTD"))
    assert starts == expected[:4]
    assert add_months(as_of, -12).isoformat() == expected[4]
    ws = windows(as_of)
    assert len(ws) == 16
    for w in ws:
        if w.scope == "known":
            regular = next(r for r in ws if (r.period, r.year, r.scope) == (w.period, w.year, "regular"))
            assert w.start == add_months(regular.start, -12)


def test_column_rules_equal_python_rules(spark):
    days = [date(2016, 1, 1) + timedelta(days=i) for i in range(0, 2200, 3)]
    anchors = spark.createDataFrame([(d,) for d in days], "as_of date")
    got = {
        (r["as_of"], r["period"], r["year"], r["scope"]): (r["start_date"], r["end_date"])
        for r in period_windows(anchors).collect()
    }
    want = {(d, w.period, w.year, w.scope): (w.start, w.end) for d in days for w in windows(d)}
    assert got == want


@settings(max_examples=200, deadline=None)
@given(st.dates(min_value=date(2001, 1, 1), max_value=date(2060, 12, 31)))
def test_windows_are_nested_and_end_on_anchor(as_of):
    ws = windows(as_of)
    for w in ws:
        assert w.start <= w.end
        assert w.end == (as_of if w.year == "CY" else add_months(as_of, -12))
    for year in ("CY", "PY"):
        l12m = next(w for w in ws if (w.period, w.year, w.scope) == ("L12M", year, "regular"))
        for w in ws:
            if w.year == year and w.scope == "regular":
                assert w.start >= l12m.start
    fytd = next(w for w in ws if (w.period, w.year, w.scope) == ("FYTD", "CY", "regular"))
    std = next(w for w in ws if (w.period, w.year, w.scope) == ("STD", "CY", "regular"))
    if 2 <= as_of.month <= 7:
        assert fytd.start == std.start


def test_season_ids_equal_the_calendar_dimension(spark):
    dates = read_table(spark, f"{data_root()}/sf0.001", "dim_date")
    calendar = retail_calendar(dates)
    stored = dates.where(F.col("date_value").isNotNull()).select(
        "date_value", F.col("date_key").alias("stored_key"), F.col("season_id").alias("stored_season")
    )
    joined = calendar.join(stored, "date_value")
    assert joined.count() == stored.count()
    assert joined.where(F.col("season_id") != F.col("stored_season")).count() == 0
    assert joined.where(F.col("date_key") != F.col("stored_key")).count() == 0
    row = calendar.where(F.col("date_value") == F.lit(date(2016, 1, 15))).first()
    assert (row["fiscal_year"], row["season_name"], row["season_id"]) == (2015, "Winter", 201502)
