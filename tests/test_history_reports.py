"""Reports over a stored snapshot history, on a few rows made up for the tests."""

from datetime import date

import pytest

from storepulse.operators.channels import ALL_LABEL_COLUMNS
from storepulse.operators.snapshot import channel_label_history, snapshot_history_trend

FIRST, SECOND, THIRD, FOURTH = (date(2021, 1, 4), date(2021, 1, 11), date(2021, 2, 1), date(2021, 2, 8))


@pytest.fixture()
def history(spark):
    """Only the last-12-months label is set; customer 1 has two equal rows on the first day."""
    labels = [
        (FIRST, 1, "Online"), (FIRST, 1, "Online"), (SECOND, 1, "Online"), (THIRD, 1, None), (FOURTH, 1, "Online"),
        (FIRST, 2, "Omni"), (SECOND, 2, "Offline"), (THIRD, 2, "Offline"), (FOURTH, 2, "Offline"),
    ]
    rows = [(day, who, *[label if c == "channel_l12m" else None for c in ALL_LABEL_COLUMNS]) for day, who, label in labels]
    columns = ", ".join(f"{c} string" for c in ALL_LABEL_COLUMNS)
    return spark.createDataFrame(rows, f"as_of date, customer_id bigint, {columns}")


def test_label_runs_end_at_another_label_and_at_none(history):
    assert {tuple(r) for r in channel_label_history(history).collect()} == {
        (1, "L12M", FIRST, SECOND, "Online", 2, False),
        (1, "L12M", FOURTH, FOURTH, "Online", 1, True),
        (2, "L12M", FIRST, FIRST, "Omni", 1, False),
        (2, "L12M", SECOND, FOURTH, "Offline", 3, True),
    }


def test_trend_counts_customers_once_and_compares_with_the_day_before(history):
    rows = snapshot_history_trend(history).collect()
    assert len(rows) == 4 * 48
    online = {
        r["as_of"]: (r["customers"], r["share"], r["change"])
        for r in rows
        if (r["period"], r["year"], r["scope"], r["channel"]) == ("L12M", "CY", "regular", "Online")
    }
    assert online == {FIRST: (1, 0.5, None), SECOND: (1, 0.5, 0), THIRD: (0, 0.0, -1), FOURTH: (1, 0.5, 1)}
    assert all(r["share"] is None for r in rows if r["period"] == "YTD")
