"""Physical plans: no Python evaluation, no pair-forming joins, pushed-down filters."""

import io
import os
import re
from contextlib import redirect_stdout

from storepulse.config import DEFAULT_AS_OF, DEFAULT_RUN_TS
from storepulse.operators import channels, cohorts, measures, quality
from storepulse.operators.snapshot import customers_kpi
from storepulse.sources.star import read_star
from tests.conftest import data_root

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def fact_scans(text: str) -> int:
    return len(re.findall(r"Location: InMemoryFileIndex \[[^\]]*fact_sales\.parquet", text))


def star():
    return os.path.join(data_root(), "sf0.001")


def test_snapshot_plan(spark):
    text = plan_text(customers_kpi(read_star(spark, star()), DEFAULT_AS_OF, DEFAULT_RUN_TS))
    for op in FORBIDDEN:
        assert op not in text
    assert fact_scans(text) <= 3


def test_label_scan_reads_only_needed_columns_and_window(spark):
    text = plan_text(channels.channel_current(read_star(spark, star()), DEFAULT_AS_OF))
    scan = next(block for block in text.split("\n\n") if "fact_sales.parquet" in block)
    assert "transaction_date_key" in scan and "PushedFilters" in scan
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    assert "GreaterThanOrEqual(transaction_date_key" in pushed and "LessThanOrEqual(transaction_date_key" in pushed
    read_schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert "loaded_at" not in read_schema and "product_id" not in read_schema


def test_history_and_scorecard_plans(spark):
    history = cohorts.customer_activity_history(read_star(spark, star()), DEFAULT_AS_OF)
    for df in (history, measures.kpi_scorecard(history), cohorts.top_customers_by_revenue(history)):
        text = plan_text(df)
        for op in FORBIDDEN:
            assert op not in text
    assert "WindowGroupLimit" in plan_text(cohorts.top_customers_by_revenue(history))


def test_active_customers_read_the_fact_once_and_only_what_they_need(spark):
    text = plan_text(cohorts.active_customers(cohorts.buyer_activity(read_star(spark, star()), DEFAULT_AS_OF)))
    assert fact_scans(text) == 1
    assert "net_amount" not in text and "transaction_id" not in text
    assert re.search(r"Exchange\nInput \[2\]: \[customer_id#\w+, stretch#\w+\]", text)


def test_load_checks_share_their_scans(spark):
    checked = read_star(spark, star())
    missing = quality.missing_customers(checked)
    reports = quality.quarantined_lines(checked, missing), quality.star_load_validation(checked, missing)
    # With the scan that finds the missing customers, the fact is read four times.
    assert sum(fact_scans(plan_text(report)) for report in reports) == 3
