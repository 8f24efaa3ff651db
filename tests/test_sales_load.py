"""The daily load: every line once, whether days come singly, together, again or after a stop."""

import os
import re
from datetime import date

import pytest

from storepulse.operators import reference_sql
from storepulse.plans import sales_load
from storepulse.sources.star import read_star
from storepulse.sources.tables import committed_versions
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def star_path():
    return os.path.join(data_root(), "sf0.001")


def test_days_in_parts_with_a_stop_equal_the_reference(spark, star_path, scratch_dir, monkeypatch):
    star = read_star(spark, star_path)
    sales_load.daily_sales_load(star, scratch_dir, until=date(2018, 5, 4))
    # A load that ends before its log is written leaves lines that no one reads.
    with monkeypatch.context() as stopped:
        stopped.setattr(sales_load, "_day_counts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sales_load.daily_sales_load(star, scratch_dir, until=date(2018, 5, 5))
    sales_load.daily_sales_load(star, scratch_dir, until=date(2018, 5, 5))
    loaded = sales_load.daily_sales_load(star, scratch_dir)
    assert_same_rows(rows_of_spark(loaded), rows_of_duck(duck(star_path), reference_sql("daily_sales_load")))
    log = sales_load.load_log(spark, scratch_dir).collect()
    assert len({r.load_day for r in log}) == len(log) and len({r.load for r in log}) == 3
    assert sum(r.rows_read for r in log) == star.sales.count()
    assert all(r.rows_dropped >= 0 and r.rows_read == r.rows_stored + r.rows_rejected + r.rows_dropped for r in log)
    assert sum(r.rows_rejected for r in log) == sales_load.quarantine(spark, scratch_dir).count() > 0
    loads = len(committed_versions(spark, f"{scratch_dir}/log"))
    sales_load.daily_sales_load(star, scratch_dir)
    assert len(committed_versions(spark, f"{scratch_dir}/log")) == loads


def test_one_day_reads_only_the_months_it_has_sales_in(spark, star_path, scratch_dir):
    star = read_star(spark, star_path)
    sales_load.daily_sales_load(star, scratch_dir, until=date(2018, 5, 4))
    stored = sales_load.stored_sales(spark, scratch_dir).where("sale_month IN (201805)")
    assert re.search(r"PartitionFilters: \[[^\]]*sale_month", stored._jdf.queryExecution().executedPlan().toString())


def test_no_lines_give_an_empty_table(spark, star_path, scratch_dir):
    star = read_star(spark, star_path)
    assert sales_load.daily_sales_load(star.with_sales(star.sales.limit(0)), scratch_dir).count() == 0
