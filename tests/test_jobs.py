"""Stored tables: refresh, schema checks, backfill restarts and the incremental snapshot."""

import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_AS_OF, DEFAULT_RUN_TS
from storepulse.operators.snapshot import customers_kpi
from storepulse.plans import incremental
from storepulse.sources.star import SchemaMismatch, read_star, read_table
from storepulse.sources.tables import committed_versions, read_latest, write_version
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows_of_spark


def small_star_path():
    return os.path.join(data_root(), "sf0.001")


def test_interrupted_write_leaves_previous_version_readable(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    write_version(spark.range(3), target)
    # A version folder without its commit marker stands for a write that stopped midway.
    half = os.path.join(target, "v99999999T999999999999-deadbeef")
    os.makedirs(half)
    spark.range(100).write.parquet(os.path.join(half, "part"))
    assert read_latest(spark, target).count() == 3


def test_schema_check_fails_on_missing_or_retyped_column(spark, scratch_dir):
    src = read_table(spark, small_star_path(), "dim_store")
    retyped = os.path.join(scratch_dir, "retyped")
    os.makedirs(retyped)
    src.withColumn("store_id", F.col("store_id").cast("int")).write.parquet(os.path.join(retyped, "dim_store.parquet"))
    with pytest.raises(SchemaMismatch, match="store_id"):
        read_table(spark, retyped, "dim_store")
    missing = os.path.join(scratch_dir, "missing")
    os.makedirs(missing)
    src.drop("data_source").write.parquet(os.path.join(missing, "dim_store.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column data_source"):
        read_table(spark, missing, "dim_store")


def _copy_star_with_schedule(spark, scratch_dir, as_ofs):
    folder = os.path.join(scratch_dir, "star")
    os.makedirs(folder)
    for name in ("fact_sales", "dim_customer", "dim_date", "dim_store", "dim_product", "customer_cards"):
        shutil.copytree(os.path.join(small_star_path(), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet")) if os.path.isdir(
            os.path.join(small_star_path(), f"{name}.parquet")
        ) else shutil.copy(os.path.join(small_star_path(), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    rows = [(i + 1, a, datetime(a.year, a.month, a.day, 5, 30), "scheduled") for i, a in enumerate(as_ofs)]
    rows.append((len(rows) + 1, as_ofs[0], datetime(as_ofs[0].year, as_ofs[0].month, as_ofs[0].day, 19), "rerun"))
    spark.createDataFrame(rows, "run_id bigint, as_of date, run_ts timestamp_ntz, run_kind string").write.parquet(
        os.path.join(folder, "refresh_schedule.parquet")
    )
    return folder


def _star_with(spark, folder, changes):
    """A copy of the small star in which ``changes`` maps tables to functions of their rows."""
    for name in ("fact_sales", "dim_customer", "dim_date", "dim_store", "dim_product", "customer_cards"):
        df = read_table(spark, small_star_path(), name)
        changes.get(name, lambda rows: rows)(df).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_incremental_snapshot_takes_late_lines_new_customers_and_shared_cards(spark, scratch_dir):
    target = os.path.join(scratch_dir, "live")
    newest = read_table(spark, small_star_path(), "dim_customer").agg(F.max("customer_id")).first()[0]
    buyers = read_table(spark, small_star_path(), "fact_sales").where("customer_code IS NOT NULL")
    codes = [r[0] for r in buyers.select("customer_code").distinct().orderBy("customer_code").limit(40).collect()]
    before = _star_with(
        spark,
        os.path.join(scratch_dir, "before"),
        {
            "fact_sales": lambda df: df.where("loaded_at < timestamp_ntz'2021-07-01 00:00:00'"),
            "dim_customer": lambda df: df.where(F.col("customer_id") != newest),
        },
    )
    shared = [(f"shared {c}", c, date(2021, 8, 1)) for c in codes for _ in range(2)]
    after = _star_with(
        spark,
        os.path.join(scratch_dir, "after"),
        {"customer_cards": lambda df: df.union(spark.createDataFrame(shared, df.schema))},
    )
    incremental.kpi_snapshot_incremental(spark, before, target, DEFAULT_AS_OF, DEFAULT_RUN_TS)
    got = incremental.kpi_snapshot_incremental(spark, after, target, DEFAULT_AS_OF, DEFAULT_RUN_TS)
    want = customers_kpi(read_star(spark, after), DEFAULT_AS_OF, DEFAULT_RUN_TS)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    versions = committed_versions(spark, f"{target}/snapshot")
    incremental.kpi_snapshot_incremental(spark, after, target, DEFAULT_AS_OF, DEFAULT_RUN_TS)
    assert committed_versions(spark, f"{target}/snapshot") == versions


def test_incremental_snapshot_adds_late_lines_without_rewriting_its_states(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_PARTS", 2)
    target, mark = os.path.join(scratch_dir, "parts"), "timestamp_ntz'2021-12-20 00:00:00'"
    early = {"fact_sales": lambda df: df.where(f"loaded_at < {mark}")}
    before = _star_with(spark, os.path.join(scratch_dir, "before"), early)
    incremental.kpi_snapshot_incremental(spark, before, target, DEFAULT_AS_OF, DEFAULT_RUN_TS, batch_months=120)
    first = spark.read.parquet(incremental.progress(spark, target)["tickets"]).count()
    late = read_table(spark, small_star_path(), "fact_sales").where(f"loaded_at >= {mark}")
    got = incremental.kpi_snapshot_incremental(spark, small_star_path(), target, DEFAULT_AS_OF, DEFAULT_RUN_TS, batch_months=120)
    parts = incremental.progress(spark, target)["tickets"].split("\n")
    assert len(parts) == 2 and spark.read.parquet(parts[0]).count() == first
    assert spark.read.parquet(parts[1]).count() <= late.select("transaction_id").distinct().count() < first
    want = customers_kpi(read_star(spark, small_star_path()), DEFAULT_AS_OF, DEFAULT_RUN_TS)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    later = _star_with(
        spark,
        os.path.join(scratch_dir, "later"),
        {"fact_sales": lambda df: df.union(df.limit(50).withColumn("loaded_at", F.expr("timestamp_ntz'2023-05-01 00:00:00'")))},
    )
    got = incremental.kpi_snapshot_incremental(spark, later, target, DEFAULT_AS_OF, DEFAULT_RUN_TS)
    assert "\n" not in incremental.progress(spark, target)["tickets"]
    want = customers_kpi(read_star(spark, later), DEFAULT_AS_OF, DEFAULT_RUN_TS)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_incremental_snapshot_equals_full_snapshot_after_restart(spark, scratch_dir):
    star_path = small_star_path()
    target = os.path.join(scratch_dir, "incremental")
    incremental.kpi_snapshot_incremental(spark, star_path, target, DEFAULT_AS_OF, DEFAULT_RUN_TS, max_batches=3)
    state = incremental.progress(spark, target)
    assert state["batch"] == 3 and state["max_loaded_at"] is not None
    final = incremental.kpi_snapshot_incremental(spark, star_path, target, DEFAULT_AS_OF, DEFAULT_RUN_TS)
    want = customers_kpi(read_star(spark, star_path), DEFAULT_AS_OF, DEFAULT_RUN_TS)
    assert_same_rows(rows_of_spark(final), rows_of_spark(want))
    replay = incremental.kpi_snapshot_incremental(spark, star_path, target, DEFAULT_AS_OF, DEFAULT_RUN_TS)
    assert_same_rows(rows_of_spark(replay), rows_of_spark(want))


def test_audit_duration_is_cut_to_whole_seconds(spark):
    from storepulse.operators.snapshot import refresh_audit

    snap = spark.range(7)
    row = refresh_audit(
        snap, date(2020, 10, 15), datetime(2020, 10, 15, 6, 0, 0, 900000), datetime(2020, 10, 15, 6, 2, 5, 100000)
    ).first()
    assert (row["rows_written"], row["duration_seconds"], row["duration_minutes"]) == (7, 125, 2)
    assert (row["cy_l12m_start"], row["cy_fytd_start"], row["cy_std_start"], row["cy_ytd_start"]) == (
        date(2019, 10, 15), date(2020, 2, 1), date(2020, 8, 1), date(2020, 1, 1)
    )
