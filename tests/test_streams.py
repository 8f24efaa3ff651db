"""Streams resumed from their checkpoint as new files land end equal to the batch result."""

import glob
import os

from pyspark.sql import functions as F

from storepulse.config import DEFAULT_AS_OF
from storepulse.operators import channels, reports
from storepulse.sources.star import read_star, read_table
from storepulse.streaming import jobs
from storepulse.streaming.sinks import append_sums, latest_batch_table, refresh_groups
from tests.conftest import data_root
from tests.helpers import assert_same_rows, rows_of_spark

SNAPSHOT_LABELS = [f"{year}channel_{period}" for year in ("", "py_") for period in ("l12m", "fytd", "std", "ytd")]


def _land(spark, star_path, landing, part, cut):
    sales = read_table(spark, star_path, "fact_sales")
    early = F.col("loaded_at") < F.lit(cut).cast("timestamp_ntz")
    sales.where(early if part == 1 else ~early).write.parquet(os.path.join(landing, f"part{part}"))


def test_streams_resume_across_landed_files(spark, scratch_dir):
    star_path = os.path.join(data_root(), "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, star_path, landing, 1, "2020-06-01 00:00:00")
    daily_target = os.path.join(scratch_dir, "daily")
    label_target = os.path.join(scratch_dir, "labels")
    jobs.daily_revenue_stream(spark, star_path, landing, daily_target, state_partitions=4)
    jobs.channel_labels_stream(spark, star_path, landing, label_target, DEFAULT_AS_OF, state_partitions=4)
    _land(spark, star_path, landing, 2, "2020-06-01 00:00:00")
    star = read_star(spark, star_path)
    want_daily = rows_of_spark(reports.daily_revenue_by_channel(channels.eligible_sales(star)))
    want_labels = rows_of_spark(channels.channel_current(star, DEFAULT_AS_OF))
    for _ in range(2):
        daily = jobs.daily_revenue_stream(spark, star_path, landing, daily_target, state_partitions=4)
        labels = jobs.channel_labels_stream(spark, star_path, landing, label_target, DEFAULT_AS_OF, state_partitions=4)
        assert_same_rows(rows_of_spark(daily), want_daily)
        assert_same_rows(rows_of_spark(labels), want_labels)


def test_ticket_streams_hold_no_tickets_in_memory(spark, scratch_dir):
    star_path = os.path.join(data_root(), "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, star_path, landing, 1, "2020-06-01 00:00:00")
    labels = spark.createDataFrame([], ", ".join(f"{c} string" for c in SNAPSHOT_LABELS) + ", customer_id bigint")
    jobs.daily_revenue_stream(spark, star_path, landing, f"{scratch_dir}/daily", state_partitions=4)
    jobs.intraweek_kpi_stream(spark, star_path, landing, f"{scratch_dir}/kpis", labels, DEFAULT_AS_OF, state_partitions=4)
    assert glob.glob(f"{scratch_dir}/*/*/offsets/0")
    assert not glob.glob(f"{scratch_dir}/*/*/state/*")


def test_a_late_line_changes_its_own_day_only(spark, scratch_dir):
    # Sums per ticket, made up for the test: the late batch adds to ticket 7 and brings ticket 8.
    columns = "day int, ticket int, amount int"
    append = append_sums(f"{scratch_dir}/tickets", ["day", "ticket"], ["amount"])
    summarised = []

    def per_day(tickets):
        summarised.append({r.day for r in tickets.collect()})
        return tickets.groupBy("day").agg(F.count_distinct("ticket").alias("tickets"), F.sum("amount").alias("amount"))

    batches = [[(1, 7, 10), (1, 7, 5), (2, 9, 1)], [(1, 7, 2), (1, 8, 3)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # a batch that is replayed changes nothing
            append(spark.createDataFrame(rows, columns), batch_id)
            refresh_groups(spark, f"{scratch_dir}/tickets", f"{scratch_dir}/days", "day", per_day)
    assert summarised == [{1, 2}, {1}]
    assert sorted(map(tuple, latest_batch_table(spark, f"{scratch_dir}/days").collect())) == [(1, 2, 20), (2, 1, 1)]
