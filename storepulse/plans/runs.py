"""Packaged reports: each function reads the star under ``star_path`` and
returns one result DataFrame for the default reporting day.

Jobs that store tables write under ``output_root(spark)`` (the
``spark.storepulse.output.dir`` setting, else the warehouse folder), in a
folder per job and star.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from storepulse.config import DEFAULT_AS_OF, DEFAULT_RUN_TS, DEFAULT_SNAPSHOT_AS_OF
from storepulse.operators import acquisition as acq
from storepulse.operators import activity_days, approx, baskets, channels, cohorts, households, lapse, measures, periods, quality
from storepulse.operators import reports, snapshot, value
from storepulse.plans import catalog_refresh, incremental, jobs, label_sales, multiday, restatement, sales_load
from storepulse.sources.catalog import register_star
from storepulse.sources.star import read_star, read_table
from storepulse.sources.tables import new_version_name, output_root, write_version

# A week after the snapshot day, for week-over-week label changes.
NEXT_SNAPSHOT_AS_OF = DEFAULT_SNAPSHOT_AS_OF.fromordinal(DEFAULT_SNAPSHOT_AS_OF.toordinal() + 7)
AUDIT_END = DEFAULT_RUN_TS.replace(minute=2, second=5)


def job_target(spark: SparkSession, job: str, star_path: str) -> str:
    """Storage folder of ``job`` for the star under ``star_path``."""
    digest = hashlib.sha1(star_path.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/storepulse/{job}/{digest}"


# Acquisition ---------------------------------------------------------------


def run_card_duplicates(spark: SparkSession, star_path: str) -> DataFrame:
    """Loyalty cards on more than one row, with the highest code on each and the row count."""
    return acq.card_duplicates(read_table(spark, star_path, "customer_cards"))


def run_first_season_tickets(spark: SparkSession, star_path: str) -> DataFrame:
    """Net total of each ticket bought in the season of the customer's first purchase."""
    return acq.first_season_tickets(read_star(spark, star_path))


def run_qualifying_new_customers(spark: SparkSession, star_path: str) -> DataFrame:
    """Customers with a first-season ticket at or above the threshold."""
    return acq.qualifying_new_customers(read_star(spark, star_path))


def run_first_season_sales(spark: SparkSession, star_path: str) -> DataFrame:
    """The counted first-season lines of qualifying customers."""
    return acq.first_season_sales(read_star(spark, star_path))


def run_first_season_activity(spark: SparkSession, star_path: str) -> DataFrame:
    """First-season profile per customer and loyalty code."""
    return acq.first_season_activity(read_star(spark, star_path))


def run_family_segment(spark: SparkSession, star_path: str) -> DataFrame:
    """Departments (K, W, M) each new customer bought from in the first season."""
    return acq.family_segment(acq.first_season_activity(read_star(spark, star_path)))


def run_omni_segment(spark: SparkSession, star_path: str) -> DataFrame:
    """First-season channel of each new customer."""
    return acq.omni_segment(acq.first_season_activity(read_star(spark, star_path)))


def run_valid_new_customers(spark: SparkSession, star_path: str) -> DataFrame:
    """Every dimension customer with its first-season profile and valid-new flag."""
    return acq.valid_new_customers(read_star(spark, star_path))


def run_new_customer_mix(spark: SparkSession, star_path: str) -> DataFrame:
    """Validated new customers and first-season revenue by season and segments."""
    return acq.new_customer_mix(acq.valid_new_customers(read_star(spark, star_path)))


def run_card_exclusion_impact(spark: SparkSession, star_path: str) -> DataFrame:
    """First-season lines and revenue removed by the shared-card screen."""
    return acq.card_exclusion_impact(read_star(spark, star_path))


# Periods and channels ------------------------------------------------------


def run_period_windows(spark: SparkSession, star_path: str) -> DataFrame:
    """The 16 reporting windows of every as-of day in the refresh schedule."""
    return periods.period_windows(read_table(spark, star_path, "refresh_schedule"))


def run_retail_calendar(spark: SparkSession, star_path: str) -> DataFrame:
    """Fiscal year, season name and season id of every calendar day."""
    return periods.retail_calendar(read_table(spark, star_path, "dim_date"))


def run_eligible_sales(spark: SparkSession, star_path: str) -> DataFrame:
    """Fact lines that count towards labels and KPIs."""
    return channels.eligible_sales(read_star(spark, star_path))


def run_period_sales(spark: SparkSession, star_path: str) -> DataFrame:
    """Online and offline revenue per customer in each of the 16 windows."""
    return channels.period_sales(read_star(spark, star_path), DEFAULT_AS_OF)


def run_channel_current(spark: SparkSession, star_path: str) -> DataFrame:
    """CY regular channel labels of every buyer."""
    return channels.channel_current(read_star(spark, star_path), DEFAULT_AS_OF)


def run_channel_prior_year(spark: SparkSession, star_path: str) -> DataFrame:
    """PY regular channel labels of every buyer."""
    return channels.channel_prior_year(read_star(spark, star_path), DEFAULT_AS_OF)


def run_known_channel_current(spark: SparkSession, star_path: str) -> DataFrame:
    """CY known-window channel labels of every buyer."""
    return channels.known_channel_current(read_star(spark, star_path), DEFAULT_AS_OF)


def run_known_channel_prior_year(spark: SparkSession, star_path: str) -> DataFrame:
    """PY known-window channel labels of every buyer."""
    return channels.known_channel_prior_year(read_star(spark, star_path), DEFAULT_AS_OF)


# Reports over counted lines -------------------------------------------------


def run_ticket_summary(spark: SparkSession, star_path: str) -> DataFrame:
    """One row per ticket of counted lines: days, lines, items, revenue, online revenue."""
    return reports.ticket_summary(channels.eligible_sales(read_star(spark, star_path)))


def run_daily_revenue_by_channel(spark: SparkSession, star_path: str) -> DataFrame:
    """Daily online and offline revenue, tickets, items and buyers."""
    return reports.daily_revenue_by_channel(channels.eligible_sales(read_star(spark, star_path)))


def run_store_channel_revenue(spark: SparkSession, star_path: str) -> DataFrame:
    """Revenue, tickets, items and buyers per store and regular window."""
    return reports.store_channel_revenue(read_star(spark, star_path), DEFAULT_AS_OF)


# Activity history and cohorts ----------------------------------------------


def _history(spark: SparkSession, star_path: str) -> DataFrame:
    return cohorts.customer_activity_history(read_star(spark, star_path), DEFAULT_AS_OF)


def _buyers(spark: SparkSession, star_path: str) -> DataFrame:
    return cohorts.buyer_activity(read_star(spark, star_path), DEFAULT_AS_OF)


def run_customer_activity_history(spark: SparkSession, star_path: str) -> DataFrame:
    """Per customer and (period, year): cohort flags, labels and regular-window totals."""
    return _history(spark, star_path)


def run_active_customers(spark: SparkSession, star_path: str) -> DataFrame:
    """Active customers per (period, year)."""
    return cohorts.active_customers(_buyers(spark, star_path))


def run_known_customers(spark: SparkSession, star_path: str) -> DataFrame:
    """Known customers per (period, year)."""
    return cohorts.known_customers(_buyers(spark, star_path))


def run_new_customers(spark: SparkSession, star_path: str) -> DataFrame:
    """Validated new customers per (period, year)."""
    return cohorts.new_customers(_history(spark, star_path))


def run_reactivated_customers(spark: SparkSession, star_path: str) -> DataFrame:
    """Reactivated customers per (period, year)."""
    return cohorts.reactivated_customers(_history(spark, star_path))


def run_lost_customers(spark: SparkSession, star_path: str) -> DataFrame:
    """Lost customers per (period, year)."""
    return cohorts.lost_customers(_buyers(spark, star_path))


def run_loyalty_rate(spark: SparkSession, star_path: str) -> DataFrame:
    """Active over known customers per (period, year)."""
    return cohorts.loyalty_rate(_buyers(spark, star_path))


def run_cohort_customer_lists(spark: SparkSession, star_path: str) -> DataFrame:
    """New, reactivated and lost customers per (period, year), for campaigns."""
    return cohorts.cohort_customer_lists(_history(spark, star_path))


def run_retention_by_first_season(spark: SparkSession, star_path: str) -> DataFrame:
    """Share of each first season's new customers active in CY L12M."""
    star = read_star(spark, star_path)
    return cohorts.retention_by_first_season(star, cohorts.customer_activity_history(star, DEFAULT_AS_OF))


def run_top_customers_by_revenue(spark: SparkSession, star_path: str) -> DataFrame:
    """The 100 highest-revenue active customers of each (period, year)."""
    return cohorts.top_customers_by_revenue(_buyers(spark, star_path), 100)


# Dashboard measures --------------------------------------------------------


def run_total_revenue(spark: SparkSession, star_path: str) -> DataFrame:
    """Revenue of active customers per (period, year) and channel."""
    return measures.total_revenue(_buyers(spark, star_path))


def run_revenue_per_active(spark: SparkSession, star_path: str) -> DataFrame:
    """Revenue per active customer per (period, year)."""
    return measures.revenue_per_active(_buyers(spark, star_path))


def run_tickets_per_active(spark: SparkSession, star_path: str) -> DataFrame:
    """Tickets per active customer per (period, year)."""
    return measures.tickets_per_active(_buyers(spark, star_path))


def run_revenue_per_ticket(spark: SparkSession, star_path: str) -> DataFrame:
    """Average ticket value per (period, year)."""
    return measures.revenue_per_ticket(_buyers(spark, star_path))


def run_items_per_ticket(spark: SparkSession, star_path: str) -> DataFrame:
    """Average units per ticket per (period, year)."""
    return measures.items_per_ticket(_buyers(spark, star_path))


def run_revenue_per_item(spark: SparkSession, star_path: str) -> DataFrame:
    """Average revenue per unit per (period, year)."""
    return measures.revenue_per_item(_buyers(spark, star_path))


def run_channel_kpis(spark: SparkSession, star_path: str) -> DataFrame:
    """The twelve dashboard KPIs per (period, year) for the Omni channel."""
    return measures.channel_kpis(_history(spark, star_path), "Omni")


def run_yoy_variance(spark: SparkSession, star_path: str) -> DataFrame:
    """CY against PY of every KPI for all channels."""
    return measures.yoy_variance(measures.channel_kpis(_history(spark, star_path), "All"))


def run_kpi_scorecard(spark: SparkSession, star_path: str) -> DataFrame:
    """The dashboard as one table: period x channel x KPI with variance."""
    return measures.kpi_scorecard(_history(spark, star_path))


def run_segment_kpis(spark: SparkSession, star_path: str) -> DataFrame:
    """Size, revenue and basket measures of the reactivated cohort by channel."""
    return measures.segment_kpis(_history(spark, star_path), "reactivated")


def run_intraweek_kpis(spark: SparkSession, star_path: str) -> DataFrame:
    """Current measures under the labels of the last weekly snapshot."""
    star = read_star(spark, star_path)
    labels = snapshot.label_snapshot(star, DEFAULT_SNAPSHOT_AS_OF)
    return measures.intraweek_kpis(star, labels, DEFAULT_AS_OF)


def run_kpi_trend_weekly(spark: SparkSession, star_path: str) -> DataFrame:
    """Headline CY L12M KPIs for every as-of day of the refresh schedule."""
    star = read_star(spark, star_path)
    plan = jobs.schedule_plan(read_table(spark, star_path, "refresh_schedule"))
    return multiday.trend_l12m(star, [a for a, _ in plan])


# Snapshot ------------------------------------------------------------------


def _snapshot(spark: SparkSession, star_path: str) -> DataFrame:
    return snapshot.customers_kpi(read_star(spark, star_path), DEFAULT_AS_OF, DEFAULT_RUN_TS)


def run_customers_kpi(spark: SparkSession, star_path: str) -> DataFrame:
    """The weekly customer snapshot."""
    return _snapshot(spark, star_path)


def run_refresh_customers_kpi(spark: SparkSession, star_path: str) -> DataFrame:
    """Stores a fresh snapshot as the newest version of its table and reads it back."""
    target = job_target(spark, "customers_kpi", star_path)
    return jobs.refresh_customers_kpi(read_star(spark, star_path), DEFAULT_AS_OF, DEFAULT_RUN_TS, target)


def run_refresh_audit(spark: SparkSession, star_path: str) -> DataFrame:
    """The log row of a snapshot refresh."""
    stored = run_refresh_customers_kpi(spark, star_path)
    return snapshot.refresh_audit(stored, DEFAULT_AS_OF, DEFAULT_RUN_TS, AUDIT_END)


def run_latest_kpi_rows(spark: SparkSession, star_path: str) -> DataFrame:
    """The ten most recently updated snapshot rows."""
    return snapshot.latest_kpi_rows(_snapshot(spark, star_path), 10)


def run_weekly_kpi_refresh(spark: SparkSession, star_path: str) -> DataFrame:
    """The weekly job; returns the stored snapshot."""
    target = job_target(spark, "weekly_customers_kpi", star_path)
    return jobs.weekly_kpi_refresh(spark, star_path, target, DEFAULT_AS_OF, DEFAULT_RUN_TS).snapshot


def run_dashboard_dataset_refresh(spark: SparkSession, star_path: str) -> DataFrame:
    """The daily dashboard job; returns the stored scorecard."""
    return jobs.dashboard_dataset_refresh(
        spark,
        star_path,
        job_target(spark, "customer_activity_history", star_path),
        job_target(spark, "kpi_scorecard", star_path),
        DEFAULT_AS_OF,
    )


def run_kpi_restatement(spark: SparkSession, star_path: str) -> DataFrame:
    """Figures of every scheduled run as reported at the time and as final now."""
    return restatement.kpi_restatement(read_star(spark, star_path), read_table(spark, star_path, "refresh_schedule"))


def run_lapse_risk(spark: SparkSession, star_path: str) -> DataFrame:
    """Risk that active customers buy nothing for a year, now and as it was a year ago."""
    return lapse.lapse_risk(read_star(spark, star_path), [DEFAULT_AS_OF.replace(year=DEFAULT_AS_OF.year - 1), DEFAULT_AS_OF])


def run_cross_sell_companions(spark: SparkSession, star_path: str) -> DataFrame:
    """The ten products most often bought together with each product."""
    return baskets.cross_sell_companions(read_star(spark, star_path))


def run_dashboard_pages_refresh(spark: SparkSession, star_path: str) -> DataFrame:
    """All dashboard pages, for all customers and per cohort; returns the stored pages."""
    return jobs.dashboard_pages_refresh(
        spark,
        star_path,
        job_target(spark, "pages_activity_history", star_path),
        job_target(spark, "dashboard_pages", star_path),
        DEFAULT_AS_OF,
    )


def run_kpi_snapshot_backfill(spark: SparkSession, star_path: str) -> DataFrame:
    """Snapshots of every as-of day in the refresh schedule, stored and read back."""
    return jobs.kpi_snapshot_backfill(spark, star_path, job_target(spark, "kpi_snapshot_history", star_path))


def _snapshot_history(spark: SparkSession, star_path: str) -> DataFrame:
    return jobs.stored_snapshot_history(spark, star_path, job_target(spark, "kpi_snapshot_history", star_path))


def run_snapshot_history_trend(spark: SparkSession, star_path: str) -> DataFrame:
    """Channel mix per as-of day, from the stored snapshot history."""
    return snapshot.snapshot_history_trend(_snapshot_history(spark, star_path))


def run_channel_label_history(spark: SparkSession, star_path: str) -> DataFrame:
    """Dated channel labels per customer, from the stored snapshot history."""
    return snapshot.channel_label_history(_snapshot_history(spark, star_path))


def run_kpi_snapshot_incremental(spark: SparkSession, star_path: str) -> DataFrame:
    """The snapshot kept current batch by batch as lines arrive."""
    target = job_target(spark, "kpi_snapshot_incremental", star_path)
    return incremental.kpi_snapshot_incremental(spark, star_path, target, DEFAULT_AS_OF, DEFAULT_RUN_TS)


def run_snapshot_labels_long(spark: SparkSession, star_path: str) -> DataFrame:
    """The snapshot's 16 labels as long rows."""
    star = read_star(spark, star_path)
    return snapshot.snapshot_labels_long(snapshot.label_snapshot(star, DEFAULT_AS_OF))


def run_channel_breakdown(spark: SparkSession, star_path: str) -> DataFrame:
    """Customers per channel label in each of the 16 windows."""
    star = read_star(spark, star_path)
    return snapshot.channel_breakdown(snapshot.label_snapshot(star, DEFAULT_AS_OF))


def run_channel_migration(spark: SparkSession, star_path: str) -> DataFrame:
    """Customers moving between PY and CY labels per period and scope."""
    star = read_star(spark, star_path)
    return snapshot.channel_migration(snapshot.label_snapshot(star, DEFAULT_AS_OF))


def run_label_changes_week_over_week(spark: SparkSession, star_path: str) -> DataFrame:
    """Label changes between two consecutive weekly snapshots."""
    star = read_star(spark, star_path)
    return snapshot.label_changes(
        snapshot.label_snapshot(star, DEFAULT_SNAPSHOT_AS_OF), snapshot.label_snapshot(star, NEXT_SNAPSHOT_AS_OF)
    )


def run_family_segment_channel_mix(spark: SparkSession, star_path: str) -> DataFrame:
    """Validated new customers by family segment and CY L12M channel."""
    return snapshot.family_segment_channel_mix(_snapshot(spark, star_path))


# Customer value and assortment ---------------------------------------------


def run_rfm_scores(spark: SparkSession, star_path: str) -> DataFrame:
    """Recency, frequency and monetary scores of every active customer."""
    return value.rfm_scores(read_star(spark, star_path), DEFAULT_AS_OF)


def run_winback_episodes(spark: SparkSession, star_path: str) -> DataFrame:
    """Every return after more than twelve months without a purchase, and what followed."""
    return value.winback_episodes(channels.eligible_sales(read_star(spark, star_path)))


def run_cohort_lifetime_value(spark: SparkSession, star_path: str) -> DataFrame:
    """Retention and cumulative revenue of each acquisition season, season by season."""
    return value.cohort_lifetime_value(read_star(spark, star_path))


def run_new_customer_first_ticket(spark: SparkSession, star_path: str) -> DataFrame:
    """Value and channel of each validated new customer's first ticket."""
    return acq.new_customer_first_ticket(read_star(spark, star_path))


def run_product_mix(spark: SparkSession, star_path: str) -> DataFrame:
    """Revenue, items and revenue per item by department and age band per window."""
    return reports.product_mix(read_star(spark, star_path), DEFAULT_AS_OF)


# Quality -------------------------------------------------------------------


def run_star_load_validation(spark: SparkSession, star_path: str) -> DataFrame:
    """Checks the star, stores quarantined lines and the report, returns the stored report."""
    star = read_star(spark, star_path)
    missing = quality.missing_customers(star)
    write_version(quality.quarantined_lines(star, missing), job_target(spark, "quarantine", star_path))
    path = write_version(quality.star_load_validation(star, missing), job_target(spark, "load_validation", star_path))
    return spark.read.parquet(path)


def run_quarantined_fact_lines(spark: SparkSession, star_path: str) -> DataFrame:
    """Fact lines failing a load check against a dimension, with the failed checks."""
    return quality.quarantined_lines(read_star(spark, star_path))


def run_dropped_line_report(spark: SparkSession, star_path: str) -> DataFrame:
    """Lines and amount per reason why fact lines do not count."""
    return quality.dropped_line_report(read_star(spark, star_path))


def run_duplicate_fact_lines(spark: SparkSession, star_path: str) -> DataFrame:
    """Fact lines stored more than once, with their load times."""
    return quality.duplicate_fact_lines(read_table(spark, star_path, "fact_sales"))


def run_first_purchase_mismatch(spark: SparkSession, star_path: str) -> DataFrame:
    """Customers whose stored first purchase differs from their earliest sale."""
    return quality.first_purchase_mismatch(read_star(spark, star_path))


def run_online_rule_conflicts(spark: SparkSession, star_path: str) -> DataFrame:
    """Store codes on which the two online rules disagree."""
    return quality.online_rule_conflicts(read_star(spark, star_path))


def run_late_arriving_lines(spark: SparkSession, star_path: str) -> DataFrame:
    """Per snapshot run, the lines it missed because they arrived later."""
    return quality.late_arriving_lines(read_star(spark, star_path), read_table(spark, star_path, "refresh_schedule"))


def run_customer_code_conflicts(spark: SparkSession, star_path: str) -> DataFrame:
    """Customers whose lines carry more than one loyalty code."""
    return quality.customer_code_conflicts(read_table(spark, star_path, "fact_sales"))


# Approximate ---------------------------------------------------------------


def run_active_known_approx(spark: SparkSession, star_path: str) -> DataFrame:
    """Sketch estimates of active and known customers per (period, year)."""
    return approx.active_known_approx(read_star(spark, star_path), DEFAULT_AS_OF)


def run_daily_customers_approx(spark: SparkSession, star_path: str) -> DataFrame:
    """Sketch estimate of distinct buying customers per day."""
    return approx.daily_customers_approx(channels.eligible_sales(read_star(spark, star_path)))


__all__ = [name for name in dir() if name.startswith("run_")] + ["job_target"]


# Named tables, the daily load and what it keeps current -----------------------


def run_catalog_kpi_refresh(spark: SparkSession, star_path: str) -> DataFrame:
    """The weekly snapshot from and to named tables, with codes normalised at load."""
    target = job_target(spark, "catalog_kpi_refresh", star_path)
    warehouse, loyalty = (f"{name}_{target.rsplit('/', 1)[1]}" for name in ("warehouse", "loyalty"))
    register_star(spark, star_path, warehouse, loyalty)
    return catalog_refresh.catalog_kpi_refresh(spark, warehouse, loyalty, target, DEFAULT_AS_OF, DEFAULT_RUN_TS)


def run_daily_sales_load(spark: SparkSession, star_path: str) -> DataFrame:
    """The stored sales table after all days that have arrived are loaded."""
    return sales_load.daily_sales_load(read_star(spark, star_path), job_target(spark, "daily_sales_load", star_path))


def run_activity_bitmaps(spark: SparkSession, star_path: str) -> DataFrame:
    """Each customer's purchase days as stored bit sets, one row per month."""
    target = f"{job_target(spark, 'activity_bitmaps', star_path)}/{new_version_name('build')}"
    activity_days.add_activity(channels.eligible_sales(read_star(spark, star_path)), target)
    return activity_days.stored_activity(spark, target)


def run_household_groups(spark: SparkSession, star_path: str) -> DataFrame:
    """Customers grouped into households through shared cards and codes."""
    return households.household_groups(*(read_table(spark, star_path, name) for name in ("fact_sales", "customer_cards")))


def run_ticket_value_distribution(spark: SparkSession, star_path: str) -> DataFrame:
    """How ticket values spread per period, year and channel."""
    return approx.ticket_value_distribution(read_star(spark, star_path), DEFAULT_AS_OF)


def run_cohort_overlap_sketches(spark: SparkSession, star_path: str) -> DataFrame:
    """Estimated overlap of any two monthly buyer groups, online or offline."""
    return approx.cohort_overlap_sketches(channels.eligible_sales(read_star(spark, star_path)))


def run_sales_by_label_in_force(spark: SparkSession, star_path: str) -> DataFrame:
    """Monthly sales by the channel label each customer had when buying."""
    schedule = read_table(spark, star_path, "refresh_schedule")
    return label_sales.sales_by_label_in_force(read_star(spark, star_path), schedule)
