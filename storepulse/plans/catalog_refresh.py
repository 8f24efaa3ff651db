"""The weekly refresh from and to named tables."""

from __future__ import annotations

import time
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.operators.snapshot import customers_kpi, refresh_audit
from storepulse.sources.catalog import point_table, read_catalog_star, replace_table
from storepulse.sources.tables import write_version


def catalog_kpi_refresh(
    spark: SparkSession,
    warehouse: str,
    loyalty: str,
    target: str,
    as_of: date,
    run_ts: datetime,
    cfg: KpiConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rebuild ``<warehouse>.customers_kpi`` from the named star tables and return it.

    ``loyalty`` is the database of the cards; files go below ``target``. The run's
    audit row is added to ``<warehouse>.refresh_audit``. A stopped run leaves both
    names as they were.
    """
    clock = time.monotonic()
    star = read_catalog_star(spark, warehouse, loyalty, cfg)
    snapshot = replace_table(customers_kpi(star, as_of, run_ts, cfg), f"{warehouse}.customers_kpi", f"{target}/customers_kpi")
    ended = run_ts + timedelta(seconds=time.monotonic() - clock)
    audit = refresh_audit(snapshot, as_of, run_ts, ended, cfg)
    log = f"{warehouse}.refresh_audit"
    if spark.catalog.tableExists(log):
        audit.write.insertInto(log)
    else:
        point_table(spark, log, write_version(audit, f"{target}/refresh_audit"))
    return snapshot
