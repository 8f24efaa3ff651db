"""Retail customer KPIs on Spark.

From a ticket-line sales fact and its customer, calendar, store, product and
loyalty-card dimensions, the package builds the weekly customer snapshot
(first-season profile, valid-new flag, 16 period channel labels) and the
dashboard measures derived from it: active, known, new, reactivated and lost
customers, loyalty, revenue and basket ratios, for rolling, fiscal, seasonal
and calendar periods, each against the prior year.

Every operator is a function from DataFrames to a DataFrame built with
Spark's own functions; nothing runs row by row in Python.
"""

from storepulse.config import KpiConfig

__all__ = ["KpiConfig"]
