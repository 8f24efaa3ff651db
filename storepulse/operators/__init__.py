"""DataFrame operators of the KPI model.

Each module groups one part of the weekly refresh or the dashboard:

* ``periods``: reporting windows and the retail calendar;
* ``channels``: lines that count, period sums and channel labels;
* ``acquisition``: first-season profile of new customers;
* ``snapshot``: the weekly customer snapshot and reports over it;
* ``cohorts``: per-customer activity history and cohort counts;
* ``measures``: dashboard KPIs, channel filters and year-on-year variance;
* ``reports``: ticket, daily and store reports over the counted lines;
* ``quality``: load checks and data-quality screens;
* ``value``: customer scores, win-backs and the worth of acquisition cohorts;
* ``activity_days``: purchase days as bit sets, and cohort counts from them;
* ``households``: customers who share cards or codes;
* ``lapse``: the risk of losing active customers;
* ``baskets``: products bought together;
* ``approx``: sketch-based estimates for interactive use.

Reference SQL files beside the modules state, for the packaged parameters,
what several operators return; the tests compare the two.
"""

from importlib import resources


USES, OVER = "-- uses ", "-- over "


def reference_sql(name: str) -> str:
    """Text of the reference SQL stored beside the operators under ``name``.

    A first line ``-- uses a, b`` names other reports that the text reads like tables.
    After ``-- over a``, the text lists tables that take the place of stored ones in report a.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if text.startswith(OVER):
        first, tables = text.split("\n", 1)
        return f"WITH {tables} SELECT * FROM ({reference_sql(first.removeprefix(OVER))})"
    if not text.startswith(USES):
        return text
    first, body = text.split("\n", 1)
    used = [f"{report} AS ({reference_sql(report)})" for report in first.removeprefix(USES).split(", ")]
    return f"WITH {', '.join(used)} SELECT * FROM ({body})"
