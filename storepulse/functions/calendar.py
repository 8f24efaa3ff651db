"""Reporting periods of the retail calendar.

For an anchor day ``A`` every window is ``[start, A]``, inclusive at both
ends. The current year (CY) anchors on the as-of day, the prior year (PY) on
the as-of day minus 12 calendar months. Regular starts:

* L12M: ``A`` minus 12 months;
* FYTD: the latest fiscal-year start (1 February) on or before ``A``;
* STD: the latest season start (1 February or 1 August) on or before ``A``;
* YTD: 1 January of ``A``'s year.

The known window of a period starts 12 months before its regular start.

The same rules exist twice: as Column expressions, for tables of as-of days,
and as plain Python, so that a job for one as-of day can pass its bounds to
Spark as literals (folded into the plan and pushed to the scan).
"""

from __future__ import annotations

import calendar as _calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig

PERIODS = ("L12M", "FYTD", "STD", "YTD")
YEARS = ("CY", "PY")
SCOPES = ("regular", "known")


def add_months(day: date, months: int) -> date:
    """Calendar month arithmetic; a missing day becomes the month's last day."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    last = _calendar.monthrange(year, month)[1]
    return date(year, month, min(day.day, last))


def period_start(period: str, anchor: date, cfg: KpiConfig = DEFAULT_CONFIG) -> date:
    """Regular start of ``period`` for the anchor day."""
    if period == "L12M":
        return add_months(anchor, -12)
    if period == "FYTD":
        year = anchor.year if anchor.month >= cfg.fiscal_start_month else anchor.year - 1
        return date(year, cfg.fiscal_start_month, 1)
    if period == "STD":
        if anchor.month >= cfg.winter_start_month:
            return date(anchor.year, cfg.winter_start_month, 1)
        if anchor.month >= cfg.summer_start_month:
            return date(anchor.year, cfg.summer_start_month, 1)
        return date(anchor.year - 1, cfg.winter_start_month, 1)
    if period == "YTD":
        return date(anchor.year, 1, 1)
    raise ValueError(f"unknown period {period!r}")


def anchor_day(as_of: date, year: str) -> date:
    return as_of if year == "CY" else add_months(as_of, -12)


@dataclass(frozen=True)
class Window:
    """One reporting window: period, year, scope and its inclusive bounds."""

    period: str
    year: str
    scope: str
    start: date
    end: date

    @property
    def label_column(self) -> str:
        """Name of the snapshot column holding the channel label of this window."""
        prefix = ("py_" if self.year == "PY" else "") + ("known_" if self.scope == "known" else "")
        return f"{prefix}channel_{self.period.lower()}"


@dataclass(frozen=True)
class PeriodYear:
    """The regular and known window of one (period, year) pair."""

    period: str
    year: str
    regular_start: date
    known_start: date
    end: date

    @property
    def key(self) -> str:
        return f"{self.period.lower()}_{self.year.lower()}"


def windows(as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> list[Window]:
    """The 16 reporting windows of one as-of day."""
    out = []
    for period in PERIODS:
        for year in YEARS:
            anchor = anchor_day(as_of, year)
            regular = period_start(period, anchor, cfg)
            known = add_months(regular, -cfg.known_lookback_months)
            out.append(Window(period, year, "regular", regular, anchor))
            out.append(Window(period, year, "known", known, anchor))
    return out


def period_years(as_of: date, cfg: KpiConfig = DEFAULT_CONFIG) -> list[PeriodYear]:
    """The 8 (period, year) pairs of one as-of day with both window starts."""
    out = []
    for period in PERIODS:
        for year in YEARS:
            anchor = anchor_day(as_of, year)
            regular = period_start(period, anchor, cfg)
            out.append(
                PeriodYear(period, year, regular, add_months(regular, -cfg.known_lookback_months), anchor)
            )
    return out


class Stretches:
    """The calendar cut at every start and end of some windows.

    No window begins or ends inside a stretch, so lines can be summed per
    stretch first and those few sums, not the lines, copied into each window.
    """

    def __init__(self, spans: list[tuple[date, date]]):
        self.cuts = sorted({start for start, _ in spans} | {end + timedelta(days=1) for _, end in spans})

    def of(self, day: Column) -> Column:
        """Number of the stretch holding ``day``; 0 is everything before the first window."""
        return sum(((day >= F.lit(cut)).cast("int") for cut in self.cuts), F.lit(0))

    def starting(self, day: date) -> int:
        """Number of the stretch that begins on ``day``, a start of a window."""
        return self.cuts.index(day) + 1

    def after(self, day: date) -> int:
        """Number of the stretch that follows ``day``, an end of a window."""
        return self.starting(day + timedelta(days=1))


def period_start_col(period: str, anchor: Column, cfg: KpiConfig = DEFAULT_CONFIG) -> Column:
    """Regular start of ``period`` for a column of anchor days."""
    y = F.year(anchor)
    m = F.month(anchor)

    def first_of(year_col: Column, month: int) -> Column:
        return F.make_date(year_col, F.lit(month), F.lit(1))

    if period == "L12M":
        return F.add_months(anchor, -12)
    if period == "FYTD":
        return first_of(F.when(m >= cfg.fiscal_start_month, y).otherwise(y - 1), cfg.fiscal_start_month)
    if period == "STD":
        return (
            F.when(m >= cfg.winter_start_month, first_of(y, cfg.winter_start_month))
            .when(m >= cfg.summer_start_month, first_of(y, cfg.summer_start_month))
            .otherwise(first_of(y - 1, cfg.winter_start_month))
        )
    if period == "YTD":
        return first_of(y, 1)
    raise ValueError(f"unknown period {period!r}")


def fiscal_year_col(day: Column, cfg: KpiConfig = DEFAULT_CONFIG) -> Column:
    """Year of the latest fiscal-year start on or before ``day``."""
    return F.when(F.month(day) >= cfg.fiscal_start_month, F.year(day)).otherwise(F.year(day) - 1)


def date_key_col(day: Column) -> Column:
    """A day as its integer key yyyymmdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
