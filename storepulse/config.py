"""Business settings shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

# Default reporting day and run start of the packaged jobs in storepulse.plans.
DEFAULT_AS_OF = date(2021, 10, 15)
DEFAULT_RUN_TS = datetime(2021, 10, 15, 6, 0, 0)
# The weekly snapshot that the intraweek measures take their labels from.
DEFAULT_SNAPSHOT_AS_OF = date(2021, 10, 11)


@dataclass(frozen=True)
class KpiConfig:
    """Thresholds, codes and calendar rules of the KPI model.

    The defaults are the rules of the weekly refresh; every operator takes a
    config so that a business can change them without touching the code.
    """

    # Web shops: a line sold there is online for the period channel labels.
    online_stores: tuple[str, ...] = ("801", "802", "803")
    # In the first-season profile, a store code starting with this is online.
    first_season_online_prefix: str = "8"
    # A first-season ticket of at least this net amount qualifies a new customer.
    min_first_ticket: Decimal = Decimal("20.00")
    # First seasons before this season id never qualify.
    earliest_first_season: int = 201601
    # Source code of the main customer base and store network.
    main_source: str = "MAIN"
    # Line source that must never be counted.
    excluded_source: str = "EXCLUDE"
    # The fiscal year starts on the first day of this month.
    fiscal_start_month: int = 2
    # Summer and winter seasons start on the first day of these months.
    summer_start_month: int = 2
    winter_start_month: int = 8
    # Known window = regular window extended this many months back.
    known_lookback_months: int = 12
    # Department codes of kids', women's and men's wear, in segment order.
    kids_department: str = "K"
    womens_department: str = "W"
    mens_department: str = "M"
    # A product whose age band contains this text is a baby product.
    baby_marker: str = "BABY"


DEFAULT_CONFIG = KpiConfig()
