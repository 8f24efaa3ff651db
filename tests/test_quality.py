"""Quality screens against brute force on small made-up inputs."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from storepulse.operators.quality import late_arriving_lines
from storepulse.sources.star import REFRESH_SCHEDULE
from tests import hand_star


def test_late_lines_match_brute_force_with_out_of_order_runs(spark):
    rng = random.Random(7)
    # Made-up schedule: weekly runs, a same-day rerun, and two runs that
    # describe old days but started much later (as a backfill would).
    runs = []
    day = date(2020, 6, 1)
    for i in range(12):
        runs.append((i + 1, day, datetime(day.year, day.month, day.day, 5, 30)))
        day += timedelta(days=7)
    runs.append((13, runs[3][1], runs[3][2] + timedelta(hours=14)))
    runs.append((14, date(2020, 6, 10), datetime(2020, 9, 1, 4, 0)))
    runs.append((15, date(2020, 5, 1), datetime(2020, 8, 15, 23, 0)))
    lines = []
    for t in range(400):
        sold = date(2020, 5, 1) + timedelta(days=rng.randrange(0, 110))
        delay = rng.choice([1, 1, 1, 2, 9, 30, 75])
        loaded = datetime(sold.year, sold.month, sold.day, 2, 0) + timedelta(days=delay, minutes=rng.randrange(0, 600))
        cust = rng.choice([-1, 0, 3, 4, 5, 9, 12])
        lines.append((cust, t, sold.isoformat(), "101", "W", "10.00", None, loaded))
    star = hand_star.build(spark, [l[:7] for l in lines])
    # Replace load times with the drawn ones.
    rows = star.sales.collect()
    by_ticket = {l[1]: l[7] for l in lines}
    sales = spark.createDataFrame(
        [tuple(r[:9]) + (by_ticket[r["transaction_id"]],) for r in rows], star.sales.schema
    )
    star = star.with_sales(sales)
    schedule = spark.createDataFrame([(rid, a, ts, "scheduled") for rid, a, ts in runs], REFRESH_SCHEDULE)
    got = {r["run_id"]: (r["late_lines"], r["late_net_amount"], r["late_customers"]) for r in late_arriving_lines(star, schedule).collect()}
    want = {}
    for rid, as_of, ts in runs:
        late = [l for l in lines if date.fromisoformat(l[2]) <= as_of and l[7] > ts]
        want[rid] = (
            len(late),
            sum((Decimal(l[5]) for l in late), Decimal("0.00")),
            len({l[0] for l in late if l[0] > 0}),
        )
    assert got == want
