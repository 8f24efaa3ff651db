"""A small star built by hand, one customer per rule of the model.

The case number is the customer id; every customer is from the main base
except 16, and the first purchase day is that of the customer's earliest
line. Codes are 1000 + id unless overridden; quantity is 1, or -1 on a
negative amount. Codes 1006 and 1007 share a card and code 1017 is listed
twice on its own card. All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from storepulse.sources.star import (
    CUSTOMER_CARDS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    Star,
)

AS_OF = date(2020, 10, 15)

# customer, ticket, day, store, product, amount, override
LINES = [
    (0, 1, "2020-09-01", "101", "W", "30.00", None),
    (1, 2, "2020-09-01", "801", "B", "12.00", None),
    (1, 2, "2020-09-01", "801", "W", "8.00", None),
    (2, 3, "2020-09-01", "101", "W", "19.99", None),
    (2, 4, "2020-10-15", "801", "W", "19.99", None),
    (3, 5, "2020-03-01", "804", "M", "30.00", None),
    (4, 6, "2019-10-15", "101", "W", "25.00", None),
    (5, 7, "2020-09-01", "101", "K", "50.00", None),
    (5, 8, "2020-09-05", "101", "K", "-50.00", None),
    (6, 9, "2020-09-01", "101", "A", "40.00", None),
    (7, 10, "2020-09-01", "101", "A", "40.00", None),
    (8, 11, "2020-09-01", "801", "W", "30.00", ("source", None)),
    (8, 12, "2020-09-02", "101", "M", "10.00", ("source", "EXCLUDE")),
    (9, 13, "2016-01-31", "101", "W", "50.00", None),
    (9, 14, "2020-01-15", "801", "W", "10.00", None),
    (9, 15, "2020-08-01", "101", "W", "10.00", None),
    (10, 16, "2020-09-01", "123", "W", "30.00", None),
    (11, 17, "2020-10-16", "101", "K", "30.00", None),
    (12, 18, "2020-09-01", "101", "W", "30.00", None),
    (12, 19, "2020-09-02", "801", "M", "5.00", ("code", 2012)),
    (13, 20, "2020-09-01", "101", "W", "0.00", None),
    (14, 21, "2019-03-01", "801", "W", "30.00", None),
    (15, 22, "2020-09-01", "124", "W", "30.00", None),
    (16, 23, "2020-09-01", "101", "W", "30.00", None),
    (17, 24, "2020-09-01", "101", "W", "30.00", None),
    (18, 25, "2020-09-01", "101", "K", "5.00", None),
    (18, 26, "2020-09-02", "101", "M", "25.00", None),
]

PRODUCTS = {"K": ("K", "JUNIOR 2-8Y"), "W": ("W", "ADULT"), "M": ("M", "ADULT"), "A": ("A", "ADULT"), "B": ("K", "BABY 0-24M")}
PRODUCT_IDS = {name: i + 1 for i, name in enumerate(PRODUCTS)}


def season_of(d: date) -> int:
    fiscal = d.year if d.month >= 2 else d.year - 1
    return fiscal * 100 + (1 if 2 <= d.month <= 7 else 2)


def key_of(d: date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def build(spark: SparkSession, lines=LINES) -> Star:
    sales = []
    first: dict[int, date] = {}
    for cust, ticket, day, store, product, amount, override in lines:
        d = date.fromisoformat(day)
        first[cust] = min(first.get(cust, d), d)
        amt = Decimal(amount)
        code, source = 1000 + cust, "MAIN"
        if override and override[0] == "source":
            source = override[1]
        if override and override[0] == "code":
            code = override[1]
        sales.append(
            (cust, code, ticket, key_of(d), store, PRODUCT_IDS[product], -1 if amt < 0 else 1, amt, source,
             datetime(d.year, d.month, d.day) + timedelta(days=1, hours=2))
        )
    customers = [
        (c, key_of(first[c]), first[c], "PARTNER" if c == 16 else "MAIN") for c in sorted({x[0] for x in lines})
    ]
    days = []
    d = date(2014, 1, 1)
    while d <= date(2022, 12, 31):
        days.append((key_of(d), d, season_of(d)))
        d += timedelta(days=1)
    days.append((-1, None, None))
    stores = [("101", "MAIN", "High Street"), ("801", "MAIN", "Web shop"), ("804", "MAIN", "Marketplace"), ("123", "OUTLET", "Outlet")]
    products = [(PRODUCT_IDS[n], dept, cat, f"product {n}") for n, (dept, cat) in PRODUCTS.items()]
    cards = [("C1", 1006, date(2019, 1, 1)), ("C1", 1007, date(2019, 1, 1)), ("C2", 1017, date(2019, 1, 1)), ("C2", 1017, date(2019, 1, 2))]
    return Star(
        sales=spark.createDataFrame(sales, FACT_SALES),
        customers=spark.createDataFrame(customers, DIM_CUSTOMER),
        dates=spark.createDataFrame(days, DIM_DATE),
        stores=spark.createDataFrame(stores, DIM_STORE),
        products=spark.createDataFrame(products, DIM_PRODUCT),
        cards=spark.createDataFrame(cards, CUSTOMER_CARDS),
    )
