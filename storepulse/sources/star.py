"""Declared schemas of the retail star and a checked reader.

Every table is one Parquet dataset ``<root>/<name>.parquet``. The reader
compares the stored schema with the declared one and fails on a missing
column or a different type, so a changed upstream feed stops the job before
it computes wrong KPIs. Extra columns are allowed and dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.sizing import BROADCAST_ROWS, TASK_ROWS

FACT_SALES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_code", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date_key", T.IntegerType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("net_amount", T.DecimalType(18, 2)),
        T.StructField("data_source", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_purchase_date_key", T.IntegerType()),
        T.StructField("first_purchase_date", T.DateType()),
        T.StructField("data_source", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("date_value", T.DateType()),
        T.StructField("season_id", T.IntegerType()),
    ]
)

DIM_STORE = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("store_name", T.StringType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("department_code", T.StringType()),
        T.StructField("category_age_desc", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)

# customer_id of a card row holds the customer *code* of the sales fact.
CUSTOMER_CARDS = T.StructType(
    [
        T.StructField("card_number", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("issued_on", T.DateType()),
    ]
)

REFRESH_SCHEDULE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("run_kind", T.StringType()),
    ]
)

STAR_SCHEMAS: dict[str, T.StructType] = {
    "fact_sales": FACT_SALES,
    "dim_customer": DIM_CUSTOMER,
    "dim_date": DIM_DATE,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "customer_cards": CUSTOMER_CARDS,
    "refresh_schedule": REFRESH_SCHEDULE,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Return ``df`` reduced to the declared columns, or raise SchemaMismatch."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one star table from ``root`` and check it against its declared schema."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return check_schema(df, STAR_SCHEMAS[name], name)


@dataclass(frozen=True)
class Star:
    """The six star tables of the weekly refresh (lazy DataFrames).

    ``broadcast_from`` decides once per star and dimension whether that
    dimension is small enough to broadcast: it counts the rows of the whole
    table, and any projection, filter or join-reduced part inherits the bound.
    """

    sales: DataFrame
    customers: DataFrame
    dates: DataFrame
    stores: DataFrame
    products: DataFrame
    cards: DataFrame
    _small: dict = field(default_factory=dict, compare=False, repr=False)

    def with_sales(self, sales: DataFrame) -> "Star":
        """The same star over another set of fact lines."""
        return Star(sales, self.customers, self.dates, self.stores, self.products, self.cards, self._small)

    def is_small(self, table: str) -> bool:
        """Whether the dimension ``table`` has at most ``BROADCAST_ROWS`` rows."""
        if table not in self._small:
            df = getattr(self, table)
            self._small[table] = df.count() <= BROADCAST_ROWS
        return self._small[table]

    def broadcast_from(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` (derived from dimension ``table``) marked for broadcast if the table is small.

        Beyond the bound Spark plans a shuffle join, with adaptive skew handling.
        """
        return F.broadcast(df) if self.is_small(table) else df

    def by_customer(self, df: DataFrame, copies: int) -> DataFrame:
        """``df`` (derived from the fact lines) with all rows of a customer in one task.

        The number of tasks follows the number of fact lines, so that a task stays
        small even where every line becomes ``copies`` rows. Sums and windows per
        customer need no further shuffle.
        """
        return df.repartition(1 + self.sales.count() * copies // TASK_ROWS, "customer_id")


def read_star(spark: SparkSession, root: str) -> Star:
    """Read and check the six star tables stored under ``root``."""
    return Star(
        sales=read_table(spark, root, "fact_sales"),
        customers=read_table(spark, root, "dim_customer"),
        dates=read_table(spark, root, "dim_date"),
        stores=read_table(spark, root, "dim_store"),
        products=read_table(spark, root, "dim_product"),
        cards=read_table(spark, root, "customer_cards"),
    )
