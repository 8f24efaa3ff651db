"""The star as named tables of the session catalog, with text normalised at load.

Feeds spell codes in varying letter case and pad them with blanks. Read through
``read_catalog_star``, such spellings are one code, so no join or rule loses lines
over them. Result tables have names too: a name points to the newest committed
version, and moves only once that is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_CONFIG, KpiConfig
from storepulse.sources.star import STAR_SCHEMAS, Star, check_schema
from storepulse.sources.tables import write_version

#: Codes whose letter case and trailing blanks mean nothing, wherever they occur.
CODE_COLUMNS = ("store_id", "data_source", "department_code", "category_age_desc", "card_number")
CARDS = "customer_cards"
WAREHOUSE_TABLES = ("fact_sales", "dim_customer", "dim_date", "dim_store", "dim_product")


def register_star(spark: SparkSession, root: str, warehouse: str, loyalty: str) -> None:
    """Name the star's files under ``root``: the cards in database ``loyalty``, the rest in ``warehouse``."""
    for database in (warehouse, loyalty):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in (*WAREHOUSE_TABLES, CARDS):
        point_table(spark, f"{loyalty if name == CARDS else warehouse}.{name}", f"{root.rstrip('/')}/{name}.parquet")


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make ``name`` a table over the Parquet files in ``path``; no file is touched."""
    # Dropping the name of a table with a location of its own leaves its files.
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} holds its own files and is not a name that can be moved")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def replace_table(df: DataFrame, name: str, target: str) -> DataFrame:
    """Write ``df`` as a new version under ``target``, point ``name`` to it and read it back."""
    point_table(df.sparkSession, name, write_version(df, target))
    return df.sparkSession.table(name)


def normalised(code: Column) -> Column:
    """Upper case without trailing blanks; leading ones stay, and NULL stays NULL."""
    return F.upper(F.rtrim(code))


def read_named_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A named table, checked against its declared schema, with its codes normalised."""
    table = check_schema(spark.table(f"{database}.{name}"), STAR_SCHEMAS[name], f"{database}.{name}")
    return table.withColumns({c: normalised(F.col(c)) for c in CODE_COLUMNS if c in table.columns})


def one_row_per_store(stores: DataFrame, cfg: KpiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stores whose codes have become one; their source is the main one if any of them has it."""
    main = F.max(F.when(F.col("data_source") == cfg.main_source, cfg.main_source))
    merged = stores.groupBy("store_id").agg(
        F.coalesce(main, F.min("data_source")).alias("data_source"), F.min("store_name").alias("store_name")
    )
    return merged.select(*stores.columns)


def read_catalog_star(spark: SparkSession, warehouse: str, loyalty: str, cfg: KpiConfig = DEFAULT_CONFIG) -> Star:
    """The star of the named tables. Codes in ``cfg`` must be in upper case."""
    sales, customers, dates, stores, products = (read_named_table(spark, warehouse, name) for name in WAREHOUSE_TABLES)
    return Star(sales, customers, dates, one_row_per_store(stores, cfg), products, read_named_table(spark, loyalty, CARDS))
