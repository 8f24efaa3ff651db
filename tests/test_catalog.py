"""The weekly refresh on named tables, and how codes are spelt."""

import os

import pytest
from pyspark.sql import functions as F

from storepulse.config import DEFAULT_AS_OF, DEFAULT_RUN_TS
from storepulse.plans.catalog_refresh import catalog_kpi_refresh
from storepulse.sources.catalog import CODE_COLUMNS, register_star
from storepulse.sources.star import SchemaMismatch
from tests.conftest import data_root


@pytest.fixture(scope="module")
def star_path():
    return os.path.join(data_root(), "sf0.001")


def respelt(df):
    """The same codes in lower case on every second row, with blanks behind."""
    odd = F.monotonically_increasing_id() % 2 == 0
    spelt = {c: F.when(odd, F.concat(F.lower(c), F.lit("  "))).otherwise(F.col(c)) for c in CODE_COLUMNS if c in df.columns}
    return df.withColumns(spelt)


def test_a_table_of_another_type_stops_the_run(spark, star_path, scratch_dir):
    register_star(spark, star_path, "typed_sales", "typed_cards")
    spark.range(3).selectExpr("id store_id").write.parquet(f"{scratch_dir}/stores")
    spark.sql("DROP TABLE typed_sales.dim_store")
    spark.catalog.createTable("typed_sales.dim_store", path=f"{scratch_dir}/stores", source="parquet")
    with pytest.raises(SchemaMismatch, match="store_id is bigint"):
        catalog_kpi_refresh(spark, "typed_sales", "typed_cards", scratch_dir, DEFAULT_AS_OF, DEFAULT_RUN_TS)
    assert not spark.catalog.tableExists("typed_sales.customers_kpi")
