"""The warehouse loads over a folder of shop tables.

Each function takes a SparkSession and the folder holding the tables
(``<name>.parquet``), appends to a new warehouse below the session's shared
folder and returns the appended rows. Dimensions start empty; the order fact
starts as ``dwh_factorder`` holds it; the out-of-stock fact starts empty and
reads the feed's silver history, rebuilt from the recorded feed responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import feed
from shoplake.plans.warehouse import (
    LOADS,
    ParquetWarehouse,
    append_new_rows,
    fact_order_coverage_by_day as _fact_order_coverage_by_day,
    fact_order_left_match as _fact_order_left_match,
    fact_quantity_drift as _fact_quantity_drift,
    fact_rows_deleted_at_source as _fact_rows_deleted_at_source,
    stage_and_append,
)
from shoplake.operators import empty_like
from shoplake.schemas import WAREHOUSE
from shoplake.session import run_dir
from shoplake.sources.tables import ShopTables


def _dimension(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    spec = LOADS[target]
    source = ShopTables(spark, tables_dir).table(spec.source)
    return append_new_rows(ParquetWarehouse(spark, run_dir(spark, f"load-{target}")), spec, source)


def _order_fact(spark: SparkSession, tables_dir: str, null_safe: bool = False) -> DataFrame:
    """Load the orders' dimension, then the order fact, which holds ``dwh_factorder`` before."""
    t = ShopTables(spark, tables_dir)
    warehouse = ParquetWarehouse(spark, run_dir(spark, "load-factorder"))
    warehouse.seed("factorder", t.dwh_factorder)
    append_new_rows(warehouse, LOADS["dimorder"], t.order_lines)
    return append_new_rows(warehouse, LOADS["factorder"], t.order_lines, null_safe)


def load_dim_location_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location areas with ids new to an empty ``dimlocationarea``."""
    return _dimension(spark, tables_dir, "dimlocationarea")


def load_dim_aisle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aisles with ids new to an empty ``dimaisles``."""
    return _dimension(spark, tables_dir, "dimaisles")


def load_dim_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers with ids new to an empty ``dimclient``."""
    return _dimension(spark, tables_dir, "dimclient")


def load_dim_store_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store types with ids new to an empty ``dimstoretype``."""
    return _dimension(spark, tables_dir, "dimstoretype")


def load_dim_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores with ids new to an empty ``dimstore``."""
    return _dimension(spark, tables_dir, "dimstore")


def load_dim_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments with ids new to an empty ``dimdepartment``."""
    return _dimension(spark, tables_dir, "dimdepartment")


def load_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with ids new to an empty ``dimproduct``, codes converted to INT."""
    return _dimension(spark, tables_dir, "dimproduct")


def load_dim_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids new to an empty ``dimorder``, each once."""
    return _dimension(spark, tables_dir, "dimorder")


def load_fact_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose five-part key the order fact (``dwh_factorder``) lacks."""
    return _order_fact(spark, tables_dir)


def fact_order_new_rows_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``load_fact_order``, with NULL key parts equal to NULL."""
    return _order_fact(spark, tables_dir, null_safe=True)


def load_fact_out_of_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (date, product) pairs of the feed's history new to an empty fact."""
    t = ShopTables(spark, tables_dir)
    history = feed.history_from_feed(t.stock_feed)
    pairs = feed.out_of_stock_pairs(history, empty_like(WAREHOUSE["factoutofstock"], spark))
    warehouse = ParquetWarehouse(spark, run_dir(spark, "load-factoutofstock"))
    return stage_and_append(warehouse, "factoutofstock", pairs)


def fact_order_left_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct source order line paired with the fact rows of its key, or none."""
    t = ShopTables(spark, tables_dir)
    return _fact_order_left_match(t.order_lines, t.dwh_factorder)


def fact_quantity_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line keys whose source quantities differ from those the fact holds."""
    t = ShopTables(spark, tables_dir)
    return _fact_quantity_drift(t.order_lines, t.dwh_factorder)


def fact_rows_deleted_at_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose order line no longer exists in the source."""
    t = ShopTables(spark, tables_dir)
    return _fact_rows_deleted_at_source(t.order_lines, t.dwh_factorder)


def fact_order_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order date: source lines, those the order fact already holds, and fact rows."""
    t = ShopTables(spark, tables_dir)
    return _fact_order_coverage_by_day(t.order_lines, t.dwh_factorder)
