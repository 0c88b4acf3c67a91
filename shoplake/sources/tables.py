"""Reading the shop's tables from a folder of Parquet files, one per table.

Each table is read with its declared schema, so Spark prunes unread columns
and pushes filters into the Parquet scan, and a drifting file type fails the
read instead of changing a result silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import schema_of


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


class ShopTables:
    """Lazy access to the tables of one folder: ``ShopTables(spark, d).order_lines``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
