"""Erasing the personal data of shoppers from every copy that the lake and the warehouse hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.schemas import OPERATIONAL, WAREHOUSE
from shoplake.sources.lake import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, Lake, path_exists
from shoplake.sources.rewrite import FILE, rewrite_rows


def _write_parquet(rows: DataFrame, path: str) -> None:
    (rows.write.partitionBy(FILE) if FILE in rows.columns else rows.coalesce(1).write).parquet(path)


def _write_csv(rows: DataFrame, path: str) -> None:
    writer = rows.write.partitionBy(FILE) if FILE in rows.columns else rows.coalesce(1).write
    writer.options(**CSV_WRITE_OPTIONS).csv(path)


def erase_shoppers(lake: Lake, warehouse, ids: DataFrame) -> dict[str, int]:
    """Erase the shoppers whose ids the first column of ``ids`` lists; returns the files rewritten, by copy.

    Rows of the client dimension keep their id, so that facts still refer to them, and lose every other
    value. Rows of the silver table, of each dated bronze snapshot and of the undated copy are removed.
    Facts hold no personal data and are not touched. Unknown, repeated and NULL ids make no difference,
    and a second run finds nothing to rewrite.
    """
    spark = lake.spark
    listed = ids.select(F.col(f"`{ids.columns[0]}`").alias("erased")).where("erased is not null").distinct()
    schema, columns = OPERATIONAL["shoppers"], WAREHOUSE["dimclient"].fieldNames()
    attributes = [c for c in columns if c != "id"]

    def of_listed(rows: DataFrame) -> DataFrame:
        return rows.join(listed, rows["id"] == listed["erased"], "left_semi")

    def others(rows: DataFrame) -> DataFrame:
        return rows.join(listed, rows["id"] == listed["erased"], "left_anti")

    def still_named(rows: DataFrame) -> DataFrame:
        return of_listed(rows.where(F.coalesce(*[F.col(c).cast("string") for c in attributes]).isNotNull()))

    def without_name(rows: DataFrame) -> DataFrame:
        marked = rows.join(listed, rows["id"] == listed["erased"], "left")
        cleared = [F.when(F.col("erased").isNull(), F.col(c)).alias(c) for c in attributes]
        return marked.select("id", *cleared, FILE).select(*columns, FILE)

    def csv(paths: list[str]) -> DataFrame:
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(paths)

    def parquet(of) -> object:
        return lambda paths: spark.read.schema(of).parquet(*paths)

    copies = [
        ("warehouse", warehouse.path("dimclient"), parquet(WAREHOUSE["dimclient"]), _write_parquet, still_named, without_name),
        ("silver", lake.silver("shoppers"), parquet(schema), _write_parquet, of_listed, others),
        ("bronze", lake.bronze_table("shoppers"), csv, _write_csv, of_listed, others),
        ("bronze_latest", lake.bronze_latest("shoppers"), csv, _write_csv, of_listed, others),
    ]
    return {
        name: rewrite_rows(spark, folder, *how) if path_exists(spark, folder) else 0
        for name, folder, *how in copies
    }
