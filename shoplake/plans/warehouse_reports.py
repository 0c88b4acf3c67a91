"""Reports over the warehouse's facts and dimensions, and what being out of stock costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.cleaning import clean_order_lines
from shoplake.plans.feed import stockout_pairs
from shoplake.plans.sql_parts import CLEAN_LINES, FEED_HISTORY
from shoplake.sources.tables import ShopTables, table_path

GROUPINGS = ("month", "department", "store_type")


def only_value(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value) for each key whose rows all hold one value; NULL where they differ.

    Insert-only dimensions can hold an id twice with different attributes, and then none of them counts.
    NULL is a value of its own: an id with a name and a NULL has no one name.
    """
    one = (F.min(value).eqNullSafe(F.max(value))) & F.count(value).isin(0, F.count(F.lit(1)))
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.when(one, F.min(value)).alias(value))


def sales_cube(
    factorder: DataFrame, products: DataFrame, stores: DataFrame, departments: DataFrame, store_types: DataFrame
) -> DataFrame:
    """Fact lines and quantity for every subset of month, department and store type.

    ``departments`` and ``store_types``: id and name. Facts are first summed to one row for each month,
    department and store type, so the eight groupings start from few rows and not from eight copies of
    the fact. ``grouped_by`` names the subset, as a NULL can also be a value.
    """
    department = only_value(products, "id", "dimdepartmentid").toDF("dimproductid", "of_department")
    department = department.join(
        only_value(departments, "id", "name").toDF("of_department", "department"), "of_department"
    ).select("dimproductid", "department")
    store_type = only_value(stores, "id", "dimstoretypeid").toDF("dimstoreid", "of_type")
    store_type = store_type.join(
        only_value(store_types, "id", "name").toDF("of_type", "store_type"), "of_type"
    ).select("dimstoreid", "store_type")
    base = (
        factorder.select(F.trunc("dimdateid", "month").alias("month"), "dimproductid", "dimstoreid", "quantity")
        .join(department, "dimproductid", "left")
        .join(store_type, "dimstoreid", "left")
        .groupBy(*GROUPINGS)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
    )
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUPINGS]
    return (
        base.cube(*GROUPINGS)
        .agg(
            F.concat_ws(",", *names).alias("grouped_by"),
            F.sum("lines").alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
        )
        .select("grouped_by", *GROUPINGS, "lines", "quantity")
        # Without facts, the cube still has a row for the grand total.
        .where("lines is not null")
    )


def lost_sales(order_lines: DataFrame, stock_feed: DataFrame) -> DataFrame:
    """What each product would have sold on its out-of-stock days, had it sold as on its other days.

    The days run from the first to the last clean order date. A product that was never available in them
    has no expected quantity; one that sold more than expected lost nothing.
    """
    daily = clean_order_lines(order_lines).groupBy("product_id", F.col("order_day").alias("order_date")).agg(
        F.sum("quantity").alias("quantity")
    )
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    missing = stockout_pairs(stock_feed).join(span, F.col("order_date").between(F.col("first"), F.col("last")))
    days = missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("stockout_days"),
        (F.datediff(F.first("last"), F.first("first")) + 1 - F.count(F.lit(1))).cast("bigint").alias("open_days"),
    )
    out = missing.select("product_id", "order_date", F.lit(True).alias("out"))
    sold = daily.join(out, ["product_id", "order_date"], "left").groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("out"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold_quantity"),
        F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("quantity"))), F.lit(0)).alias("open_quantity"),
    )
    expected = F.when(
        F.col("open_days") > 0, F.col("open_quantity").cast("double") / F.col("open_days") * F.col("stockout_days")
    )
    found = sold.join(days, "product_id").withColumn("expected_quantity", expected)
    lost = F.col("expected_quantity") - F.col("sold_quantity")
    return found.select(
        "product_id", "stockout_days", "open_days", "sold_quantity", "expected_quantity",
        F.when(lost < 0, F.lit(0.0)).otherwise(lost).alias("lost_quantity"),
    )


def warehouse_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact by month, department and store type with all subtotals, over ``tables_dir``."""
    names = spark.read.parquet(table_path(tables_dir, "dwh_dimnames"))

    def named(dimension: str, key: str) -> DataFrame:
        return names.where(F.col("dimension") == dimension).select(F.col(key).alias("id"), "name")

    return sales_cube(
        ShopTables(spark, tables_dir).dwh_factorder,
        spark.read.parquet(table_path(tables_dir, "dwh_dimproduct")),
        spark.read.parquet(table_path(tables_dir, "dwh_dimstore")),
        named("dimdepartment", "dimdepartmentid"),
        named("dimstoretype", "dimstoretypeid"),
    )


def stockout_lost_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quantity each product did not sell because it was out of stock, over ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return lost_sales(t.order_lines, t.stock_feed)


def _one(value: str) -> str:
    return f"CASE WHEN count(DISTINCT {value}) + max(CASE WHEN {value} IS NULL THEN 1 ELSE 0 END) = 1 THEN min({value}) END"


WAREHOUSE_SALES_CUBE_SQL = f"""WITH product AS (SELECT id, {_one('dimdepartmentid')} AS d FROM dwh_dimproduct GROUP BY id),
store AS (SELECT id, {_one('dimstoretypeid')} AS t FROM dwh_dimstore GROUP BY id),
department AS (
  SELECT dimdepartmentid AS d, {_one('name')} AS department FROM dwh_dimnames WHERE dimension = 'dimdepartment' GROUP BY ALL
),
type AS (
  SELECT dimstoretypeid AS t, {_one('name')} AS store_type FROM dwh_dimnames WHERE dimension = 'dimstoretype' GROUP BY ALL
),
facts AS (
  SELECT CAST(date_trunc('month', dimdateid) AS DATE) AS month, department, store_type, quantity
  FROM dwh_factorder f LEFT JOIN product p ON f.dimproductid = p.id LEFT JOIN department USING (d)
  LEFT JOIN store s ON f.dimstoreid = s.id LEFT JOIN type USING (t)
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(department) = 0 THEN 'department' END,
                 CASE WHEN grouping(store_type) = 0 THEN 'store_type' END) AS grouped_by,
       month, department, store_type, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM facts GROUP BY CUBE (month, department, store_type)"""

STOCKOUT_LOST_SALES_SQL = f"""WITH {CLEAN_LINES}, {FEED_HISTORY},
span AS (SELECT min(order_day) AS first, max(order_day) AS last FROM clean),
stockouts AS (
  SELECT dimdateid AS day, dimproductid AS product_id FROM pairs, span
  WHERE dimproductid IS NOT NULL AND dimdateid BETWEEN first AND last
),
days AS (
  SELECT product_id, count(*) AS stockout_days, (SELECT last - first + 1 FROM span) - count(*) AS open_days
  FROM stockouts GROUP BY ALL
),
sold AS (
  SELECT c.product_id, coalesce(sum(quantity) FILTER (s.day IS NOT NULL), 0) AS sold,
         coalesce(sum(quantity) FILTER (s.day IS NULL), 0) AS open
  FROM clean c LEFT JOIN stockouts s ON c.product_id = s.product_id AND c.order_day = s.day GROUP BY ALL
),
expected AS (
  SELECT *, CASE WHEN open_days > 0 THEN CAST(open AS DOUBLE) / open_days * stockout_days END AS expected
  FROM sold JOIN days USING (product_id)
)
SELECT product_id, stockout_days, CAST(open_days AS BIGINT), CAST(sold AS BIGINT), expected,
       CASE WHEN expected IS NOT NULL THEN greatest(expected - sold, 0) END
FROM expected"""
