"""Sales reports over clean order lines.

Every report aggregates before it joins: lines are reduced to one row per
(store, day), (product, day) and so on with map-side partial aggregation,
and only those small results meet the store, product or area tables. A hot
product or store therefore never sends its raw lines to a single reducer.
Where lines must meet a growing table row by row (``order_lines_enriched``),
the join is a plain equi-join that AQE can split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import parse_int_code, strip_blanks
from shoplake.operators import distinct_rows, top_k
from shoplake.plans.cleaning import clean_order_lines, product_departments
from shoplake.plans.feed import stockout_pairs
from shoplake.session import materialize
from shoplake.sources.tables import ShopTables

# ---------------------------------------------------------------- daily and monthly totals


def daily_quantity_by_store(order_lines: DataFrame) -> DataFrame:
    """Lines and total quantity (negative values included) per order date and store."""
    return (
        clean_order_lines(order_lines)
        .groupBy(F.col("order_day").alias("order_date"), "store_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"))
    )


def _area_names(location_areas: DataFrame) -> DataFrame:
    """One trimmed name per area id (an id listed twice with one name counts once)."""
    return location_areas.groupBy("area_id").agg(F.min(strip_blanks("area")).alias("area_name"))


def monthly_quantity_by_area(
    order_lines: DataFrame, stores: DataFrame, location_areas: DataFrame
) -> DataFrame:
    """Total quantity per month and store location area, with the area's trimmed name.

    Lines of unknown stores and of stores without an area fall in area NULL.
    """
    per_store = (
        clean_order_lines(order_lines)
        .groupBy(F.trunc("order_day", "month").alias("month"), "store_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    store_area = stores.select("store_id", F.col("location_area_id").alias("area_id"))
    per_area = (
        per_store.join(store_area, "store_id", "left")
        .groupBy("month", "area_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
    return per_area.join(_area_names(location_areas), "area_id", "left").select(
        "month", "area_id", "area_name", "quantity"
    )


def store_type_share(
    order_lines: DataFrame, stores: DataFrame, store_types: DataFrame
) -> DataFrame:
    """Each store type's total quantity and share of all quantity sold."""
    per_store = (
        clean_order_lines(order_lines).groupBy("store_id").agg(F.sum("quantity").alias("quantity"))
    )
    per_type = (
        per_store.join(stores.select("store_id", "store_type_id"), "store_id", "left")
        .groupBy("store_type_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
    # One row per store type remains, so a global window over it is tiny.
    total = F.sum("quantity").over(Window.partitionBy())
    return (
        per_type.join(
            store_types.select("store_type_id", F.col("type").alias("type_name")),
            "store_type_id",
            "left",
        )
        .withColumn("share", F.col("quantity") / total)
        .select("store_type_id", "type_name", "quantity", "share")
    )


def late_order_lines(order_lines: DataFrame) -> DataFrame:
    """Per order date: lines, lines recorded on a later day, and the greatest delay in days."""
    lines = clean_order_lines(order_lines).withColumn(
        "days_late", F.datediff(F.to_date("created_at"), F.col("order_day"))
    )
    late = F.col("days_late") > 0
    return lines.groupBy(F.col("order_day").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.coalesce(F.max(F.when(late, F.col("days_late"))), F.lit(0)).cast("int").alias(
            "max_days_late"
        ),
    )


# ---------------------------------------------------------------- products and departments


def top_products_by_department(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The ten products with the largest total quantity in each department.

    Ties go to the smaller product id; NULL is a department of its own, and
    lines of unknown products are left out.
    """
    per_product = (
        clean_order_lines(order_lines).groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    )
    ranked = per_product.join(
        product_departments(products).select("product_id", "department_id"), "product_id", "inner"
    )
    return top_k(
        ranked,
        ["department_id"],
        [F.col("quantity").desc(), F.col("product_id").asc()],
        10,
    ).select(
        "department_id",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        F.col("quantity").cast("bigint").alias("quantity"),
    )


def department_quantity_moving_average(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Daily quantity per department on every calendar date of the sales period,
    with the mean of the seven dates ending there (dates before the period count 0).
    """
    lines = clean_order_lines(order_lines)
    # Written once: the totals are read for the dates of the period and again for the departments.
    per_product_day = materialize(
        lines.groupBy("product_id", "order_day").agg(F.sum("quantity").alias("q")), "product-days"
    )
    daily = (
        per_product_day.join(
            product_departments(products).select("product_id", "department_id"),
            "product_id",
            "inner",
        )
        .groupBy("department_id", F.col("order_day").alias("order_date"))
        .agg(F.sum("q").alias("quantity"))
    )
    # The period's two end dates are one aggregated row; only they reach the driver.
    bounds = per_product_day.agg(F.min("order_day").alias("lo"), F.max("order_day").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return daily.select(
            F.col("department_id").cast("int"),
            "order_date",
            F.col("quantity").cast("bigint"),
            F.lit(None).cast("double").alias("avg_7d"),
        ).limit(0)
    days = daily.alias("days")
    calendar = (
        daily.select("department_id")
        .distinct()
        .withColumn(
            "order_date",
            F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))),
        )
        .alias("calendar")
    )
    filled = calendar.join(
        days,
        F.col("calendar.department_id").eqNullSafe(F.col("days.department_id"))
        & (F.col("calendar.order_date") == F.col("days.order_date")),
        "left",
    ).select(
        F.col("calendar.department_id").alias("department_id"),
        F.col("calendar.order_date").alias("order_date"),
        F.coalesce(F.col("days.quantity"), F.lit(0)).cast("bigint").alias("quantity"),
    )
    week = Window.partitionBy("department_id").orderBy("order_date").rowsBetween(-6, 0)
    return filled.select(
        F.col("department_id").cast("int").alias("department_id"),
        "order_date",
        "quantity",
        (F.sum("quantity").over(week) / F.lit(7.0)).alias("avg_7d"),
    )


def basket_size_distribution(order_lines: DataFrame) -> DataFrame:
    """How many orders hold each number of distinct products.

    Each product of an order is kept once and clustered by order, so counting
    the products of each order needs no second shuffle.
    """
    per_order = (
        clean_order_lines(order_lines, cluster_by=["order_id"], columns=["order_id", "product_id"])
        .groupBy("order_id")
        .agg(F.count("product_id").alias("basket_size"))
    )
    return per_order.groupBy(F.col("basket_size").cast("int").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("orders")
    )


# ---------------------------------------------------------------- shoppers


def _shopper_lines(order_lines: DataFrame) -> DataFrame:
    return clean_order_lines(order_lines).where(F.col("client_id").isNotNull())


def shopper_order_summary(order_lines: DataFrame) -> DataFrame:
    """Per shopper: orders, lines, total quantity, first and last order date."""
    return _shopper_lines(order_lines).groupBy("client_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.min("order_day").alias("first_date"),
        F.max("order_day").alias("last_date"),
    )


def monthly_active_shoppers(order_lines: DataFrame) -> DataFrame:
    """Distinct shoppers, orders and guest orders per calendar month."""
    lines = clean_order_lines(order_lines)
    return lines.groupBy(F.trunc("order_day", "month").alias("month")).agg(
        F.count_distinct("client_id").alias("shoppers"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("client_id").isNull(), F.col("order_id"))).alias(
            "guest_orders"
        ),
    )


def new_shoppers_per_day(order_lines: DataFrame) -> DataFrame:
    """How many shoppers place their first order on each day."""
    first = _shopper_lines(order_lines).groupBy("client_id").agg(
        F.min("order_day").alias("order_date")
    )
    return first.groupBy("order_date").agg(F.count(F.lit(1)).alias("new_shoppers"))


def repeat_purchase_gap(order_lines: DataFrame) -> DataFrame:
    """Per shopper with two or more order days: the mean gap between consecutive days."""
    per_client = _shopper_lines(order_lines).groupBy("client_id").agg(
        F.count_distinct("order_day").alias("order_days"),
        F.min("order_day").alias("first_day"),
        F.max("order_day").alias("last_day"),
    )
    return per_client.where(F.col("order_days") >= 2).select(
        "client_id",
        "order_days",
        (F.datediff("last_day", "first_day") / (F.col("order_days") - 1)).cast("double").alias(
            "mean_gap_days"
        ),
    )


def cohort_retention(order_lines: DataFrame) -> DataFrame:
    """Shoppers by month of first order, and how many of them order in each later month."""
    active = (
        _shopper_lines(order_lines)
        .select("client_id", F.trunc("order_day", "month").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("client_id"))
    offsets = active.withColumn("cohort", cohort).withColumn(
        "month_offset", F.months_between("month", "cohort").cast("int")
    )
    counts = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(
        Window.partitionBy("cohort")
    )
    return counts.select(
        "cohort", "month_offset", size.cast("bigint").alias("cohort_size"), "active"
    )


def top_shoppers_by_store_area(order_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """The five shoppers with the largest total quantity in each store location area."""
    per_store = _shopper_lines(order_lines).groupBy("store_id", "client_id").agg(
        F.sum("quantity").alias("quantity")
    )
    per_area = (
        per_store.join(
            stores.select("store_id", F.col("location_area_id").alias("area_id")), "store_id", "left"
        )
        .groupBy("area_id", "client_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return top_k(
        per_area, ["area_id"], [F.col("quantity").desc(), F.col("client_id").asc()], 5
    ).select(
        "area_id",
        F.col("rank").cast("int").alias("rank"),
        "client_id",
        F.col("quantity").cast("bigint").alias("quantity"),
    )


# ---------------------------------------------------------------- enrichment


def order_lines_enriched(
    order_lines: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
    shoppers: DataFrame,
    stores: DataFrame,
    location_areas: DataFrame,
    store_types: DataFrame,
) -> DataFrame:
    """Each clean line with the names of its product, aisle, department, shopper,
    store area and store type. Unknown or NULL references give NULL.

    The small lookups are folded into the product and store dimensions first,
    so the lines meet only three tables: products, shoppers and stores. Lines
    are de-duplicated where they meet their shopper, in one shuffle, and get the
    long names of their product after that.
    """
    product_dim = (
        distinct_rows(products)
        .select(
            "product_id",
            "product_name",
            parse_int_code("aisle_id").alias("aisle_code"),
            parse_int_code("department_id").alias("department_code"),
        )
        .join(
            aisles.groupBy("aisle_id").agg(F.min("aisle").alias("aisle")),
            F.col("aisle_code") == F.col("aisle_id"),
            "left",
        )
        .join(
            departments.groupBy("department_id").agg(F.min("department").alias("department")),
            F.col("department_code") == F.col("department_id"),
            "left",
        )
        .select("product_id", "product_name", "aisle", "department")
    )
    client_dim = (
        shoppers.groupBy("id")
        .agg(
            F.count_distinct("fullname").alias("names"),
            F.max(F.col("fullname").isNull()).alias("has_null"),
            F.min("fullname").alias("fullname"),
        )
        .select(
            F.col("id").alias("client_id"),
            F.when((F.col("names") == 1) & ~F.col("has_null"), F.col("fullname")).alias(
                "client_name"
            ),
        )
    )
    area_names = location_areas.groupBy("area_id").agg(F.min("area").alias("store_area"))
    store_dim = (
        stores.select("store_id", "location_area_id", "store_type_id")
        .join(area_names, F.col("location_area_id") == F.col("area_id"), "left")
        .join(
            store_types.select("store_type_id", F.col("type").alias("store_type")),
            "store_type_id",
            "left",
        )
        .select("store_id", "store_area", "store_type")
    )
    # Guest lines (NULL client) match no shopper. A key of their own keeps them from all going to the one
    # partition that NULL hashes to.
    dealt_by = F.coalesce("client_id", F.xxhash64("order_id", "product_id"))
    lines = clean_order_lines(order_lines.withColumn("dealt_by", dealt_by), cluster_by=["dealt_by"])
    return (
        lines.join(
            client_dim.withColumnRenamed("client_id", "shopper"),
            (F.col("dealt_by") == F.col("shopper")) & F.col("client_id").isNotNull(),
            "left",
        )
        .join(store_dim, "store_id", "left")
        .join(product_dim, "product_id", "left")
        .select(
            "order_id",
            "product_id",
            "client_id",
            "store_id",
            F.col("order_day").alias("order_date"),
            "quantity",
            "product_name",
            "aisle",
            "department",
            "client_name",
            "store_area",
            "store_type",
        )
    )


# ---------------------------------------------------------------- stock-outs


def _runs(pairs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive listed days per product (gaps and islands).

    A product's rows are its listed days, at most one per calendar day, so
    the per-product window is bounded by the calendar, not by the data.
    """
    w = Window.partitionBy("product_id").orderBy("order_date")
    return (
        pairs.withColumn(
            "island", F.date_sub("order_date", F.row_number().over(w).cast("int"))
        )
        .groupBy("product_id", "island")
        .agg(
            F.min("order_date").alias("run_start"),
            F.max("order_date").alias("run_end"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def out_of_stock_days_per_product(stock_feed: DataFrame) -> DataFrame:
    """Per product: days listed out of stock, first and last such day, longest run."""
    runs = _runs(stockout_pairs(stock_feed))
    return runs.groupBy("product_id").agg(
        F.sum("days").cast("bigint").alias("days"),
        F.min("run_start").alias("first_day"),
        F.max("run_end").alias("last_day"),
        F.max("days").cast("int").alias("longest_run"),
    )


def sales_on_stockout_days(order_lines: DataFrame, stock_feed: DataFrame) -> DataFrame:
    """Lines and quantity of products on the days the feed listed them out of stock."""
    sales = (
        clean_order_lines(order_lines)
        .groupBy(F.col("order_day").alias("order_date"), "product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"))
    )
    return sales.join(stockout_pairs(stock_feed), ["order_date", "product_id"], "left_semi").select(
        "order_date", "product_id", "lines", "quantity"
    )


def restock_lag_days(order_lines: DataFrame, stock_feed: DataFrame) -> DataFrame:
    """For each run of consecutive out-of-stock days, the days until the product's next sale.

    Runs and sale days of a product are merged into one timeline ordered by
    day (sales before run ends on the same day), and a window takes the first
    sale after each run end; no run is paired with every sale.
    """
    runs = _runs(stockout_pairs(stock_feed)).select(
        "product_id", "run_start", "run_end", F.col("run_end").alias("day"), F.lit(1).alias("kind")
    )
    sales = (
        clean_order_lines(order_lines)
        .select("product_id", F.col("order_day").alias("day"))
        .distinct()
        .join(runs.select("product_id").distinct(), "product_id", "left_semi")
        .select(
            "product_id",
            F.lit(None).cast("date").alias("run_start"),
            F.lit(None).cast("date").alias("run_end"),
            "day",
            F.lit(0).alias("kind"),
        )
    )
    # Walking the timeline backwards, the next sale is the least sale day seen
    # so far; a growing frame keeps this linear in the product's rows.
    later = (
        Window.partitionBy("product_id")
        .orderBy(F.col("day").desc(), F.col("kind").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = runs.unionByName(sales).withColumn(
        "next_sale", F.min(F.when(F.col("kind") == 0, F.col("day"))).over(later)
    )
    return timeline.where(F.col("kind") == 1).select(
        "product_id",
        "run_start",
        "run_end",
        F.datediff("next_sale", "run_end").cast("int").alias("days_to_next_sale"),
    )


# ---------------------------------------------------------------- runners over a table folder


def run_daily_quantity_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and total quantity (negative values included) per order date and store,
    over the tables in ``tables_dir``."""
    return daily_quantity_by_store(ShopTables(spark, tables_dir).order_lines)


def run_monthly_quantity_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity per month and store location area, with the area's trimmed name,
    over the tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return monthly_quantity_by_area(t.order_lines, t.stores, t.location_areas)


def run_store_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store type's total quantity and share of all quantity sold,
    over the tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return store_type_share(t.order_lines, t.stores, t.store_types)


def run_late_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order date: lines, lines recorded on a later day, and the greatest delay in days,
    over the tables in ``tables_dir``."""
    return late_order_lines(ShopTables(spark, tables_dir).order_lines)


def run_top_products_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the largest total quantity in each department,
    over the tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return top_products_by_department(t.order_lines, t.products)


def run_department_quantity_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quantity per department with its trailing seven-day mean, over ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return department_quantity_moving_average(t.order_lines, t.products)


def run_basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders hold each number of distinct products, over the tables in ``tables_dir``."""
    return basket_size_distribution(ShopTables(spark, tables_dir).order_lines)


def run_shopper_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper: orders, lines, total quantity, first and last order date,
    over the tables in ``tables_dir``."""
    return shopper_order_summary(ShopTables(spark, tables_dir).order_lines)


def run_monthly_active_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shoppers, orders and guest orders per calendar month,
    over the tables in ``tables_dir``."""
    return monthly_active_shoppers(ShopTables(spark, tables_dir).order_lines)


def run_new_shoppers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shoppers place their first order on each day, over the tables in ``tables_dir``."""
    return new_shoppers_per_day(ShopTables(spark, tables_dir).order_lines)


def run_repeat_purchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper with two or more order days: the mean gap between consecutive days,
    over the tables in ``tables_dir``."""
    return repeat_purchase_gap(ShopTables(spark, tables_dir).order_lines)


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers by month of first order, and how many of them order in each later month,
    over the tables in ``tables_dir``."""
    return cohort_retention(ShopTables(spark, tables_dir).order_lines)


def run_top_shoppers_by_store_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five shoppers with the largest total quantity in each store location area,
    over the tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return top_shoppers_by_store_area(t.order_lines, t.stores)


def run_order_lines_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean line with the names of its product, aisle, department, shopper,
    store area and store type, over the tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return order_lines_enriched(
        t.order_lines,
        t.products,
        t.aisles,
        t.departments,
        t.shoppers,
        t.stores,
        t.location_areas,
        t.store_types,
    )


def run_out_of_stock_days_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: days listed out of stock, first and last such day, longest run,
    over the tables in ``tables_dir``."""
    return out_of_stock_days_per_product(ShopTables(spark, tables_dir).stock_feed)


def run_sales_on_stockout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and quantity of products on the days the feed listed them out of stock,
    over the tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return sales_on_stockout_days(t.order_lines, t.stock_feed)


def run_restock_lag_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each run of consecutive out-of-stock days, the days until the product's next sale,
    over the tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return restock_lag_days(t.order_lines, t.stock_feed)
