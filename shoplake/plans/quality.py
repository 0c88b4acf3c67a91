"""Data-quality checks: quarantines, broken references, duplicates and audits.

Each check reports rows and reasons; none of them changes a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import parse_day, parse_int_code
from shoplake.operators import distinct_rows, new_rows
from shoplake.plans.cleaning import clean_order_lines
from shoplake.plans.feed import history_from_feed, out_of_stock_pairs, parse_bodies
from shoplake.schemas import OPERATIONAL
from shoplake.sources.tables import ShopTables


def order_line_quarantine(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct order line and problem that keeps it out of clean use.

    Reasons: null_product, unknown_product, null_quantity, nonpositive_quantity,
    null_date and bad_date. A line with two problems gives two rows.
    """
    known = products.select(F.col("product_id").alias("known_product_id")).distinct()
    lines = distinct_rows(order_lines)
    checked = lines.join(
        known, lines["product_id"] == known["known_product_id"], "left"
    ).withColumn("day", parse_day("order_date"))
    reasons = F.array(
        F.when(F.col("product_id").isNull(), F.lit("null_product")),
        F.when(
            F.col("product_id").isNotNull() & F.col("known_product_id").isNull(),
            F.lit("unknown_product"),
        ),
        F.when(F.col("quantity").isNull(), F.lit("null_quantity")),
        F.when(F.col("quantity") <= 0, F.lit("nonpositive_quantity")),
        F.when(F.col("order_date").isNull(), F.lit("null_date")),
        F.when(F.col("order_date").isNotNull() & F.col("day").isNull(), F.lit("bad_date")),
    )
    return (
        checked.withColumn("reason", F.explode(F.filter(reasons, lambda r: r.isNotNull())))
        .select(*OPERATIONAL["order_lines"].fieldNames(), "reason")
    )


def product_code_quarantine(products: DataFrame) -> DataFrame:
    """Product rows whose aisle or department code is present but not a valid INT."""
    rows = distinct_rows(products)
    parts = [
        rows.where(F.col(c).isNotNull() & parse_int_code(c).isNull()).select(
            "product_id", F.lit(c).alias("column"), F.col(c).alias("raw_value")
        )
        for c in ("aisle_id", "department_id")
    ]
    return parts[0].unionByName(parts[1])


def orphan_fact_keys(
    order_lines: DataFrame, products: DataFrame, shoppers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Per dimension, the ids on clean lines that their source table lacks, with line counts.

    Each line gives its three (dimension, id) pairs in one pass. They are counted
    first, so only one row per id meets the lookup.
    """
    ids = F.array(
        *[
            F.struct(F.lit(dimension).alias("dimension"), F.col(column).alias("missing_id"))
            for dimension, column in [("product", "product_id"), ("client", "client_id"), ("store", "store_id")]
        ]
    )
    per_id = (
        clean_order_lines(order_lines)
        .select(F.explode(ids).alias("key"))
        .where(F.col("key.missing_id").isNotNull())
        .groupBy("key.dimension", "key.missing_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    known = reduce(
        DataFrame.unionByName,
        [
            table.select(F.lit(dimension).alias("dimension"), F.col(column).alias("missing_id"))
            for dimension, table, column in [
                ("product", products, "product_id"), ("client", shoppers, "id"), ("store", stores, "store_id")
            ]
        ],
    )
    return new_rows(per_id, known, ["dimension", "missing_id"])


def reference_integrity_check(
    stores: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    location_areas: DataFrame,
    store_types: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """References to lookup ids that do not exist, with the number of distinct rows holding each."""
    product_rows = distinct_rows(products)
    checks = [
        ("stores", "location_area_id", distinct_rows(stores), F.col("location_area_id"),
         location_areas.select(F.col("area_id").alias("ref"))),
        ("stores", "store_type_id", distinct_rows(stores), F.col("store_type_id"),
         store_types.select(F.col("store_type_id").alias("ref"))),
        ("shoppers", "location_area_id", distinct_rows(shoppers), F.col("location_area_id"),
         location_areas.select(F.col("area_id").alias("ref"))),
        ("products", "aisle_id", product_rows, parse_int_code("aisle_id"),
         aisles.select(F.col("aisle_id").alias("ref"))),
        ("products", "department_id", product_rows, parse_int_code("department_id"),
         departments.select(F.col("department_id").alias("ref"))),
    ]
    parts = []
    for table, column, rows, value, refs in checks:
        per_value = (
            rows.select(value.cast("bigint").alias("missing_id"))
            .where(F.col("missing_id").isNotNull())
            .groupBy("missing_id")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        missing = per_value.join(refs, per_value["missing_id"] == refs["ref"], "left_anti")
        parts.append(
            missing.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "missing_id",
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_report(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, exact repeats and first-column values held by several distinct rows.

    One pass: rows are counted per distinct row, then per first-column value.
    """
    first = df.columns[0]
    per_row = df.groupBy(df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(first).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("distinct_rows") >= 2, 1)).alias("conflicting_keys"),
    ).select(
        "table_name",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "conflicting_keys",
    )


def silver_duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``duplicate_report`` for each of the given tables, one row per table."""
    return reduce(DataFrame.unionByName, [duplicate_report(n, df) for n, df in tables.items()])


def dimension_key_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Source ids held by two or more distinct rows, per table: each would be
    appended once per distinct row by an insert-only dimension load.

    The first column of each table is its id; NULL ids are not listed (they
    never match and are appended on every run anyway).
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        versions = (
            df.distinct()
            .where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("id"))
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2)
        )
        parts.append(versions.select(F.lit(name).alias("table_name"), "id", "versions"))
    return reduce(DataFrame.unionByName, parts)


def fact_duplicate_keys(factorder: DataFrame) -> DataFrame:
    """Five-part keys the order fact holds more than once (NULL equal to NULL).

    Insert-only loads append a line with a NULL key part on every run, and
    earlier reruns may have appended other lines twice; both show up here.
    """
    keys = ["dimorderid", "dimproductid", "dimclientid", "dimstoreid", "dimdateid"]
    return (
        factorder.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def normalize_name(c) -> F.Column:
    """Trimmed, inner white space collapsed to one blank, case folded; accents kept."""
    collapsed = F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.lower(F.upper(collapsed))


def shopper_name_duplicates(shoppers: DataFrame) -> DataFrame:
    """Shopper ids that likely denote one person: the same normalized name in the same area."""
    named = (
        shoppers.where(F.col("fullname").isNotNull() & F.col("location_area_id").isNotNull())
        .select(normalize_name(F.col("fullname")).alias("name"), "location_area_id", "id")
        .distinct()
    )
    return (
        named.groupBy("name", "location_area_id")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.size("ids") >= 2)
    )


def snapshot_changes(
    yesterday: DataFrame, today: DataFrame, key: str, compare: list[str]
) -> DataFrame:
    """Ids inserted, deleted or updated between two snapshots of a table.

    Each id's set of distinct (compare...) rows is compared, NULL equal to NULL,
    with one full outer join on the key and the compared columns.
    """
    cols = [key, *compare]
    old = yesterday.select([F.col(c).alias(f"old_{c}") for c in cols]).distinct()
    new = today.select([F.col(c).alias(f"new_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        part = F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        cond = part if cond is None else cond & part
    # A row of either side has a non-NULL key, so a missing side shows as a NULL key.
    joined = old.join(new, cond, "full").select(
        F.coalesce(F.col(f"old_{key}"), F.col(f"new_{key}")).alias(key),
        F.col(f"old_{key}").isNotNull().alias("in_old"),
        F.col(f"new_{key}").isNotNull().alias("in_new"),
    )
    per_id = joined.groupBy(key).agg(
        F.max("in_old").alias("any_old"),
        F.max("in_new").alias("any_new"),
        F.min(F.col("in_old") & F.col("in_new")).alias("all_both"),
    )
    change = (
        F.when(~F.col("any_old"), F.lit("inserted"))
        .when(~F.col("any_new"), F.lit("deleted"))
        .when(~F.col("all_both"), F.lit("updated"))
    )
    return per_id.select(key, change.alias("change")).where(F.col("change").isNotNull())


def feed_response_audit(stock_feed: DataFrame) -> DataFrame:
    """Per requested date: fetches, final status, records of the latest fetch, days late.

    One grouping per (date, fetch) reduces the bodies to counts, then one per date.
    """
    records = F.size(F.from_json("body", "array<string>"))
    per_fetch = stock_feed.groupBy("request_date", "fetched_at").agg(
        F.max("http_status").alias("status"),
        F.sum(F.when(records >= 0, records).otherwise(0)).alias("records"),
    )
    per_date = per_fetch.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max_by(F.struct("status", "records"), "fetched_at").alias("last"),
        F.min("fetched_at").alias("first_fetch"),
    )
    return per_date.select(
        "request_date",
        "fetches",
        F.col("last.status").cast("int").alias("final_status"),
        F.when(F.col("last.status") == 200, F.col("last.records")).cast("bigint").alias("records"),
        (F.datediff(F.to_date("first_fetch"), parse_day("request_date")) - 1).cast("int").alias(
            "days_late"
        ),
    )


def feed_unknown_products(stock_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Products the feed lists that the products table lacks, with the days listing them."""
    pairs = out_of_stock_pairs(history_from_feed(stock_feed)).where(
        F.col("dimproductid").isNotNull()
    )
    unknown = pairs.join(
        products.select("product_id"), pairs["dimproductid"] == products["product_id"], "left_anti"
    )
    return unknown.groupBy(F.col("dimproductid").alias("product_id")).agg(
        F.count_distinct("dimdateid").alias("days")
    )


# ---------------------------------------------------------------- runners over a table folder


def write_quarantine(lake, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Write the order-line quarantine beside silver (``silver/<db>/order_lines_quarantine``)."""
    rows = order_line_quarantine(order_lines, products)
    lake.write_silver("order_lines_quarantine", rows)
    return lake.spark.read.schema(rows.schema).parquet(lake.silver("order_lines_quarantine"))


def run_order_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of today's order lines, written beside silver and read back."""
    from shoplake.session import run_dir
    from shoplake.sources.lake import Lake

    t = ShopTables(spark, tables_dir)
    return write_quarantine(Lake(spark, run_dir(spark, "quarantine")), t.order_lines, t.products)


def run_product_code_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows whose aisle or department code is present but not a valid INT,
    over the tables in ``tables_dir``."""
    return product_code_quarantine(ShopTables(spark, tables_dir).products)


def run_orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension, the ids on clean lines that their source table lacks, with line counts,
    over the tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return orphan_fact_keys(t.order_lines, t.products, t.shoppers, t.stores)


def run_reference_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to lookup ids that do not exist, with the number of distinct rows holding each,
    over the tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return reference_integrity_check(
        t.stores, t.shoppers, t.products, t.location_areas, t.store_types, t.aisles, t.departments
    )


def run_silver_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, exact repeats and conflicting first-column values of the
    eight operational tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return silver_duplicate_report({name: t.table(name) for name in OPERATIONAL})


def run_shopper_name_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopper ids that likely denote one person: the same normalized name in the same area,
    over the tables in ``tables_dir``."""
    return shopper_name_duplicates(ShopTables(spark, tables_dir).shoppers)


def run_feed_response_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested date: fetches, final status, records of the latest fetch, days late,
    over the tables in ``tables_dir``."""
    return feed_response_audit(ShopTables(spark, tables_dir).stock_feed)


def run_feed_json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every successful feed body, over the tables in ``tables_dir``."""
    return parse_bodies(ShopTables(spark, tables_dir).stock_feed)


def run_feed_unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products the feed lists that the products table lacks, with the days listing them,
    over the tables in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    return feed_unknown_products(t.stock_feed, t.products)


def run_dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by several distinct rows in the seven dimension sources in ``tables_dir``."""
    t = ShopTables(spark, tables_dir)
    names = ["location_areas", "aisles", "departments", "store_types", "stores", "shoppers", "products"]
    return dimension_key_conflicts({n: t.table(n) for n in names})


def run_fact_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-part keys that ``dwh_factorder`` in ``tables_dir`` holds more than once."""
    return fact_duplicate_keys(ShopTables(spark, tables_dir).dwh_factorder)


def attribute_drift(sources: dict[str, DataFrame], held: dict[str, DataFrame]) -> DataFrame:
    """Ids whose attributes differ between the sources and the insert-only dimensions.

    Both map a dimension's name to its rows with the dimension's columns. One row per dimension, id
    and attribute for which the id is on both sides and the sets of distinct values differ; NULL is
    a value.
    """
    sides = None
    for side, tables in (("source", sources), ("held", held)):
        for dimension, rows in tables.items():
            values = F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value"))
                        for c in rows.columns
                        if c != "id"
                    ]
                )
            )
            part = rows.where("id is not null").select(
                F.lit(side).alias("side"), F.lit(dimension).alias("dimension"), "id", values.alias("a")
            )
            sides = part if sides is None else sides.unionByName(part)

    def seen(side: str):
        # A struct around the value keeps NULL in the set.
        return F.sort_array(F.collect_set(F.when(F.col("side") == side, F.struct("a.value"))))

    both = sides.groupBy("dimension", "id", "a.attribute").agg(
        seen("source").alias("source_values"), seen("held").alias("held_values")
    )
    differing = both.where(
        (F.size("source_values") > 0)
        & (F.size("held_values") > 0)
        & (F.col("source_values") != F.col("held_values"))
    )
    return differing.select(
        "dimension", "id", "attribute", F.col("source_values.value").alias("source_values"),
        F.col("held_values.value").alias("held_values"),
    )


def run_dimension_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed attributes that the insert-only dimensions never took over,
    over the tables in ``tables_dir``."""
    from shoplake.plans.warehouse import LOADS
    from shoplake.schemas import WAREHOUSE
    from shoplake.sources.tables import table_path

    names = spark.read.parquet(table_path(tables_dir, "dwh_dimnames"))
    held = {
        dimension: names.where(F.col("dimension") == dimension).select(
            F.col(key).alias("id"), F.col("name").alias(WAREHOUSE[dimension].fieldNames()[1])
        )
        for dimension, key in (
            ("dimlocationarea", "dimlocationareaid"), ("dimaisles", "dimaisleid"),
            ("dimdepartment", "dimdepartmentid"), ("dimstoretype", "dimstoretypeid"),
        )
    }
    for dimension in ("dimstore", "dimclient", "dimproduct"):
        held[dimension] = spark.read.parquet(table_path(tables_dir, f"dwh_{dimension}"))
    t = ShopTables(spark, tables_dir)
    sources = {d: LOADS[d].conform(t.table(LOADS[d].source)) for d in held}
    return attribute_drift(sources, held)
