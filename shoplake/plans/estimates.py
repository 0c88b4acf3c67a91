"""Estimates and samples over clean order lines.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch (``percentile_approx``); both are partial
aggregates, so each task sends one small sketch per group instead of its
rows. The sample is a Bernoulli draw decided by a seeded hash of each line,
so it is the same for the same seed however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.cleaning import clean_order_lines
from shoplake.schemas import OPERATIONAL
from shoplake.sources.tables import ShopTables

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/10000 of a group.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
# Draws to choose from per store. About one draw in 300 misses its bound, so eight never all do.
SAMPLE_DRAWS = 8


def approx_daily_distinct_shoppers(order_lines: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL shoppers per order date (0 when all lines are guests)."""
    return clean_order_lines(order_lines).groupBy(F.col("order_day").alias("order_date")).agg(
        F.approx_count_distinct("client_id", DISTINCT_RSD).cast("double").alias("shoppers")
    )


def approx_quantity_percentiles_by_store(order_lines: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of line quantity per store; each a quantity that occurs."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        clean_order_lines(order_lines)
        .groupBy("store_id")
        .agg(q.alias("q"))
        .select(
            "store_id",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_heavy_products(order_lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products on at least ``share`` of all clean lines, with their line counts.

    Lines are counted per product with map-side partial aggregation, so the
    hot product costs one partial count per task. The total is one number
    brought to the driver and compared exactly.
    """
    per_product = clean_order_lines(order_lines).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    per_product = per_product.cache()
    total = per_product.agg(F.sum("lines").alias("n")).first()["n"] or 0
    return per_product.where(F.col("lines") >= F.lit(share) * F.lit(total)).select(
        "product_id", F.col("lines").cast("double").alias("lines")
    )


def in_sample(columns: list[str], fraction: float, seed: int) -> Column:
    """True with probability ``fraction``, decided by a seeded 64-bit hash of the row."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    unit = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def store_stratified_sample(
    order_lines: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A 1% sample of clean lines drawn independently within each store.

    Every line is kept or not on its own, so each store's sample is a
    Bernoulli sample of that store's lines; no store is ever collected. A
    store of n lines whose sample size lies further than
    3 * sqrt(fraction * n) + 1 from fraction * n is drawn again with the next
    seed. All draws are made in one pass, and only sampled lines meet the
    choice of draws.
    """
    columns = OPERATIONAL["order_lines"].fieldNames()
    lines = clean_order_lines(order_lines).select(*columns)
    drawn = [in_sample(columns, fraction, seed + i) for i in range(SAMPLE_DRAWS)]
    expected = F.count(F.lit(1)) * F.lit(fraction)
    fits = [F.abs(F.count_if(kept) - expected) <= 3 * F.sqrt(expected) + 1 for kept in drawn]
    choice = F.coalesce(*[F.when(fit, F.lit(i)) for i, fit in enumerate(fits)], F.lit(0))
    chosen = lines.groupBy(F.col("store_id").alias("store")).agg(choice.alias("choice"))
    draws = F.array_compact(F.array(*[F.when(kept, F.lit(i)) for i, kept in enumerate(drawn)]))
    samples = lines.withColumn("draw", F.explode(draws))
    match = F.col("store_id").eqNullSafe(F.col("store")) & (F.col("draw") == F.col("choice"))
    return samples.join(chosen, match, "left_semi").select(*columns)


def run_approx_daily_distinct_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL shoppers per order date (0 when all lines are guests),
    over the tables in ``tables_dir``."""
    return approx_daily_distinct_shoppers(ShopTables(spark, tables_dir).order_lines)


def run_approx_quantity_percentiles_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line quantity per store; each a quantity that occurs,
    over the tables in ``tables_dir``."""
    return approx_quantity_percentiles_by_store(ShopTables(spark, tables_dir).order_lines)


def run_approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least 1% of all clean lines, with their line counts,
    over the tables in ``tables_dir``."""
    return approx_heavy_products(ShopTables(spark, tables_dir).order_lines)


def run_store_stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% sample of clean lines drawn independently within each store,
    over the tables in ``tables_dir``."""
    return store_stratified_sample(ShopTables(spark, tables_dir).order_lines)
