"""Laws the jobs keep, checked on the odd tables and on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake.plans import jobs, loads
from shoplake.plans.quality import feed_unknown_products, shopper_name_duplicates, snapshot_changes
from shoplake.plans.warehouse import LOADS, ParquetWarehouse, run_load
from shoplake.schemas import OPERATIONAL, STOCK_FEED
from shoplake.session import run_dir
from shoplake.sources.lake import Lake
from shoplake.sources.tables import read_table
from tests.compare import as_multiset


def test_unmatched_left_match_rows_are_the_load(spark, data_dir):
    d = f"{data_dir}/odd"
    unmatched = loads.fact_order_left_match(spark, d).where(~F.col("matched")).drop(
        "target_quantity", "matched"
    )
    assert as_multiset(unmatched.collect()) == as_multiset(loads.load_fact_order(spark, d).collect())


def test_null_safe_load_twice_appends_nothing(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/odd", "order_lines")
    warehouse = ParquetWarehouse(spark, run_dir(spark, "test-null-safe"))
    warehouse.seed("factorder", read_table(spark, f"{data_dir}/odd", "dwh_factorder"))
    assert run_load(warehouse, LOADS["factorder"], lines, null_safe=True) > 0
    assert run_load(warehouse, LOADS["factorder"], lines, null_safe=True) == 0


def test_name_duplicates_ignore_case_and_blanks(spark):
    # Made-up shoppers for the test.
    rows = [
        (1, "Anna  Petrova", 5, None, dt.datetime(2020, 1, 1)),
        (2, " anna petrova ", 5, None, dt.datetime(2020, 1, 1)),
        (3, "ANNA PETROVA", 6, None, dt.datetime(2020, 1, 1)),
        (4, "Anna\tPetrova", 5, None, dt.datetime(2020, 1, 1)),
        (5, None, 5, None, dt.datetime(2020, 1, 1)),
        (6, "Ёлка Straße", None, None, dt.datetime(2020, 1, 1)),
        (2, " anna petrova ", 5, None, dt.datetime(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, OPERATIONAL["shoppers"])
    got = [tuple(r) for r in shopper_name_duplicates(df).collect()]
    assert got == [("anna petrova", 5, [1, 2, 4])]


def test_snapshot_changes_classify_ids(spark):
    old = spark.createDataFrame(
        [(1, "a", 1), (2, "b", None), (3, "c", 3), (3, "c2", 3), (5, None, 5)], "id bigint, fullname string, area bigint"
    )
    new = spark.createDataFrame(
        [(1, "a", 1), (2, "b", None), (3, "c", 3), (4, "d", 4), (5, None, 6)], "id bigint, fullname string, area bigint"
    )
    got = sorted(tuple(r) for r in snapshot_changes(old, new, "id", ["fullname", "area"]).collect())
    assert got == [(3, "updated"), (4, "inserted"), (5, "updated")]
    assert sorted(tuple(r) for r in snapshot_changes(new, old, "id", ["fullname", "area"]).collect()) == [
        (3, "updated"),
        (4, "deleted"),
        (5, "updated"),
    ]


def test_feed_products_missing_from_products(spark):
    ts = dt.datetime(2021, 8, 11, 1)
    feed = spark.createDataFrame(
        [
            (1, "2021-08-10", ts, 200, '[{"date": "2021-08-10", "product_id": 7}, {"date": "2021-08-10", "product_id": 1}]'),
            (2, "2021-08-11", ts, 200, '[{"date": "2021-08-11", "product_id": "7"}, {"product_id": 8}]'),
        ],
        STOCK_FEED,
    )
    products = spark.createDataFrame([(1, "bag", "1", "1", ts)], OPERATIONAL["products"])
    got = sorted(tuple(r) for r in feed_unknown_products(feed, products).collect())
    assert got == [(7, 2), (8, 0)]


def test_latest_copy_replaces_the_previous_one(spark):
    lake = Lake(spark, run_dir(spark, "test-latest"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], OPERATIONAL["aisles"])
    second = spark.createDataFrame([(3, ""), (3, ""), (4, None)], OPERATIONAL["aisles"])
    jobs.copy_tables_latest(spark, lambda _: first, lake, ["aisles"])
    report = jobs.copy_tables_latest(spark, lambda _: second, lake, ["aisles"])
    assert report.collect()[0]["rows_written"] == 3
    back = lake.read_latest("aisles", OPERATIONAL["aisles"])
    assert as_multiset(back.collect()) == as_multiset(second.collect())


def test_daily_load_twice_appends_only_null_key_rows(spark, data_dir):
    from shoplake.plans.warehouse import FACT_ORDER_KEYS, LOADS, TABLE_ORDER, plan_load

    d = f"{data_dir}/odd"
    lake = Lake(spark, run_dir(spark, "test-daily-twice"))
    run_date = dt.date(2021, 10, 1)
    jobs.snapshot_tables(spark, lambda name: read_table(spark, d, name), lake, run_date)
    warehouse = ParquetWarehouse(spark, lake.warehouse_root)
    first = {r["target"]: r["rows_appended"] for r in jobs.shop_daily_load(spark, lake, run_date, TABLE_ORDER, warehouse).collect()}
    second = {r["target"]: r["rows_appended"] for r in jobs.shop_daily_load(spark, lake, run_date, TABLE_ORDER, warehouse).collect()}
    assert len(first) == 9 and all(v > 0 for v in first.values())
    lines = read_table(spark, d, "order_lines")
    null_key = (
        plan_load(LOADS["factorder"], lines, None)
        .where(" or ".join(f"{k} is null" for k in FACT_ORDER_KEYS))
        .count()
    )
    expected = {t: 0 for t in first}
    expected["factorder"] = null_key
    for name, spec_target in (("location_areas", "dimlocationarea"), ("aisles", "dimaisles")):
        expected[spec_target] = read_table(spark, d, name).where(F.col(read_table(spark, d, name).columns[0]).isNull()).distinct().count()
    assert second == expected
