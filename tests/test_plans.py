"""Physical plans: anti joins, pruned scans, pushed filters, map-side top-k, no Python in SQL paths."""

from __future__ import annotations

import contextlib
import io

import pytest

from shoplake.plans import loads, reports
from shoplake.plans.warehouse import LOADS, plan_load
from shoplake.session import run_dir
from shoplake.sources.tables import ShopTables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_load_is_an_anti_join_reading_target_keys_only(spark, data_dir):
    tables = ShopTables(spark, f"{data_dir}/sf0.001")
    plan = plan_of(plan_load(LOADS["factorder"], tables.order_lines, tables.dwh_factorder))
    assert "LeftAnti" in plan
    target_scan = [line for line in plan.split("\n") if "ReadSchema" in line and "dimorderid" in line]
    assert target_scan and "quantity" not in target_scan[0]


def test_clean_line_filters_reach_the_scan(spark, data_dir):
    plan = plan_of(reports.run_daily_quantity_by_store(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(quantity)" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = plan_of(reports.run_top_products_by_department(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.run_daily_quantity_by_store,
        reports.run_order_lines_enriched,
        reports.run_restock_lag_days,
        loads.load_fact_order,
    ],
)
def test_sql_paths_run_no_python(spark, data_dir, query):
    plan = plan_of(query(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_target_reads_only_the_source_months(spark):
    import datetime as dt

    from shoplake.plans.warehouse import LOADS, ParquetWarehouse, bounded_target
    from shoplake.schemas import OPERATIONAL, WAREHOUSE

    warehouse = ParquetWarehouse(spark, run_dir(spark, "test-months"))
    held = [
        (1, 2, 3, 4, dt.date(2021, 3, 5), 1),
        (1, 2, 3, 4, dt.date(2021, 4, 5), 1),
        (1, 2, 3, 4, dt.date(2021, 1, 31), 1),
    ]
    schema = "dimorderid long, dimproductid long, dimclientid long, dimstoreid long, dimdateid date, quantity int"
    rows = spark.createDataFrame(held, schema).select(WAREHOUSE["factorder"].fieldNames())
    warehouse.seed("factorder", rows)
    source = spark.createDataFrame(
        [
            (1, 2, 3, 4, 1, "2021-03-15", dt.datetime(2021, 3, 15, 9)),
            (1, 2, 3, 4, 1, "2021-01-02", dt.datetime(2021, 3, 15, 9)),
        ],
        OPERATIONAL["order_lines"],
    )
    target = bounded_target(warehouse, LOADS["factorder"], source)
    assert "PartitionFilters: [dimmonth" in plan_of(target)
    days = {r[0] for r in target.select("dimdateid").distinct().collect()}
    assert days == {dt.date(2021, 3, 5), dt.date(2021, 1, 31)}


def test_distinct_rows_go_into_a_new_dimension_without_a_shuffle(spark, data_dir):
    from shoplake.plans.warehouse import ParquetWarehouse

    shoppers = ShopTables(spark, f"{data_dir}/sf0.001").shoppers
    missing = ParquetWarehouse(spark, run_dir(spark, "test-missing")).read("dimclient")
    assert missing.count() == 0
    plan = plan_of(plan_load(LOADS["dimclient"], shoppers, missing, distinct_source=True))
    assert not [node for node in ("Join", "Exchange", "Aggregate") if node in plan]


def test_loads_of_distinct_rows_append_what_the_others_do(spark):
    """Made-up lines: repeated keys, NULL key parts and dates written in two ways; no line comes twice."""
    import datetime as dt

    from shoplake.schemas import OPERATIONAL, WAREHOUSE

    at = dt.datetime(2021, 3, 15, 9)
    lines = [
        (1, 2, 3, 4, 1, "2021-03-15", at),
        (1, 2, 3, 4, 1, "2021-3-15", at),
        (1, 2, None, 4, 1, "2021-03-15", at),
        (1, 2, None, 4, 1, "2021-03-15", None),
        (5, 2, 3, 4, 1, "2021-03-15", at),
        (None, None, None, None, None, None, None),
    ]
    source = spark.createDataFrame(lines, OPERATIONAL["order_lines"])
    held = spark.createDataFrame([(5, 2, 3, 4, dt.date(2021, 3, 15), 9)], WAREHOUSE["factorder"])
    plain, distinct = (
        plan_load(LOADS["factorder"], source, held, distinct_source=known) for known in (False, True)
    )
    assert sorted(map(str, distinct.collect())) == sorted(map(str, plain.collect()))
    assert distinct.count() == 5


def test_source_months_of_texts_in_every_form(spark):
    """Made-up texts: white space, times of day, one-digit parts, texts that are no dates, NULL."""
    import datetime as dt

    from shoplake.functions import parse_day
    from shoplake.plans.warehouse import source_months

    dates = ["2021-01-31", " \t\n2021-2-3 ", "2021-03-15T10:00:00.123", "\r2021-4-5 noon", "2021-6-07 ", "2021-06-07"]
    others = ["2021-7", "2021-13-01", "0000-00-00", "", " ", None, "n/a", "12021-09-01", "x2021-10-11"]
    lines = spark.createDataFrame([(t,) for t in (dates + others) * 2], "order_date string")
    days = {r[0] for r in lines.select(parse_day("order_date")).collect() if r[0]}
    months = [dt.date(2021, m, 1) for m in (1, 2, 3, 4, 6)]
    assert source_months(LOADS["factorder"], lines) == sorted({d.replace(day=1) for d in days}) == months
    impossible = spark.createDataFrame([("2021-02-30",)], "order_date string")
    assert source_months(LOADS["factorder"], impossible) == [dt.date(2021, 2, 1)]


def test_a_batch_from_mid_month_is_appended_once(spark):
    import datetime as dt

    from shoplake.plans.warehouse import LOADS, ParquetWarehouse, run_load
    from shoplake.schemas import OPERATIONAL

    warehouse = ParquetWarehouse(spark, run_dir(spark, "test-twice"))
    source = spark.createDataFrame(
        [(i, 2, 3, 4, 1, f"2021-03-{15 + i}", dt.datetime(2021, 3, 15, 9)) for i in range(2)],
        OPERATIONAL["order_lines"],
    )
    assert [run_load(warehouse, LOADS["factorder"], source) for _ in range(2)] == [2, 0]


def test_clean_lines_are_not_cleaned_twice(spark, data_dir):
    from shoplake.plans.cleaning import clean_order_lines
    from shoplake.sources.tables import read_table

    lines = read_table(spark, f"{data_dir}/odd", "order_lines")
    clean = clean_order_lines(lines)
    assert clean_order_lines(clean) is clean
    once = reports.daily_quantity_by_store(clean)
    assert sorted(map(tuple, once.collect())) == sorted(
        map(tuple, reports.daily_quantity_by_store(lines).collect())
    )
