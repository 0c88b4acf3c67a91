"""Warehouse reports with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from shoplake.plans.warehouse_reports import lost_sales, sales_cube
from shoplake.schemas import OPERATIONAL, STOCK_FEED, WAREHOUSE


def test_cube_tells_subtotals_from_missing_names(spark):
    january, march = dt.date(2021, 1, 31), dt.date(2021, 3, 1)
    facts = [(1, 1, 1, 1, january, 2), (1, 1, 1, 1, january, 2), (2, 2, 1, 1, march, None), (3, 3, 1, 9, None, 4)]
    products = [(1, "a", 1, 10), (1, "b", 1, 10), (2, "c", 1, 10), (2, "c", 1, None), (3, "d", 1, 11)]
    cube = sales_cube(
        spark.createDataFrame(facts, WAREHOUSE["factorder"]),
        spark.createDataFrame(products, "id long, productname string, dimaisleid long, dimdepartmentid long"),
        spark.createDataFrame([(1, 1, 5)], "id long, dimlocationareaid long, dimstoretypeid long"),
        spark.createDataFrame([(10, "Food"), (10, "Food"), (11, "x"), (11, "X")], "id long, name string"),
        spark.createDataFrame([(5, "express")], "id long, name string"),
    )
    found = {(r["grouped_by"], r["month"], r["department"], r["store_type"]): (r["lines"], r["quantity"]) for r in cube.collect()}
    first, third = dt.date(2021, 1, 1), march
    # Product 2 has two departments and department 11 has two names: neither counts.
    assert found == {
        ("", None, None, None): (4, 8),
        ("month", first, None, None): (2, 4), ("month", third, None, None): (1, None), ("month", None, None, None): (1, 4),
        ("department", None, "Food", None): (2, 4), ("department", None, None, None): (2, 4),
        ("store_type", None, None, "express"): (3, 4), ("store_type", None, None, None): (1, 4),
        ("month,department", first, "Food", None): (2, 4), ("month,department", third, None, None): (1, None),
        ("month,department", None, None, None): (1, 4),
        ("month,store_type", first, None, "express"): (2, 4), ("month,store_type", third, None, "express"): (1, None),
        ("month,store_type", None, None, None): (1, 4),
        ("department,store_type", None, "Food", "express"): (2, 4), ("department,store_type", None, None, "express"): (1, None),
        ("department,store_type", None, None, None): (1, 4),
        ("month,department,store_type", first, "Food", "express"): (2, 4),
        ("month,department,store_type", third, None, "express"): (1, None),
        ("month,department,store_type", None, None, None): (1, 4),
    }


def test_lost_sales(spark):
    """Four days; product 1 lacks one, product 2 all, product 3 sells more while it is listed."""
    at = dt.datetime(2021, 8, 1)
    lines = [(n, p, 1, 1, q, f"2021-08-0{day}", at) for n, (p, day, q) in enumerate(
        [(1, 1, 3), (1, 2, 1), (1, 4, 5), (2, 2, 7), (3, 1, 1), (3, 2, 9), (4, 1, 1), (5, 4, None)]
    )]
    listed = {1: ["02"], 2: ["01", "02", "03", "04"], 3: ["02", "09"], 5: ["01"]}
    records = [{"date": f"2021-08-{d}", "product_id": p} for p, days in listed.items() for d in days]
    feed = [(1, "2021-08-01", at, 200, json.dumps(records))]
    found = lost_sales(spark.createDataFrame(lines, OPERATIONAL["order_lines"]), spark.createDataFrame(feed, STOCK_FEED))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 3, 1, 8 / 3, 8 / 3 - 1),
        (2, 4, 0, 7, None, None),
        (3, 1, 3, 9, 1 / 3, 0.0),
    ]
