"""Reports that read and clean the order lines once, and what they return for guests."""

from __future__ import annotations

import datetime as dt

from shoplake.plans import reports
from shoplake.schemas import OPERATIONAL
from tests.test_plans import plan_of


def test_enriched_lines_read_order_lines_once(spark, data_dir):
    plan = plan_of(reports.run_order_lines_enriched(spark, f"{data_dir}/sf0.001"))
    assert sum("order_lines.parquet" in line for line in plan.split("\n") if "Location" in line) == 1


def test_client_names_need_one_name_and_no_null(spark):
    """Names are made up. Shopper 2 has a name and a NULL, shopper 3 two names; order 4 is a guest's."""
    at = dt.datetime(2021, 8, 1)
    lines = [(n, 1, client, 1, 1, "2021-08-01", at) for n, client in enumerate([1, 2, 3, None, 9])]
    names = [(1, "Ann Made-Up"), (1, "Ann Made-Up"), (2, "Bob Made-Up"), (2, None), (3, "C"), (3, "D"), (None, "E")]
    tables = {name: spark.createDataFrame([], OPERATIONAL[name]) for name in OPERATIONAL}
    tables["order_lines"] = spark.createDataFrame(lines, OPERATIONAL["order_lines"])
    tables["shoppers"] = spark.createDataFrame([(i, n, 1, None, None) for i, n in names], OPERATIONAL["shoppers"])
    order = ["order_lines", "products", "aisles", "departments", "shoppers", "stores", "location_areas", "store_types"]
    found = reports.order_lines_enriched(*[tables[t] for t in order])
    assert {r["order_id"]: r["client_name"] for r in found.collect()} == {0: "Ann Made-Up", 1: None, 2: None, 3: None, 4: None}


def test_moving_average_covers_days_without_sales(spark):
    """Department 10 sells 7 on the first day and 14 on the ninth."""
    at = dt.datetime(2021, 8, 1)
    lines = [(1, 1, 1, 1, 7, "2021-08-01", at), (2, 1, 1, 1, 14, "2021-08-09", at), (2, 1, 1, 1, 14, "2021-08-09", at)]
    products = [(1, "a", "1", "10", None), (1, "a", "1", "10", None)]
    found = reports.department_quantity_moving_average(
        spark.createDataFrame(lines, OPERATIONAL["order_lines"]), spark.createDataFrame(products, OPERATIONAL["products"])
    )
    rows = {r["order_date"].day: (r["department_id"], r["quantity"], r["avg_7d"]) for r in found.collect()}
    assert rows == {
        1: (10, 7, 1.0), **{d: (10, 0, 1.0) for d in range(2, 8)}, 8: (10, 0, 0.0), 9: (10, 14, 2.0),
    }
