"""Sales reports on a few made-up rows, with results worked out by hand.

The order lines hold an exact repeat, a line recorded two days late, a store without an area, a negative
quantity, a guest, a date with a time, an impossible date and a line without a quantity.
"""

from __future__ import annotations

import datetime as dt
import inspect
import json

import pytest

from shoplake.plans import reports
from shoplake.schemas import OPERATIONAL, STOCK_FEED


def day(month: int, number: int) -> dt.date:
    return dt.date(2021, month, number)


def noon(month: int, number: int) -> dt.datetime:
    return dt.datetime(2021, month, number, 12)


ROWS = {
    "order_lines": [
        (1, 1, 1, 1, 2, "2021-01-05", noon(1, 5)),
        (1, 1, 1, 1, 2, "2021-01-05", noon(1, 5)),
        (1, 2, 1, 1, 3, "2021-01-05", noon(1, 7)),
        (2, 1, 1, 2, -1, "2021-1-9", noon(1, 9)),
        (3, 1, None, 1, 5, "2021-02-01", noon(2, 1)),
        (4, 2, 2, 3, 4, "2021-02-01 10:00:00", noon(2, 1)),
        (5, 1, 2, 1, 1, "2021-02-30", noon(3, 1)),
        (6, 1, 1, 1, None, "2021-02-01", noon(2, 1)),
        (7, 1, 1, 1, 1, "2021-02-08", noon(2, 8)),
    ],
    "stores": [(1, 7, 1, "a", None), (2, None, 1, "b", None), (3, 8, 2, "c", None)],
    "location_areas": [(7, " North "), (7, " North "), (8, None)],
    "store_types": [(1, "express"), (2, "Express")],
}
LISTED = [(1, "2021-01-04"), (1, "2021-01-05"), (1, "2021-01-07"), ("2", "2021-01-05"), ("2", "2021-01-05")]
BODY = json.dumps([{"date": d, "product_id": p} for p, d in LISTED])

EXPECTED = {
    "monthly_quantity_by_area": [
        (day(1, 1), 7, "North", 5), (day(1, 1), None, None, -1), (day(2, 1), 7, "North", 6), (day(2, 1), 8, None, 4),
    ],
    "store_type_share": [(1, "express", 10, 10 / 14), (2, "Express", 4, 4 / 14)],
    "late_order_lines": [(day(1, 5), 2, 1, 2), (day(1, 9), 1, 0, 0), (day(2, 1), 2, 0, 0), (day(2, 8), 1, 0, 0)],
    "basket_size_distribution": [(1, 4), (2, 1)],
    "shopper_order_summary": [(1, 3, 4, 5, day(1, 5), day(2, 8)), (2, 1, 1, 4, day(2, 1), day(2, 1))],
    "monthly_active_shoppers": [(day(1, 1), 1, 2, 0), (day(2, 1), 2, 3, 1)],
    "new_shoppers_per_day": [(day(1, 5), 1), (day(2, 1), 1)],
    "repeat_purchase_gap": [(1, 3, 17.0)],
    "cohort_retention": [(day(1, 1), 0, 1, 1), (day(1, 1), 1, 1, 1), (day(2, 1), 0, 1, 1)],
    "top_shoppers_by_store_area": [(7, 1, 1, 6), (8, 1, 2, 4), (None, 1, 1, -1)],
    "out_of_stock_days_per_product": [(1, 3, day(1, 4), day(1, 7), 2), (2, 1, day(1, 5), day(1, 5), 1)],
    "sales_on_stockout_days": [(day(1, 5), 1, 1, 2), (day(1, 5), 2, 1, 3)],
}


@pytest.fixture(scope="module")
def tables(spark) -> dict:
    found = {name: spark.createDataFrame(rows, OPERATIONAL[name]) for name, rows in ROWS.items()}
    found["stock_feed"] = spark.createDataFrame([(1, "2021-01-07", noon(1, 8), 200, BODY)], STOCK_FEED)
    return found


@pytest.mark.parametrize("report", EXPECTED)
def test_report(tables, report):
    function = getattr(reports, report)
    found = function(*[tables[name] for name in inspect.signature(function).parameters])
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(EXPECTED[report], key=str)
