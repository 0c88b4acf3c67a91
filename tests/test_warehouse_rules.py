"""The insert-only load's rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import logging

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions import parse_day, parse_int_code, parse_long_text
from shoplake.operators import left_match, new_rows
from shoplake.plans import jobs
from shoplake.plans.warehouse import FACT_ORDER_KEYS, LOADS, ParquetWarehouse, plan_load, run_load
from shoplake.schemas import OPERATIONAL, WAREHOUSE
from shoplake.session import run_dir

LINES = OPERATIONAL["order_lines"]
TS = dt.datetime(2021, 8, 10, 12, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_changed_attribute_of_known_key_is_not_loaded(spark):
    source = spark.createDataFrame([(1, "new")], OPERATIONAL["aisles"])
    target = spark.createDataFrame([(1, "old")], WAREHOUSE["dimaisles"])
    assert plan_load(LOADS["dimaisles"], source, target).count() == 0


def test_changed_quantity_is_not_loaded(spark):
    source = _lines(spark, [(1, 2, 3, 4, 9, "2021-08-10", TS)])
    target = spark.createDataFrame([(1, 2, 3, 4, dt.date(2021, 8, 10), 5)], WAREHOUSE["factorder"])
    assert plan_load(LOADS["factorder"], source, target).count() == 0


def test_whole_rows_are_compared_not_keys(spark):
    source = spark.createDataFrame([(2, "a"), (2, "a"), (2, "b")], OPERATIONAL["aisles"])
    target = spark.createDataFrame([], WAREHOUSE["dimaisles"])
    rows = sorted(map(tuple, plan_load(LOADS["dimaisles"], source, target).collect()))
    assert rows == [(2, "a"), (2, "b")]


def test_null_key_loads_every_run_unless_null_safe(spark):
    source = _lines(spark, [(1, 2, None, 4, 1, "2021-08-10", TS)])
    target = spark.createDataFrame([(1, 2, None, 4, dt.date(2021, 8, 10), 1)], WAREHOUSE["factorder"])
    assert plan_load(LOADS["factorder"], source, target).count() == 1
    assert plan_load(LOADS["factorder"], source, target, null_safe=True).count() == 0


def test_time_of_day_is_dropped_before_comparison(spark):
    source = _lines(spark, [(1, 2, 3, 4, 1, "2021-08-10 10:00:00", TS)])
    target = spark.createDataFrame([(1, 2, 3, 4, dt.date(2021, 8, 10), 1)], WAREHOUSE["factorder"])
    assert plan_load(LOADS["factorder"], source, target).count() == 0


def test_conversions_give_null_instead_of_failing(spark):
    df = spark.createDataFrame(
        [(" 12",), ("+7",), ("x",), ("1.5",), ("12.0",), ("3000000000",), ("",), (None,), ("-0",)], "s string"
    )
    got = [r[0] for r in df.select(parse_int_code("s")).collect()]
    assert got == [12, 7, None, None, None, None, None, None, 0]
    days = spark.createDataFrame(
        [("2021-02-30",), ("2021-8-1",), (" 2021-08-10T10:00 ",), ("01.03.2021",), ("20210615",), ("",), (None,), ("2021-08-10x",)],
        "s string",
    )
    got = [r[0] for r in days.select(parse_day("s")).collect()]
    assert got == [None, dt.date(2021, 8, 1), dt.date(2021, 8, 10), None, None, None, None, None]
    ids = spark.createDataFrame([("12",), (" 12",), ("-5",), ("99999999999999999999",), ("1.5",)], "s string")
    assert [r[0] for r in ids.select(parse_long_text("s")).collect()] == [12, None, -5, None, None]


def test_orphan_lines_are_loaded(spark):
    source = _lines(spark, [(1, 999999, 3, 4, 1, "2021-08-10", TS)])
    target = spark.createDataFrame([], WAREHOUSE["factorder"])
    assert plan_load(LOADS["factorder"], source, target).count() == 1


def test_each_key_part_matters(spark):
    base = (1, 2, 3, 4, 1, "2021-08-10", TS)
    variants = [
        (9, 2, 3, 4, 1, "2021-08-10", TS),
        (1, 9, 3, 4, 1, "2021-08-10", TS),
        (1, 2, 9, 4, 1, "2021-08-10", TS),
        (1, 2, 3, 9, 1, "2021-08-10", TS),
        (1, 2, 3, 4, 1, "2021-08-11", TS),
    ]
    target = plan_load(LOADS["factorder"], _lines(spark, [base]), None)
    assert plan_load(LOADS["factorder"], _lines(spark, variants), target).count() == 5


def test_left_match_pairs_duplicates_anti_join_drops_them(spark):
    source = spark.createDataFrame([(1, "a")], "id bigint, name string")
    target = spark.createDataFrame([(1,), (1,)], "id bigint")
    assert left_match(source, target, ["id"]).count() == 2
    assert new_rows(source, target, ["id"]).count() == 0


def test_unknown_table_name_warns_and_writes_nothing(spark, caplog):
    warehouse = ParquetWarehouse(spark, run_dir(spark, "test-unknown"))
    with caplog.at_level(logging.WARNING):
        report = jobs.load_tables(spark, warehouse, {}, ["nope", "Order_Lines"])
    assert report.count() == 0
    assert "nope" in caplog.text


def test_second_load_appends_only_null_key_rows(spark, data_dir):
    lines = spark.read.schema(LINES).parquet(f"{data_dir}/odd/order_lines.parquet")
    warehouse = ParquetWarehouse(spark, run_dir(spark, "test-twice"))
    first = run_load(warehouse, LOADS["factorder"], lines)
    second = run_load(warehouse, LOADS["factorder"], lines)
    null_key = plan_load(LOADS["factorder"], lines, None).where(
        " or ".join(f"{k} is null" for k in FACT_ORDER_KEYS)
    ).count()
    assert first > 0 and second == null_key


keys = st.one_of(st.none(), st.integers(0, 4))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.tuples(keys, keys, st.sampled_from(["a", "b"])), max_size=12),
    st.lists(st.tuples(keys, keys), max_size=12),
)
def test_anti_join_laws(spark_for_hypothesis, source_rows, target_rows):
    spark = spark_for_hypothesis
    source = spark.createDataFrame(source_rows, "a int, b int, v string")
    target = spark.createDataFrame(target_rows, "a int, b int")
    held = {(a, b) for a, b in target_rows}
    new = sorted(map(tuple, new_rows(source, target, ["a", "b"]).collect()), key=str)
    expected = sorted(
        [r for r in source_rows if r[0] is None or r[1] is None or (r[0], r[1]) not in held], key=str
    )
    assert new == expected
    matched = left_match(source, target, ["a", "b"])
    unmatched = sorted(map(tuple, matched.where(~F.col("matched")).drop("matched").collect()), key=str)
    assert unmatched == expected
