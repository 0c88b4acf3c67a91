"""Streaming loads over small hand-built arrivals, with a stop and restart in between."""

from __future__ import annotations

import datetime as dt
import os


from shoplake.schemas import OPERATIONAL, STOCK_FEED, WAREHOUSE
from shoplake.session import run_dir
from shoplake.sources.arrivals import read_arrivals
from shoplake.streaming import daily_quantity, order_fact, out_of_stock

LINES = OPERATIONAL["order_lines"]


def _arrive(spark, folder, rows, schema, step):
    """Write ``rows`` as one new arrival file, timed after the previous ones."""
    path = f"{folder}/arrival={step:03d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_600_000_000 + step, 1_600_000_000 + step))


def _t(day, hour=12):
    return dt.datetime(2021, 8, day, hour)


def test_order_fact_stream_appends_each_new_key_once(spark):
    root = run_dir(spark, "test-stream-fact")
    arrivals = f"{root}/arrivals"
    fact = spark.createDataFrame([(9, 1, 1, 1, dt.date(2021, 8, 1), 1)], WAREHOUSE["factorder"])
    first = [
        (1, 1, 1, 1, 2, "2021-08-01", _t(1)),  # new key
        (1, 1, 1, 1, 2, "2021-08-01", _t(1)),  # exact repeat
        (1, 2, 1, 1, 5, "2021-08-01", _t(1)),  # same time as the next: smaller quantity wins
        (1, 2, 1, 1, 3, "2021-08-01", _t(1)),
        (2, 1, None, 1, 1, "2021-08-01", _t(1)),  # NULL key part: kept
        (9, 1, 1, 1, 7, "2021-08-01 08:00:00", _t(1)),  # already in the fact
    ]
    second = [
        (1, 1, 1, 1, 9, "2021-08-01", _t(3)),  # later correction: not appended
        (2, 1, None, 1, 1, "2021-08-01", _t(3, 13)),  # another distinct row with a NULL key
        (3, 1, 1, 1, 4, "2021-08-03", _t(3)),
    ]
    sink = order_fact.order_fact_sink(f"{root}/out")

    def run():
        q = order_fact.order_fact_stream(read_arrivals(spark, arrivals, LINES, 1), fact, sink, f"{root}/cp")
        q.awaitTermination()

    _arrive(spark, arrivals, first, LINES, 0)
    run()
    _arrive(spark, arrivals, second, LINES, 1)
    run()
    got = sorted((tuple(r) for r in order_fact.appended_rows(spark, sink).collect()), key=str)
    d1, d3 = dt.date(2021, 8, 1), dt.date(2021, 8, 3)
    want = [
        (1, 1, 1, 1, d1, 2),
        (1, 2, 1, 1, d1, 3),
        (2, 1, None, 1, d1, 1),
        (2, 1, None, 1, d1, 1),
        (3, 1, 1, 1, d3, 4),
    ]
    assert got == sorted(want, key=str)


def test_late_cutoff_totals_and_dropped_lines(spark):
    root = run_dir(spark, "test-stream-late")
    arrivals = f"{root}/arrivals"
    batches = [
        [(1, 1, 1, 10, 2, "2021-08-01", _t(1)), (2, 1, 1, 10, 3, "2021-08-01", _t(2))],
        [(3, 1, 1, 10, 4, "2021-08-01", dt.datetime(2021, 8, 8, 23, 59))],  # last counted moment
        [(4, 1, 1, 10, 5, "2021-08-01", dt.datetime(2021, 8, 9, 0, 0)), (5, 1, 1, 11, 1, "2021-08-20", _t(20))],
        [(6, 1, 1, 10, 1, "2021-08-01", _t(25)), (7, None, 1, 11, 1, "2021-08-20", _t(25))],
    ]
    store = daily_quantity.DailyTotalsStore(root)
    for i, rows in enumerate(batches):
        _arrive(spark, arrivals, rows, LINES, i)
        if i in (1, 3):
            q = daily_quantity.daily_totals_stream(
                read_arrivals(spark, arrivals, LINES, 1), store, f"{root}/cp"
            )
            q.awaitTermination()
    got = sorted(tuple(r) for r in daily_quantity.current_totals(spark, store).collect())
    assert got == [(dt.date(2021, 8, 1), 10, 3, 9), (dt.date(2021, 8, 20), 11, 1, 1)]
    assert daily_quantity.dropped_lines(spark, store) == 2


def test_one_pass_over_a_batch_gives_totals_and_late_lines(spark):
    """Store 12 has late lines only: they are counted, but give it no total. Repeats and NULL stores count as others."""
    root = run_dir(spark, "test-stream-sums")
    late = dt.datetime(2021, 8, 30)
    rows = [
        (1, 1, 1, 10, 2, "2021-08-01", _t(1)), (1, 1, 1, 10, 2, "2021-08-01", _t(1)),
        (2, 1, 1, 10, 3, "2021-08-01", late), (3, 1, 1, 12, 4, "2021-08-01", late), (4, 1, 1, 12, 4, "2021-08-01", None),
        (5, 1, 1, None, 5, "2021-08-01", _t(1)), (6, 1, 1, 10, 6, "no date", _t(1)), (7, 1, 1, 10, None, "2021-08-01", _t(1)),
    ]
    _arrive(spark, f"{root}/arrivals", rows, LINES, 0)
    store = daily_quantity.DailyTotalsStore(root)
    stream = read_arrivals(spark, f"{root}/arrivals", LINES, 1)
    daily_quantity.daily_totals_stream(stream, store, f"{root}/cp").awaitTermination()
    day = dt.date(2021, 8, 1)
    sums = {tuple(r) for r in store.totals.read_all(spark).collect()}
    assert sums == {(day, 10, 1, 2, 1), (day, 12, 0, None, 2), (day, None, 1, 5, 0)}
    totals = {tuple(r) for r in daily_quantity.current_totals(spark, store).collect()}
    assert totals == {(day, 10, 1, 2), (day, None, 1, 5)}
    assert daily_quantity.dropped_lines(spark, store) == 3


def test_lines_far_behind_the_newest_are_kept(spark):
    root = run_dir(spark, "test-stream-behind")
    arrivals = f"{root}/arrivals"
    day = "2021-08-18"
    unkeyed = (3, 1, None, 10, 1, day, _t(15))
    batches = [
        [(1, 1, 1, 10, 2, day, _t(20)), unkeyed],
        # Recorded five days before the newest line, which an earlier batch brought.
        [(2, 1, 1, 10, 3, day, _t(15)), unkeyed, (1, 1, 1, 10, 2, day, _t(20))],
        [(4, 1, 1, 10, 9, "2021-08-01", _t(15)), (2, 1, 1, 10, 3, day, _t(15))],
    ]
    fact = spark.createDataFrame([], WAREHOUSE["factorder"])
    sink = order_fact.order_fact_sink(f"{root}/fact")
    store = daily_quantity.DailyTotalsStore(root)
    for i, rows in enumerate(batches):
        _arrive(spark, arrivals, rows, LINES, i)
        stream = read_arrivals(spark, arrivals, LINES, 1)
        order_fact.order_fact_stream(stream, fact, sink, f"{root}/cp-fact").awaitTermination()
        daily_quantity.daily_totals_stream(stream, store, f"{root}/cp-totals").awaitTermination()
    appended = sorted(r["dimorderid"] for r in order_fact.appended_rows(spark, sink).collect())
    assert appended == [1, 2, 3, 4]
    totals = [tuple(r) for r in daily_quantity.current_totals(spark, store).collect()]
    assert totals == [(dt.date(2021, 8, 18), 10, 3, 6)]
    assert daily_quantity.dropped_lines(spark, store) == 1


def test_out_of_stock_stream_appends_each_pair_once(spark):
    root = run_dir(spark, "test-stream-oos")
    arrivals = f"{root}/arrivals"
    rows = [
        [(1, "2021-08-10", _t(11, 1), 200, '[{"date": "2021-08-10", "product_id": 1}, {"date": "2021-08-10", "product_id": 1}]')],
        [(2, "2021-08-10", _t(11, 9), 200, '[{"date": "2021-08-10", "product_id": "1"}, {"date": "2021-08-10", "product_id": 2}]'),
         (3, "2021-08-11", _t(12, 1), 500, None)],
        [(4, "2021-08-11", _t(12, 5), 200, '[{"product_id": 3}, {"date": "2021-08-11", "product_id": "x"}, {"date": "2021-08-11", "product_id": 4}]')],
    ]
    sink = out_of_stock.out_of_stock_sink(f"{root}/out")
    for i, batch in enumerate(rows):
        _arrive(spark, arrivals, batch, STOCK_FEED, i)
        q = out_of_stock.out_of_stock_stream(read_arrivals(spark, arrivals, STOCK_FEED, 1), sink, f"{root}/cp")
        q.awaitTermination()
    got = sorted(tuple(r) for r in out_of_stock.appended_pairs(spark, sink).collect())
    assert got == [(dt.date(2021, 8, 10), 1), (dt.date(2021, 8, 10), 2), (dt.date(2021, 8, 11), 4)]
