"""Bronze CSV, text export and silver promotion keep every value and replace only their day."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.plans import jobs
from shoplake.schemas import OPERATIONAL
from shoplake.session import run_dir
from shoplake.sources.lake import Lake, csv_round_trip, text_lines
from tests.compare import as_multiset

# Made-up shopper names that stress CSV quoting, blanks, line breaks and Unicode.
TRICKY_NAMES = [
    "comma, inside",
    'double "quote"',
    "line\nbreak",
    "carriage\rreturn",
    "crlf\r\nend",
    "tab\there",
    "back\\slash",
    "  padded  ",
    "",
    None,
    "\\N",
    "Ünïcödé кириллица",
    "\r",
    " ",
]


def _shoppers(spark):
    ts = dt.datetime(2020, 5, 17, 8, 30, 1, 123456)
    rows = [(i, name, i % 3 or None, None, ts) for i, name in enumerate(TRICKY_NAMES)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, OPERATIONAL["shoppers"])


def test_csv_round_trip_is_exact(spark):
    df = _shoppers(spark)
    back = csv_round_trip(df, run_dir(spark, "test-csv"))
    assert back.schema == df.schema
    assert as_multiset(back.collect()) == as_multiset(df.collect())


def test_csv_round_trip_of_real_table(spark, data_dir):
    df = spark.read.schema(OPERATIONAL["shoppers"]).parquet(f"{data_dir}/odd/shoppers.parquet")
    back = csv_round_trip(df, run_dir(spark, "test-csv-odd"))
    assert as_multiset(back.collect()) == as_multiset(df.collect())


def _unescape(value: str):
    if value == "\\N":
        return None
    out, i = [], 0
    while i < len(value):
        if value[i] == "\\":
            out.append({"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}[value[i + 1]])
            i += 2
        else:
            out.append(value[i])
            i += 1
    return "".join(out)


def test_text_lines_escape_and_invert(spark):
    df = _shoppers(spark)
    lines = [r["line"] for r in text_lines(df).collect()]
    assert len(lines) == df.count()
    for line in lines:
        assert "\n" not in line and "\r" not in line
        fields = line.split("\t")
        assert len(fields) == 5
    unescaped = (_unescape(line.split("\t")[1]) for line in lines)
    names = sorted("<null>" if n is None else n for n in unescaped)
    assert names == sorted((n if n is not None else "<null>") for n in TRICKY_NAMES + [TRICKY_NAMES[0]])
    assert any(line.split("\t")[1] == "\\\\N" for line in lines)
    assert all(line.split("\t")[4] == "2020-05-17 08:30:01.123456" for line in lines)


def test_snapshot_rerun_replaces_only_its_day(spark):
    lake = Lake(spark, run_dir(spark, "test-snap"))
    first = _shoppers(spark)
    smaller = first.where("id < 3")
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    jobs.snapshot_tables(spark, lambda _: first, lake, d1, ["shoppers"])
    jobs.snapshot_tables(spark, lambda _: first, lake, d2, ["shoppers"])
    report = jobs.snapshot_tables(spark, lambda _: smaller, lake, d2, ["shoppers"])
    assert report.collect()[0]["rows_written"] == smaller.count()
    schema = OPERATIONAL["shoppers"]
    assert lake.read_snapshot("shoppers", d1, schema).count() == first.count()
    assert as_multiset(lake.read_snapshot("shoppers", d2, schema).collect()) == as_multiset(
        smaller.collect()
    )


def test_table_to_silver_replaces_and_fails_on_missing_day(spark):
    lake = Lake(spark, run_dir(spark, "test-silver"))
    rows = _shoppers(spark)
    jobs.snapshot_tables(spark, lambda _: rows, lake, dt.date(2021, 1, 1), ["shoppers"])
    silver = jobs.table_to_silver(lake, "shoppers", dt.date(2021, 1, 1))
    assert silver.count() == rows.distinct().count()
    with pytest.raises(Exception):
        jobs.table_to_silver(lake, "shoppers", dt.date(2021, 1, 2)).count()
    assert lake.read_silver("shoppers", OPERATIONAL["shoppers"]).count() == silver.count()


def test_header_only_snapshot_gives_empty_typed_table(spark):
    lake = Lake(spark, run_dir(spark, "test-empty"))
    empty = spark.createDataFrame([], OPERATIONAL["order_lines"])
    jobs.snapshot_tables(spark, lambda _: empty, lake, dt.date(2021, 1, 1), ["order_lines"])
    silver = jobs.table_to_silver(lake, "order_lines", dt.date(2021, 1, 1))
    assert silver.count() == 0
    assert silver.schema == OPERATIONAL["order_lines"]
