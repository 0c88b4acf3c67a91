"""Upkeep of stored tables: erasure, compaction and the rebuild of a lost fact, also when stopped midway."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from shoplake.plans.erasure import erase_shoppers
from shoplake.plans.warehouse import ParquetWarehouse
from shoplake.schemas import OPERATIONAL, WAREHOUSE
from shoplake.session import run_dir
from shoplake.sources import rewrite
from shoplake.sources.lake import Lake

DAYS = [dt.date(2021, 8, 1), dt.date(2021, 8, 2)]


class Stopped(RuntimeError):
    pass


def stopping_after(calls: int, function):
    """``function``, which fails as a stopped run would once it was called so many times."""
    left = [calls]

    def run(*args, **kwargs):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        return function(*args, **kwargs)

    return run


@pytest.fixture
def lake(spark) -> Lake:
    return Lake(spark, run_dir(spark, "test-upkeep"))


@pytest.fixture
def store(spark, lake) -> ParquetWarehouse:
    return ParquetWarehouse(spark, lake.warehouse_root)


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("stop_after", [None, 0, 2, 5])
def test_erased_shoppers_are_nowhere(spark, lake, store, monkeypatch, stop_after):
    """Names are made up for the test. Each shopper stands in a file of its own."""
    held = [(1, "Ann Made-Up", 7), (2, "Bob Made-Up", None), (2, "Bob Made-Up", None), (None, "Cy Made-Up", 1), (3, None, None), (4, " ", 2)]
    store.seed("dimclient", spark.createDataFrame(held, WAREHOUSE["dimclient"]).repartition(4))
    shoppers = [(i, name, area, f"{i}@mail.example", None) for i, name, area in held]
    table = spark.createDataFrame(shoppers, OPERATIONAL["shoppers"])
    for day in DAYS:
        lake.write_snapshot("shoppers", table.repartition(3), day)
    lake.write_latest("shoppers", table.where("id = 2"))
    lake.write_silver("shoppers", table.repartition(2))
    ids = spark.createDataFrame([(2,), (2,), (3,), (99,), (None,)], "id long")
    if stop_after is not None:
        with monkeypatch.context() as patch:
            patch.setattr(rewrite, "replace_file", stopping_after(stop_after, rewrite.replace_file))
            with pytest.raises(Stopped):
                erase_shoppers(lake, store, ids)
    erase_shoppers(lake, store, ids)

    cleared = [(i, None, None) if i in (2, 3) else (i, name, area) for i, name, area in held]
    assert rows_of(store.read("dimclient")) == Counter(cleared)
    rest = Counter(s for s in shoppers if s[0] not in (2, 3))
    schema = OPERATIONAL["shoppers"]
    assert all(rows_of(lake.read_snapshot("shoppers", day, schema)) == rest for day in DAYS)
    assert rows_of(lake.read_silver("shoppers", schema)) == rest
    assert lake.read_latest("shoppers", schema).count() == 0
    assert not any(erase_shoppers(lake, store, ids).values())


FACTS = [(i % 9, i % 5, None if i % 4 == 0 else i, 1, None if i % 11 == 0 else dt.date(2021, 1 + i % 3, 5), i % 2) for i in range(60)]


def test_packing_changes_files_but_no_row(spark, store, monkeypatch):
    facts = spark.createDataFrame(FACTS + FACTS[:7], WAREHOUSE["factorder"])
    for part in facts.randomSplit([1.0] * 4, seed=3):
        store.append("factorder", part)
    before = Counter(f.month for f in store.files("factorder"))
    with monkeypatch.context() as patch:
        patch.setattr(ParquetWarehouse, "_publish", stopping_after(0, ParquetWarehouse._publish))
        with pytest.raises(Stopped):
            store.compact("factorder")
    assert rows_of(store.read("factorder")) == Counter(FACTS + FACTS[:7])
    assert Counter(f.month for f in store.files("factorder")) == before

    assert set(store.compact("factorder")) == {m for m, n in before.items() if n > 1}
    assert set(Counter(f.month for f in store.files("factorder")).values()) == {1}
    assert rows_of(store.read("factorder")) == Counter(FACTS + FACTS[:7])
    assert store.compact("factorder") == {}

    january = dt.date(2021, 1, 1)
    more = [(100, 1, 1, 1, dt.date(2021, 1, 9), 1)]
    store.append("factorder", spark.createDataFrame(more, WAREHOUSE["factorder"]))
    expected = Counter(r for r in FACTS + FACTS[:7] + more if r[4] and r[4].month == 1)
    assert rows_of(store.read("factorder", [january])) == expected
    assert set(store.compact("factorder")) == {"dimmonth=2021-01-01"}
    assert rows_of(store.read("factorder", [january])) == expected
    store.seed("factorder", spark.createDataFrame(more, WAREHOUSE["factorder"]))
    assert rows_of(store.read("factorder")) == Counter(more)


def test_large_months_keep_several_files(spark, store):
    facts = spark.createDataFrame(FACTS, WAREHOUSE["factorder"]).where("dimdateid is not null")
    for part in facts.randomSplit([1.0] * 5, seed=3):
        store.append("factorder", part)
    size = sum(f.size for f in store.files("factorder") if f.month.endswith("2021-01-01"))
    packed = store.compact("factorder", file_bytes=size // 2 + 1)
    assert packed["dimmonth=2021-01-01"] == 2
    assert rows_of(store.read("factorder")) == rows_of(facts)
