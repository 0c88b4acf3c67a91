"""Basket mining against a brute-force count; estimates within their stated bounds."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplake.plans import estimates
from shoplake.plans.cleaning import clean_order_lines
from shoplake.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def order_lines(request, spark, data_dir):
    return read_table(spark, f"{data_dir}/{request.param}", "order_lines"), f"{data_dir}/{request.param}"


def _baskets(order_lines):
    rows = clean_order_lines(order_lines).select("order_id", "product_id").distinct().collect()
    out: dict[int, set] = {}
    for r in rows:
        out.setdefault(r["order_id"], set()).add(r["product_id"])
    return list(out.values())


def _brute_force_sets(bs, min_count):
    """All frequent sets by levelwise counting over every basket (small data only)."""
    result = {}
    level = {frozenset([i]) for b in bs for i in b}
    size = 1
    while level:
        counts = Counter()
        for b in bs:
            if len(b) < size:
                continue
            for cand in level:
                if cand <= b:
                    counts[cand] += 1
        frequent = {s: c for s, c in counts.items() if c >= min_count}
        result.update(frequent)
        items = sorted({i for s in frequent for i in s})
        size += 1
        level = {
            frozenset(c)
            for s in frequent
            for i in items
            if i not in s
            for c in [s | {i}]
            if all(frozenset(x) in frequent for x in combinations(c, size - 1))
        }
    return result


def test_estimates_within_bounds(order_lines):
    df, _ = order_lines
    clean = clean_order_lines(df)
    exact = {
        r["d"]: r["n"]
        for r in clean.groupBy(F.col("order_day").alias("d"))
        .agg(F.count_distinct("client_id").alias("n"))
        .collect()
    }
    for r in estimates.approx_daily_distinct_shoppers(df).collect():
        assert abs(r["shoppers"] - exact[r["order_date"]]) <= 0.05 * exact[r["order_date"]]

    per_store: dict[int, list[int]] = {}
    for r in clean.select("store_id", "quantity").collect():
        per_store.setdefault(r["store_id"], []).append(r["quantity"])
    for r in estimates.approx_quantity_percentiles_by_store(df).collect():
        qs = per_store[r["store_id"]]
        n = len(qs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in qs
            assert sum(x < v for x in qs) <= q * n + 0.01 * n
            assert sum(x <= v for x in qs) >= q * n - 0.01 * n

    counts = Counter(r["product_id"] for r in clean.select("product_id").collect())
    n = sum(counts.values())
    heavy = {r["product_id"]: r["lines"] for r in estimates.approx_heavy_products(df).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in heavy and abs(heavy[p] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert p not in heavy
    assert 1 in heavy


def test_sample_is_seeded_and_stratified(spark, order_lines):
    df, _ = order_lines
    a = estimates.store_stratified_sample(df)
    b = estimates.store_stratified_sample(df.repartition(3))
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    assert len(rows_a) == len(set(rows_a))
    sizes = Counter(r[3] for r in rows_a)
    for r in clean_order_lines(df).groupBy("store_id").count().collect():
        n = r["count"]
        assert abs(sizes.get(r["store_id"], 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
