"""Whitening compared with numpy over the whole table at once."""

from __future__ import annotations

import numpy as np
import pytest

from shoplake.llm import whitening


def test_rank_one_updates_give_the_spectrum_of_the_sum():
    rng = np.random.default_rng(3)
    x = rng.integers(-50, 50, (300, 9)) * np.arange(9)  # the first entry never changes
    n, sums, spectrum = whitening.spectrum_of(iter([x[:100], x[100:101], x[101:]]), 9, x[0])
    scatter = np.cov(x.T, bias=True) * len(x)
    rebuilt = spectrum.vectors[0] * spectrum.values[0] @ spectrum.vectors[0].T
    assert n == 300 and list(sums) == list(x.sum(axis=0))
    assert np.allclose(rebuilt, scatter, atol=1e-7 * np.abs(scatter).max())


@pytest.mark.parametrize("scale", [1.0, 1e15])
def test_whitening(spark, scale):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 20)) * scale).tolist()
    odd = [None, [], [0.5] * 3, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf")] * 20]
    table = [*enumerate(vectors), (0, vectors[0]), (None, vectors[1]), *[(1000 + i, v) for i, v in enumerate(odd)]]
    df = spark.createDataFrame([(i, v, 7) for i, v in table], "id long, v array<double>, n int").repartition(5)
    grid = df.select("id", "n", whitening.to_grid(df["v"], 64, 100).alias("x")).withColumnRenamed("n", "component2")
    found = whitening.whiten(grid, ["id", "component2"], "x", 4).toPandas()
    assert len(found) == 4 * 402 and found["id"].isna().sum() == 4

    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 100
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    axes = axes[:, ::-1][:, :4]
    expected = (x - x.mean(axis=0)) @ axes / np.sqrt(values[::-1][:4])
    got = found.dropna(subset=["id"]).drop_duplicates(["id", "component"]).pivot(index="id", columns="component", values="whitened")
    assert np.allclose(np.abs(got.to_numpy()), np.abs(expected), atol=1e-6)
    assert found["identity_error"].max() < 1e-9 and (found["n"] == 400).all()
    explained = found.groupby("component")["explained"].first()
    assert np.allclose(explained, values[::-1][:4] / values.sum())
    exact = [sum((400 * int(a) - int(s)) ** 2 for a, s in zip(r, x.sum(axis=0), strict=True)) for r in x]
    exact = [e if e < 1 << 63 else None for e in exact]
    deviation = spark_values(whitening.whiten(grid, ["id"], "x", 1), "deviation")
    assert all(deviation[i] == e for i, e in enumerate(exact))


def spark_values(df, column: str) -> dict:
    return {r["id"]: r[column] for r in df.collect()}


def test_fewer_dimensions_than_components(spark):
    df = spark.createDataFrame([(i, [i % 5, 3, 2 * (i % 5)]) for i in range(20)], "id long, x array<long>")
    found = whitening.whiten(df, ["id"], "x").collect()
    assert len(found) == 20 and {(r["component"], r["n"]) for r in found} == {(1, 5)}
    assert whitening.whiten(df.where("id % 5 = 1"), ["id"], "x").count() == 0
    assert whitening.whiten(df.where("false"), ["id"], "x").count() == 0
