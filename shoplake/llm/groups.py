"""Distributed helpers for groups: work on sorted runs of rows, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize


def map_groups(
    df: DataFrame, key: str, use: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str
) -> DataFrame:
    """``use`` on the rows of each value of ``key`` that has two rows or more.

    Meant for very many small groups: rows are sorted by key within their partitions, and runs of a
    single row cost next to nothing. A group must fit into a worker's memory; its rows come by
    ascending ``id``.
    """

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            keys = frame[key].to_numpy()
            last = int(np.argmax(keys == keys[-1]))
            if last == 0 and held and held[-1][key].iloc[-1] == keys[0]:
                held.append(frame)
                continue
            yield from results(pd.concat([*held, frame.iloc[:last]]) if held else frame.iloc[:last])
            held = [frame.iloc[last:]]
        if held:
            yield from results(pd.concat(held))

    def results(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys = rows[key].to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
        ends = np.append(starts[1:], len(keys)) if len(keys) else []
        found = [
            out
            for i, j in zip(starts, ends, strict=True)
            if j - i > 1 and (out := use(rows.iloc[i:j])) is not None
        ]
        if found:
            yield pd.concat(found)

    return df.repartition(key).sortWithinPartitions(key, "id").mapInPandas(runs, schema)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the lowest index that each index is connected with."""
    roots = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(reach, roots[None, :], len(roots)).min(axis=1)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def _forest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each batch of links, one per node at most, to the least node that the batch ties it to."""
    for frame in frames:
        ends, names = pd.factorize(np.concatenate([frame["a"], frame["b"]]), sort=True)
        a, b = ends[: len(frame)], ends[len(frame) :]
        roots = np.arange(len(names))
        while (roots[a] != roots[b]).any():
            least = np.minimum(roots[a], roots[b])
            np.minimum.at(roots, np.maximum(roots[a], roots[b]), least)
            while (roots[roots] != roots).any():
                roots = roots[roots]
        tied = np.flatnonzero(roots != np.arange(len(roots)))
        yield pd.DataFrame({"a": names[tied], "b": names[roots[tied]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (columns ``a`` and ``b``); root is the least.

    Rounds of large-star and small-star: every node hands its neighbours the least of them, until
    all of a component hang on its least node. The number of rounds grows with the logarithm of the
    longest path. Each round is written, so a lost executor repeats one round at most. Links that say
    nothing new about a node go before the first round, so a node with many costs no more than others.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.repartition("a").sortWithinPartitions("a").mapInPandas(_forest, "a string, b string")
    links = materialize(links.distinct(), "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        links = materialize(small, "components")
        now = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
