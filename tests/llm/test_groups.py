"""Connected components against a plain walk over the same links."""

from __future__ import annotations

import random

from shoplake.llm.groups import connected_components


def test_connected_components(spark):
    rng = random.Random(5)
    links = [(f"n{rng.randrange(150):03}", f"n{rng.randrange(150):03}") for _ in range(90)]
    links += [(f"p{i:02}", f"p{i + 1:02}") for i in range(30)]  # a long path
    links += [("hub", f"leaf{i}") for i in range(40)] * 2  # a node with many links, each twice
    least = {n: n for a, b in links if a != b for n in (a, b)}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == len(least) and {r["node"]: r["root"] for r in found} == least


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).isEmpty()
