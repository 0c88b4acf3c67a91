"""Near copies by signatures compared with the similarity of every two texts."""

from __future__ import annotations

import random
import re

import pytest

from shoplake.llm import signature_join


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(words, words[1:], strict=False)) or frozenset([tuple(words)] if words else [])


def brute_force(table: list[tuple]) -> list[tuple]:
    sets = [shingles(t) for _, t in table]
    component = list(range(len(table)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and component[i] != component[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    least: dict = {}
    for (key, _), c in zip(table, component, strict=True):
        if key is not None:
            least[c] = min(key, least.get(c, key))
    ids = [least.get(c) for c in component]
    return [(k, len(s), c, k == c) for (k, _), s, c in zip(table, sets, ids, strict=True)]


def order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=str)


@pytest.mark.parametrize("small", [False, True])
def test_near_copies(spark, docs, monkeypatch, small):
    """Made-up texts: chains of edited copies, many copies of one text, and odd texts."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    table = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for _ in range(6):
        words = rng.choices(vocabulary, k=120)
        for _ in range(12):  # each copy differs a little more from the first
            words = list(words)
            words[rng.randrange(120)] = rng.choice(vocabulary)
            table.append((1000 + len(table), " ".join(words)))
    base = rng.choices(vocabulary, k=60)
    for i in range(80):
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(60)] = rng.choice(vocabulary)
        table.append((1000 + len(table), " ".join(words).upper()))
    if small:  # crowded buckets, and groups of several blocks
        monkeypatch.setattr(signature_join, "MEETING_TEXTS", 10)
        monkeypatch.setattr(signature_join, "BLOCK_TEXTS", 7)
        monkeypatch.setattr(signature_join, "CHUNK_BYTES", 3000)
    df = spark.createDataFrame([(*r, "x", 1) for r in table], "doc_id long, text string, id string, size int")
    found = signature_join.near_copies(df.repartition(4), ["doc_id"])
    assert order([tuple(r) for r in found.collect()]) == order(brute_force(table))


def test_signatures_within_the_distance_share_a_listing():
    rng = random.Random(2)
    chunks = [range(i, i + signature_join.CHUNK_POSITIONS) for i in range(0, signature_join.POSITIONS, signature_join.CHUNK_POSITIONS)]
    for _ in range(500):
        changed = set(rng.sample(range(signature_join.POSITIONS), signature_join.DISTANCE))
        assert any(len(changed & set(c)) <= 1 for c in chunks)


def test_no_texts(spark):
    df = spark.createDataFrame([(1, None), (2, " "), (3, "")], "doc_id long, text string")
    assert order([tuple(r) for r in signature_join.near_copies(df, ["doc_id"]).collect()]) == [(i, 0, i, True) for i in (1, 2, 3)]
    assert signature_join.near_copies(df.where("false"), ["doc_id"]).count() == 0
