"""Collocations compared with a count of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from shoplake.llm import phrases


def brute_force(docs: list[tuple], least: int, top: int) -> dict:
    counts: dict = defaultdict(Counter)
    for lang, text in docs:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = {}
    for lang, f in counts.items():
        rows = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            longer = [
                q for q, b in f.items()
                if len(q) > len(p) and b >= least and 100 * b >= 80 * a
                and any(q[i : i + len(p)] == p for i in range(len(q)))
            ]
            cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            if not longer:
                score, _, left, right = min(cuts)
                rows.append((" ".join(p), a, left, right, score))
        rows.sort(key=lambda r: (-r[4], -r[1], r[0].encode()))
        n = sum(c for p, c in f.items() if len(p) == 1)
        result[lang] = [(i + 1, *r[:4], n, r[4]) for i, r in enumerate(rows[:top])]
    return {lang: rows for lang, rows in result.items() if rows}


@pytest.mark.parametrize("small", [False, True])
def test_collocations(spark, docs, monkeypatch, small):
    if small:  # many automata and ranges, united in steps
        monkeypatch.setattr(phrases, "CHUNK_BYTES", 2000)
        monkeypatch.setattr(phrases, "RANGE_CHARS", 5000)
        monkeypatch.setattr(phrases, "HELD_RUNS", 50)
    odd = [(None, "New York. New York! new\tyork" * 3), ("en", "\x01 a\x01 b"), ("xx", "a a a a a a"), ("yy", " ")]
    table = [(r["lang"], r["text"]) for r in docs.collect()] + odd
    df = spark.createDataFrame([(*r, "n", 1) for r in table], "lang string, text string, phrase string, count int")
    found = defaultdict(list)
    for r in phrases.collocations(df.repartition(3), top=40, least=3).orderBy("lang", "rank").collect():
        found[r["lang"]].append(tuple(r)[1:])
    assert found == brute_force(table, 3, 40)


def test_no_texts(spark):
    df = spark.createDataFrame([("en", None)], "lang string, text string")
    assert phrases.collocations(df).count() == 0
    assert phrases.collocations(df.where("false")).count() == 0
