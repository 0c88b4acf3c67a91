"""Mixing, sharding, web pages, and the whole pipeline."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from shoplake.llm import html_blocks, mixing, shards
from tests.llm.conftest import made_up_text


def test_targets_and_taken_words(docs):
    found = mixing.mix_sources(docs, ["doc_id", "source"]).collect()
    sizes = defaultdict(int)
    for r in found:
        sizes[r["source"]] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        level = left / sum(w for s, w in weights.items() if s not in full)
        over = [s for s in order if s not in full and level * weights[s] > 2 * sizes[s]]
        if not over:
            break
        full |= {s: 2 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(full.values())
    for s in order:
        mine = [r for r in found if r["source"] == s]
        target = full.get(s, level * weights[s])
        assert all(r["target"] == pytest.approx(target) and r["source_size"] == sizes[s] for r in mine)
        taken = sum(r["size"] * r["repeats"] for r in mine)
        assert abs(taken - target) <= max(r["size"] for r in mine) / 2 + 1
    again = mixing.mix_sources(docs.repartition(3), ["doc_id", "source"]).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(4000).selectExpr("id as doc_id", "'x' as slot", "id as row")
    found = shards.assign_shards(keys, "doc_id", 8).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 8 and all(400 < len(s) < 600 for s in slots.values())
    assert 350 < sum(r["grown_shard"] == 8 for r in found) < 550


def test_main_text_of_unseen_layouts(spark):
    """The pages are made up: some in an article element, others in other containers."""
    rng = random.Random(1)

    def page(i: int, home: str) -> tuple:
        parts = [made_up_text(rng, 30).replace("\n", " ") for _ in range(4)]
        tag = home.split()[0]
        body = "".join(f"<p>{p} &amp;\n<b>more</b></p>" for p in parts)
        html = (
            f"<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=/>Home</a>"
            f"</li><li><a href=/>News</a></li></ul></nav><{home}>{body}</{tag}>"
            f"<div class='comments'><p>{made_up_text(rng, 12)}</p></div><footer>&copy; somebody</footer>"
        )
        return i, html, "\n".join(" ".join(f"{p} & more".split()) for p in parts)

    table = [page(i, "article" if i % 5 else 'div class="content"') for i in range(200)]
    pages = spark.createDataFrame([(i, h, w) for i, h, w in table], "page_id long, html string, want string")
    odd = spark.createDataFrame([(-1, None, ""), (-2, "", ""), (-3, "<", "")], pages.schema)
    found = html_blocks.extract_main_text(pages.unionByName(odd)).collect()
    assert len(found) == 203
    assert sum(r["text"] == r["want"] for r in found if r["page_id"] >= 0) >= 190
    assert all(r["text"] == "" for r in found if r["page_id"] in (-1, -2))


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline(spark, docs, tmp_path, empty):
    own = docs.select("doc_id", "text", "lang", "source", "n_chars")
    (own.limit(0) if empty else own).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "ids", "text"} <= set(out.columns)
    texts = [r["text"] for r in out.collect()]
    assert (not texts) if empty else (texts and not any("@" in t for t in texts))
