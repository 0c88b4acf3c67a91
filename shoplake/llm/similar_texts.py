"""Joining texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

Texts meet along chosen paths: each run picks one shingle of every text with a
random order that all texts share (the least in that order), so texts that
have most shingles in common mostly pick the same one. Texts with the same
pick share a bucket; a bucket with too many texts is split again by further
picks. Each run misses a pair of similarity 0.8 with a chance of 0.2, so after
RUNS runs about one such pair in 400,000 is missed, and fewer above.

Inside small buckets all texts are compared by short signatures, which rules
out texts that only share a passage. What is left falls into loosely connected
groups, within which the exact similarity of every two texts is computed from
their whole shingle sets, in blocks of bounded size. Only counts of links and
one link per text leave a block, never all pairs. Equal texts are one text
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.groups import connected_components, local_roots, map_groups
from shoplake.llm.text import bind, words
from shoplake.session import materialize, ship_package

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RUNS = 8
#: Picks that make up a signature, the first RUNS of which lead to buckets.
PICKS = 24
#: Equal picks from which two texts are compared exactly (0.8 gives 19 of 24 on average).
MIN_EQUAL_PICKS = 10
#: Texts in a bucket beyond which it is split, the picks it is split by, and how many times.
BUCKET_TEXTS, SPLITS, DEPTH = 1000, 3, 3
#: Shingles and texts in one block, about. Two blocks that meet hold a few matrices of texts by texts.
BLOCK_SHINGLES, BLOCK_TEXTS = 200_000, 1000


def shingles(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """The distinct hashes of the text's runs of ``n`` words; none for a text with fewer."""
    windows = bind(
        F.transform(words(text), lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + j) for j in range(1, n)]),
        ),
    )
    return F.array_distinct(windows)


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's least shingle in PICKS random orders."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, PICKS, dtype=np.uint64) * 2 + 1
    for batch in batches:
        column = batch.column(1)
        ends = column.offsets.to_numpy()
        sets = column.values.to_numpy()[ends[0] : ends[-1]].view(np.uint64)
        starts = (ends[:-1] - ends[0]).astype(np.int64)
        picks = np.empty((batch.num_rows, PICKS), np.int64)
        for k, factor in enumerate(factors):
            order = sets * factor
            order ^= order >> np.uint64(32)
            picks[:, k] = np.minimum.reduceat(order * factor, starts).view(np.int64)
        rows = pa.ListArray.from_arrays(
            pa.array(np.arange(0, picks.size + 1, PICKS, dtype=np.int32)), pa.array(picks.ravel())
        )
        sizes = pa.array(np.diff(ends).astype(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, rows], ["id", "size", "picks"])


def _plausible(bucket: pd.DataFrame) -> pd.DataFrame | None:
    """Each text of a bucket with the first one that it is connected with by like signatures."""
    marks = np.stack(bucket["marks"].to_numpy())
    equal = np.zeros((len(marks), len(marks)), np.uint8)
    for column in marks.T:
        equal += column[:, None] == column[None, :]
    roots = local_roots(equal >= MIN_EQUAL_PICKS)
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    if not len(linked):
        return None
    ids = bucket["id"].to_numpy()
    return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]})


def plausible_links(picked: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all texts whose signatures are alike."""
    # 32 bits of a pick tell texts apart within a bucket; paths use all 64.
    marks = F.transform("picks", lambda p: F.shiftright(p, 32).cast("int"))
    rows = picked.select(
        "id", marks.alias("marks"), F.posexplode(F.slice("picks", 1, RUNS)).alias("run", "pick")
    ).select("id", "marks", "run", F.xxhash64("run", "pick").alias("path"))
    links = []
    for depth in range(DEPTH + 1):
        large = materialize(
            rows.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
            .where(F.col("n") > BUCKET_TEXTS).select("path", "least"),
            "large-buckets",
        )
        if large.isEmpty():
            links.append(map_groups(rows, "path", _plausible, "a string, b string"))
            break
        small = rows.join(large, "path", "left_anti")
        links.append(map_groups(small, "path", _plausible, "a string, b string"))
        rows = rows.join(large, "path")
        if depth == 0:
            # Later splits start from these texts, not from all.
            rows = materialize(rows, "texts-of-large-buckets")
        if depth == DEPTH:
            # Texts that agreed in so many picks are alike; they need no comparison here.
            links.append(rows.select(F.col("id").alias("a"), F.col("least").alias("b")))
            break
        further = F.array(
            *[
                F.xxhash64("path", F.get("marks", (F.col("run") + RUNS + depth * SPLITS + i) % PICKS))
                for i in range(SPLITS)
            ]
        )
        rows = rows.select("id", "marks", "run", F.explode(further).alias("path")).distinct()
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out


def _exact(group: pd.DataFrame) -> pd.DataFrame | None:
    """The number of links of each text of a block, or between two blocks, and one link each."""
    group = group.drop_duplicates("id")
    sets, blocks = group["shingles"].to_numpy(), group["block"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column) > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[i:j], column[i:j] - start] = 1
        common += part @ part.T
    similar = np.empty(common.shape, bool)
    for i, shared_with in enumerate(common):
        similar[i] = shared_with >= MIN_SIMILARITY * (sizes[i] + sizes - shared_with) - 1e-3
    np.fill_diagonal(similar, False)
    if not group["within"].iloc[0]:
        similar &= blocks[:, None] != blocks[None, :]
    counts = similar.sum(axis=1)
    linked = np.flatnonzero(counts)
    if not len(linked):
        return None
    ids = group["id"].to_numpy()
    return pd.DataFrame(
        {"id": ids[linked], "links": counts[linked], "root": ids[local_roots(similar)[linked]]}
    )


def meetings(sets: DataFrame) -> DataFrame:
    """The texts of each block, and of every two blocks of a group, under one ``meeting`` each.

    ``sets``: id, shingles, root (of its loosely connected group), group_size (in shingles) and
    group_texts. Both bound a block, as many short texts have few shingles.
    """
    blocks = F.greatest(
        F.floor(F.col("group_size") / BLOCK_SHINGLES), F.floor(F.col("group_texts") / BLOCK_TEXTS)
    ).cast("int") + 1
    dealt = sets.select(
        "id", "shingles", "root", blocks.alias("blocks"), F.pmod(F.hash("id"), blocks).alias("block")
    )
    # A block meets itself and every other block of its group once.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(
        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
        (F.col("block") == F.col("other")).alias("within"),
        "id",
        "block",
        "shingles",
    )


def exact_links(sets: DataFrame) -> DataFrame:
    """(``id``, ``links``, ``root``) per text and block in which it has links; ``sets`` as in meetings."""
    return map_groups(meetings(sets), "meeting", _exact, "id string, links long, root string")


def similar_texts(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with ``class_id`` and ``n_links``.

    ``n_links`` is the number of other texts that are similar to the row's text. Rows have the same
    ``class_id`` if their texts are equal or connected by links. A text with fewer than five words
    is similar to equal texts only; a NULL text counts as empty.
    """
    ship_package(docs.sparkSession)
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.col(f"`{key}`").alias("key"),
        F.md5(whole.cast("binary")).alias("id"),
        whole.alias("text"),
    )
    sets = row.select("id", shingles(F.col("text")).alias("shingles")).where(F.size("shingles") > 0)
    picked = sets.mapInArrow(_pick, "id string, size long, picks array<long>")
    picked = materialize(picked.dropDuplicates(["id"]), "picks")
    loose = connected_components(plausible_links(picked)).withColumnRenamed("node", "id")
    loose = loose.join(picked.select("id", "size"), "id")
    sizes = loose.groupBy("root").agg(
        F.sum("size").alias("group_size"), F.count(F.lit(1)).alias("group_texts")
    )
    loose = loose.join(sizes, "root")
    # Of equal texts, the one with the least key brings the shingles.
    bearers = row.groupBy("id").agg(F.min("key").alias("key")).join(loose, "id")
    joined = row.select("id", "key", "text").join(
        bearers.withColumnRenamed("key", "bearer").withColumnRenamed("id", "of"),
        (F.col("id") == F.col("of")) & F.col("key").eqNullSafe(F.col("bearer")),
    )
    candidates = joined.select("id", shingles(F.col("text")).alias("shingles"), "root", "group_size", "group_texts")
    found = materialize(exact_links(candidates), "links")
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = materialize(
        classes.select(F.col("node").alias("id"), "root").join(counts, "id"), "classes"
    )
    return row.select("row", "id").join(linked, "id", "left").select(
        "row.*",
        F.coalesce("root", "id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, without all but the one with the least key of each class."""
    placed = materialize(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "placed-documents",
    )
    texts = placed.select(
        "place", F.col(f"row.`{key}`").alias("key"), F.col(f"row.`{text}`").alias("text")
    )
    classed = similar_texts(texts, ["place", "key"], "key", "text")
    first = classed.groupBy("class_id").agg(F.min(F.struct("key", "place")).alias("first"))
    return placed.join(first.select("first.place"), "place").select("row.*")
