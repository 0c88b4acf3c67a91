"""Near copies of texts: word shingles with a Jaccard similarity of 0.8 or more, found by short signatures.

A signature holds 16 bits of the least shingle in each of POSITIONS random orders, so similar texts have
most positions in common. It is cut into chunks. Two signatures that differ in at most DISTANCE positions
differ in at most one position of some chunk (pigeonhole), so every text is listed under each chunk with
one position left out, and such texts meet there for certain. A similar pair differs in more positions
with a chance of about 1 in 3,000 at a similarity of exactly 0.8, and mostly meets all the same.

Texts that met and whose signatures are close form loose groups. Whole shingle sets then decide. In a
large group all texts are compared with the most typical one first, which settles near copies in
proportion to their number; only texts that it does not settle are compared with the whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.groups import connected_components, local_roots, map_groups
from shoplake.llm.text import number_words
from shoplake.session import materialize, ship_package

MIN_PERCENT = 80
CHUNKS, CHUNK_POSITIONS = 6, 4
POSITIONS = CHUNKS * CHUNK_POSITIONS
#: Two signatures this far apart still have a chunk with one difference at most.
DISTANCE = 2 * CHUNKS - 1
#: Texts that meet beyond which they are split by further positions, by how many, and how often.
MEETING_TEXTS, SPLITS, DEPTH = 1000, 3, 2
#: Texts and shingles in one block of exact comparisons, about.
BLOCK_TEXTS, BLOCK_SHINGLES = 400, 200_000
CHUNK_BYTES = 4_000_000

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_PLAIN = bytes.maketrans(b"\t\n\x0b\x0c\r" + _UPPER, b" " * 5 + _UPPER.lower())
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_ORDERS = np.random.default_rng(13).integers(1, 1 << 63, POSITIONS, dtype=np.uint64) * 2 + 1


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct hashes of all two-word shingles, text after text; their number for each text).

    Case from A to Z does not count. A single word is a shingle of its own.
    """
    words, numbers = number_words(texts, _PLAIN)
    hashes = [int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "big") for w in words.to_pylist()]
    ends = np.flatnonzero(numbers == 0)
    lengths = np.diff(ends, prepend=-1) - 1
    word = np.array([0, *hashes], np.uint64)[numbers]
    text = np.repeat(np.arange(len(texts)), lengths + 1)
    first = numbers > 0
    # The last word of a text begins no shingle, unless it is the only one.
    first[ends[lengths > 1] - 1] = False
    at = np.flatnonzero(first)
    pair = word[at] * _MIX[0] + word[at + 1]
    for factor in _MIX[1:]:
        pair = (pair ^ (pair >> np.uint64(31))) * factor
    text = text[at]
    order = np.lexsort((pair, text))
    pair, text = pair[order], text[order]
    new = np.append(True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])) if len(pair) else np.zeros(0, bool)
    return pair[new], np.bincount(text[new], minlength=len(texts))


def signatures(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text POSITIONS numbers of 16 bits; all 0 without shingles."""
    found = np.zeros((len(sizes), POSITIONS), np.int16)
    some = np.flatnonzero(sizes)
    if len(some):
        starts = (np.cumsum(sizes) - sizes)[some]
        for k, factor in enumerate(_ORDERS):
            found[some, k] = (np.minimum.reduceat(sets * factor, starts) & np.uint64(0xFFFF)).astype(np.int16)
    return found


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """(the other columns, shingles, sizes) of some rows at a time; the last column holds the texts."""
    for batch in batches:
        sizes = np.array([len(t.as_buffer()) for t in batch.columns[-1]], np.int64)
        piece = np.cumsum(sizes) // CHUNK_BYTES
        for at in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(piece)) + 1):
            if len(at):
                part = batch.slice(at[0], len(at))
                yield part.columns[:-1], *shingle_sets(part.columns[-1].to_pylist())


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of shingles and signature in place of the text."""
    for columns, sets, sizes in _read(batches):
        marks = _lists(signatures(sets, sizes).ravel(), np.full(len(sizes), POSITIONS))
        names = ["row", "key", "place", "id", "size", "marks"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes.astype(np.int64)), marks], names)


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles in place of the text."""
    for columns, sets, sizes in _read(batches):
        names = ["id", "root", "blocks", "typical", "block", "shingles"]
        yield pa.RecordBatch.from_arrays([*columns, _lists(sets.view(np.int64), sizes)], names)


def _close(bucket: pd.DataFrame) -> pd.DataFrame | None:
    """Each text of a bucket with the first one that it is connected with by close signatures."""
    marks = np.stack(bucket["marks"].to_numpy())
    equal = np.zeros((len(marks), len(marks)), np.uint8)
    for column in marks.T:
        equal += column[:, None] == column[None, :]
    return _links(bucket["id"].to_numpy(), equal >= POSITIONS - DISTANCE)


def _links(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame | None:
    roots = local_roots(linked)
    tied = np.flatnonzero(roots != np.arange(len(roots)))
    return pd.DataFrame({"a": ids[tied], "b": ids[roots[tied]]}) if len(tied) else None


def close_links(texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all texts (id, marks) whose signatures are close."""
    keys = []
    for chunk in range(CHUNKS):
        at = range(chunk * CHUNK_POSITIONS, (chunk + 1) * CHUNK_POSITIONS)
        keys += [F.xxhash64(F.lit(out), *[F.get("marks", F.lit(i)) for i in at if i != out]) for out in at]
    rows = texts.select("id", "marks", F.posexplode(F.array(*keys)).alias("listing", "path"))
    links = None
    for depth in range(DEPTH + 1):
        crowded = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
        crowded = materialize(crowded.where(F.col("n") > MEETING_TEXTS).select("path", "least"), "crowded")
        none = crowded.isEmpty()
        small = rows if none else rows.join(crowded, "path", "left_anti")
        met = map_groups(small.select("id", "marks", "path"), "path", _close, "a string, b string")
        links = met if links is None else links.unionByName(met)
        if none:
            return links
        rows = materialize(rows.join(crowded, "path"), "crowded-texts")
        if depth < DEPTH:
            # Further positions, from chunks other than the one that led here.
            further = [
                F.get("marks", (F.col("listing") + (1 + depth * SPLITS + i) * CHUNK_POSITIONS + depth) % POSITIONS)
                for i in range(SPLITS)
            ]
            split = F.array(*[F.xxhash64("path", F.lit(i), m) for i, m in enumerate(further)])
            rows = rows.select("id", "marks", "listing", F.explode(split).alias("path"))
    # So many texts that agree in so many positions are alike; their whole sets are compared below.
    return links.unionByName(rows.select(F.col("id").alias("a"), F.col("least").alias("b")))


def _similar(group: pd.DataFrame) -> pd.DataFrame | None:
    """Each text of a block with the first one that it is connected with by similar shingle sets."""
    group = group.drop_duplicates("id")
    sets = group["shingles"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, len(values), width):
        i, j = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[i:j], column[i:j] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return _links(group["id"].to_numpy(), 100 * common >= MIN_PERCENT * union)


def _compared(rows: DataFrame, *meeting: str) -> DataFrame:
    rows = rows.select(F.xxhash64(*meeting).alias("meeting"), "id", "shingles")
    return materialize(map_groups(rows, "meeting", _similar, "a string, b string"), "similar")


def _blocks(sizes: str, texts: str):
    return F.greatest(F.floor(F.col(sizes) / BLOCK_SHINGLES), F.floor(F.col(texts) / BLOCK_TEXTS)).cast("int") + 1


def typical_texts(members: DataFrame) -> DataFrame:
    """(root, typical): of each group the text that agrees with the group's most common marks best."""
    votes = members.select("root", F.posexplode("marks").alias("position", "mark")).groupBy("root", "position", "mark").count()
    common = votes.groupBy("root", "position").agg(F.max(F.struct("count", "mark"))["mark"].alias("mark"))
    common = common.groupBy("root").agg(F.array_sort(F.collect_list(F.struct("position", "mark"))).alias("common"))
    agreed = F.size(F.filter(F.zip_with("marks", "common", lambda m, c: m == c["mark"]), lambda same: same))
    best = members.join(common, "root").groupBy("root").agg(F.max(F.struct(agreed.alias("agreed"), "id"))["id"].alias("typical"))
    return best


def similar_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect all texts of a loose group whose shingle sets are similar.

    ``members``: id, root, marks, size, text_id, key; ``texts``: text_id, key, text. Rows that are equal
    in both of the latter hold the same text.
    """
    groups = members.groupBy("root").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("texts"))
    groups = groups.select("root", _blocks("size", "texts").alias("blocks"))
    large = materialize(members.join(groups.where("blocks > 1"), "root"), "large-groups")
    typical = typical_texts(large)
    placed = members.select("id", "root", "text_id", "key").join(groups, "root").join(typical, "root", "left")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = placed.select("id", "root", "blocks", "typical", own.alias("block"), F.col("text_id").alias("of"), F.col("key").alias("bearer"))
    placed = texts.join(placed, (F.col("text_id") == F.col("of")) & F.col("key").eqNullSafe(F.col("bearer")))
    placed = placed.select("id", "root", "blocks", "typical", "block", "text")
    schema = "id string, root string, blocks int, typical string, block int, shingles array<long>"
    placed = materialize(placed.mapInArrow(_with_shingles, schema), "sets-of-groups")
    everywhere = F.when(F.col("id") == F.col("typical"), F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = placed.withColumn("block", F.explode(F.coalesce(everywhere, F.array("block"))))
    links = _compared(dealt, "root", "block")
    if large.isEmpty():
        return links
    # What the typical text of a large group does not settle meets the whole group.
    classes = connected_components(links).select(F.col("node").alias("id"), F.col("root").alias("class"))
    known = large.select("id", "root", "size").join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    settled = known.join(typical, "root").where("id = typical").select("root", F.col("class").alias("settled"))
    rest = materialize(known.join(settled, "root").where("class <> settled").select("id", "root", "size"), "unsettled")
    if rest.isEmpty():
        return links
    parts = rest.groupBy("root").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("texts"))
    parts = parts.select("root", _blocks("size", "texts").alias("parts"))
    whole = placed.join(parts, "root")
    one = whole.join(rest.select("id"), "id", "left_semi").select(
        "id", "root", "shingles", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int").alias("part"),
    )
    other = whole.select("id", "root", "shingles", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return links.unionByName(_compared(one.unionByName(other), "root", "block", "part"))


def near_copies(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``keep`` of every row, with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least key that a row is connected with by similar texts, its own included,
    and ``kept`` is true where that is the row's own key. A text without words is similar to none, not
    even to its equals; a NULL text counts as such. Rows without a key are kept only when nothing with a
    key is connected with them.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.col(f"`{key}`").alias("key"),
        F.monotonically_increasing_id().cast("string").alias("place"),
        F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text"),
    ).select("row", "key", "place", F.md5("text").alias("id"), "text")
    schema = T.StructType(
        rows.schema.fields[:4]
        + [
            T.StructField("size", T.LongType()),
            T.StructField("marks", T.ArrayType(T.ShortType())),
        ]
    )
    marked = materialize(rows.mapInArrow(_mark, schema), "marked-texts")
    # Equal texts are one text from here on.
    texts = marked.where("size > 0").groupBy("id").agg(
        F.min(F.struct("place", "marks", "size")).alias("first"), F.min("key").alias("key")
    )
    texts = texts.select("first.place", F.col("id").alias("text_id"), "key", "first.marks", "first.size")
    texts = materialize(texts.withColumnRenamed("place", "id"), "texts")
    loose = connected_components(close_links(texts.select("id", "marks"))).withColumnRenamed("node", "id")
    members = materialize(loose.join(texts, "id"), "members")
    links = similar_links(members, rows.select(F.col("id").alias("text_id"), "key", "text"))
    classes = connected_components(links).select(F.col("node").alias("id"), "root")
    placed = texts.select("text_id", "key", "id").join(classes, "id", "left").withColumn("root", F.coalesce("root", "id"))
    least = placed.groupBy("root").agg(F.min("key").alias("component_id"))
    placed = placed.join(least, "root").select(F.col("text_id").alias("id"), "component_id")
    found = marked.select("row", "key", "id", "size").join(placed, "id", "left")
    component = F.coalesce("component_id", "key")
    return found.select(
        "row.*", F.col("size").alias("n_shingles"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )
