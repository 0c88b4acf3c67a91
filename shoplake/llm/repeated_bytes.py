"""Removing every byte that lies in a 400-byte string that also starts elsewhere.

The strings of all texts are sorted bucket by bucket. A string's bucket is the
least hash of the 128-byte pieces inside it: equal strings are sure to share
it, wherever they stand, and neighbouring strings mostly share it too, so a
bucket holds short stretches of text and not single strings. That least piece
is the string's cover sample: a sample that the content itself aligns, so that
two equal strings always meet at the same offset from it. Buckets that occur
once in the corpus cannot hold a repeat and are left out; of the others, a
task sorts some at a time, each within bounded memory, by 64-bit ranks of the
whole strings. The strings of a bucket too large for that are dealt over all
tasks by their ranks and sorted there, so that equal ones are neighbours.

Equal texts are compared once: with a second copy, all of a text of 400 bytes
or more goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize, ship_package

LENGTH = 400
PIECE = 128
#: String starts looked at in one go, in a text or in a bucket.
BLOCK = 1 << 20
#: String starts in a bucket beyond which its strings are dealt by rank.
BUCKET_STARTS = BLOCK


@lru_cache(maxsize=1)
def _numbers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value; the powers of an odd base and of its inverse."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 1 << 64)
    n = 2 * BLOCK + LENGTH
    powers = [np.full(n, b, np.uint64) for b in (base, inverse)]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return values, *powers


def ranks(raw: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit number for each string of ``length`` bytes in ``raw``, equal for equal strings."""
    values, powers, inverse = _numbers()
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * powers[: len(raw)], out=sums[1:])
    found = (sums[length:] - sums[:-length]) * inverse[: len(raw) - length + 1]
    found ^= found >> np.uint64(31)
    return found * np.uint64(0xBF58476D1CE4E5B9) ^ found >> np.uint64(29)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def stretches(raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first starts, last starts, buckets, buckets met twice) of the strings in ``raw``.

    A stretch is a run of neighbouring starts in one bucket. Long texts come in several parts.
    """
    for at in range(0, len(raw) - LENGTH + 1, BLOCK):
        part = ranks(raw[at : at + BLOCK + LENGTH - 1], PIECE)
        least = _least(part, LENGTH - PIECE + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], len(least)) - 1
        small, n = np.unique(part[part <= least.max()], return_counts=True)
        buckets = least[first]
        twice = buckets[np.isin(buckets, small[n > 1])]
        yield at + first, at + last, buckets.view(np.int64), twice.view(np.int64)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The buckets of each text and their string starts; one that may hold a repeat comes twice."""
    for batch in batches:
        found, sizes = [], []
        for raw in batch.column(1):
            parts = list(stretches(np.frombuffer(raw.as_buffer(), np.uint8)))
            found.append(np.concatenate([x for p in parts for x in p[2:]]))
            sizes.append(np.concatenate([x for p in parts for x in (p[1] - p[0] + 1, 0 * p[3])]))
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (found, sizes)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["id", "bucket", "starts"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of text that lie in the buckets wanted of each text."""
    for batch in batches:
        for i in range(batch.num_rows):
            raw = batch.column(1)[i].as_buffer()
            codes, wanted = np.frombuffer(raw, np.uint8), batch.column(2)[i].values.to_numpy()
            for first, last, buckets, _ in stretches(codes):
                keep = np.flatnonzero(np.isin(buckets, wanted))
                spans = zip(first[keep].tolist(), last[keep].tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(buckets[keep]),
                        pa.repeat(batch.column(0)[i], len(keep)),
                        pa.array(first[keep]),
                        pa.array([raw[a : b + LENGTH].to_pybytes() for a, b in spans], pa.binary()),
                    ],
                    ["bucket", "id", "first", "bytes"],
                )


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rank and place of every string in the buckets wanted of each text."""
    for batch in batches:
        for i in range(batch.num_rows):
            codes = np.frombuffer(batch.column(1)[i].as_buffer(), np.uint8)
            wanted = batch.column(2)[i].values.to_numpy()
            for first, last, buckets, _ in stretches(codes):
                keep = np.flatnonzero(np.isin(buckets, wanted))
                if not len(keep):
                    continue
                spans = list(zip(first[keep].tolist(), last[keep].tolist(), strict=True))
                found = np.concatenate([ranks(codes[a : b + LENGTH], LENGTH) for a, b in spans])
                at = np.concatenate([np.arange(a, b + 1) for a, b in spans])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.repeat(batch.column(0)[i], len(at)), pa.array(at)],
                    ["rank", "id", "at"],
                )


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, from, to) of the strings whose rank occurs again; rows come sorted by rank.

    Only the last row waits for the next batch, however often a rank occurs.
    """

    def spans(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        at = rows["at"].to_numpy()
        yield from pa.table({"id": rows["id"], "from": at, "to": at + LENGTH}).to_batches()

    held, again = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        found = rows["rank"].to_numpy()
        same = found[1:] == found[:-1]
        repeated = np.append(again, same) | np.append(same, False)
        held, again = rows.slice(len(rows) - 1), bool(repeated[-1])
        repeated[-1] = False
        yield from spans(rows.filter(pa.array(repeated)))
    if again:
        yield from spans(held)


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated strings of whole buckets: (id, from, to) of the bytes they cover.

    Rows come sorted by bucket; as many buckets are taken together as fit into a block.
    """
    held: list[tuple[int, str, int, bytes]] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size > BLOCK and held[-1][0] != row[0]:
                yield _repeats(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3]) - LENGTH + 1
    if held:
        yield _repeats(held)


def _repeats(rows: list[tuple[int, str, int, bytes]]) -> pa.RecordBatch:
    found = np.concatenate([ranks(np.frombuffer(r[3], np.uint8), LENGTH) for r in rows])
    order = np.argsort(found)
    same = found[order[1:]] == found[order[:-1]]
    repeated = np.zeros(len(found), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    sizes = np.array([len(r[3]) - LENGTH + 1 for r in rows])
    row = np.repeat(np.arange(len(rows)), sizes)
    start = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, of = start[repeated], row[repeated]
    new = np.append(True, (of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1))[: len(at)]
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(at))[: len(heads)] - 1
    firsts = np.array([r[2] for r in rows], np.int64)[of[heads]]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([rows[i][1] for i in of[heads]], pa.string()),
            pa.array(firsts + at[heads]),
            pa.array(firsts + at[tails] + LENGTH),
        ],
        ["id", "from", "to"],
    )


def _remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join a text's spans and take them out."""
    for frame in frames:
        out = []
        for i, raw, starts, ends in zip(frame["id"], frame["raw"], frame["starts"], frame["ends"], strict=True):
            kept, at, spans = [], 0, []
            for a, b in sorted(zip(starts, ends, strict=True)):
                if spans and a <= at:
                    spans[-1][1] = at = max(at, b)
                    continue
                kept.append(raw[at:a])
                spans.append([a, b])
                at = b
            kept.append(raw[at:])
            # A span that grew later has bytes in no piece kept, as pieces start where spans end.
            left = b"".join(kept)
            out.append((i, len(raw) - len(left), len(spans), hashlib.sha256(left).hexdigest(), left))
        yield pd.DataFrame(out, columns=["id", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with what is left of its text.

    ``n_bytes``, ``n_removed`` and ``n_spans`` count the text's UTF-8 bytes, those removed and the
    runs they form; ``kept_sha256`` is the digest of the rest, and ``kept`` the rest itself where
    something but not all was removed (else NULL). A NULL text counts as empty. Texts are told apart
    by their MD5.
    """
    ship_package(docs.sparkSession)
    raw = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.col(f"`{key}`").alias("key"),
        F.md5(raw).alias("id"),
        raw.alias("raw"),
    )
    long = rows.where(F.octet_length("raw") >= LENGTH)
    copies = materialize(
        long.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("bearer")), "copies"
    )
    buckets = materialize(
        long.select("id", "raw").mapInArrow(_buckets, "id string, bucket array<long>, starts array<long>").dropDuplicates(["id"]),
        "buckets",
    ).select("id", F.inline(F.arrays_zip("bucket", "starts")))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("starts").alias("all_starts"))
    shared = shared.where("n > 1").select("bucket", (F.col("all_starts") > BUCKET_STARTS).alias("is_large"))
    wanted = buckets.join(shared, "bucket").groupBy("id").agg(
        F.collect_set(F.when(~F.col("is_large"), F.col("bucket"))).alias("buckets"),
        F.collect_set(F.when(F.col("is_large"), F.col("bucket"))).alias("large"),
    )
    bearers = wanted.join(copies, "id").select(F.col("id").alias("of"), "bearer", "buckets", "large")
    texts = materialize(
        long.join(bearers, (F.col("id") == F.col("of")) & F.col("key").eqNullSafe(F.col("bearer")))
        .select("id", "raw", "buckets", "large"),
        "texts-with-shared-buckets",
    )
    of_large = (
        texts.where(F.size("large") > 0)
        .select("id", "raw", "large")
        .mapInArrow(_rank, "rank long, id string, at long")
        .repartition("rank")
        .sortWithinPartitions("rank")
        .mapInArrow(_equal_neighbours, "id string, from long, to long")
    )
    spans = (
        texts.where(F.size("buckets") > 0)
        .select("id", "raw", "buckets")
        .mapInArrow(_cut, "bucket long, id string, first long, bytes binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_sort_buckets, "id string, from long, to long")
        .unionByName(of_large)
        .groupBy("id")
        .agg(F.collect_list("from").alias("starts"), F.collect_list("to").alias("ends"))
    )
    partly = materialize(
        texts.join(spans, "id").select("id", "raw", "starts", "ends").mapInPandas(
            _remove, "id string, n_removed long, n_spans long, kept_sha256 string, kept binary"
        ),
        "texts-without-repeats",
    )
    left = copies.join(partly, "id", "left").where("n > 1 or n_removed is not null")
    size = F.octet_length("raw").cast("long")
    whole = rows.select("row", "id", size.alias("n_bytes"), F.sha2("raw", 256).alias("sha256"))
    every = F.coalesce(F.col("n") > 1, F.lit(False))
    return whole.join(left, "id", "left").select(
        "row.*",
        "n_bytes",
        F.when(every, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(every, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(every, F.sha2(F.lit(b""), 256))
        .otherwise(F.coalesce("kept_sha256", "sha256"))
        .alias("kept_sha256"),
        F.when(~every, F.col("kept")).alias("kept"),
    )
