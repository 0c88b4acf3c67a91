"""Scoring texts with a probabilistic suffix tree over words.

The tree's contexts are runs of words of any length; the start of a text counts as
a word. A context remembers a next word only if the word follows it so often that
the shorter context's prediction clearly diverges; contexts without such a word
add nothing and are not part of the tree. A word is scored in the longest
context that its predecessors form; what a context does not remember, it leaves
to the next shorter one, down to smoothed single-word counts, so that the
probabilities of all next words sum to one.

What counts is how often a run occurs and how many bits remembering it saves: absolute
numbers, the same for a corpus of any size, so the tree grows with the corpus. Contexts
lengthen word by word, one pass over the corpus each, for as long as the last length
shortened the training text by a thousandth or more. Beyond that, only long copies
tell contexts apart.

The logarithm of a text's probability is a sum over the runs in it: a remembered
transition raises its word's chance over that in the shorter context by a fixed
factor, and a context lowers whatever follows by the share that it leaves. So the
tree is a table of runs and their weights, and a text is scored by looking up its
runs. Those above a fixed share of all tokens are looked up in memory (a share of
p bounds their number by 1/p for each length); the rest, most of a large tree, where the
tree's part of the same bucket of hashes is.

Words are hashed anew in each pass over the texts, which costs less than to keep their
hashes. Runs travel in arrays, one for each bucket that a slice of the corpus has runs of.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import WHITE_SPACE
from shoplake.session import discard, materialize, ship_package

#: Runs with this share of all tokens are looked up in memory: 5 million of each length at most.
MEMORY_SHARE = 2e-7
#: A run that occurs less often is neither a context nor a transition.
MIN_COUNT = 4
#: Bits by which remembering a transition must shorten the training text.
MIN_GAIN = 24.0
#: The share of its bits by which a length must shorten the training text for a longer one to be tried.
LENGTH_GAIN = 0.001
DISCOUNT = 0.5
#: Bytes of whole texts looked at in one go.
SLICE_BYTES = 6_000_000
#: Tokens of the corpus for each bucket of runs, at least.
BUCKET_TOKENS = 1 << 18
#: Marks of runs take 2 ** 29 bits (64 MB) at most.
MARK_BITS = 29


_PLAIN = bytes.maketrans(
    (string.ascii_uppercase + WHITE_SPACE).encode(), (string.ascii_lowercase + " " * len(WHITE_SPACE)).encode()
)
#: What is left of eight bytes of which only the first 0 to 8 belong to a word.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Bytes of a word beyond which it is hashed by itself.
LONG_WORD = 64


def _longer(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The hash of a run, from those of the run without its last and without its first word."""
    mixed = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.view(np.uint64)
    mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (A-Z in lower case) and of each text's end; where each text's begin.

    The end is hashed like a line break, which is no word.
    """
    whole = b" " + b"".join([t.translate(_PLAIN) + b" \n " for t in texts])
    whole += b" " * (16 - len(whole) % 8)
    raw, eights = np.frombuffer(whole, np.uint8), np.frombuffer(whole, "<u8")
    blank = raw == 32
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    first, size = edges[::2], edges[1::2] - edges[::2]

    def piece(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The next eight bytes of words, or as many as are left."""
        cell, shift = at >> 3, (at & 7).astype(np.uint64) * np.uint64(8)
        taken = eights[cell] >> shift | eights[cell + 1] << np.uint64(8) << (np.uint64(56) - shift)
        return taken & _FIRST_BYTES[np.minimum(left, 8)]

    found = _longer(size, piece(first, size))
    for at in range(8, LONG_WORD, 8):
        more = np.flatnonzero(size > at)
        found[more] = _longer(found[more], piece(first[more] + at, size[more] - at))
    for i in np.flatnonzero(size > LONG_WORD):
        word = whole[first[i] : first[i] + size[i]]
        found[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little", signed=True)
    mixed = found.view(np.uint64)
    mixed ^= mixed >> np.uint64(32)
    ends = np.flatnonzero(raw[first] == 10)
    return found, np.append(0, ends[:-1] + 1)


#: The hash of an end, which also stands for the start of a text.
END = int(tokens([b""])[0][0])


def held_out(key: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training, by the checksum of its key (NULL: empty)."""
    digits = F.coalesce(key.cast("string"), F.lit("")).cast("binary")
    return F.crc32(digits) % folds == fold


@dataclass
class Lookup:
    """Hashes in ascending order, found by their first digits: about one begins with each choice of these."""

    keys: np.ndarray
    #: Where the hashes of each choice of first digits begin, and where the last ones end.
    heads: np.ndarray
    bits: int

    @staticmethod
    def of(keys: np.ndarray) -> Lookup:
        """``keys`` are unsigned and sorted."""
        bits = max(1, len(keys).bit_length())
        firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        return Lookup(keys, np.append(np.searchsorted(keys, firsts), len(keys)), bits)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The places of ``wanted`` among the keys, -1 where missing."""
        wanted = wanted.view(np.uint64)
        first = (wanted >> np.uint64(64 - self.bits)).astype(np.int64)
        at, stop = self.heads[first], self.heads[first + 1]
        found = np.full(len(wanted), -1)
        left = np.flatnonzero(at < stop)
        while len(left):
            same = self.keys[at[left]] == wanted[left]
            found[left[same]] = at[left[same]]
            left = left[~same]
            at[left] += 1
            left = left[at[left] < stop[left]]
        return found


@dataclass
class Marks:
    """Two bits for each member of a set of hashes, one named by its first digits and one by its last.

    All members are found. Others are found too, more of them the larger the set, so whoever asks
    looks them up exactly afterwards; the marks only spare most of that.
    """

    cells: np.ndarray
    bits: int

    def has(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        found = self._set(keys >> np.uint64(64 - self.bits))
        at = np.flatnonzero(found)
        found[at] = self._set(keys[at] & np.uint64((1 << self.bits) - 1))
        return found

    def _set(self, bit: np.ndarray) -> np.ndarray:
        return self.cells[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) != 0


def mark(keys: DataFrame, n: int) -> Marks:
    """Marks of the ``n`` hashes in the column ``run``."""
    bits = min(MARK_BITS, max(6, (12 * n).bit_length()))
    first, last = F.shiftrightunsigned("run", 64 - bits), F.col("run").bitwiseAND((1 << bits) - 1)
    found = (
        keys.select(F.explode(F.array(first, last)).alias("bit"))
        .groupBy(F.shiftrightunsigned("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("members"))
        .toArrow()
    )
    cells = np.zeros(1 << bits - 6, np.int64)
    cells[found["cell"].to_numpy()] = found["members"].to_numpy()
    return Marks(cells.view(np.uint64), bits)


def _runs(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """For each length from 1: the run up to the start, and up to each token.

    ``tokens`` are whole texts, each with its end, which also stands for the start of the next.
    """
    runs = np.append(END, tokens)
    while True:
        yield runs
        runs = np.append(0, _longer(runs[:-1], runs[1:]))


def _words_before(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many words of its text stand before each token, the start included."""
    return np.arange(len(tokens)) - np.repeat(starts, np.diff(np.append(starts, len(tokens)))) + 1


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows (from, to) of about SLICE_BYTES, their tokens, and where each row's tokens start."""
    texts = batch.column(column).to_pylist()
    ends = np.cumsum([0, *map(len, texts)])
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        yield row, to, *tokens(texts[row:to])
        row = to


def _heads(ordered: np.ndarray) -> np.ndarray:
    """Where each value of a sorted array begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def bucket_bits(total: int) -> int:
    """The number of first digits of a hash that name its bucket, in a corpus of ``total`` tokens."""
    return max(1, (total // BUCKET_TOKENS).bit_length())


def _deal(ordered: np.ndarray, bits: int, *columns: np.ndarray) -> list[pa.Array]:
    """The buckets of the hashes in ``ordered``, and for each bucket its part of every column, as bytes."""
    bucket = (ordered.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int32)
    heads = _heads(bucket)
    edges = np.append(heads, len(bucket))
    parts = [
        pa.Array.from_buffers(
            pa.binary(), len(heads), [None, pa.py_buffer((edges * c.itemsize).astype(np.int32)), pa.py_buffer(c)]
        )
        for c in columns
    ]
    return [pa.array(bucket[heads]), *parts]


def _joined(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, found, _ in _slices(batch, 0):
            ordered = np.sort(found)
            heads = _heads(ordered)
            n = np.diff(np.append(heads, len(ordered)))
            yield pa.RecordBatch.from_arrays([pa.array(ordered[heads]), pa.array(n)], ["run", "n"])


def _count_runs(marks: Callable[[], Marks], length: int, bits: int):
    """Counts of the runs one word longer than ``length`` whose two parts of that length are marked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = marks()
        for batch in batches:
            for _, _, found, starts in _slices(batch, 0):
                runs = next(islice(_runs(found), length - 1, None))
                frequent = known.has(runs)
                at = np.flatnonzero((_words_before(found, starts) >= length) & frequent[:-1] & frequent[1:])
                longer = _longer(runs[at], runs[at + 1]).view(np.uint64)
                order = np.argsort(longer)
                longer = longer[order]
                heads = _heads(longer)
                at = at[order[heads]]
                n = np.diff(np.append(heads, len(longer)))
                yield pa.RecordBatch.from_arrays(
                    _deal(longer[heads], bits, runs[at], runs[at + 1], n), ["bucket", "context", "suffix", "n"]
                )

    return count


def _add_counts(bucket: pa.Table) -> pa.Table:
    """The runs of a bucket that occur MIN_COUNT times or more."""
    context, suffix, n = (_joined(bucket[c]) for c in ("context", "suffix", "n"))
    run = _longer(context, suffix)
    order = np.argsort(run)
    heads = _heads(run[order])
    n = np.add.reduceat(n[order], heads)
    often = n >= MIN_COUNT
    at = order[heads[often]]
    return pa.table({"run": run[at], "context": context[at], "suffix": suffix[at], "n": n[often]})


@dataclass
class SuffixTree:
    """The tree as a table of runs: how often each occurs, and what it adds to the scores of a text.

    ``base`` is added to the score by word counts, ``weight`` to that by the tree, and ``known`` to
    the number of words seen in training. Every token starts from the chance of an unseen word.
    """

    total: int
    distinct: int
    #: The number of words in the longest run.
    length: int
    runs: DataFrame

    @property
    def unseen(self) -> float:
        return float(-np.log10(self.total + self.distinct + 1))

    def in_memory(self) -> Column:
        return F.col("n") >= MEMORY_SHARE * self.total


def _test_runs(training: DataFrame, known: DataFrame, n_known: int, length: int, bits: int) -> DataFrame:
    """The runs one word longer than ``known``, with what their contexts remember and leave."""
    shared = training.sparkSession.sparkContext.broadcast(mark(known, n_known))
    counted = (
        training.mapInArrow(
            _count_runs(lambda: shared.value, length, bits), "bucket int, context binary, suffix binary, n binary"
        )
        .groupBy("bucket")
        .applyInArrow(_add_counts, "run long, context long, suffix long, n long")
    )
    tested = materialize(
        counted.join(known.select(F.col("run").alias("context"), F.col("n").alias("context_n")), "context")
        .join(known.select(F.col("run").alias("suffix"), F.col("chance").alias("shorter")), "suffix")
        .withColumn("gain", F.col("n") * F.log2(F.col("n") / F.col("context_n") / F.col("shorter")))
        .withColumn("added", F.when(F.col("gain") > MIN_GAIN, (F.col("n") - DISCOUNT) / F.col("context_n")).otherwise(0.0)),
        "tested-runs",
    )
    left = tested.where("added > 0").groupBy("context").agg(F.greatest(1 - F.sum("added"), F.lit(1e-9)).alias("left"))
    longer = materialize(
        tested.join(left, "context", "left")
        .withColumn("left", F.coalesce("left", F.lit(1.0)))
        .withColumn("chance", F.col("added") + F.col("left") * F.col("shorter")),
        "known-runs",
    )
    discard(tested)
    return longer


def learn(training: DataFrame) -> SuffixTree:
    """The tree of the texts in ``training``, whose only column holds their bytes.

    Without any text, the tree knows no word and gives every token the same chance.
    """
    counted = materialize(
        training.mapInArrow(_count_words, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")), "word-counts"
    )
    facts = counted.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    total, distinct = facts["total"] or 0, facts["distinct"]

    seen, none = F.log10(F.col("n") + 1.0), F.lit(0.0)
    parts = [counted.select("run", "n", seen.alias("base"), seen.alias("weight"), F.lit(1).alias("known"))]
    chance = (F.col("n") + 1.0) / float(total + distinct + 1)
    known = counted.where(F.col("n") >= MIN_COUNT).withColumn("chance", chance)
    n_known, bits = counted.agg(F.count_if(F.col("n") >= MIN_COUNT), F.sum(-F.col("n") * F.log2(chance))).first()
    length, gain, steps = 1, bits, [counted]
    while n_known and gain >= LENGTH_GAIN * bits:
        known = _test_runs(training, known, n_known, length, bucket_bits(total))
        steps.append(known)
        n_known, gain = known.agg(F.count(F.lit(1)), F.sum(F.when(F.col("added") > 0, F.col("gain")))).first()
        if not gain:
            break
        length += 1
        kept = known.where("added > 0")
        raised = F.log10(F.col("chance") / (F.col("left") * F.col("shorter")))
        parts += [
            kept.select("run", "n", none.alias("base"), raised.alias("weight"), F.lit(0).alias("known")),
            kept.select(F.col("context").alias("run"), "context_n", "left").distinct().select(
                "run",
                F.col("context_n").alias("n"),
                none.alias("base"),
                F.log10("left").alias("weight"),
                F.lit(0).alias("known"),
            ),
        ]
    runs = reduce(DataFrame.unionByName, parts).groupBy("run").agg(
        F.max("n").alias("n"), *[F.sum(c).alias(c) for c in ("base", "weight", "known")]
    )
    tree = SuffixTree(total, distinct, length, materialize(runs, "suffix-tree"))
    discard(*steps)
    return tree


def _score(shared, length: int, unseen: float, bits: int):
    """Each text's sums over the runs in memory; with a slice's first text, its other runs that may be in the tree."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, lookup, values = shared.value
        for batch in batches:
            for row, to, found, starts in _slices(batch, 1):
                before = _words_before(found, starts)
                sums = np.zeros((3, len(found)))
                sums[:2] = unseen
                places, others = [], []
                for more, runs in enumerate(islice(_runs(found), length)):
                    at = np.flatnonzero((before >= more) & marks.has(runs[1:]))
                    wanted = runs[at + 1]
                    held = lookup.find(wanted)
                    sums[:, at[held >= 0]] += values[:, held[held >= 0]]
                    places.append(at[held < 0])
                    others.append(wanted[held < 0])
                other = np.concatenate(others).view(np.uint64)
                order = np.argsort(other)
                text = (np.searchsorted(starts, np.concatenate(places)[order], "right") - 1).astype(np.int32)
                dealt = pa.StructArray.from_arrays(_deal(other[order], bits, other[order], text), ["bucket", "runs", "texts"])
                ends = np.full(to - row + 1, len(dealt), np.int32)
                ends[0] = 0
                base, weight, known = np.add.reduceat(sums, starts, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, to - row),
                        pa.array(np.diff(np.append(starts, len(found)))),
                        pa.array(known.astype(np.int64)),
                        pa.array(base),
                        pa.array(weight),
                        pa.ListArray.from_arrays(pa.array(ends), dealt),
                    ],
                    ["row", "n_tokens", "known", "base", "weight", "others"],
                )

    return score


SUMS = ("base", "weight", "known")


def _look_up(wanted: pa.Table, tree: pa.Table) -> pa.Table:
    """What the runs of one bucket add to the texts of each slice."""
    keys = tree["run"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys = np.append(keys[order], np.uint64(0))
    values = [tree[c].to_numpy()[order].astype(np.float64) for c in SUMS]
    out = []
    for place, runs, texts in zip(*(wanted[c].to_pylist() for c in ("place", "runs", "texts")), strict=True):
        runs = np.frombuffer(runs, np.uint64)
        at = np.searchsorted(keys[:-1], runs)
        hit = (at < len(order)) & (keys[at] == runs)
        text, at = np.frombuffer(texts, np.int32)[hit], at[hit]
        if len(at):
            out.append((place, text.tobytes(), *(v[at].tobytes() for v in values)))
    columns = zip(*out, strict=True) if out else [[]] * 5
    kinds = [pa.int64(), *[pa.binary()] * 4]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["place", "texts", *SUMS])


def _add_sums(found: pa.Table) -> pa.Table:
    """The sums of each text of one slice, whose first text has the number ``place``."""
    texts = _joined(found["texts"], np.int32)
    there = np.unique(texts)
    sums = {f"more_{c}": np.bincount(texts, _joined(found[c], np.float64))[there] for c in SUMS}
    sums["more_known"] = sums["more_known"].astype(np.int64)
    return pa.table({"place": found["place"][0].as_py() + there.astype(np.int64), **sums})


def score_texts(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with its scores.

    ``held_out`` documents are scored only, the others are learned from too. ``n_tokens`` counts
    words and the end, ``n_known`` those seen in training, ``train_tokens`` all of training;
    ``base_score`` is the log10 probability by smoothed word counts, ``score`` that by the suffix
    tree. A NULL text has only an end. ``docs`` is read once for each length of runs and once to score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = held_out(F.col(f"`{key}`"))
    raw = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("raw")
    tree = learn(docs.where(~held).select(raw))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep], held.alias("held_out")).alias("row"), raw)
    common = tree.runs.where(tree.in_memory()).toArrow()
    keys = common["run"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    values = np.stack([common[c].to_numpy()[order] for c in ("base", "weight", "known")]).astype(np.float64)
    shared = spark.sparkContext.broadcast((mark(tree.runs, tree.runs.count()), Lookup.of(keys[order]), values))
    bits = bucket_bits(tree.total)
    kind = rows.schema["row"].dataType.simpleString()
    scored = materialize(
        rows.mapInArrow(
            _score(shared, tree.length, tree.unseen, bits),
            f"row {kind}, n_tokens long, known long, base double, weight double, "
            "others array<struct<bucket: int, runs: binary, texts: binary>>",
        ).withColumn("place", F.monotonically_increasing_id()),
        "text-scores",
    )
    rare = tree.runs.where(~tree.in_memory()).withColumn("bucket", F.shiftrightunsigned("run", 64 - bits).cast("int"))
    rest = (
        scored.select("place", F.inline("others"))
        .groupBy("bucket")
        .cogroup(rare.groupBy("bucket"))
        .applyInArrow(_look_up, "place long, texts binary, base binary, weight binary, known binary")
        .groupBy("place")
        .applyInArrow(_add_sums, "place long, more_base double, more_weight double, more_known long")
    )

    def whole(column: str) -> Column:
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0))

    return scored.join(rest, "place", "left").select(
        "row.*",
        "n_tokens",
        whole("known").alias("n_known"),
        F.lit(tree.total).cast("long").alias("train_tokens"),
        whole("base").alias("base_score"),
        whole("weight").alias("score"),
    )
