"""Collocations: phrases whose words stand together more often than their parts stand apart.

The runs of up to four words that start at each word of a corpus are counted without cycles or
repetition in weighted automata (tries): sorted runs share the states of their common beginnings, and
the count of a phrase is the sum of the weights in the range of runs that begin with it. Each task
builds one automaton for some megabytes of text and deals its ranges of beginnings out; all parts of a
range are united, their weights summed. So one position of the corpus is counted once, not once for
each length, and the parts of a phrase are looked up among the united counts.
"""

from __future__ import annotations

import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import number_words
from shoplake.session import materialize, ship_package

LONGEST = 4
#: Bytes of text behind one automaton, and characters of the corpus for each range of beginnings.
CHUNK_BYTES, RANGE_CHARS = 8_000_000, 8_000_000
#: Runs that are held at once while the automata of a range are united.
HELD_RUNS = 2_000_000
#: Parts in which the best phrases of a language are first looked for.
RANKING_PARTS = 64

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_PLAIN = bytes.maketrans(_BREAKS + b"\t" + _UPPER, b"\n" * len(_BREAKS) + b" " + _UPPER.lower())

Runs = tuple[np.ndarray, np.ndarray]


def summed(runs: np.ndarray, weights: np.ndarray) -> Runs:
    """Distinct rows of ``runs`` in order, with the sum of their weights."""
    # Two numbers in one make the sort cheaper.
    pairs = [runs[:, i].astype(np.int64) << 32 | runs[:, i + 1] for i in range(0, runs.shape[1], 2)]
    order = np.lexsort(pairs[::-1])
    return by_prefix(runs[order], weights[order], runs.shape[1])


def by_prefix(runs: np.ndarray, weights: np.ndarray, length: int) -> Runs:
    """The distinct beginnings of that length of sorted runs, with the sums of their ranges."""
    if not len(runs):
        return runs[:, :length], weights
    changed = (runs[1:, :length] != runs[:-1, :length]).any(axis=1)
    starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
    return runs[starts, :length], np.add.reduceat(weights, starts)


def runs_of(numbers: np.ndarray) -> Runs:
    """The runs of up to four words from each word to the end of its piece (0 after it), with counts."""
    padded = np.concatenate([numbers, np.zeros(LONGEST, np.int64)]).astype(np.int32)
    runs = np.stack([padded[i : i + len(numbers)] for i in range(LONGEST)], axis=1)
    for i in range(1, LONGEST):
        runs[:, i] *= runs[:, i - 1] > 0
    runs = runs[runs[:, 0] > 0]
    return summed(runs, np.ones(len(runs), np.int64))


def _small(x: np.ndarray) -> np.ndarray:
    return x.astype(np.min_scalar_type(int(x.max(initial=0))))


def to_automaton(runs: np.ndarray, weights: np.ndarray) -> bytes:
    """Sorted distinct runs as the states of a trie: by depth, each state's word and number of arcs."""
    layers, deeper = [], np.arange(len(runs) + 1)
    for depth in range(runs.shape[1], 0, -1):
        changed = (runs[1:, :depth] != runs[:-1, :depth]).any(axis=1)
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
        arcs = np.diff(np.searchsorted(deeper, np.append(starts, len(runs))))
        layers.append((_small(runs[starts, depth - 1]), _small(arcs)))
        deeper = np.append(starts, len(runs))
    return pickle.dumps((layers[::-1], _small(weights)))


def from_automaton(data: bytes) -> Runs:
    """The runs that the automaton accepts, with their weights."""
    layers, weights = pickle.loads(data)
    columns: list[np.ndarray] = []
    for words, arcs in layers:
        columns = [np.repeat(c, arcs) for c in [*columns, words]]
    return np.stack(columns, axis=1).astype(np.int32), weights.astype(np.int64)


def _parts(lang: str, texts: list[bytes], ranges: int) -> Iterator[dict]:
    """The automata of some texts, one for each range of beginnings.

    Runs of three words or more are dealt by their first three words, and pairs by their first word.
    """
    words, numbers = number_words(texts, _PLAIN)
    mark = np.array([0] + [zlib.crc32(w) for w in words.to_pylist()], np.uint64)
    runs, weights = runs_of(numbers)
    for length, dealt_by in ((LONGEST, 3), (2, 1)):
        if length < LONGEST:
            part, count = by_prefix(runs, weights, length)
        else:
            part, count = runs[runs[:, 2] > 0], weights[runs[:, 2] > 0]
        place = np.zeros(len(part), np.uint64)
        for i in range(dealt_by):
            place = (place ^ mark[part[:, i]]) * np.uint64(0x9E3779B97F4A7C15)
            place ^= place >> np.uint64(29)
        place = (place % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        cuts = np.flatnonzero(np.diff(place[order])) + 1
        for at in np.split(order, cuts) if len(order) else []:
            used, own = np.unique(part[at], return_inverse=True)
            own = own.reshape(len(at), length) + (used[0] > 0)
            yield {
                "lang": lang,
                "length": length,
                "place": int(place[at[0]]),
                "words": b"".join(words.take(pa.array(used[used > 0] - 1)).to_pylist()),
                "runs": to_automaton(own, count[at]),
            }


_PARTS = pa.schema(
    [("lang", pa.string()), ("length", pa.int32()), ("place", pa.int32()), ("words", pa.binary()), ("runs", pa.binary())]
)

_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("length", pa.int32()), ("count", pa.int64())])


def _united(parts: Iterator[tuple[bytes, bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(words, runs, weights) of all automata of one range."""
    number: dict[bytes, int] = defaultdict(lambda: len(number) + 1)
    runs, weights, held, limit = [], [], 0, HELD_RUNS
    for words, automaton in parts:
        of = np.array([0] + [number[w] for w in words.split(b" ")[:-1]], np.int32)
        found, count = from_automaton(automaton)
        runs.append(of[found])
        weights.append(count)
        held += len(count)
        if held > limit:
            merged = summed(np.concatenate(runs), np.concatenate(weights))
            runs, weights, held = [merged[0]], [merged[1]], len(merged[1])
            limit = max(HELD_RUNS, 2 * held)
    return [b"", *number], *summed(np.concatenate(runs), np.concatenate(weights))


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, length, count) of every phrase of one to four words with ``least`` occurrences or more.

    ``texts``: lang, text. Phrases do not cross the end of a piece. One row of length 0 for each part of
    a language holds a number of its words; all together hold all.
    """
    ship_package(texts.sparkSession)
    chars = texts.agg(F.sum(F.length("text").cast("decimal(38,0)"))).first()[0] or 0
    ranges = int(chars // RANGE_CHARS) + 1

    def automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, some in held.items():
                found = list(_parts(lang, some, ranges))
                if found:
                    yield pa.RecordBatch.from_pylist(found, _PARTS)
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held[lang].append(text.as_py())
                size += len(held[lang][-1])
                if size > CHUNK_BYTES:
                    yield from flush()
                    size = 0
        yield from flush()

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*[c.to_pylist() for c in batch.columns], strict=True) for batch in batches)
        for (lang, length, _), parts in groupby(rows, itemgetter(0, 1, 2)):
            words, runs, weights = _united(p[3:] for p in parts)
            names = np.array(words, object)
            found = {"phrase": [], "length": [], "count": []}
            for size in (3, 4) if length == LONGEST else (1, 2):
                begun, count = by_prefix(runs, weights, size)
                enough = (count >= least) & (begun[:, -1] > 0)
                found["phrase"] += [b" ".join(p).decode(errors="replace") for p in names[begun[enough]]]
                found["length"] += [size] * int(enough.sum())
                found["count"] += count[enough].tolist()
            if length < LONGEST:
                for name, value in (("phrase", ""), ("length", 0), ("count", int(weights.sum()))):
                    found[name].append(value)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found["phrase"]), **found}, _COUNTS)

    schema = "lang string, length int, place int, words binary, runs binary"
    parts = texts.select("lang", F.col("text").cast("binary")).mapInArrow(automata, schema)
    by = ["lang", "length", "place"]
    dealt = parts.repartition(*by).sortWithinPartitions(*by)
    return dealt.mapInArrow(unite, "lang string, phrase string, length int, count long")


def _words(start, length):
    return F.array_join(F.slice("w", start, length), " ")


def collocations(
    docs: DataFrame,
    top: int = 2000,
    least: int = 30,
    scale: int = 2_000_000,
    inside_percent: int = 80,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: lang, rank, phrase, a, l, r, n, score.

    Words are case-folded from A to Z only and end at blanks; punctuation and line breaks end a phrase.
    A phrase with ``a`` >= ``least`` occurrences is cut into two parts, with ``l`` and ``r`` occurrences,
    where ``score`` = floor(scale * a / (l + r)) is least (the first such cut). Phrases are dropped if a
    longer one around them occurs in ``inside_percent`` of their own occurrences or more. ``n`` is the
    number of words of the language. A NULL language is ``und``; a NULL text has no words.
    """
    texts = docs.select(
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text")
    ).where("text is not null")
    counts = materialize(phrase_counts(texts, least), "phrase-counts")
    totals = counts.where("length = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = counts.where("length > 0")
    longer = phrases.where("length > 1").withColumn("w", F.split("phrase", " "))
    cuts = longer.select(
        "lang", "phrase", "length", F.col("count").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    ).select("lang", "phrase", "length", "a", "k", _words(F.lit(1), F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    part = phrases.select("lang", "phrase", "count")
    cuts = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    # Whole-number division of decimals: the product may exceed 64 bits.
    score = F.expr(f"(cast(a as decimal(20,0)) * {scale}BD) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "length", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # The phrases within each longer one: of all shorter lengths from two words on, at all places.
    inner = longer.where("length > 2").select(
        "lang",
        "count",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(2), F.col("length") - 1),
                    lambda size: F.transform(
                        F.sequence(F.lit(1), F.col("length") - size + 1),
                        lambda start: F.array_join(F.slice("w", start, size), " "),
                    ),
                )
            )
        ).alias("phrase"),
    )
    around = inner.groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    within = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * inside_percent
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(within, F.lit(False)))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    piece = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(piece)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return best.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
