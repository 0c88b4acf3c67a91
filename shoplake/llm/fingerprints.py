"""Document fingerprints from closed syncmers.

Every window of five words is looked at on its own: it is an anchor if the
smallest of its words' hashes stands at the window's first or last place. As
nothing outside the window matters, a passage has the same anchors in every
document, in the same order, wherever it stands. A fingerprint is the list of
a text's anchors.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import bind, words

WINDOW_WORDS = 5
#: Neighbouring documents that one task compares.
ROWS_PER_PIECE = 10_000
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def anchors(text: Column, window: int = WINDOW_WORDS) -> Column:
    """The hashes of the text's anchors, in order of place.

    A text with fewer words than a window has one anchor, of all its words; one without words none.
    """

    def of_hashes(hashes: Column) -> Column:
        def is_anchor(i: Column) -> Column:
            edge = F.least(F.get(hashes, i), F.get(hashes, i + window - 1))
            return edge <= F.least(*[F.get(hashes, i + j) for j in range(1, window - 1)])

        places = F.filter(F.sequence(F.lit(0), F.size(hashes) - window), is_anchor)
        found = F.transform(places, lambda i: F.hash(*[F.get(hashes, i + j) for j in range(window)]))
        return (
            F.when(F.size(hashes) >= window, found)
            .when(F.size(hashes) > 0, F.array(F.hash(hashes)))
            .otherwise(F.array().cast("array<int>"))
        )

    return bind(F.transform(words(text), lambda w: F.xxhash64(w)), of_hashes)


def fingerprint(found: Column) -> Column:
    """Anchors as text: four bytes each, in base 64."""
    digits = F.transform(found, lambda a: F.right(F.concat(F.lit("0000000"), F.hex(a)), F.lit(8)))
    return F.translate(F.base64(F.unhex(F.array_join(digits, ""))), "\r\n", "")


def likeness(a: Column, b: Column) -> Column:
    """The share of the anchors of either that both have; 1 if neither has any."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (``row``, ``text``, ``next_text``, ``piece``, ``place``, ``guest``) by ascending key.

    The keys are cut into pieces of about equal counts, and each piece's first document is also a
    guest at the end of the piece before (the very first at the end of the last), so every document
    meets the next one inside its piece. NULL keys come first.
    """
    at = F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(_LEAST))
    facts = docs.agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first")).first()
    pieces = facts["n"] // ROWS_PER_PIECE + 1
    shares = [i / pieces for i in range(1, pieces)]
    cuts = docs.agg(F.percentile_approx(at, shares, max(10_000, 20 * pieces))).first()[0] if shares else []
    starts = sorted({facts["first"] or 0, *(cuts or [])})
    # Two levels of starts, so that finding a key's piece takes few comparisons.
    width = max(1, int(len(starts) ** 0.5))
    groups = [starts[i : i + width] for i in range(0, len(starts), width)]

    def held(value, kind: str) -> Column:
        return F.from_json(F.lit(json.dumps({"v": value})), f"v {kind}")["v"]

    def place_in(piece: Column) -> Column:
        first = at == F.get(F.flatten(held(groups, "array<array<bigint>>")), piece)
        own = F.struct(piece.alias("piece"), at.alias("place"), F.lit(0).alias("guest"))
        before = F.struct(
            F.when(piece > 0, piece - 1).otherwise(len(starts) - 1).alias("piece"),
            F.when(piece > 0, at).otherwise(_MOST).alias("place"),
            F.lit(1).alias("guest"),
        )
        return F.when(first, F.array(own, before)).otherwise(F.array(own))

    def reached(values: Column) -> Column:
        return F.size(F.filter(values, lambda start: start <= at))

    group = F.greatest(reached(held([g[0] for g in groups], "array<bigint>")) - 1, F.lit(0))
    piece = bind(
        group,
        lambda g: g * width + reached(F.get(held(groups, "array<array<bigint>>"), g)) - 1,
    )
    dealt = docs.select(
        F.explode(bind(piece, place_in)).alias("dealt"),
        "row",
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    ).select("dealt.*", "row", "text")
    return dealt.withColumn("next_text", F.lead("text").over(_along()))


def _along():
    return Window.partitionBy("piece").orderBy("place", "guest", "text")


def edit(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by as much of the start of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.left(text, F.length(text) - half), F.left(other, half))


def compare_neighbours(
    docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every row, and its fingerprint beside those of related texts.

    ``fingerprint`` is the text's own; ``edited`` is the text with its last half replaced by the
    start of the next document (by ascending key; the first follows the last), and
    ``edited_fingerprint`` that text's; ``near_edited`` and ``near_next`` say how like they are to
    the edited text's and the next document's, from 0 to 1. A NULL text counts as empty. Rows with
    equal keys follow each other by text.
    """
    own = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{key}`"), F.col(f"`{text}`")
    )
    paired = with_next_text(own, key, text)
    found = paired.select(
        "piece",
        "place",
        "guest",
        "row",
        "text",
        edit(F.col("text"), F.col("next_text")).alias("edited"),
        anchors(F.col("text")).alias("anchors"),
    )
    following = found.withColumn("next_anchors", F.lead("anchors").over(_along()))
    edited = following.where("guest = 0").withColumn("edited_anchors", anchors(F.col("edited")))
    return edited.select(
        "row.*",
        "text",
        "edited",
        fingerprint(F.col("anchors")).alias("fingerprint"),
        fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )
