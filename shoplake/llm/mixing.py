"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source's budget is met by taking the
documents whose hash lies below the source's threshold, so a larger budget
takes the same documents and more. The threshold is found from sums of words
per source and hash bucket: the bucket in which the budget runs out is summed
again in finer buckets, until buckets are single hashes. Nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.text import words
from shoplake.session import materialize

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
#: Each level splits a bucket into 2**BITS, so the last one's buckets are single hashes.
BITS, LEVELS = 10, 5


def source_targets(sizes: DataFrame) -> DataFrame:
    """Each source's target, from ``sizes`` (source, source_size: one row per source).

    Sources, by code point with NULL last, have the weights WEIGHTS in turn. The targets sum to
    TOTAL_SHARE of all sizes; none is above MAX_REPEATS times its source's size, and what a
    source cannot take is shared among the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    most = MAX_REPEATS * F.col("source_size")
    weighed = sizes.withColumn(
        "weight", F.get(F.array(*[F.lit(w) for w in WEIGHTS]), F.pmod(turn, F.lit(len(WEIGHTS))))
    ).withColumn("full_at", most / F.col("weight"))
    # With the sources that fill first at their most, the rest share what is left by weight. The
    # true amount per weight is the greatest that any number of filled sources gives.
    everything = Window.partitionBy()
    first = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    left = TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(
        F.sum(most).over(first), F.lit(0)
    )
    open_weight = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(first), F.lit(0)
    )
    return (
        weighed.withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.least(most.cast("double"), F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _bucket(level: int) -> Column:
    """The number of the bucket of ``draw`` at ``level``; level 1 is the coarsest."""
    return F.shiftright("draw", BITS * (LEVELS - level))


def thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the ``threshold`` below which the sizes of its draws come nearest to ``budget``.

    ``sized``: source, draw, size. ``budgets``: source, budget.
    """
    edges = materialize(
        budgets.select(
            F.col("source").alias("of"), F.lit(0).cast("long").alias("inside"), F.col("budget").alias("left")
        ),
        "mixing-edges",
    )
    for level in range(1, LEVELS + 1):
        sums = (
            sized.withColumn("bucket", _bucket(level))
            .join(
                edges,
                F.col("source").eqNullSafe(F.col("of"))
                & (F.shiftright("bucket", BITS) == F.col("inside")),
            )
            .groupBy("of", "left", "bucket")
            .agg(F.sum("size").alias("words"))
        )
        so_far = Window.partitionBy("of").orderBy("bucket")
        cut = (
            sums.withColumn("after", F.sum("words").over(so_far))
            .groupBy("of")
            .agg(
                # The first bucket that goes beyond the budget, else the end of the last one.
                F.min(
                    F.when(
                        F.col("after") > F.col("left"),
                        F.struct(
                            "bucket", (F.col("left") - F.col("after") + F.col("words")).alias("left"), "words"
                        ),
                    )
                ).alias("cut")
            )
            .where("cut is not null")
            .select("of", F.col("cut.bucket").alias("inside"), F.col("cut.left"), F.col("cut.words"))
        )
        edges = materialize(cut, "mixing-edges")
    # At the last level a bucket is one hash: take it if that comes nearer to the budget.
    return edges.select(
        "of",
        (F.col("inside") + F.when(2 * F.col("left") >= F.col("words"), 1).otherwise(0)).alias(
            "threshold"
        ),
    )


def mix_sources(
    docs: DataFrame, keep: list[str], key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every document, ``size``, ``source_size``, ``target``, ``repeats``.

    ``size`` is the number of words (0 for a NULL text); ``repeats`` says how often the mix takes
    the document, from 0 to MAX_REPEATS. Every input row gives one row. The draw depends on the
    document's key and text alone, so reruns agree; rows equal in both are taken together. NULL is
    a source of its own.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    sized = materialize(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
            F.col(f"`{source}`").alias("source"),
            F.size(words(whole)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`"), whole), 64 - BITS * LEVELS).alias("draw"),
        ),
        "mixing-sizes",
    )
    targets = materialize(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))),
        "mixing-targets",
    )
    whole_times = F.when(
        F.col("source_size") > 0,
        F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MAX_REPEATS)),
    ).otherwise(0)
    targets = targets.withColumn("times", whole_times)
    cuts = thresholds(
        sized.select("source", "draw", "size").where("size > 0"),
        targets.select(
            "source", (F.col("target") - F.col("times") * F.col("source_size")).alias("budget")
        ),
    )
    rules = targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "times", "threshold"
    )
    rules = materialize(rules, "mixing-rules")
    extra = F.when(F.col("draw") < F.coalesce("threshold", F.lit(0)), 1).otherwise(0)
    return sized.join(rules, F.col("source").eqNullSafe(F.col("of"))).select(
        "row.*",
        "size",
        "source_size",
        "target",
        F.least(F.col("times") + extra, F.lit(MAX_REPEATS)).cast("int").alias("repeats"),
    )


def mixed_documents(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the columns of ``docs``."""
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key, source, text
    )
    mixed = mix_sources(row, ["row"], key, source, text).where("repeats > 0")
    return mixed.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("repeats"))).alias("copy")
    ).select("row.*")
