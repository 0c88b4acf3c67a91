"""Sharding by jump consistent hashing.

A document's key alone decides its shard: the key seeds a series of jumps to
ever higher shard numbers, and the last jump that stays below the shard count
is the document's shard. With one shard more, a document either stays or jumps
to the new shard, so appending a shard moves only the share it needs, and no
table of ring positions has to be kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize

#: Rows that one task numbers.
ROWS_PER_PIECE = 200_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, 0 to ``shards`` - 1. A NULL key has a shard too."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column) -> Column:
        """The shard after ``at``: further away the smaller the draw of ``key`` at ``at`` is."""
        draw = F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1
        return F.floor((at + 1) * (F.lit(float(1 << 31)) / draw)).cast("long")

    first = F.struct(F.lit(0).cast("long").alias("at"), jump(F.lit(0).cast("long")).alias("next"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        first,
        lambda seen, _: F.when(
            seen["next"] < shards,
            F.struct(seen["next"].alias("at"), jump(seen["next"]).alias("next")),
        ).otherwise(seen),
        lambda seen: seen["at"].cast("int"),
    )


def assign_shards(docs: DataFrame, key: str, shards: int) -> DataFrame:
    """``docs`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard`` is the shard once
    one more is appended. Rows with equal keys share a shard. The numbering works on pieces of a
    shard, so no task holds a whole shard. Columns of ``docs`` with one of the three names are
    replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    placed = materialize(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
            jump_shard(F.col(f"`{key}`"), shards).alias("shard"),
            jump_shard(F.col(f"`{key}`"), shards + 1).alias("grown_shard"),
        ),
        "shards",
    )
    pieces = placed.count() // (ROWS_PER_PIECE * shards) + 1
    placed = placed.withColumn("piece", F.pmod(F.xxhash64("row"), F.lit(pieces * 8)))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "piece").orderBy("row")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "piece"])
        .select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard of ``assign_shards`` as its own folder ``shard=<n>`` below ``path``."""
    sharded.write.partitionBy("shard").parquet(path)
