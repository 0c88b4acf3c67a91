"""Streaming daily totals per store with a late-arrival cutoff.

Clean order lines arrive in the order they were recorded. A line counts
when it was recorded before midnight at the start of the eighth day after
its order date (at most seven whole days late); later lines are counted
apart as dropped. Every line is either counted or reported as dropped,
however far behind the newest line it arrives.

Each micro-batch keeps its new lines in folders by the day they were recorded,
and writes one sum per (order date, store). An exact repeat was recorded on
the same day as the line it repeats, so a batch compares its lines only with
the kept lines of its own recorded days. Totals are the sums added up on
reading. Nothing else is held between batches: once a day's cutoff has passed,
its sums are final and no later batch reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions import parse_day
from shoplake.operators import new_rows
from shoplake.schemas import OPERATIONAL
from shoplake.streaming.sinks import BatchFolderSink

DAYS_LATE = 7

LINES = OPERATIONAL["order_lines"]
TOTALS = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("quantity", T.LongType()),
    ]
)
# A batch's sums also tell how many of a group's lines came too late; groups with late lines only have no total.
SUMS = T.StructType([*TOTALS.fields, T.StructField("dropped_lines", T.LongType())])
DROPPED = T.StructType([T.StructField("dropped_lines", T.LongType())])


class DailyTotalsStore:
    """The folders below ``root`` that the stream writes: lines, sums and dropped counts."""

    def __init__(self, root: str):
        self.lines = BatchFolderSink(f"{root}/lines", LINES, F.to_date("created_at"))
        self.totals = BatchFolderSink(f"{root}/totals", SUMS)
        self.dropped = BatchFolderSink(f"{root}/dropped", DROPPED)


def daily_totals_stream(
    lines: DataFrame,
    store: DailyTotalsStore,
    checkpoint: str,
    days_late: int = DAYS_LATE,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running totals over a streaming DataFrame of order lines."""
    is_clean = (
        F.col("product_id").isNotNull()
        & F.col("quantity").isNotNull()
        & parse_day("order_date").isNotNull()
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = store.lines.read_before(spark, batch_id, store.lines.dates(batch))
        clean = batch.where(is_clean).distinct()
        store.lines.write(new_rows(clean, kept, LINES.fieldNames(), null_safe=True), batch_id)
        day = parse_day("order_date")
        cutoff = F.to_timestamp_ntz(F.date_add(day, days_late + 1).cast("string"))
        new = store.lines.read_batch(spark, batch_id).select(
            day.alias("order_date"),
            "store_id",
            "quantity",
            F.coalesce(F.col("created_at") < cutoff, F.lit(False)).alias("counted"),
        )
        sums = new.groupBy("order_date", "store_id").agg(
            F.count_if("counted").alias("lines"),
            F.sum(F.when(F.col("counted"), F.col("quantity"))).alias("quantity"),
            F.count_if(~F.col("counted")).alias("dropped_lines"),
        )
        store.totals.write(sums, batch_id)
        dropped = F.coalesce(F.sum("dropped_lines"), F.lit(0)).alias("dropped_lines")
        store.dropped.write(store.totals.read_batch(spark, batch_id).agg(dropped), batch_id)

    arrived = lines.select(LINES.fieldNames())
    writer = arrived.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, store: DailyTotalsStore) -> DataFrame:
    """Lines and quantity per (order date, store) so far; final for days past their cutoff."""
    return (
        store.totals.read_all(spark)
        .where("lines > 0")
        .groupBy("order_date", "store_id")
        .agg(F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"))
    )


def dropped_lines(spark: SparkSession, store: DailyTotalsStore) -> int:
    """Lines dropped for being recorded after their day's cutoff, over all batches so far."""
    return int(store.dropped.read_all(spark).agg(F.sum("dropped_lines")).first()[0] or 0)
