"""Streaming out-of-stock fact: each new (date, product) pair appended once.

Feed responses arrive in the order they were fetched. Every response with
status 200 counts, also an earlier fetch of a day fetched again later. Each
micro-batch parses its bodies into pairs, drops pairs with a NULL part, and
appends the pairs that no earlier batch appended, compared by month of the
date; replays rewrite their own batch folder, so no pair is appended twice
however the stream is split or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions import json_records, parse_day, parse_long_text
from shoplake.operators import new_rows
from shoplake.plans.feed import OK
from shoplake.plans.warehouse import FACT_OUT_OF_STOCK_KEYS
from shoplake.schemas import WAREHOUSE
from shoplake.streaming.sinks import BatchFolderSink


def out_of_stock_sink(root: str) -> BatchFolderSink:
    """Where the load keeps the pairs it appended, in folders by month of their date."""
    return BatchFolderSink(root, WAREHOUSE["factoutofstock"], F.trunc("dimdateid", "month"))


def response_pairs(responses: DataFrame) -> DataFrame:
    """(dimdateid, dimproductid) of every record of every good response, without NULL parts."""
    return (
        responses.where(F.col("http_status") == OK)
        .select(F.explode(json_records("body")).alias("r"))
        .select(
            parse_day(F.col("r.date")).alias("dimdateid"),
            parse_long_text(F.col("r.product_id")).alias("dimproductid"),
        )
        .where(F.col("dimdateid").isNotNull() & F.col("dimproductid").isNotNull())
    )


def out_of_stock_stream(
    responses: DataFrame,
    sink: BatchFolderSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the fact load over a streaming DataFrame of feed responses.

    ``sink`` comes from ``out_of_stock_sink``.
    """
    pairs = response_pairs(responses)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        held = sink.read_before(batch.sparkSession, batch_id, sink.dates(batch))
        sink.write(new_rows(batch.distinct(), held, FACT_OUT_OF_STOCK_KEYS), batch_id)

    writer = pairs.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def appended_pairs(spark: SparkSession, sink: BatchFolderSink) -> DataFrame:
    return sink.read_all(spark)
