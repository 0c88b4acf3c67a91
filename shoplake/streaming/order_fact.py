"""Streaming order-fact load: append each order line whose key is new, exactly once.

Order lines arrive in the order they were recorded (``created_at``). Every
micro-batch maps its distinct lines as the batch load does, keeps per
five-part key the earliest recorded line (ties to the smaller quantity, NULL
last), and appends the lines whose key neither the starting fact nor an
earlier batch holds. A line with a NULL key part matches no key; it is
appended once per distinct source row, so the sink keeps the source columns
that tell such rows apart. No line is dropped for arriving late: what earlier
batches appended is compared by month of the order date, however old. Progress
lives in the checkpoint folder, so a stopped query resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators import new_rows
from shoplake.plans.warehouse import FACT_ORDER_KEYS, LOADS
from shoplake.schemas import OPERATIONAL, WAREHOUSE
from shoplake.streaming.sinks import BatchFolderSink

# A line's own text date and time of recording, kept beside its fact columns.
SOURCE_COLUMNS = ("order_date", "created_at")
APPENDED = T.StructType(
    WAREHOUSE["factorder"].fields + [OPERATIONAL["order_lines"][name] for name in SOURCE_COLUMNS]
)


def order_fact_sink(root: str) -> BatchFolderSink:
    """Where the load keeps what it appended, in folders by month of the order date."""
    return BatchFolderSink(root, APPENDED, F.trunc("dimdateid", "month"))


def _has_whole_key() -> Column:
    return reduce(and_, [F.col(k).isNotNull() for k in FACT_ORDER_KEYS])


def _in_months(months: list[dt.date]) -> Column:
    """Whether ``dimdateid`` lies in one of the months, as ranges that a Parquet scan can use."""
    day = F.col("dimdateid")
    ranges = [(day >= F.lit(m)) & (day <= F.last_day(F.lit(m))) for m in months]
    return reduce(or_, ranges, F.lit(False))


def _earliest_per_key(lines: DataFrame) -> DataFrame:
    order = Window.partitionBy(*FACT_ORDER_KEYS).orderBy(
        F.col("created_at").asc(), F.col("quantity").asc_nulls_last()
    )
    return lines.withColumn("__n", F.row_number().over(order)).where("__n = 1").drop("__n")


def order_fact_stream(
    lines: DataFrame,
    starting_fact: DataFrame,
    sink: BatchFolderSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load over a streaming DataFrame of order lines; returns the running query.

    ``sink`` comes from ``order_fact_sink``.
    """
    fact_columns = [
        make().cast(WAREHOUSE["factorder"][name].dataType).alias(name)
        for name, make in LOADS["factorder"].columns
    ]
    mapped = lines.select(*fact_columns, *SOURCE_COLUMNS)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = sink.dates(batch)
        appended = sink.read_before(spark, batch_id, months)
        held = (
            starting_fact.where(_in_months(months))
            .select(*FACT_ORDER_KEYS)
            .unionByName(appended.select(*FACT_ORDER_KEYS))
        )
        keyed = _earliest_per_key(batch.where(_has_whole_key()))
        unkeyed = batch.where(~_has_whole_key()).distinct()
        sink.write(
            new_rows(keyed, held, FACT_ORDER_KEYS).unionByName(
                new_rows(unkeyed, appended.where(~_has_whole_key()), APPENDED.fieldNames(), null_safe=True)
            ),
            batch_id,
        )

    writer = mapped.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def appended_rows(spark: SparkSession, sink: BatchFolderSink) -> DataFrame:
    """All fact rows the stream appended so far."""
    return sink.read_all(spark).select(WAREHOUSE["factorder"].fieldNames())
