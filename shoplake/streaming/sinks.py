"""An idempotent, insert-only micro-batch sink.

Each micro-batch writes its rows to its own folder, ``<root>/batch=<id>``,
replacing that folder. A batch that is replayed after a failure (Structured
Streaming replays the last uncommitted batch on restart) therefore rewrites
the same folder instead of appending its rows a second time, and a batch
reads what earlier batches wrote without seeing its own partial output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sources.lake import path_exists

BATCH_COLUMN = "batch"
DATE_COLUMN = "folder_date"


class BatchFolderSink:
    """``folder_date`` is a date expression over the rows (a day, or the first day of
    a month). Its values become sub-folders of each batch, so a later batch reads only
    the dates that it has rows for, however long the stream has been running."""

    def __init__(self, root: str, schema: T.StructType, folder_date: Column | None = None):
        self.root = root.rstrip("/")
        self.schema = schema
        self.folder_date = folder_date

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH_COLUMN}={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.select(self.schema.fieldNames())
        if self.folder_date is None:
            rows.write.mode("overwrite").parquet(self._batch_path(batch_id))
            return
        # Rebalancing gives each date a few files of a fair size and splits a busy date.
        dated = rows.withColumn(DATE_COLUMN, self.folder_date).hint("rebalance", F.col(DATE_COLUMN))
        dated.write.partitionBy(DATE_COLUMN).mode("overwrite").parquet(self._batch_path(batch_id))

    def dates(self, rows: DataFrame) -> list[dt.date]:
        """The folder dates that ``rows`` fall in: one value per date reaches the driver."""
        found = rows.select(self.folder_date.alias(DATE_COLUMN)).distinct().collect()
        return sorted(r[0] for r in found if r[0] is not None)

    def _read(self, spark: SparkSession) -> DataFrame:
        """All stored rows with the folders' columns; empty before the first batch."""
        extra = [T.StructField(BATCH_COLUMN, T.LongType())]
        if self.folder_date is not None:
            extra.append(T.StructField(DATE_COLUMN, T.DateType()))
        schema = T.StructType(self.schema.fields + extra)
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.root)

    def read_before(
        self, spark: SparkSession, batch_id: int, dates: list[dt.date] | None = None
    ) -> DataFrame:
        """Rows of the batches before ``batch_id``; with ``dates``, only those dates and NULL.

        Both are partition filters: other folders are not opened.
        """
        rows = self._read(spark).where(F.col(BATCH_COLUMN) < batch_id)
        if dates is not None:
            rows = rows.where(F.col(DATE_COLUMN).isin(dates) | F.col(DATE_COLUMN).isNull())
        return rows.select(self.schema.fieldNames())

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        rows = self._read(spark).where(F.col(BATCH_COLUMN) == batch_id)
        return rows.select(self.schema.fieldNames())

    def read_all(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).select(self.schema.fieldNames())
