"""Reading a folder of Parquet files as a stream of arrivals.

The file source picks new files in the order of their modification times,
at most ``files_per_batch`` per micro-batch, so a producer that adds files
in arrival order gets micro-batches in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_arrivals(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 10
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
