"""JDBC: reading the shop database's tables and appending to a warehouse database.

Reads of big tables are split into ``num_partitions`` ranges of a numeric
column, so many executors read at once instead of one connection carrying
the whole table. Warehouse targets are read for their key columns only
(Spark prunes the others from the generated SELECT). Appends are
repartitioned by the match key, so lines that share a key are written by
one task: JDBC commits per task, and a load that stops midway then leaves
each key complete or absent, which a rerun repairs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import WAREHOUSE


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to connect; credentials travel in ``properties`` and never in logs."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000
    batch_size: int = 10_000

    def __repr__(self) -> str:
        return f"JdbcConnection(url={self.url!r})"


def read_options(
    conn: JdbcConnection,
    table: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.read.format("jdbc")``; a partition column splits the read."""
    options = {"url": conn.url, "dbtable": table, "fetchsize": str(conn.fetch_size)}
    options.update({k: str(v) for k, v in conn.properties.items()})
    if partition_column:
        if bounds is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and num_partitions")
        options.update(
            {
                "partitionColumn": partition_column,
                "lowerBound": str(bounds[0]),
                "upperBound": str(bounds[1]),
                "numPartitions": str(num_partitions),
            }
        )
    return options


def key_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> tuple[int, int]:
    """The least and greatest value of a numeric column, asked of the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**read_options(conn, query)).load().first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """A whole table of the source database, read in ``num_partitions`` key ranges.

    The ranges only split the work: rows outside the bounds still land in
    the first or last range, so nothing is lost.
    """
    if partition_column and num_partitions > 1:
        bounds = key_bounds(spark, conn, table, partition_column)
        options = read_options(conn, table, partition_column, bounds, num_partitions)
    else:
        options = read_options(conn, table)
    return spark.read.format("jdbc").options(**options).load()


class JdbcWarehouse:
    """Warehouse targets in a database: ``schema.table`` per target, append only.

    ``staging_root`` is a shared folder where loads stage their new rows
    before appending them (see ``shoplake.plans.warehouse.stage_and_append``).
    """

    def __init__(
        self,
        spark: SparkSession,
        conn: JdbcConnection,
        staging_root: str,
        schema: str = "dwh",
        write_partitions: int = 8,
        keys: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.conn = conn
        self.schema = schema
        self.write_partitions = write_partitions
        self.keys = dict(keys or {})
        self.staging_root = staging_root.rstrip("/")

    def table(self, target: str) -> str:
        return f"{self.schema}.{target}"

    def read(self, target: str, months=None, with_null_dates: bool = False) -> DataFrame:
        """The target as the database holds it (the target must exist); for a fact, optionally
        only some months (their first days), and NULL: a filter that the database applies."""
        df = self.spark.read.format("jdbc").options(**read_options(self.conn, self.table(target))).load()
        if months is not None:
            day = F.col("dimdateid")
            wanted = day.isNull() if with_null_dates else F.lit(False)
            for month in months:
                following = (month + dt.timedelta(days=32)).replace(day=1)
                wanted = wanted | ((day >= F.lit(month)) & (day < F.lit(following)))
            df = df.where(wanted)
        return df.select([F.col(c).cast(WAREHOUSE[target][c].dataType) for c in WAREHOUSE[target].fieldNames()])

    def append(self, target: str, rows: DataFrame) -> None:
        keys = self.keys.get(target) or [WAREHOUSE[target].fieldNames()[0]]
        (
            rows.select(WAREHOUSE[target].fieldNames())
            .repartition(self.write_partitions, *keys)
            .write.format("jdbc")
            .options(**read_options(self.conn, self.table(target)))
            .option("batchsize", str(self.conn.batch_size))
            .option("numPartitions", str(self.write_partitions))
            .mode("append")
            .save()
        )
