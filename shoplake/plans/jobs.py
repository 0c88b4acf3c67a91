"""The shop's batch jobs: bronze snapshots, silver promotion and the daily warehouse load.

Each job is a plain function over a SparkSession; scheduling is the
caller's business. Jobs write below a ``Lake`` root, report what they wrote
as a small DataFrame, and can be rerun: a day's bronze snapshot and a
table's silver state are replaced, and warehouse appends are insert-only.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplake.operators import distinct_rows
from shoplake.plans.warehouse import (
    LOADS,
    LOADS_BY_TABLE,
    TABLE_ORDER,
    ParquetWarehouse,
    run_load,
    warn_unknown_table,
)
from shoplake.schemas import OPERATIONAL
from shoplake.sources.lake import Lake, day_text

log = logging.getLogger(__name__)

TableReader = Callable[[str], DataFrame]

SNAPSHOT_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("rows_written", T.LongType()),
    ]
)
COPY_REPORT = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_written", T.LongType())]
)
LOAD_REPORT = T.StructType(
    [T.StructField("target", T.StringType()), T.StructField("rows_appended", T.LongType())]
)


def snapshot_tables(
    spark: SparkSession,
    read_table: TableReader,
    lake: Lake,
    run_date: dt.date,
    tables: Iterable[str] = TABLE_ORDER,
) -> DataFrame:
    """Land each table whole in bronze as the CSV snapshot of ``run_date``.

    The snapshot is the table as it is when the job runs; the run date is
    only its label. Rerunning a date replaces that date only.
    """
    report = []
    for name in tables:
        rows = lake.write_snapshot(name, read_table(name), run_date)
        report.append((name, dt.date.fromisoformat(day_text(run_date)), rows))
    return spark.createDataFrame(report, SNAPSHOT_REPORT)


def copy_tables_latest(
    spark: SparkSession, read_table: TableReader, lake: Lake, tables: Iterable[str] = TABLE_ORDER
) -> DataFrame:
    """Replace each table's undated bronze CSV copy with its current rows."""
    report = [(name, lake.write_latest(name, read_table(name))) for name in tables]
    return spark.createDataFrame(report, COPY_REPORT)


def table_to_silver(lake: Lake, table: str, run_date: dt.date) -> DataFrame:
    """Make a day's bronze snapshot the table's silver state: its distinct rows.

    A missing snapshot fails the read before silver is touched, so silver is
    never emptied by a missing day. Rows are never merged by key.
    """
    schema = OPERATIONAL[table]
    snapshot = lake.read_snapshot(table, run_date, schema)
    lake.write_silver(table, distinct_rows(snapshot))
    return lake.read_silver(table, schema)


def load_tables(
    spark: SparkSession,
    warehouse,
    silver: Mapping[str, DataFrame],
    tables: Iterable[str],
    distinct_silver: bool = False,
) -> DataFrame:
    """Run the warehouse loads that the given table names select, parents first.

    Unknown names (also a different case) give a warning and no row. The
    report holds the rows each load appended. ``distinct_silver`` says that
    no table holds a row twice, so the loads need not look for repeats.
    """
    wanted = list(tables)
    for name in wanted:
        if name not in LOADS_BY_TABLE:
            warn_unknown_table(name)
    report = []
    for name in TABLE_ORDER:
        if name not in wanted:
            continue
        for target in LOADS_BY_TABLE[name]:
            appended = run_load(warehouse, LOADS[target], silver[name], distinct_source=distinct_silver)
            report.append((target, appended))
    return spark.createDataFrame(report, LOAD_REPORT)


def shop_daily_load(
    spark: SparkSession,
    lake: Lake,
    run_date: dt.date,
    tables: Iterable[str] = TABLE_ORDER,
    warehouse=None,
) -> DataFrame:
    """The daily load: promote every listed table's snapshot to silver, then load the warehouse.

    All silver promotions finish before the first warehouse load, dimensions
    load before facts, and ``dimorder`` before ``factorder``.
    """
    wanted = list(tables)
    known = [name for name in TABLE_ORDER if name in wanted]
    for name in wanted:
        if name not in LOADS_BY_TABLE:
            warn_unknown_table(name)
    silver = {name: table_to_silver(lake, name, run_date) for name in known}
    warehouse = warehouse or ParquetWarehouse(spark, lake.warehouse_root)
    return load_tables(spark, warehouse, silver, known, distinct_silver=True)
