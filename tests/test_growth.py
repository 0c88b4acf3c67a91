"""Tables may grow by any factor: what one task holds and what is moved or written stays in proportion."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from shoplake.plans import  reports
from shoplake.plans.warehouse import LOADS, ParquetWarehouse, plan_load
from shoplake.session import run_dir, setting
from shoplake.sources.lake import write_csv
from shoplake.sources.tables import ShopTables

BROADCAST = "spark.sql.autoBroadcastJoinThreshold"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def facts(spark):
    rows = [(i, i % 7, i % 5, i % 3, dt.date(2021, 1 + i % 3, 1), 1) for i in range(60)]
    return spark.createDataFrame(
        rows,
        "dimorderid long, dimproductid long, dimclientid long, dimstoreid long, dimdateid date, quantity int",
    )


def test_snapshots_are_compressed(spark):
    path = run_dir(spark, "csv")
    assert write_csv(facts(spark), path) == 60
    names = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_name")).collect()
    assert names and all(r[0].endswith(".csv.gz") for r in names)


def test_a_fact_load_moves_its_source_once(spark, data_dir):
    lines = ShopTables(spark, f"{data_dir}/odd").order_lines
    with setting(spark, BROADCAST, "-1"):
        text = plan(plan_load(LOADS["factorder"], lines, facts(spark)))
    assert text.count("Exchange hashpartitioning") == 2  # the source and the held keys


def test_appends_leave_no_shuffle_files_and_compress_well(spark):
    warehouse = ParquetWarehouse(spark, run_dir(spark, "append"))
    warehouse.append("factorder", facts(spark))
    files = warehouse.files("factorder")
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)
    assert warehouse.read("factorder").exceptAll(facts(spark)).isEmpty()


def test_packing_moves_no_rows_between_tasks(spark, monkeypatch):
    warehouse = ParquetWarehouse(spark, run_dir(spark, "packing"))
    for part in range(4):
        warehouse.append("factorder", facts(spark).where(F.col("dimorderid") % 4 == part))
    with monkeypatch.context() as patch:
        patch.delattr(type(spark.range(1)), "repartition")
        assert set(warehouse.compact("factorder").values()) == {1}
    months = [f.month for f in warehouse.files("factorder")]
    assert len(months) == len(set(months)) == 3
    assert warehouse.read("factorder").exceptAll(facts(spark)).isEmpty()
    assert warehouse.read("factorder").count() == 60


def test_basket_sizes_need_only_orders_and_products(spark, data_dir):
    text = plan(reports.basket_size_distribution(ShopTables(spark, f"{data_dir}/odd").order_lines))
    assert "created_at" not in text


def test_enriched_lines_meet_their_shopper_where_copies_are_dropped(spark, data_dir):
    with setting(spark, BROADCAST, "-1"):
        text = plan(reports.run_order_lines_enriched(spark, f"{data_dir}/odd"))
    assert "Exchange hashpartitioning(order_id" not in text
