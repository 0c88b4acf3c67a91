"""The insert-only warehouse: ten declarative loads and their targets.

Every load follows one rule: take the distinct rows of the source, map them
to the target's columns (converting codes and dates before any comparison),
and append the rows whose key the target does not hold yet. Held rows never
change, a changed attribute of a known key is never loaded, and a NULL key
part matches nothing, so such a row is appended on every run.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import month_text, parse_day, parse_int_code
from shoplake.operators import distinct_rows, empty_like, left_match, new_rows
from shoplake.schemas import WAREHOUSE
from shoplake.session import dropping_shuffles, setting
from shoplake.sources.lake import create_file, path_exists, read_file

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSpec:
    """One warehouse load: source table, target, column mapping and match key.

    ``columns`` maps each target column to a function of the source that gives
    its value. ``distinct_after`` de-duplicates the mapped rows (the order
    dimension and the out-of-stock fact); the other loads de-duplicate whole
    source rows before the mapping and never again after it. ``day_text`` names
    the source column that a fact's ``dimdateid`` is read from.
    """

    source: str
    target: str
    columns: Sequence[tuple[str, Callable[[], Column]]]
    keys: Sequence[str] = ("id",)
    distinct_after: bool = False
    day_text: str | None = None

    def beside_source(self, source: DataFrame) -> DataFrame:
        """The mapped columns of every source row, beside the source columns that they do not copy.

        Two of these rows are equal exactly if their source rows are.
        """
        schema = WAREHOUSE[self.target]
        copied = {
            field.name
            for name, make in self.columns
            for field in source.select(make()).schema
            if field.name in source.columns and field.dataType == schema[name].dataType
        }
        mapped = [make().cast(schema[name].dataType).alias(name) for name, make in self.columns]
        return source.select(*mapped, *[F.col(c).alias(f"source_{c}") for c in source.columns if c not in copied])

    def conform(self, source: DataFrame) -> DataFrame:
        """Distinct source rows mapped and typed as the target's columns."""
        rows = source if self.distinct_after else distinct_rows(source)
        schema = WAREHOUSE[self.target]
        mapped = rows.select(
            [make().cast(schema[name].dataType).alias(name) for name, make in self.columns]
        )
        return mapped.distinct() if self.distinct_after else mapped


def _col(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _code(name: str) -> Callable[[], Column]:
    return lambda: parse_int_code(name)


def _day(name: str) -> Callable[[], Column]:
    return lambda: parse_day(name)


FACT_ORDER_KEYS = ("dimorderid", "dimproductid", "dimclientid", "dimstoreid", "dimdateid")
FACT_OUT_OF_STOCK_KEYS = ("dimdateid", "dimproductid")

# The ten loads, parents before children.
LOADS: dict[str, LoadSpec] = {
    "dimlocationarea": LoadSpec(
        "location_areas", "dimlocationarea", [("id", _col("area_id")), ("areaname", _col("area"))]
    ),
    "dimaisles": LoadSpec(
        "aisles", "dimaisles", [("id", _col("aisle_id")), ("aislesname", _col("aisle"))]
    ),
    "dimclient": LoadSpec(
        "shoppers",
        "dimclient",
        [
            ("id", _col("id")),
            ("clientname", _col("fullname")),
            ("dimlocationareaid", _col("location_area_id")),
        ],
    ),
    "dimstoretype": LoadSpec(
        "store_types", "dimstoretype", [("id", _col("store_type_id")), ("storetype", _col("type"))]
    ),
    "dimstore": LoadSpec(
        "stores",
        "dimstore",
        [
            ("id", _col("store_id")),
            ("dimlocationareaid", _col("location_area_id")),
            ("dimstoretypeid", _col("store_type_id")),
        ],
    ),
    "dimdepartment": LoadSpec(
        "departments",
        "dimdepartment",
        [("id", _col("department_id")), ("departmentname", _col("department"))],
    ),
    "dimproduct": LoadSpec(
        "products",
        "dimproduct",
        [
            ("id", _col("product_id")),
            ("productname", _col("product_name")),
            ("dimaisleid", _code("aisle_id")),
            ("dimdepartmentid", _code("department_id")),
        ],
    ),
    "dimorder": LoadSpec(
        "order_lines", "dimorder", [("id", _col("order_id"))], distinct_after=True
    ),
    "factorder": LoadSpec(
        "order_lines",
        "factorder",
        [
            ("dimorderid", _col("order_id")),
            ("dimproductid", _col("product_id")),
            ("dimclientid", _col("client_id")),
            ("dimstoreid", _col("store_id")),
            ("dimdateid", _day("order_date")),
            ("quantity", _col("quantity")),
        ],
        keys=FACT_ORDER_KEYS,
        day_text="order_date",
    ),
    "factoutofstock": LoadSpec(
        "out_of_stock_history",
        "factoutofstock",
        [("dimdateid", _day("date")), ("dimproductid", _col("product_id"))],
        keys=FACT_OUT_OF_STOCK_KEYS,
        distinct_after=True,
        day_text="date",
    ),
}

# Which loads a source table name selects, in the order they run.
LOADS_BY_TABLE: dict[str, tuple[str, ...]] = {
    "location_areas": ("dimlocationarea",),
    "aisles": ("dimaisles",),
    "shoppers": ("dimclient",),
    "store_types": ("dimstoretype",),
    "stores": ("dimstore",),
    "departments": ("dimdepartment",),
    "products": ("dimproduct",),
    "order_lines": ("dimorder", "factorder"),
}

# The order in which a full daily load visits the tables: parents first.
TABLE_ORDER = (
    "location_areas",
    "aisles",
    "departments",
    "store_types",
    "stores",
    "shoppers",
    "products",
    "order_lines",
)


def plan_load(
    spec: LoadSpec,
    source: DataFrame,
    target: DataFrame | None = None,
    null_safe: bool = False,
    distinct_source: bool = False,
) -> DataFrame:
    """The rows the load appends: conformed source rows with keys new to the target.

    Whole source rows are de-duplicated after the keys are matched: only new rows are left then,
    and the join has already brought equal ones together, so the source is shuffled once.
    With ``distinct_source`` no two source rows are equal, so only the target's columns are moved.
    """
    if target is None:
        return spec.conform(source)
    if spec.distinct_after:
        return new_rows(spec.conform(source), target, spec.keys, null_safe=null_safe)
    new = new_rows(spec.beside_source(source), target, spec.keys, null_safe=null_safe)
    return (new if distinct_source else distinct_rows(new)).select(WAREHOUSE[spec.target].fieldNames())


def fact_order_left_match(order_lines: DataFrame, factorder: DataFrame) -> DataFrame:
    """Each conformed order line with the fact rows of its five-part key, or none."""
    conformed = LOADS["factorder"].conform(order_lines)
    return left_match(
        conformed, factorder, FACT_ORDER_KEYS, carry=[("quantity", "target_quantity")]
    )


def fact_quantity_drift(order_lines: DataFrame, factorder: DataFrame) -> DataFrame:
    """Fact keys whose set of source quantities differs from the set the fact holds.

    Only keys without NULL parts that occur on both sides are compared. Both
    sides are reduced to one row per key (with the sorted distinct quantities)
    before the join, so the join carries one row per key.
    """
    keys = list(FACT_ORDER_KEYS)
    not_null = [F.col(k).isNotNull() for k in keys]
    cond = not_null[0]
    for c in not_null[1:]:
        cond = cond & c

    def quantities(df: DataFrame, name: str) -> DataFrame:
        return df.where(cond).groupBy(keys).agg(
            F.array_sort(F.collect_set("quantity")).alias(name)
        )

    source = quantities(LOADS["factorder"].conform(order_lines), "source_quantities")
    target = quantities(factorder, "target_quantities")
    return (
        source.join(target, keys, "inner")
        .where(F.col("source_quantities") != F.col("target_quantities"))
        .select(*keys, "source_quantities", "target_quantities")
    )


def fact_rows_deleted_at_source(order_lines: DataFrame, factorder: DataFrame) -> DataFrame:
    """Fact rows, repeats kept, whose five-part key no source line has (NULL = NULL)."""
    conformed = LOADS["factorder"].conform(order_lines).select(*FACT_ORDER_KEYS)
    return new_rows(factorder, conformed, FACT_ORDER_KEYS, null_safe=True)


def fact_order_coverage_by_day(order_lines: DataFrame, factorder: DataFrame) -> DataFrame:
    """Per order date: distinct source lines, how many the fact already holds, and fact rows.

    A source line counts as loaded when a fact row equals it on the five key
    parts (NULL never equal), which is exactly when the load would skip it.
    The fact's keys are made distinct before the join, so each source line
    is counted once; both sides are reduced to one row per day before they
    meet.
    """
    keys = list(FACT_ORDER_KEYS)
    conformed = LOADS["factorder"].conform(order_lines).select(*keys)
    held = factorder.select(*keys).distinct().withColumn("loaded", F.lit(1))
    source_days = (
        conformed.join(held, keys, "left")
        .groupBy("dimdateid")
        .agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.count("loaded").alias("loaded_rows"),
        )
    )
    fact_days = factorder.groupBy(F.col("dimdateid").alias("fact_day")).agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    joined = source_days.join(
        fact_days, source_days["dimdateid"].eqNullSafe(fact_days["fact_day"]), "full"
    )
    return joined.select(
        F.coalesce(F.col("dimdateid"), F.col("fact_day")).alias("dimdateid"),
        F.coalesce(F.col("source_rows"), F.lit(0)).alias("source_rows"),
        F.coalesce(F.col("loaded_rows"), F.lit(0)).alias("loaded_rows"),
        (F.coalesce(F.col("source_rows"), F.lit(0)) - F.coalesce(F.col("loaded_rows"), F.lit(0))).alias(
            "missing_rows"
        ),
        F.coalesce(F.col("fact_rows"), F.lit(0)).alias("fact_rows"),
    )


# Facts are stored partitioned by the month of their date key, so a load
# that compares a batch with the fact reads only the batch's months. A month
# keeps folders few and large; the extra column exists only in storage.
DATE_PARTITIONED = {"factorder": "dimdateid", "factoutofstock": "dimdateid"}
MONTH_COLUMN = "dimmonth"
# Within a month, rows are spread over tasks by this key part; rows that share
# a whole key share it too, so each key is still written by a single task.
SPREAD_BY = {"factorder": "dimorderid", "factoutofstock": "dimproductid"}
# Size to which the files of a month are packed.
PACKED_FILE_BYTES = 256 * 1024 * 1024
#: How many files a task may write side by side; rows for more are sorted by folder first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Whether a union of tables with one partition each has one partition, too.
MERGE_PARTS = "spark.sql.unionOutputPartitioning"


@dataclass(frozen=True)
class StoredFile:
    """A data file of a fact: the folder it was written to, its month's folder name, path and size."""

    root: str
    month: str
    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class ParquetWarehouse:
    """Warehouse tables kept as Parquet folders below ``root``.

    Facts are partitioned by the month of ``dimdateid``. An append spreads a
    month's rows over tasks by one key part, so a large month is written in
    parallel while every key is written (or not) by a single task; a read
    of some months (``read(target, months)``) skips the other months' folders.
    A missing table reads as empty, but only when the folder does not exist;
    any other read error fails, so a broken target can never look empty and be
    loaded again in full.

    Daily appends leave many small files. ``compact`` writes the rows of such
    months again as few files in a folder of their own. Readers go by the latest
    state file, which lists these folders and the files that they replace, and
    which appears whole: until then they see the old files, from then on the
    new ones. Later appends go to the target's own folder as before.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, target: str) -> str:
        return f"{self.root}/{target}"

    @property
    def staging_root(self) -> str:
        return f"{self.root}/_staging"

    def _scan(self, target: str, root: str, *paths: str) -> DataFrame:
        schema = WAREHOUSE[target]
        if target in DATE_PARTITIONED:
            schema = T.StructType(schema.fields + [T.StructField(MONTH_COLUMN, T.DateType())])
        return self.spark.read.schema(schema).option("basePath", root).parquet(*(paths or [root]))

    def _stored(self, target: str) -> DataFrame:
        state = self._state(target)
        rows = self._scan(target, self.path(target))
        if not state["packed"]:
            return rows
        parts = [rows, *[self._scan(target, folder) for folder in state["packed"]]]
        current = [p.where(~F.col("_metadata.file_name").isin(state["replaced"])) for p in parts]
        return reduce(DataFrame.unionByName, current)

    def _states(self, target: str) -> list[str]:
        """The state files of a target, oldest first."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_packed/{target}/state-*.json")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(s.getPath().toString() for s in found)

    def _state(self, target: str) -> dict[str, list[str]]:
        states = self._states(target)
        return json.loads(read_file(self.spark, states[-1])) if states else {"packed": [], "replaced": []}

    def _publish(self, target: str, packed: list[str], replaced: list[str]) -> None:
        """Switch readers to another state; fails if another run has switched them meanwhile."""
        path = f"{self.root}/_packed/{target}/state-{len(self._states(target)):08d}.json"
        create_file(self.spark, path, json.dumps({"packed": packed, "replaced": replaced}))

    def files(self, target: str) -> list[StoredFile]:
        """The files of a fact that readers see now."""
        state, found = self._state(target), []
        replaced = set(state["replaced"])
        for root in [self.path(target), *state["packed"]]:
            pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{MONTH_COLUMN}=*/part-*")
            fs = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
            for status in fs.globStatus(pattern) or []:
                path = status.getPath()
                found.append(StoredFile(root, path.getParent().getName(), path.toString(), status.getLen()))
        return [f for f in found if f.name not in replaced]

    def compact(self, target: str, file_bytes: int = PACKED_FILE_BYTES) -> dict[str, int]:
        """Pack the files of each month that has more than its size needs; returns their new number by month.

        No row changes. A run that stops before the end leaves readers with the old files. Replaced files
        stay where they are, as readers may still hold them; ``replaced_files`` lists them for removal.
        """
        months: dict[str, list[StoredFile]] = {}
        for file in self.files(target):
            months.setdefault(file.month, []).append(file)
        needed = {m: max(1, -(-sum(f.size for f in files) // file_bytes)) for m, files in months.items()}
        needed = {m: n for m, n in needed.items() if len(months[m]) > n}
        if not needed:
            return {}
        old = [f for m in needed for f in months[m]]
        folder = f"{self.root}/_packed/{target}/{uuid.uuid4().hex[:12]}"
        packed = reduce(DataFrame.unionByName, [self._few_parts(target, months[m], n) for m, n in needed.items()])
        # Each task passes the rows of one month on to one file, so they need not be sorted by month first.
        with setting(self.spark, OPEN_FILES, "1"), setting(self.spark, MERGE_PARTS, "false"):
            packed.write.partitionBy(MONTH_COLUMN).option("compression", "zstd").parquet(folder)
        state = self._state(target)
        self._publish(target, [*state["packed"], folder], [*state["replaced"], *[f.name for f in old]])
        return needed

    def _few_parts(self, target: str, files: list[StoredFile], n: int) -> DataFrame:
        """The rows of one month's files in ``n`` partitions at most; whole files or parts of them are put together."""
        by_root: dict[str, list[str]] = {}
        for file in files:
            by_root.setdefault(file.root, []).append(file.path)
        return reduce(
            DataFrame.unionByName, [self._scan(target, root, *paths) for root, paths in by_root.items()]
        ).coalesce(n)

    def replaced_files(self, target: str) -> list[str]:
        """Names of the files that no reader starting now will open."""
        return self._state(target)["replaced"]

    def read(self, target: str, months=None, with_null_dates: bool = False) -> DataFrame:
        """The target's rows; for a fact, optionally only some months (their first days), and NULL."""
        schema = WAREHOUSE[target]
        if not path_exists(self.spark, self.path(target)):
            return empty_like(schema, self.spark)
        df = self._stored(target)
        if target in DATE_PARTITIONED and months is not None:
            wanted = F.col(MONTH_COLUMN).isin(months)
            df = df.where(wanted | F.col(MONTH_COLUMN).isNull() if with_null_dates else wanted)
        return df.select(schema.fieldNames())

    def _write(self, target: str, rows: DataFrame, mode: str) -> None:
        rows = rows.select(WAREHOUSE[target].fieldNames())
        by = DATE_PARTITIONED.get(target)
        if by:
            month = F.trunc(by, "month")
            spread = rows.repartition(month, SPREAD_BY[target]).withColumn(MONTH_COLUMN, month)
            writer = spread.write.partitionBy(MONTH_COLUMN)
        else:
            writer = rows.write
        with dropping_shuffles(self.spark):
            writer.mode(mode).option("compression", "zstd").parquet(self.path(target))

    def append(self, target: str, rows: DataFrame) -> None:
        self._write(target, rows, "append")

    def seed(self, target: str, rows: DataFrame) -> None:
        """Replace a target with the given rows (a warehouse state to start from)."""
        self._write(target, rows, "overwrite")
        if self._state(target)["packed"]:
            self._publish(target, [], [])


def stage_and_append(warehouse, target: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to a target through a staged copy; returns the staged rows.

    The new rows are compared with the target they are appended to, so the
    lazy plan would find nothing new once the append is done. They are first
    written to a staging folder beside the warehouse and appended from there:
    the append reads fixed files, a retried task appends the same rows, and
    the caller can count or inspect exactly what was appended.
    """
    spark = rows.sparkSession
    staging = f"{warehouse.staging_root}/{target}-{uuid.uuid4().hex[:12]}"
    schema = WAREHOUSE[target]
    with dropping_shuffles(spark):
        rows.select(schema.fieldNames()).write.mode("overwrite").option("compression", "zstd").parquet(staging)
    staged = spark.read.schema(schema).parquet(staging)
    warehouse.append(target, staged)
    return staged


def source_months(spec: LoadSpec, source: DataFrame) -> list[dt.date]:
    """The first days of the months that a fact load's source has dates in: one row per month.

    Taking the month out of a text costs far less than reading the text as a date. An impossible day
    such as 30 February adds its month, so a load may read a month too many but never one too few.
    """
    months = source.select(month_text(spec.day_text).alias("month")).distinct().collect()
    written = {tuple(map(int, r["month"].split("-"))) for r in months if r["month"]}
    return sorted(dt.date(year, month, 1) for year, month in written if 1 <= month <= 12)


def bounded_target(warehouse, spec: LoadSpec, source: DataFrame, null_safe: bool = False) -> DataFrame:
    """The part of a target that can match the source.

    A fact key includes its date, so fact rows of other days never match;
    the warehouse reads only the months that the source has lines in, so one
    very old line adds one month. Under NULL-safe matching, rows with a NULL
    date are read too. Dimensions are read whole (their key columns only).
    """
    if "dimdateid" not in spec.keys:
        return warehouse.read(spec.target)
    return warehouse.read(spec.target, source_months(spec, source), with_null_dates=null_safe)


def append_new_rows(
    warehouse, spec: LoadSpec, source: DataFrame, null_safe: bool = False, distinct_source: bool = False
) -> DataFrame:
    """Append a load's new rows to its target; returns the appended rows.

    The fact's append writes all rows of a key from one task, so a load that
    stops midway leaves each key complete or absent, and a rerun repairs it.
    """
    target = bounded_target(warehouse, spec, source, null_safe)
    rows = plan_load(spec, source, target, null_safe=null_safe, distinct_source=distinct_source)
    return stage_and_append(warehouse, spec.target, rows)


def run_load(
    warehouse, spec: LoadSpec, source: DataFrame, null_safe: bool = False, distinct_source: bool = False
) -> int:
    """Append a load's new rows to its target; returns how many rows were appended."""
    return append_new_rows(warehouse, spec, source, null_safe, distinct_source).count()


def warn_unknown_table(name: str) -> None:
    log.warning("no warehouse load for table %r; nothing written", name)
