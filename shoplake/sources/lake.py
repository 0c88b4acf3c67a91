"""The data lake's layers on any Hadoop-compatible file system.

Layout below ``root``::

    bronze/shop/<table>/run_date=YYYY-MM-DD/   CSV snapshot of a day, with a header
    bronze_latest/shop/<table>/                undated CSV copy, replaced each run
    bronze/out_of_stock/run_date=YYYY-MM-DD/   feed records of a day, JSON Lines
    silver/shop/<table>/                       distinct rows of the last snapshot, Parquet
    silver/out_of_stock/run_date=YYYY-MM-DD/   distinct feed records per day, Parquet
    warehouse/<target>/                        dimensions and facts, Parquet
    exports/<table>/                           tab-separated text exports

Bronze CSV is written and read with options that keep every value: quotes
are doubled, blanks are never trimmed, line breaks and carriage returns stay
inside quoted fields, timestamps keep their microseconds, and the empty
string stays apart from NULL (NULL is an unquoted empty field, '' a quoted
one; the reader's NULL marker is a text that never occurs). The files are
compressed (``.csv.gz``), as a day's snapshot repeats most of the day before.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import dropping_shuffles

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# A multi-line CSV file cannot be split, compressed or not, so big tables are written as many
# bounded files, which a later read spreads over many tasks.
MAX_ROWS_PER_FILE = 1_000_000

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "nullValue": "\u0000",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def day_text(run_date: dt.date | str) -> str:
    """The run date as the ``YYYY-MM-DD`` label used in paths and requests."""
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date).isoformat()
    return run_date.isoformat()


def write_csv(df: DataFrame, path: str) -> int:
    """Replace ``path`` with ``df`` as CSV; returns the rows that the written files hold.

    The count reads the new files back, so it counts records as a reader splits them.
    """
    with dropping_shuffles(df.sparkSession):
        df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema).count()


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with the declared schema; a missing path fails."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV at ``path`` and read it back with ``df``'s schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def _escape_text(c: Column) -> Column:
    for raw, escaped in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def text_lines(df: DataFrame) -> DataFrame:
    """Each row as one tab-separated line, backslash-escaped, with ``\\N`` for NULL.

    Values keep their text; a value that is literally ``\\N`` becomes ``\\\\N``,
    so only NULL is a bare ``\\N``. Timestamps read ``YYYY-MM-DD HH:MM:SS`` with
    a fraction of up to six digits when it is not zero.
    """
    parts = [
        F.coalesce(_escape_text(F.col(f.name).cast("string")), F.lit("\\N"))
        for f in df.schema.fields
    ]
    return df.select(F.concat_ws("\t", *parts).alias("line"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file whole or not at all; fails if it exists."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    target, part = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:12]}.tmp")
    fs = target.getFileSystem(conf)
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(part, target):
        fs.delete(part, False)
        raise FileExistsError(path)


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    source = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = source.getFileSystem(spark._jsc.hadoopConfiguration()).open(source)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def existing_partitions(spark: SparkSession, root: str, column: str) -> set[str]:
    """Values of the ``<column>=<value>`` folders below ``root``, from one listing."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/{column}=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    prefix = f"{column}="
    return {s.getPath().getName()[len(prefix):] for s in statuses if s.isDirectory()}


class Lake:
    """Paths and readers/writers of the lake's layers below one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str = "shop"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    # ------------------------------------------------------------ paths
    def bronze_table(self, table: str) -> str:
        return f"{self.root}/bronze/{self.database}/{table}"

    def bronze_day(self, table: str, run_date) -> str:
        return f"{self.bronze_table(table)}/run_date={day_text(run_date)}"

    def bronze_latest(self, table: str) -> str:
        return f"{self.root}/bronze_latest/{self.database}/{table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{self.database}/{table}"

    @property
    def feed_bronze(self) -> str:
        return f"{self.root}/bronze/out_of_stock"

    @property
    def feed_silver(self) -> str:
        return f"{self.root}/silver/out_of_stock"

    @property
    def warehouse_root(self) -> str:
        return f"{self.root}/warehouse"

    def export(self, table: str) -> str:
        return f"{self.root}/exports/{table}"

    # ------------------------------------------------------------ bronze tables
    def write_snapshot(self, table: str, df: DataFrame, run_date) -> int:
        """Land a table's rows as the CSV snapshot of ``run_date``; other days stay."""
        return write_csv(df, self.bronze_day(table, run_date))

    def read_snapshot(self, table: str, run_date, schema: T.StructType) -> DataFrame:
        return read_csv(self.spark, self.bronze_day(table, run_date), schema)

    def write_latest(self, table: str, df: DataFrame) -> int:
        """Replace the table's undated bronze copy."""
        return write_csv(df, self.bronze_latest(table))

    def read_latest(self, table: str, schema: T.StructType) -> DataFrame:
        return read_csv(self.spark, self.bronze_latest(table), schema)

    # ------------------------------------------------------------ silver tables
    def write_silver(self, table: str, df: DataFrame) -> None:
        with dropping_shuffles(self.spark):
            df.write.mode("overwrite").option("compression", "zstd").parquet(self.silver(table))

    def read_silver(self, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.silver(table))

    # ------------------------------------------------------------ text export
    def export_text(self, table: str, df: DataFrame) -> str:
        """Write ``text_lines(df)`` as text files, one line per row; returns the folder."""
        path = self.export(table)
        text_lines(df).write.mode("overwrite").text(path)
        return path
