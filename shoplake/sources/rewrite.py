"""Changing rows inside stored tables without rewriting whole tables.

Only the files that hold rows to be changed are written anew. Each new file takes the place of the old
one in a single step of the file system, under the same name: a reader sees the old file or the new one,
and a run that stops midway leaves every file either as it was or changed. Running again does the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import delete_at_exit

FILE = "rewritten_file"


def replace_file(spark: SparkSession, new: str, old: str) -> None:
    """Put the file ``new`` in the place of ``old``, in one step."""
    hadoop = spark._jvm.org.apache.hadoop
    options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    options[0] = hadoop.fs.Options.Rename.OVERWRITE
    target = hadoop.fs.Path(old)
    files = hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    files.rename(hadoop.fs.Path(new), target, options)


def _data_file(spark: SparkSession, folder: str) -> str | None:
    """The one data file of a folder that Spark wrote; None if there is no such folder."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/part-*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    if len(found) > 1:
        raise RuntimeError(f"{folder} holds {len(found)} files where one was expected")
    return found[0].getPath().toString() if len(found) else None


def rewrite_rows(
    spark: SparkSession,
    folder: str,
    read: Callable[[list[str]], DataFrame],
    write: Callable[[DataFrame, str], None],
    affected: Callable[[DataFrame], DataFrame],
    change: Callable[[DataFrame], DataFrame],
) -> int:
    """Apply ``change`` to every file below ``folder`` that holds an ``affected`` row; returns their number.

    ``read`` reads a list of files or folders, ``write`` writes rows as one file for each value of the
    column ``FILE``, and ``change`` keeps that column. File names, not rows, pass through the driver.
    """
    path = F.col("_metadata.file_path")
    found = affected(read([folder]).withColumn(FILE, path)).select(FILE).distinct()
    old = {r["mark"]: r[FILE] for r in found.select(FILE, F.xxhash64(FILE).alias("mark")).collect()}
    if not old:
        return 0
    staged = f"{folder}/_rewrite-{uuid.uuid4().hex[:12]}"
    delete_at_exit(spark, staged)
    rows = read(sorted(old.values()))
    changed = change(rows.withColumn(FILE, F.xxhash64(path)))
    write(changed.repartition(len(old), FILE), f"{staged}/files")
    for mark, name in old.items():
        new = _data_file(spark, f"{staged}/files/{FILE}={mark}")
        if new is None:  # no row is left
            empty = f"{staged}/empty-{mark}"
            write(spark.createDataFrame([], rows.schema), empty)
            new = _data_file(spark, empty)
        replace_file(spark, new, name)
    spark.catalog.refreshByPath(folder)
    return len(old)
