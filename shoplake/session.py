"""Where jobs keep the files they write.

On a cluster every executor must see the same folder, so jobs never pick a
machine-local temporary folder: they write below the shared folder that the
session names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder,
so concurrent or repeated runs never touch each other's files.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
#: Whether the shuffle files of a query are deleted when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    On a cluster it must be set (an error otherwise). A local-mode session
    without it, where driver and executors share one machine, gets a fresh
    folder of its own for the life of its SparkContext.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_DIR, None) or sc.getConf().get(CHECKPOINT_DIR, None)
    if value:
        return value.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that every executor can reach")
    if getattr(sc, "_shoplake_local_dir", None) is None:
        import tempfile

        sc._shoplake_local_dir = tempfile.mkdtemp(prefix="run-")
    return sc._shoplake_local_dir


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/shoplake/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries that run inside the block see ``value``; the former value holds again afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def dropping_shuffles(spark: SparkSession):
    """Writes inside the block delete their shuffle files, which nothing reads again, once they are done."""
    return setting(spark, DROP_SHUFFLES, "true")


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    The result's lineage starts at those files: steps that pass over it many
    times (model training) compute its plan once, and a lost executor costs
    a re-read of files, not a recomputation from the raw tables. The files go
    when the application ends. The shuffle files of the write, which nothing
    reads again, go as soon as it is done.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    with dropping_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    delete_at_exit(spark, path)
    step = spark.read.schema(df.schema).parquet(path)
    step.written_step = path
    return step


def discard(*steps) -> None:
    """Delete the files of steps that ``materialize`` returned in this run, once nothing reads them again."""
    for step in steps:
        target = step.sparkSession._jvm.org.apache.hadoop.fs.Path(step.written_step)
        target.getFileSystem(step.sparkSession._jsc.hadoopConfiguration()).delete(target, True)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system drop ``path``, which this run made, when the application ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point Spark's own checkpoints (``DataFrame.checkpoint``) at the shared folder."""
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Make ``shoplake`` importable by the Python workers of every executor.

    Steps that run Python on executors (the feed source's reader, the
    streaming state function) import this package there. Where it is not
    installed on the executors, it is zipped into the shared folder through
    the Hadoop file system and added with ``addPyFile``, once per session.
    """
    sc = spark.sparkContext
    if sc.getConf().get("spark.shoplake.shipped", None) or getattr(sc, "_shoplake_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{run_dir(spark, 'pyfiles')}/shoplake.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(str(fs.makeQualified(path).toString()))
    sc._shoplake_shipped = True
