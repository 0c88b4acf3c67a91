"""Where jobs write: the shared folder, or a local folder of their own in local mode."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplake.session import discard, materialize, run_dir, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values):
        self.master = master
        self._values = values

    def getConf(self):
        return _Conf(self._values)


class _Session:
    def __init__(self, master, values=None):
        self.conf = _Conf(values or {})
        self.sparkContext = _Context(master, values or {})


def test_uses_the_configured_shared_folder():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/x/"})
    assert shared_dir(s) == "hdfs:///shared/x"
    assert run_dir(s, "load").startswith("hdfs:///shared/x/shoplake/load-")


def test_cluster_without_shared_folder_fails():
    with pytest.raises(ValueError):
        shared_dir(_Session("yarn"))


def test_local_session_gets_one_folder_of_its_own():
    s = _Session("local[2]")
    first = shared_dir(s)
    assert os.path.isdir(first) and shared_dir(s) == first
    assert run_dir(s, "a") != run_dir(s, "a")


def test_a_written_step_leaves_no_shuffle_files(spark):
    def shuffles() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffles()
    counts = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert {r["count"] for r in counts.collect()} == {142, 143}
    assert shuffles() <= before


def test_a_step_can_be_discarded_once_it_is_used(spark):
    first, other = materialize(spark.range(5), "first"), materialize(spark.range(3), "other")
    second = materialize(first.where("id > 1"), "second")
    discard(first)
    assert not os.path.exists(first.written_step.removeprefix("file:"))
    assert (second.count(), other.count()) == (3, 3)
