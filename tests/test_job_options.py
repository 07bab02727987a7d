"""What the jobs do with slow or failing services, table formats, file sizes and interrupted writes; all services are made up."""

import threading
import time

import pytest
from pyspark.sql import functions as F

from strata.operators.embedding import Md5Encoder
from strata.operators.known_keys import KnownKeys
from strata.sources.lake import Lake, append, replace_table


def fails(attempt):
    raise OSError(f"down at {attempt}")


class NoteSleep:
    """A clock that writes down what it is asked to wait."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, seconds):
        with open(f"{self.folder}/waits", "a") as f:
            f.write(f"{seconds}\n")


class NoService:
    def get(self, url):
        return 503, None


class SometimesHangs:
    """Never answers a request that holds the text "stuck"."""

    def encode(self, texts):
        if "stuck" in texts:
            time.sleep(3600)
        time.sleep(0.01 * (len(texts[0]) % 4))
        return Md5Encoder().encode(texts)


def test_an_unfinished_replacement_is_not_read(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(spark.range(3), "papers")
    marker = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(marker, "false")  # as if the write stopped before its last step
    try:
        replace_table(spark.range(5), lake.path("papers"))
    finally:
        conf.unset(marker)
    assert lake.table("papers").count() == 3
    assert spark.read.parquet(lake.path("papers")).count() == 3
    replace_table(spark.range(7), lake.path("papers"))
    assert lake.table("papers").count() == 7


def test_versions_of_earlier_releases_are_read(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    spark.range(4).write.parquet(f"{lake.path('papers')}/_v=001700000000000-0a1b2c3d")
    assert lake.table("papers").count() == 4
    replace_table(spark.range(2), lake.path("papers"))
    assert lake.table("papers").count() == 2


def test_files_of_a_day_follow_from_its_bytes(spark, tmp_path):
    rows = spark.range(4000).select("id", (F.col("id") % 4).alias("day"), F.sha2(F.col("id").cast("string"), 512).alias("text")).repartition(40)
    assert append(rows, f"{tmp_path}/few", partition_by=["day"]) == 4000
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "32k")
    try:
        append(rows, f"{tmp_path}/many", partition_by=["day"])
    finally:
        spark.conf.set(size, before)
    files = {name: len(list((tmp_path / name).glob("day=*/*.parquet"))) for name in ("few", "many")}
    assert files["few"] <= 8 < files["many"]


@pytest.mark.parametrize("looked_up", [1000, 3])
def test_known_keys_are_told_exactly(spark, tmp_path, monkeypatch, looked_up):
    from strata.operators import known_keys

    monkeypatch.setattr(known_keys, "LOOKED_UP", looked_up)
    known = KnownKeys(spark, f"{tmp_path}/filter", "k", 3000)
    keys = spark.range(6000).select(F.col("id").cast("string").alias("k"))
    first, second = keys.filter("k < 2000"), keys.filter("k >= 2000 AND k < 3000")
    known.add(first, -1)
    known.add(second, 0)
    asked = []

    def lookup():
        asked.append(1)
        return first.unionByName(second)

    rows = keys.unionByName(spark.createDataFrame([(None,)], "k string"))
    assert {r.k for r in known.new(rows, 1, lookup).collect()} == {None, *map(str, range(3000, 6000))}
    assert {r.k for r in known.new(second, 0, lambda: first).collect()} == set(map(str, range(2000, 3000)))
    bits = known.spark.read.parquet(known.path).count()
    assert asked and bits <= 2 * known.pieces
    assert known.new(keys.filter("k = 5999"), 1, lookup).count() == 1
