import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.ids import event_id, paper_id_of, storage_key, version_of
from strata.operators.fetch import fetch_with_retry
from strata.sources.lake import Lake, conform, read_current, replace_table
from strata.functions.text import abstract_of, clean_title, cut_cell

# Made-up rows, written with overwrite and then read back.
FIXTURE = [("1901.00001", "Tides in shallow bays", "new"), ("1901.00002", None, "seen"), ("1901.00003", "", None)]
FIXTURE_SCHEMA = T.StructType([T.StructField("paper_id", T.StringType(), False),
                               T.StructField("title", T.StringType()), T.StructField("status", T.StringType())])


def test_overwrite_roundtrip_and_conform(spark, tmp_path):
    path = str(tmp_path / "table")
    df = spark.createDataFrame(FIXTURE, FIXTURE_SCHEMA)
    df.write.mode("overwrite").parquet(path)
    df.write.mode("overwrite").parquet(path)
    back = conform(spark.read.parquet(path), FIXTURE_SCHEMA)
    assert sorted(map(tuple, back.collect())) == FIXTURE
    bad = spark.createDataFrame([(None, "t", "s")], "paper_id string, title string, status string")
    with pytest.raises(Exception, match="required column paper_id is null"):
        conform(bad, FIXTURE_SCHEMA).collect()


def test_missing_table_reads_empty(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "nothing"))
    assert lake.table_or_empty("papers").count() == 0
    assert lake.table_or_empty("papers").columns == ["paper_id", "title", "abstract", "full_text", "processed_timestamp"]
    assert not lake.exists("papers")


def test_replace_keeps_readers_on_a_committed_version(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(3), path)
    assert read_current(spark, path).count() == 3
    replace_table(spark.range(5), path)
    assert read_current(spark, path).count() == 5


def test_ids_and_texts(spark):
    rows = [("http://x/abs/2401.00001v2",), ("http://x/abs/hep-th/9901001v1",), ("http://x/abs/solv-int/9901001v1",),
            ("http://x/abs/2511.00190",), (" http://x/abs/2401.00002v10\n",)]
    got = spark.createDataFrame(rows, "u string").select(paper_id_of("u").alias("p"), version_of("u").alias("v")).collect()
    assert [(r.p, r.v) for r in got] == [("2401.00001", 2), ("hep-th/9901001", 1), ("solv-int/9901001", 1),
                                         ("2511.00190", None), ("2401.00002", 10)]
    df = spark.createDataFrame([(" A\n  B ", "x" * 200, "x" * 201, "a" * 30)], "t string, a string, b string, c string")
    r = df.select(clean_title("t").alias("t"), abstract_of("a").alias("a"), abstract_of("b").alias("b"),
                  cut_cell("c").alias("c")).first()
    assert r.t == "A   B" and r.a == "" and r.b == "x" * 200 + "..." and r.c == "a" * 22 + "..."
    k = spark.createDataFrame([("p1",)], "p string").select(
        storage_key("p", F.lit("2026-04-08").cast("date")).alias("k"),
        event_id(F.lit("2026-04-08 00:00:01").cast("timestamp"), "p").alias("e")).first()
    assert k.k == "bronze/arxiv_papers/ingestion_date=2026-04-08/p1.pdf" and k.e.startswith("evt_1775606401_")


class FakeTransport:
    """In-process stand-in for an HTTP client: 404 for ids ending in 7, else the id's bytes."""

    def get(self, url):
        pid = url.rsplit("/", 1)[-1][:-4]
        return (404, None) if pid.endswith("7") else (200, pid.encode())


def test_fetch_with_retry(spark):
    req = spark.createDataFrame([("p1", "https://arxiv.org/pdf/p1.pdf"), ("p7", "https://arxiv.org/pdf/p7.pdf")],
                                "paper_id string, download_url string")
    got = {r.paper_id: r for r in fetch_with_retry(req, FakeTransport, retries=3).collect()}
    assert got["p1"].http_status == 200 and got["p1"].content == b"p1" and got["p1"].attempts == 1
    assert got["p7"].http_status == 404 and got["p7"].attempts == 4 and got["p7"].content is None
    assert got["p7"].error == "Failed to download PDF from https://arxiv.org/pdf/p7.pdf, status code: 404"


def test_partition_functions_import_from_any_directory(tmp_path):
    """A fresh driver started outside the repository runs a Python-worker operator."""
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = (
        f"import sys; sys.path.insert(0, {repo!r})\n"
        "from strata.session import local_session\n"
        "from strata.operators.retry import with_retries\n"
        "s = local_session(2); s.sparkContext.setLogLevel('ERROR')\n"
        "df = s.range(20).withColumnRenamed('id', 'k')\n"
        "from strata.plans.spans import FlakyCall\n"
        "print('rows', with_retries(df, 'k', lambda: FlakyCall(7)).count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=600)
    assert "rows 20" in out.stdout, out.stderr[-2000:]


class FakeSearch:
    """Made-up search service: a two-entry Atom feed, or 503 for the keyword 'down'."""

    FEED = ('<feed xmlns="http://www.w3.org/2005/Atom"><entry><id>http://x/abs/2401.00001v2</id>'
            '<title>A\n  title</title></entry><entry><id>http://x/abs/2401.00002</id><title>B</title></entry></feed>')

    def get(self, url):
        return (503, None) if "%22down%22" in url else (200, self.FEED.encode())
