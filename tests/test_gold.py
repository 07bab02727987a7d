import pytest
from pyspark.sql import functions as F

from strata.operators.embedding import Md5Encoder, embed_requests, split_whole_papers
from strata.plans import gold
from tests.conftest import assert_same, duck_rows, lake_dir, spark_rows

LAKES = ["sf0.01", "odd"]


@pytest.mark.parametrize("lake", LAKES)
def test_gold_embed_job_and_rerun(spark, lake, tmp_path):
    target = str(tmp_path / "gold")
    first = gold.gold_embed_job(spark, lake_dir(lake), target_dir=target)
    cols, want = duck_rows(gold.GOLD_EMBED_JOB_SQL, lake_dir(lake))
    # vector_string is compared after parsing: both sides print the same doubles differently.
    got = first.withColumn("vector_string", F.lit(None).cast("string"))
    _, g = spark_rows(got)
    assert sorted(r[:6] + r[7:] for r in g) == sorted(r[:6] + r[7:] for r in want)
    assert all([float(x) for x in r.vector_string.split(",")] == r.embedding for r in first.collect())
    again = gold.gold_embed_job(spark, lake_dir(lake), target_dir=target)
    assert again.count() == 0
    assert spark.read.parquet(f"{target}/chunks.parquet").count() == len(want)


def test_gold_compaction_is_idempotent(spark, tmp_path):
    lake = lake_dir("sf0.01")
    once = gold.gold_table_compaction(spark, lake, target_path=str(tmp_path / "c1"))
    assert_same(once, gold.GOLD_TABLE_COMPACTION_SQL, lake)
    twice = gold.compact_chunks(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_full_rebuild_matches(spark, tmp_path):
    lake = lake_dir("sf0.01")
    got = gold.gold_full_rebuild(spark, lake, target_path=str(tmp_path / "r")).drop("vector_string")
    _, want = duck_rows(gold.GOLD_FULL_REBUILD_SQL, lake)
    _, g = spark_rows(got)
    assert sorted(g) == sorted(r[:6] + r[7:] for r in want)


class FailingSecondBatch(Md5Encoder):
    """Made-up encoder fault: any request starting at chunk 32 gets a short reply."""

    def encode(self, texts):
        out = super().encode(texts)
        return out[:-1] if self.fail else out

    fail = False


def test_whole_papers_only_and_batches_of_32(spark):
    rows = [("p1", i, f"text {i}") for i in range(65)] + [("p2", i, f"other {i}") for i in range(3)]
    df = spark.createDataFrame(rows, "paper_id string, chunk_index int, chunk_text string")
    sizes = []

    class Recording(Md5Encoder):
        def encode(self, texts):
            if texts and texts[0] == "text 32":
                return super().encode(texts)[:-1]
            return super().encode(texts)

    out = embed_requests(df, Recording, retries=1)
    good, rejects = split_whole_papers(out)
    assert {r.paper_id for r in good.collect()} == {"p2"}
    rj = rejects.collect()
    assert [r.paper_id for r in rj] == ["p1"] and "31 vectors for 32 texts" in rj[0].error and rj[0].attempts == 2
    ok = embed_requests(df, Md5Encoder)
    assert ok.filter("error IS NULL").count() == 68


def test_request_sizes(spark):
    import collections
    rows = [("p1", i, f"t{i}") for i in range(65)]
    df = spark.createDataFrame(rows, "paper_id string, chunk_index int, chunk_text string")
    calls = collections.Counter()

    class Sizes(Md5Encoder):
        def encode(self, texts):
            # Encodes the request size into the first component to observe it.
            return [[float(len(texts))] + v[1:] for v in super().encode(texts)]

    got = {r.chunk_index: r.embedding[0] for r in embed_requests(df, Sizes).collect()}
    assert [got[0], got[31], got[32], got[63], got[64]] == [32.0, 32.0, 32.0, 32.0, 1.0]
