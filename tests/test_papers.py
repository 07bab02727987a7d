import pytest
from pyspark.sql import functions as F

from strata.operators import chunking
from strata.plans import papers
from tests.conftest import assert_same, lake_dir

LAKES = ["sf0.01", "odd"]


@pytest.mark.parametrize("lake", LAKES)
def test_latest_papers(spark, lake):
    assert_same(papers.latest_papers(spark, lake_dir(lake)), papers.LATEST_PAPERS_SQL, lake_dir(lake))


@pytest.mark.parametrize("lake", LAKES)
def test_chunk_papers(spark, lake):
    assert_same(papers.chunk_papers(spark, lake_dir(lake)), papers.CHUNK_PAPERS_SQL, lake_dir(lake))


@pytest.mark.parametrize("lake", LAKES)
def test_paper_word_counts(spark, lake):
    assert_same(papers.paper_word_counts(spark, lake_dir(lake)), papers.PAPER_WORD_COUNTS_SQL, lake_dir(lake))


@pytest.mark.parametrize("lake", LAKES)
def test_request_batches(spark, lake):
    assert_same(papers.request_batches(spark, lake_dir(lake)), papers.REQUEST_BATCHES_SQL, lake_dir(lake))


@pytest.mark.parametrize("lake", LAKES + ["sf0.1"])
def test_gold_backlog_daily(spark, lake):
    assert_same(papers.gold_backlog_daily(spark, lake_dir(lake)), papers.GOLD_BACKLOG_DAILY_SQL, lake_dir(lake))


@pytest.mark.parametrize("lake", LAKES)
def test_unprocessed_papers(spark, lake):
    assert_same(papers.unprocessed_papers(spark, lake_dir(lake)), papers.UNPROCESSED_PAPERS_SQL, lake_dir(lake))


def _brute_chunks(text, size=200, overlap=40):
    w = text.split() if text else []
    out = []
    for i in range(0, len(w), size - overlap):
        out.append(" ".join(w[i:i + size]))
        if i + size >= len(w):
            break
    return out


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 1), (160, 1), (161, 1), (200, 1), (201, 2),
                                        (360, 2), (361, 3), (520, 3), (521, 4)])
def test_chunk_counts_at_edges(spark, n, expected):
    text = " ".join(f"w{i}" for i in range(n))
    df = spark.createDataFrame([("p", "t", text)], "paper_id string, title string, full_text string")
    rows = chunking.chunk_papers(df).orderBy("chunk_index").collect()
    assert [r.chunk_text for r in rows] == _brute_chunks(text)
    assert len(rows) == expected
    wc = chunking.word_counts(df).first()
    assert wc.n_chunks == expected and wc.n_words == n


def test_small_windows_and_odd_whitespace(spark):
    # Made-up texts: unusual whitespace, zero-width space, blank and null text.
    rows = [("a", "a b c d e f"), ("b", "x y　z​q"), ("c", " \t\n "), ("d", None),
            ("e", " lead and trail ")]
    df = spark.createDataFrame(rows, "paper_id string, full_text string").withColumn("title", F.lit(None).cast("string"))
    got = chunking.chunk_papers(df, size=3, overlap=1).orderBy("paper_id", "chunk_index").collect()
    by = {}
    for r in got:
        by.setdefault(r.paper_id, []).append(r.chunk_text)
    assert by["a"] == ["a b c", "c d e", "e f"]
    assert by["b"] == ["x y z​q"]
    assert by["e"] == ["lead and trail"]
    assert "c" not in by and "d" not in by
    for pid, text in rows:
        assert by.get(pid, []) == _brute_chunks(text, 3, 1)


def test_chunking_plan_has_no_shuffle_or_python(spark):
    df = spark.createDataFrame([("p", "t", "a b c")], "paper_id string, title string, full_text string")
    plan = chunking.chunk_papers(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("lake", LAKES)
def test_document_length_quantiles(spark, lake):
    from tests.conftest import duck_rows
    _, rows = duck_rows(f"{papers.PAPER_WORD_COUNTS_SQL}", lake_dir(lake))
    n = sorted(r[1] for r in rows)
    got = papers.document_length_quantiles(spark, lake_dir(lake)).first()
    assert got.papers == len(n) and got.max_words == max(n)
    for q, v in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99)]:
        ranks = [(i + 1) / len(n) for i, x in enumerate(n) if x == v]
        assert ranks and min(abs(r - q) for r in ranks) <= 0.01 + 1 / len(n)


def test_embed_chunks_model_checks_dimension(spark):
    from strata.plans import gold
    got = gold.embed_chunks_model(spark, lake_dir("sf0.01"), dim=64)
    rows = got.collect()
    assert rows and all(len(r.embedding) == 64 for r in rows)
    assert all(abs(sum(x * x for x in r.embedding) - 1) < 1e-9 or sum(r.embedding) == 0 for r in rows)
    # A model that answers with the wrong dimension rejects every paper.
    from strata.operators.embedding import HashingEncoder
    bad = gold.embed_chunks_model(spark, lake_dir("sf0.01"), make_encoder=lambda: HashingEncoder(32), dim=64, retries=3)
    assert bad.count() == 0
