"""The corpus pipeline on made-up documents with nulls, repeated rows and columns named like those of its stages."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary")
COLUMNS = "doc_id long, text string, lang string, source string, toxic string, kept int, keep_id string, leaks string, severity string, component_id int"


def story(k):
    """A made-up text of its own words."""
    return " ".join(f"w{k}x{i}" for i in range(200))


@pytest.fixture
def lake(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(20))
    # "blorgface" is a made-up insult.
    texts = {1: story(1), 2: story(1).replace(" ", "  "), 3: story(3), 4: None, 5: "", 6: f"{story(6)} {item} {story(66)}", 7: "yes " + story(7), 8: "blorgface " + story(8)}
    labelled = {100 + k: ("blorgface " if k % 2 else "") + story(100 + k) for k in range(80)}
    rows = [(i, t, "en", "web", "clash", 7, "clash", "clash", "clash", 7) for i, t in (texts | labelled).items()]
    rows += [rows[2], (None, story(9), None, None, None, None, None, None, None, None)]
    tables = {
        "documents": (rows, COLUMNS),
        "labels": ([(i, i % 2) for i in labelled], "doc_id long, toxic int"),
        "benchmark": ([(1, item), (2, "yes"), (3, None)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_drops_its_own(spark, lake):
    docs = spark.read.parquet(f"{lake}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, lake)
        assert kept.columns == docs.columns
        assert kept.filter("lang = 'en' AND (toxic <> 'clash' OR kept <> 7 OR leaks <> 'clash')").count() == 0
    result = corpus_pipeline.run(spark, lake).collect()
    ids = [r.doc_id for r in result]
    assert sorted(i for i in ids if i and i < 100) == [1, 3, 4, 7] and ids.count(None) == 1
    assert all(i % 2 == 0 for i in ids if i and i >= 100)
    assert all(r.round_trip for r in result)


def test_empty_tables(spark, lake):
    docs = spark.read.parquet(f"{lake}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, lake).count() == 0
