"""Report rows that the given tables don't hold, on small lakes made up for the tests."""

import datetime as dt

import pytest
from strata.operators.embedding import Md5Encoder, embed_requests
from strata.plans import audit, lineage, papers
from tests.conftest import lake_dir

DAY = dt.datetime(2026, 4, 8, 12, tzinfo=dt.timezone.utc)
TABLES = ("feed_responses", "audit_events", "raw_documents", "papers", "chunks")


@pytest.fixture()
def lake(spark, tmp_path):
    """A lake of empty tables, and a function that fills one of them."""
    schemas = {t: spark.read.parquet(f"{lake_dir('sf0.001')}/{t}.parquet").schema for t in TABLES}

    def fill(table, rows):
        spark.createDataFrame([tuple(r.get(c) for c in schemas[table].names) for r in rows], schemas[table]).write.mode("overwrite").parquet(
            f"{tmp_path}/{table}.parquet")

    for t in TABLES:
        fill(t, [])
    return str(tmp_path), fill


def test_a_stage_without_rows_has_its_row(spark, lake):
    path, fill = lake
    fill("audit_events", [{"paper_id": "p1", "status": "INGESTED", "timestamp": DAY}])
    got = {r.stage: r.rows for r in lineage.stage_counts(spark, path).collect()}
    assert got == {"responses": 0, "ingested": 1, "failed": 0, "landed": 0, "extracted": 0, "embedded": 0}


def test_a_paper_known_by_another_status_only_is_listed(spark, lake):
    path, fill = lake
    fill("audit_events", [{"paper_id": "p1", "status": "QUEUED", "timestamp": DAY}, {"paper_id": "p2", "status": "INGESTED", "timestamp": DAY}])
    assert {r.paper_id: r.stage for r in lineage.lineage_status(spark, path).collect()} == {"p1": "unknown", "p2": "ingested"}


def test_an_empty_id_counts_as_a_paper(spark, lake):
    path, fill = lake
    fill("audit_events", [{"paper_id": p, "status": "INGESTED", "timestamp": DAY} for p in ("", "a", "b", "b")])
    assert [(r.events, r.papers) for r in audit.approx_distinct_papers_daily(spark, path).collect()] == [(4, 3)]


class SmallRequests(Md5Encoder):
    def encode(self, texts):
        assert len(texts) <= 32
        return super().encode(texts)


def test_many_texts_of_one_chunk_index_take_several_requests(spark):
    rows = spark.createDataFrame([("p", 0, f"text {k}") for k in range(96)], "paper_id string, chunk_index int, chunk_text string")
    got = embed_requests(rows, SmallRequests, keys=["paper_id", "chunk_index", "chunk_text"]).collect()
    assert len(got) == 96 and all(r.error is None for r in got)
