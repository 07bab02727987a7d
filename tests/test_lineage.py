import duckdb
import pandas as pd
import pytest

from strata.plans import lineage
from tests import feed_oracle
from tests.conftest import _norm, assert_same, lake_dir, spark_rows

LAKES = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("lake", LAKES)
def test_stage_counts(spark, lake):
    assert_same(lineage.stage_counts(spark, lake_dir(lake)), lineage.STAGE_COUNTS_SQL, lake_dir(lake))


def _con(lake):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["audit_events", "raw_documents", "papers", "chunks"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{lake}/{t}.parquet'")
    ents = pd.DataFrame([e for e in feed_oracle.entries(lake) if e["in_cap"]],
                        columns=["paper_id", "fetched_at"])
    con.register("capped", ents)
    return con


def _rows(con, sql):
    return sorted([tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()], key=str)


@pytest.mark.parametrize("lake", LAKES)
def test_lineage_status(spark, lake):
    con = _con(lake_dir(lake))
    want = _rows(con, """
      WITH ids AS (SELECT paper_id FROM capped UNION SELECT paper_id FROM audit_events
                   UNION SELECT paper_id FROM raw_documents UNION SELECT paper_id FROM papers
                   UNION SELECT paper_id FROM chunks),
      f AS (SELECT paper_id,
        paper_id IN (SELECT paper_id FROM capped WHERE paper_id IS NOT NULL) AS discovered,
        paper_id IN (SELECT paper_id FROM audit_events WHERE status = 'INGESTED' AND paper_id IS NOT NULL) AS ingested,
        paper_id IN (SELECT paper_id FROM audit_events WHERE status LIKE 'FAILED%' AND paper_id IS NOT NULL) AS failed,
        paper_id IN (SELECT paper_id FROM raw_documents WHERE paper_id IS NOT NULL) AS landed,
        paper_id IN (SELECT paper_id FROM papers WHERE paper_id IS NOT NULL) AS extracted,
        paper_id IN (SELECT paper_id FROM chunks WHERE paper_id IS NOT NULL) AS embedded FROM ids WHERE paper_id IS NOT NULL)
      SELECT *, CASE WHEN embedded THEN 'embedded' WHEN extracted THEN 'extracted' WHEN landed THEN 'landed'
                     WHEN ingested THEN 'ingested' WHEN discovered THEN 'discovered' WHEN failed THEN 'failed'
                     ELSE 'unknown' END FROM f""")
    _, got = spark_rows(lineage.lineage_status(spark, lake_dir(lake)))
    assert sorted(got, key=str) == want


@pytest.mark.parametrize("lake", LAKES)
def test_daily_funnel(spark, lake):
    con = _con(lake_dir(lake))
    want = _rows(con, """
      WITH e AS (
        SELECT CAST(timezone('UTC', fetched_at) AS DATE) d, 'a' s, paper_id FROM capped
        UNION ALL SELECT CAST(timezone('UTC', "timestamp") AS DATE), 'b', paper_id FROM audit_events WHERE status = 'INGESTED'
        UNION ALL SELECT ingestion_date, 'c', paper_id FROM raw_documents
        UNION ALL SELECT CAST(timezone('UTC', processed_timestamp) AS DATE), 'd', paper_id FROM papers
        UNION ALL SELECT CAST(timezone('UTC', created_at) AS DATE), 'e', paper_id FROM chunks)
      SELECT d, count(DISTINCT paper_id) FILTER (WHERE s = 'a'), count(DISTINCT paper_id) FILTER (WHERE s = 'b'),
             count(DISTINCT paper_id) FILTER (WHERE s = 'c'), count(DISTINCT paper_id) FILTER (WHERE s = 'd'),
             count(DISTINCT paper_id) FILTER (WHERE s = 'e')
      FROM e WHERE d IS NOT NULL AND paper_id IS NOT NULL GROUP BY d""")
    _, got = spark_rows(lineage.daily_funnel(spark, lake_dir(lake)))
    assert sorted(got, key=str) == want


@pytest.mark.parametrize("lake", LAKES)
def test_paper_latency(spark, lake):
    con = _con(lake_dir(lake))
    want = _rows(con, """
      WITH d AS (SELECT paper_id, min(fetched_at) t FROM capped GROUP BY 1)
      SELECT d.paper_id, d.t,
        (SELECT min("timestamp") FROM audit_events a WHERE a.paper_id = d.paper_id AND status = 'INGESTED'),
        (SELECT min(processed_timestamp) FROM papers p WHERE p.paper_id = d.paper_id),
        (SELECT min(created_at) FROM chunks c WHERE c.paper_id = d.paper_id),
        (epoch_us((SELECT min(created_at) FROM chunks c WHERE c.paper_id = d.paper_id)) - epoch_us(d.t))
          / 3600000000.0 FROM d""")
    _, got = spark_rows(lineage.paper_latency(spark, lake_dir(lake)))
    assert sorted(got, key=str) == want
