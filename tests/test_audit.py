import pytest

from strata.plans import audit, landing
from tests.conftest import assert_same, duck_rows, lake_dir, spark_rows

LAKES = ["sf0.01", "odd", "sf0.1"]

CASES = [
    (audit.daily_ingestion_summary, audit.DAILY_INGESTION_SUMMARY_SQL),
    (audit.failure_reasons, audit.FAILURE_REASONS_SQL),
    (audit.duplicate_ingestions, audit.DUPLICATE_INGESTIONS_SQL),
    (audit.audit_event_id_collisions, audit.AUDIT_EVENT_ID_COLLISIONS_SQL),
    (audit.landing_key_mismatch, audit.LANDING_KEY_MISMATCH_SQL),
    (audit.ingested_on_date, audit.INGESTED_ON_DATE_SQL),
    (audit.missing_raw_objects, audit.MISSING_RAW_OBJECTS_SQL),
    (audit.audit_schema_check, audit.AUDIT_SCHEMA_CHECK_SQL),
    (landing.landing_retention, landing.LANDING_RETENTION_SQL),
    (landing.landing_prefix_inventory, landing.LANDING_PREFIX_INVENTORY_SQL),
]


@pytest.mark.parametrize("lake", LAKES)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, lake, query, sql):
    assert_same(query(spark, lake_dir(lake)), sql, lake_dir(lake))


@pytest.mark.parametrize("lake", LAKES)
def test_approx_distinct_within_bounds(spark, lake):
    _, got = spark_rows(audit.approx_distinct_papers_daily(spark, lake_dir(lake)))
    _, exact = duck_rows(audit.APPROX_DISTINCT_PAPERS_DAILY_SQL, lake_dir(lake))
    exact = {r[0]: r for r in exact}
    assert set(exact) == {r[0] for r in got}
    for day, events, papers in got:
        assert events == exact[day][1]
        n = exact[day][2]
        assert papers == n if n < 100 else abs(papers - n) <= 0.05 * n


def test_audit_check_passes_valid_rows_on(spark, tmp_path):
    # Made-up audit rows, one per rule, plus two valid ones.
    rows = [
        ("evt_1", "p1", "bronze/arxiv_papers/ingestion_date=2026-04-08/p1.pdf", "INGESTED", "2026-04-08 01:00:00"),
        ("evt_2_x", "p2", "", "FAILED: boom", "2026-04-08 01:00:00"),
        ("bad", "p3", "", "FAILED: boom", "2026-04-08 01:00:00"),
        ("evt_4", "", "", "FAILED: boom", "2026-04-08 01:00:00"),
        ("evt_5", "p5", "", "DONE", "2026-04-08 01:00:00"),
        ("evt_6", "p6", "bronze/arxiv_papers/ingestion_date=2026-02-30/p6.pdf", "INGESTED", "2026-04-08 01:00:00"),
        ("evt_7", "p7", "bronze/arxiv_papers/ingestion_date=2026-04-08/p8.pdf", "INGESTED", "2026-04-08 01:00:00"),
        ("evt_8", "p8", "x", "FAILED: boom", "2026-04-08 01:00:00"),
        ("evt_9", "p9", "", "FAILED: boom", None),
    ]
    df = spark.createDataFrame(rows, "event_id string, paper_id string, storage_path string, status string, ts string")
    df = df.selectExpr("event_id", "paper_id", "storage_path", "status", "CAST(ts AS TIMESTAMP) AS timestamp")
    valid, bad = audit.check_audit(df, str(tmp_path / "check"))
    assert sorted(r.event_id for r in valid.collect()) == ["evt_1", "evt_2_x"]
    got = {r.event_id: r.rule for r in bad.collect()}
    assert got == {"bad": "event_id", "evt_4": "paper_id", "evt_5": "status", "evt_6": "path",
                   "evt_7": "path", "evt_8": "path", "evt_9": "timestamp"}
