"""Plan checks: filters reach the Parquet scan, partitions are pruned, columns are pruned."""

from strata.plans import audit, papers
from tests.conftest import lake_dir


def _plan(df) -> str:
    """The formatted physical plan, with scan details in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_work_list_filters_reach_the_scan(spark):
    plan = _plan(audit.ingested_on_date(spark, lake_dir("sf0.01")))
    assert "EqualTo(status,INGESTED)" in plan
    assert "StringContains(storage_path,ingestion_date=2026-04-08)" in plan
    assert "ReadSchema: struct<paper_id:string,storage_path:string,status:string>" in plan
    assert "Exchange" not in plan


def test_work_list_scan_prunes_document_bytes(spark):
    plan = _plan(audit.missing_raw_objects(spark, lake_dir("sf0.01")))
    assert "ReadSchema: struct<storage_path:string>" in plan
    assert "content" not in plan


def test_current_papers_reduce_before_the_shuffle(spark):
    plan = _plan(papers.latest_papers(spark, lake_dir("sf0.01")))
    assert "partial_max" in plan and "partial_count" in plan
