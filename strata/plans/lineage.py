"""Cross-stage reports: how far every paper got through the lake, per stage and day.

Each report reduces every table to narrow (paper_id, stage, day or time)
rows, unions them (a narrow operation) and aggregates once by paper or day,
so the tables are scanned once each and only keys cross the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.audit import failed, ingested
from strata.plans.discovery import capped_entries
from strata.sources.lake import Lake

STAGES = ["discovered", "ingested", "landed", "extracted", "embedded"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stage_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows and distinct papers per lake stage."""
    lake = Lake(spark, lake_dir)
    audit = lake.table("audit_events")
    parts = [
        lake.table("feed_responses").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("responses").alias("stage"), "rows", F.lit(None).cast("bigint").alias("papers")
        ),
    ]
    # A stage without rows still has its row, so each is counted as a whole.
    stages = {"ingested": audit.filter(ingested()), "failed": audit.filter(failed()), "landed": lake.table("raw_documents"),
              "extracted": lake.table("papers"), "embedded": lake.table("chunks")}
    for stage, table in stages.items():
        parts.append(
            table.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("paper_id").alias("papers"))
            .select(F.lit(stage).alias("stage"), "rows", "papers")
        )
    return _union([p.select("stage", "rows", "papers") for p in parts])


STAGE_COUNTS_SQL = """
SELECT 'responses' AS stage, count(*) AS "rows", CAST(NULL AS BIGINT) AS papers FROM feed_responses
UNION ALL SELECT 'ingested', count(*), count(DISTINCT paper_id) FROM audit_events WHERE status = 'INGESTED'
UNION ALL SELECT 'failed', count(*), count(DISTINCT paper_id) FROM audit_events WHERE status LIKE 'FAILED%'
UNION ALL SELECT 'landed', count(*), count(DISTINCT paper_id) FROM raw_documents
UNION ALL SELECT 'extracted', count(*), count(DISTINCT paper_id) FROM papers
UNION ALL SELECT 'embedded', count(*), count(DISTINCT paper_id) FROM chunks
"""


def _stage_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """(paper_id, stage, at) rows of every stage; ``at`` is a timestamp or date."""
    lake = Lake(spark, lake_dir)
    audit = lake.table("audit_events")
    return _union([
        capped_entries(spark, lake_dir, keep=["fetched_at"]).select(
            "paper_id", F.lit("discovered").alias("stage"), F.col("fetched_at").alias("at")),
        audit.filter(ingested() | failed()).select(
            "paper_id", F.when(ingested(), F.lit("ingested")).otherwise(F.lit("failed")).alias("stage"),
            F.col("timestamp").alias("at")),
        lake.table("raw_documents").select(
            "paper_id", F.lit("landed").alias("stage"), F.col("ingestion_date").cast("timestamp").alias("at")),
        lake.table("papers").select("paper_id", F.lit("extracted").alias("stage"), F.col("processed_timestamp").alias("at")),
        lake.table("chunks").select("paper_id", F.lit("embedded").alias("stage"), F.col("created_at").alias("at")),
    ])


def daily_funnel(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per UTC day, distinct papers handled by each stage."""
    ev = _stage_events(spark, lake_dir).filter(
        (F.col("stage") != "failed") & F.col("at").isNotNull() & F.col("paper_id").isNotNull()
    )
    per_stage = ev.groupBy(F.to_date("at").alias("day"), "stage").agg(F.countDistinct("paper_id").alias("n"))
    return per_stage.groupBy("day").agg(
        *[F.sum(F.when(F.col("stage") == s, F.col("n")).otherwise(0)).cast("bigint").alias(s) for s in STAGES]
    )


def lineage_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For every paper seen anywhere, which stages it reached and the last one."""
    # An audit row of any other status tells of a paper too, if of no stage.
    named = Lake(spark, lake_dir).table("audit_events").select("paper_id", F.lit("named").alias("stage"))
    ev = _stage_events(spark, lake_dir).select("paper_id", "stage").unionByName(named).filter(F.col("paper_id").isNotNull())
    flags = ev.groupBy("paper_id").agg(
        *[F.max(F.col("stage") == s).alias(s) for s in STAGES[:2] + ["failed"] + STAGES[2:]]
    )
    stage = F.lit("unknown")
    stage = F.when(F.col("failed"), F.lit("failed")).otherwise(stage)
    for s in STAGES:
        stage = F.when(F.col(s), F.lit(s)).otherwise(stage)
    return flags.select("paper_id", *STAGES[:2], "failed", *STAGES[2:], stage.alias("stage"))


def paper_latency(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per discovered paper: first discovery, ingestion, extraction and embedding times."""
    ev = _stage_events(spark, lake_dir).filter(
        F.col("paper_id").isNotNull() & F.col("stage").isin("discovered", "ingested", "extracted", "embedded")
    )
    firsts = ev.groupBy("paper_id").agg(
        *[F.min(F.when(F.col("stage") == s, F.col("at"))).alias(f"{s}_at")
          for s in ["discovered", "ingested", "extracted", "embedded"]]
    ).filter(F.col("discovered_at").isNotNull())
    hours = (F.unix_micros("embedded_at") - F.unix_micros("discovered_at")) / F.lit(3_600_000_000.0)
    return firsts.withColumn("hours_to_embed", hours.cast("double"))
