"""Reports over landed documents: pages, assembled texts, rejects and inventory.

The ``content`` column is read only by the steps that need bytes; keys,
lengths and digests are computed in the scan so the shuffle carries no
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.audit import failed, ingested, ingested_on
from strata.plans.sql_common import STRIP_RE_SQL
from strata.sources import documents
from strata.sources.lake import Lake

RAW_COLS = ["storage_path", "paper_id", "ingestion_date", "content"]


def _raw(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake(spark, lake_dir).table("raw_documents")


def page_texts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ordered page texts of every decodable landed document."""
    raw = _raw(spark, lake_dir).select("storage_path", "paper_id", "content")
    pages = raw.select("storage_path", "paper_id", documents.pages_of(documents.decoded("content")).alias("pages"))
    return pages.select("storage_path", "paper_id", F.posexplode("pages").alias("page_no", "page_text")).select(
        "storage_path", "paper_id", F.col("page_no").cast("int"), "page_text",
        F.char_length("page_text").cast("int").alias("page_chars"),
    )


# Decoded documents and their assembled text (null when undecodable).
DECODED_TEXTS_CTE = """
d AS (SELECT storage_path, paper_id, ingestion_date, content, octet_length(content) AS content_length,
             TRY(decode(content)) AS t FROM raw_documents),
txt AS (SELECT *, CASE WHEN t IS NULL THEN NULL ELSE
          regexp_replace(array_to_string(list_filter(string_split(t, chr(12)), lambda p: p <> ''), chr(10)),
                         '{strip}', '', 'g') END AS text FROM d)
""".replace("{strip}", STRIP_RE_SQL)

PAGE_TEXTS_SQL = """
WITH d AS (SELECT storage_path, paper_id, TRY(decode(content)) AS t FROM raw_documents WHERE TRY(decode(content)) IS NOT NULL),
p AS (SELECT storage_path, paper_id, string_split(t, chr(12)) AS pages FROM d)
SELECT storage_path, paper_id, CAST(i - 1 AS INTEGER) AS page_no, pages[i] AS page_text,
       CAST(length(pages[i]) AS INTEGER) AS page_chars
FROM p, range(1, len(pages) + 1) r(i)
"""


def assembled_texts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each landed document's pages as one stripped text, with its abstract."""
    return documents.assembled(_raw(spark, lake_dir))


ASSEMBLED_TEXTS_SQL = f"""
WITH {DECODED_TEXTS_CTE}
SELECT storage_path, paper_id, ingestion_date, text AS full_text,
       CASE WHEN length(text) > 200 THEN left(text, 200) || '...' ELSE '' END AS abstract,
       CAST(length(text) AS INTEGER) AS n_chars
FROM txt WHERE text IS NOT NULL AND text <> ''
"""


def extraction_rejects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landed documents that yield no paper row: undecodable or empty text."""
    t = documents.with_text(_raw(spark, lake_dir).select(*RAW_COLS))
    return t.filter(F.col("reason").isNotNull()).select(
        "storage_path", "paper_id", "ingestion_date",
        F.length("content").cast("bigint").alias("content_length"), "reason",
    )


EXTRACTION_REJECTS_SQL = f"""
WITH {DECODED_TEXTS_CTE}
SELECT storage_path, paper_id, ingestion_date, CAST(content_length AS BIGINT) AS content_length,
       CASE WHEN text IS NULL THEN 'undecodable' ELSE 'empty_text' END AS reason
FROM txt WHERE text IS NULL OR text = ''
"""


def raw_daily_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per ingestion date: objects, bytes, papers, rejects by reason and the largest object."""
    t = documents.with_text(_raw(spark, lake_dir).select(*RAW_COLS)).select(
        "ingestion_date", "paper_id", "reason", F.length("content").alias("n")
    )
    return t.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("n").cast("bigint").alias("bytes"),
        F.countDistinct("paper_id").alias("papers"),
        F.count(F.when(F.col("reason") == "undecodable", F.lit(1))).alias("undecodable"),
        F.count(F.when(F.col("reason") == "empty_text", F.lit(1))).alias("empty_text"),
        F.max("n").cast("bigint").alias("max_bytes"),
    )


RAW_DAILY_INVENTORY_SQL = f"""
WITH {DECODED_TEXTS_CTE}
SELECT ingestion_date, count(*) AS objects, CAST(sum(content_length) AS BIGINT) AS bytes,
       count(DISTINCT paper_id) AS papers,
       count(*) FILTER (WHERE text IS NULL) AS undecodable,
       count(*) FILTER (WHERE text = '') AS empty_text,
       CAST(max(content_length) AS BIGINT) AS max_bytes
FROM txt GROUP BY ingestion_date
"""


def exact_duplicate_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of byte-identical landed documents, keyed by SHA-256 of the content."""
    raw = _raw(spark, lake_dir).select(
        F.sha2("content", 256).alias("content_sha256"), "paper_id", "storage_path", "ingestion_date",
        F.length("content").alias("n"),
    )
    return (
        raw.groupBy("content_sha256")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.countDistinct("paper_id").alias("papers"),
            F.max("n").cast("bigint").alias("bytes"),
            F.min("storage_path").alias("first_path"),
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
        )
        .filter(F.col("objects") >= 2)
    )


EXACT_DUPLICATE_DOCUMENTS_SQL = """
SELECT sha256(content) AS content_sha256, count(*) AS objects, count(DISTINCT paper_id) AS papers,
       CAST(max(octet_length(content)) AS BIGINT) AS bytes, min(storage_path) AS first_path,
       min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM raw_documents GROUP BY 1 HAVING count(*) >= 2
"""


def unaudited_objects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landed documents that no successful audit row points to, with the failures logged for their paper."""
    audit = Lake(spark, lake_dir).table("audit_events")
    pointed = audit.filter(ingested()).select("storage_path").distinct()
    failures = audit.filter(failed()).groupBy("paper_id").agg(F.count(F.lit(1)).alias("failed_events"))
    raw = _raw(spark, lake_dir).select(
        "storage_path", "paper_id", "ingestion_date", "modified", F.length("content").cast("bigint").alias("content_length")
    )
    left = raw.join(pointed, "storage_path", "left_anti").join(failures, "paper_id", "left").fillna(0, ["failed_events"])
    return left.select("storage_path", "paper_id", "ingestion_date", "modified", "content_length", "failed_events")


UNAUDITED_OBJECTS_SQL = """
SELECT storage_path, paper_id, ingestion_date, modified, CAST(octet_length(content) AS BIGINT) AS content_length,
       (SELECT count(*) FROM audit_events f WHERE f.paper_id = r.paper_id AND f.status LIKE 'FAILED%') AS failed_events
FROM raw_documents r
WHERE NOT EXISTS (SELECT 1 FROM audit_events a WHERE a.status = 'INGESTED' AND a.storage_path = r.storage_path)
"""


def work_lookup(spark: SparkSession, lake_dir: str, run_date: str = "2026-04-08") -> DataFrame:
    """One day's work items matched to their landed documents.

    One row per distinct (paper_id, storage_path) work item of ``run_date``:
    whether its object exists, and that object's size and day.
    """
    lake = Lake(spark, lake_dir)
    items = ingested_on(lake.table("audit_events"), run_date).select("paper_id", "storage_path").distinct()
    objects = _raw(spark, lake_dir).select("storage_path", F.length("content").cast("bigint").alias("content_length"),
                                           "ingestion_date", F.lit(True).alias("_found"))
    return items.join(objects, "storage_path", "left").select(
        "paper_id", "storage_path", F.col("_found").isNotNull().alias("found"), "content_length", "ingestion_date",
    )


WORK_LOOKUP_SQL = """
WITH w AS (SELECT DISTINCT paper_id, storage_path FROM audit_events
           WHERE status = 'INGESTED' AND contains(storage_path, 'ingestion_date=2026-04-08'))
SELECT w.paper_id, w.storage_path, r.storage_path IS NOT NULL AS found,
       CAST(octet_length(r.content) AS BIGINT) AS content_length, r.ingestion_date
FROM w LEFT JOIN raw_documents r ON r.storage_path = w.storage_path
"""
