"""Reports over the ingestion audit log.

The audit log is append-only and dirty: exact repeats from retried commits,
ids shared by events in one second, paths dated the day before their
timestamp near midnight.  Every report here is a scan with pushed filters and
one or two aggregations; repeats are removed by a partial aggregate before
the shuffle, never by collecting a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.ids import FAILED_PREFIX, INGESTED, RAW_PREFIX
from strata.sources.lake import Lake
from strata.session import run_dir

AUDIT_COLS = ["event_id", "paper_id", "storage_path", "status", "timestamp"]


def _audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake(spark, lake_dir).table("audit_events").select(*AUDIT_COLS)


def ingested(status: Column | str = "status") -> Column:
    """Filter predicate: status is exactly INGESTED (pushed down to the scan)."""
    s = F.col(status) if isinstance(status, str) else status
    return s == F.lit(INGESTED)


def failed(status: Column | str = "status") -> Column:
    """Filter predicate: status starts with FAILED (pushed down to the scan)."""
    s = F.col(status) if isinstance(status, str) else status
    return s.startswith("FAILED")


def is_ingested(status: Column | str = "status") -> Column:
    """The same test as a boolean that is false, not null, for a null status."""
    return F.coalesce(ingested(status), F.lit(False))


def is_failed(status: Column | str = "status") -> Column:
    return F.coalesce(failed(status), F.lit(False))


def daily_ingestion_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per UTC day: attempts by outcome, distinct papers and exact repeats."""
    a = _audit(spark, lake_dir).filter(F.col("timestamp").isNotNull())
    # Exact repeats collapse first; n keeps how many copies each row had.
    rows = a.groupBy(*AUDIT_COLS).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "day", F.to_date("timestamp")
    )
    ing, fail = is_ingested(), is_failed()
    return rows.groupBy("day").agg(
        F.sum("n").alias("events"),
        F.sum(F.when(ing, F.col("n")).otherwise(0)).alias("ingested"),
        F.sum(F.when(fail, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(~ing & ~fail, F.col("n")).otherwise(0)).alias("other"),
        F.countDistinct("paper_id").alias("papers"),
        F.countDistinct(F.when(ing, F.col("paper_id"))).alias("ingested_papers"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
    ).select(
        "day", *[F.col(c).cast("bigint") for c in
                 ["events", "ingested", "failed", "other", "papers", "ingested_papers", "repeated"]]
    )


DAILY_INGESTION_SUMMARY_SQL = """
WITH a AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM audit_events
           WHERE "timestamp" IS NOT NULL)
SELECT day, count(*) AS events,
       count(*) FILTER (WHERE status = 'INGESTED') AS ingested,
       count(*) FILTER (WHERE status LIKE 'FAILED%') AS failed,
       count(*) FILTER (WHERE status IS NULL OR NOT (status = 'INGESTED' OR status LIKE 'FAILED%')) AS other,
       count(DISTINCT paper_id) AS papers,
       count(DISTINCT paper_id) FILTER (WHERE status = 'INGESTED') AS ingested_papers,
       count(*) - count(DISTINCT (event_id, paper_id, storage_path, status, "timestamp")) AS repeated
FROM a GROUP BY day
"""


def status_code_of(status: Column | str = "status") -> Column:
    """Digits right after the first 'status code: ' of a failure message, as int."""
    s = F.col(status) if isinstance(status, str) else status
    digits = F.regexp_extract(s, r"^(?s:.*?)status code: ([0-9]*)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def failure_reasons(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Failed attempts grouped by the remote status code in their message."""
    a = _audit(spark, lake_dir).filter(failed())
    return a.groupBy(status_code_of().alias("status_code")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("paper_id").alias("papers"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.min("status").alias("sample"),
    )


FAILURE_REASONS_SQL = """
SELECT TRY_CAST(NULLIF(regexp_extract(status, '^(?s:.*?)status code: ([0-9]*)', 1), '') AS INTEGER) AS status_code,
       count(*) AS events, count(DISTINCT paper_id) AS papers,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, min(status) AS sample
FROM audit_events WHERE status LIKE 'FAILED%' GROUP BY 1
"""


def duplicate_ingestions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Storage keys downloaded more than once: distinct (event_id, timestamp) >= 2."""
    a = _audit(spark, lake_dir).filter(ingested())
    # Per (key, event) first, so the distinct count needs no second pass.
    per_event = a.groupBy("storage_path", "event_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.min("paper_id").alias("paper_id")
    )
    return (
        per_event.groupBy("storage_path")
        .agg(
            F.min("paper_id").alias("paper_id"),
            F.count(F.lit(1)).alias("events"),
            F.sum("n").cast("bigint").alias("rows"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .filter(F.col("events") >= 2)
    )


DUPLICATE_INGESTIONS_SQL = """
SELECT storage_path, min(paper_id) AS paper_id,
       count(DISTINCT {'e': event_id, 't': "timestamp"}) AS events, count(*) AS "rows",
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM audit_events WHERE status = 'INGESTED' GROUP BY storage_path
HAVING count(DISTINCT {'e': event_id, 't': "timestamp"}) >= 2
"""


def audit_event_id_collisions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Event ids naming more than one distinct event."""
    distinct_rows = _audit(spark, lake_dir).distinct()
    return (
        distinct_rows.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("paper_id").alias("papers"),
            F.countDistinct("status").alias("statuses"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .filter(F.col("events") >= 2)
    )


AUDIT_EVENT_ID_COLLISIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM audit_events)
SELECT event_id, count(*) AS events, count(DISTINCT paper_id) AS papers,
       count(DISTINCT status) AS statuses, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM d GROUP BY event_id HAVING count(*) >= 2
"""


def path_date_of(path: Column | str = "storage_path") -> Column:
    """The yyyy-MM-dd after 'ingestion_date=' in a key, as a date (null if absent)."""
    p = F.col(path) if isinstance(path, str) else path
    d = F.regexp_extract(p, r"ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(d != "", F.try_to_date(d, "yyyy-MM-dd"))


def landing_key_mismatch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingested rows whose key date is not the UTC day they were logged."""
    a = _audit(spark, lake_dir).filter(
        ingested() & F.col("timestamp").isNotNull() & F.col("paper_id").isNotNull()
    )
    expected = F.concat(
        F.lit(RAW_PREFIX), F.date_format(F.to_date("timestamp"), "yyyy-MM-dd"), F.lit("/"),
        F.col("paper_id"), F.lit(".pdf"),
    )
    return (
        a.select("event_id", "paper_id", "storage_path", "timestamp")
        .dropDuplicates()
        .withColumn("expected_path", expected)
        .filter(~F.col("storage_path").eqNullSafe(F.col("expected_path")))
        .withColumn("path_date", path_date_of())
    )


LANDING_KEY_MISMATCH_SQL = """
WITH a AS (
  SELECT DISTINCT event_id, paper_id, storage_path, "timestamp",
         'bronze/arxiv_papers/ingestion_date=' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d')
           || '/' || paper_id || '.pdf' AS expected_path
  FROM audit_events
  WHERE status = 'INGESTED' AND "timestamp" IS NOT NULL AND paper_id IS NOT NULL)
SELECT *, TRY_CAST(NULLIF(regexp_extract(storage_path, 'ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)
          AS path_date
FROM a WHERE storage_path IS DISTINCT FROM expected_path
"""


def ingested_on(audit: DataFrame, run_date: str) -> DataFrame:
    """Work list of one day: INGESTED rows whose key carries ``run_date``.

    The date comes from the key, not the timestamp; repeats are kept.
    """
    return audit.filter(
        (F.col("status") == F.lit(INGESTED))
        & F.col("storage_path").contains(f"ingestion_date={run_date}")
    ).select("paper_id", "storage_path")


def ingested_on_date(spark: SparkSession, lake_dir: str, run_date: str = "2026-04-08") -> DataFrame:
    """Audit rows of successful ingestion whose storage key carries ``run_date``."""
    return ingested_on(Lake(spark, lake_dir).table("audit_events"), run_date)


INGESTED_ON_DATE_SQL = """
SELECT paper_id, storage_path FROM audit_events
WHERE status = 'INGESTED' AND contains(storage_path, 'ingestion_date=2026-04-08')
"""


def missing_raw_objects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """INGESTED audit rows whose key names no landed document."""
    lake = Lake(spark, lake_dir)
    keys = lake.table("raw_documents").select("storage_path")
    a = _audit(spark, lake_dir).filter(ingested())
    return (
        a.join(keys, "storage_path", "left_anti")
        .groupBy("paper_id", "storage_path")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


MISSING_RAW_OBJECTS_SQL = """
SELECT paper_id, storage_path, count(*) AS events, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM audit_events a
WHERE status = 'INGESTED'
  AND NOT EXISTS (SELECT 1 FROM raw_documents r WHERE r.storage_path = a.storage_path)
GROUP BY paper_id, storage_path
"""


def audit_rule(df: DataFrame) -> Column:
    """The first audit-table rule a row breaks, or null for a valid row."""
    ev, pid, path, st, ts = (F.col(c) for c in AUDIT_COLS[:4] + ["timestamp"])
    m = r"^bronze/arxiv_papers/ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.*)\.pdf$"
    day = F.regexp_extract(path, m, 1)
    good_day = F.date_format(F.try_to_date(day, "yyyy-MM-dd"), "yyyy-MM-dd") == day
    good_path = F.when(
        st == F.lit(INGESTED),
        F.coalesce(path.rlike(m) & good_day & (F.regexp_extract(path, m, 2) == pid), F.lit(False)),
    ).otherwise(F.coalesce(path == F.lit(""), F.lit(False)))
    return (
        F.when(~F.coalesce(ev.rlike(r"(?s)^evt_[0-9]+(_.*)?$"), F.lit(False)), F.lit("event_id"))
        .when(pid.isNull() | (pid == ""), F.lit("paper_id"))
        .when(~F.coalesce((st == F.lit(INGESTED)) | st.startswith(FAILED_PREFIX), F.lit(False)), F.lit("status"))
        .when(~good_path, F.lit("path"))
        .when(ts.isNull(), F.lit("timestamp"))
    )


def check_audit(audit: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate audit rows in one pass and write them once, split by rule.

    Returns (valid rows, unchanged; quarantined rows with their rule), both
    read back from the single partitioned write at ``out_dir``.
    """
    tagged = audit.select(*AUDIT_COLS).withColumn("rule", audit_rule(audit))
    tagged.withColumn("check", F.coalesce(F.col("rule"), F.lit("valid"))).write.mode(
        "errorifexists"
    ).partitionBy("check").parquet(out_dir)
    back = audit.sparkSession.read.parquet(out_dir)
    valid = back.filter(F.col("check") == "valid").select(*AUDIT_COLS)
    quarantine = back.filter(F.col("check") != "valid").select(*AUDIT_COLS, "rule")
    return valid, quarantine


def audit_schema_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantined audit rows with the first rule each breaks; valid rows pass on."""
    _, quarantine = check_audit(_audit(spark, lake_dir), run_dir(spark, "audit-check"))
    return quarantine


AUDIT_SCHEMA_CHECK_SQL = """
WITH a AS (
  SELECT *, regexp_extract(storage_path, '^bronze/arxiv_papers/ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.*)\\.pdf$', 1) AS d,
            regexp_extract(storage_path, '^bronze/arxiv_papers/ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.*)\\.pdf$', 2) AS pid
  FROM audit_events),
r AS (
  SELECT event_id, paper_id, storage_path, status, "timestamp",
    CASE WHEN NOT coalesce(regexp_full_match(event_id, '(?s)evt_[0-9]+(_.*)?'), false) THEN 'event_id'
         WHEN paper_id IS NULL OR paper_id = '' THEN 'paper_id'
         WHEN NOT coalesce(status = 'INGESTED' OR starts_with(status, 'FAILED: '), false) THEN 'status'
         WHEN status = 'INGESTED' AND NOT coalesce(d <> '' AND strftime(TRY_CAST(d AS DATE), '%Y-%m-%d') = d
                                                  AND pid = paper_id, false) THEN 'path'
         WHEN status <> 'INGESTED' AND NOT coalesce(storage_path = '', false) THEN 'path'
         WHEN "timestamp" IS NULL THEN 'timestamp' END AS rule
  FROM a)
SELECT * FROM r WHERE rule IS NOT NULL
"""


def approx_distinct_papers_daily(spark: SparkSession, lake_dir: str, lg_k: int = 14) -> DataFrame:
    """Per UTC day: exact event count and a sketch estimate of distinct papers.

    The estimate is a DataSketches HLL sketch with 2^lg_k buckets (about
    0.8% relative error at lg_k 14).  Small sets stay in the sketch's
    coupon-list modes, which count exactly, so a day with few papers gets its
    exact count; the sketch skips empty strings, hence the letter before each id.
    Sketches merge across partitions and days, so the shuffle
    carries one bounded sketch per day and partition, never paper ids.
    """
    a = _audit(spark, lake_dir).filter(F.col("timestamp").isNotNull())
    return a.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("p"), "paper_id"), lg_k)).cast("bigint").alias("papers"),
    )


APPROX_DISTINCT_PAPERS_DAILY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS events, count(DISTINCT paper_id) AS papers
FROM audit_events WHERE "timestamp" IS NOT NULL GROUP BY 1
"""
