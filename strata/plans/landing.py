"""Object-listing reports for the span landing bucket: retention and inventory.

The lifecycle rule deletes objects under ``spans/landing/`` at an age of 7
days.  These reports only list what it would delete and how the prefixes
grow; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.lake import Lake

LANDING_PREFIX = "spans/landing/"
RETENTION_DAYS = 7


def expiring_objects(listing: DataFrame, as_of: str, prefix: str = LANDING_PREFIX,
                     days: int = RETENTION_DAYS) -> DataFrame:
    """Objects under ``prefix`` (case-sensitive) at or past ``days`` of age at ``as_of``."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    age_us = F.unix_micros(as_of_ts) - F.unix_micros(F.col("modified"))
    return listing.filter(
        F.col("path").startswith(prefix)
        & (F.col("modified") <= as_of_ts - F.expr(f"INTERVAL {days} DAYS"))
    ).select(
        "path", "size_bytes", "modified",
        F.floor(age_us / F.lit(86_400_000_000)).cast("int").alias("age_days"),
    )


def landing_retention(spark: SparkSession, lake_dir: str,
                      as_of: str = "2026-04-10 00:00:00") -> DataFrame:
    """Objects the 7-day lifecycle rule would delete as of ``as_of`` (UTC text)."""
    return expiring_objects(Lake(spark, lake_dir).table("landing_objects"), as_of)


LANDING_RETENTION_SQL = """
SELECT path, size_bytes, modified,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-10 00:00:00+00') - epoch_us(modified)) / 86400000000.0) AS INTEGER)
         AS age_days
FROM landing_objects
WHERE starts_with(path, 'spans/landing/') AND modified <= TIMESTAMPTZ '2026-04-03 00:00:00+00'
"""


def landing_prefix_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Objects, bytes, empty objects and the largest per two-level prefix and UTC day."""
    lo = Lake(spark, lake_dir).table("landing_objects")
    head = F.regexp_extract("path", r"^([^/]*/([^/]*/)?)", 1)
    prefix = F.when(head != "", head).otherwise(F.col("path"))
    return lo.groupBy(prefix.alias("prefix"), F.to_date("modified").alias("day")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("size_bytes") == 0, F.lit(1))).alias("empty"),
        F.max("size_bytes").alias("largest"),
    )


LANDING_PREFIX_INVENTORY_SQL = """
SELECT coalesce(NULLIF(regexp_extract(path, '^([^/]*/([^/]*/)?)', 1), ''), path) AS prefix,
       CAST(timezone('UTC', modified) AS DATE) AS day,
       count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty, max(size_bytes) AS largest
FROM landing_objects GROUP BY 1, 2
"""
