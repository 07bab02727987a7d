"""Exact deduplication by sorting contents.

Sampled splitters range-partition the texts, an external sort puts equal ones
next to each other, and comparing whole neighbours finds the groups.  A text
that makes up a large share of the table would fill one partition; such texts
are found in a sample and counted by a map-side aggregation instead, and their
rows never enter the sort.  All of it is DataFrame work in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Runs of white space other than a single space, the only ones that a replacement changes.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: Share of the rows in which frequent texts are looked for, how often one must appear there, and how many are counted apart.
SAMPLE, LEAST, MOST_FREQUENT = 0.02, 5, 500


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def _frequent(rows: DataFrame) -> list[int]:
    """Hashes of the most frequent texts of a sample; any other text makes up under 1 / MOST_FREQUENT of it."""
    counts = rows.sample(SAMPLE, 7).select(F.xxhash64(normalised(F.col("_text"))).alias("h")).groupBy("h").count()
    return [r["h"] for r in counts.filter(F.col("count") >= LEAST).orderBy(F.desc("count")).limit(MOST_FREQUENT).collect()]


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row with the group of equal texts that it belongs to.

    Adds ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` (true
    for one row of each group) and ``text_sha256`` of the normalised text; they
    replace input columns of the same names.  Null and empty texts are one
    group.  Of rows that repeat both id and text, one is kept.  A null id is
    kept only where its whole group has none.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    others = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others if c != text]).alias("_row"),
                       F.col(key).alias("_id"), F.col(text).alias("_text"))
    # Normalising is the dearest step, so one column serves all that is made of it.
    rows = rows.withColumn("_content", normalised(F.col("_text")))
    rows = rows.withColumns({"_hash": F.xxhash64("_content"), "_head": F.substring("_content", 1, 32)})
    no_total = F.lit(None).cast("bigint")
    frequent = _frequent(rows)
    settled = None
    if frequent:
        is_frequent = F.col("_hash").isin(frequent)
        totals = (rows.filter(is_frequent).groupBy("_content")
                  .agg(F.min("_id").alias("_least"), F.count(F.lit(1)).alias("_total"))
                  .select(F.sha2("_content", 256).alias("_sha"), "_least", "_total"))
        rows = rows.withColumn("_sha", F.when(is_frequent, F.sha2("_content", 256))).join(F.broadcast(totals), "_sha", "left")
        later = F.col("_least").isNotNull() & ~F.col("_id").eqNullSafe(F.col("_least"))
        settled = rows.filter(later).select("_row", "_text", F.col("_least").alias("keep_id"), F.col("_total").alias("group_size"),
                                            F.lit(False).alias("kept"), F.col("_sha").alias("text_sha256"))
        rows = rows.filter(~later)
    else:
        rows = rows.withColumns({"_least": no_total, "_total": no_total})
    # The splitters are a short head and a hash, so that sampling them sends no whole text to the driver.
    ordered = rows.drop("_content").repartitionByRange("_head", "_hash").withColumn("_content", normalised(F.col("_text")))
    group = Window.partitionBy("_head", "_hash", "_content").orderBy(F.col("_id").asc_nulls_last())
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = ordered.select(
        "_row", "_text",
        F.coalesce("_least", F.min("_id").over(whole)).alias("keep_id"),
        F.coalesce("_total", F.count(F.lit(1)).over(whole)).alias("group_size"),
        (F.row_number().over(group) == 1).alias("kept"),
        F.sha2("_content", 256).alias("text_sha256"),
    )
    out = grouped if settled is None else grouped.unionByName(settled)
    return out.select(*[F.col("_text").alias(c) if c == text else F.col("_row")[c].alias(c) for c in others], *added)


def exact_duplicate_texts(spark: SparkSession, lake: str) -> DataFrame:
    """For every document, the copy that stays: one row per document, dropped ones included."""
    docs = spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text")
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
