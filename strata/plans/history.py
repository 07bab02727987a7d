"""The history of each paper's text: which text was current when, and how much each revision changed.

The paper table is appended by every run, so it holds old texts beside new
ones.  Moments are compared by digests of their texts, day by day, so that a
paper with very many rows is never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import words
from strata.operators.embedding import stage
from strata.plans.sql_common import WORDS_RE_SQL
from strata.session import run_dir
from strata.sources.lake import Lake

DAY = ["paper_id", "day"]


def _versions(moments: DataFrame) -> DataFrame:
    """The moments (paper_id, day, at, digest) at which a text differs from the one before, numbered, with their ends."""
    within = Window.partitionBy(*DAY).orderBy("at")
    days = Window.partitionBy("paper_id").orderBy("day")

    last = moments.groupBy(*DAY).agg(F.max_by("digest", F.struct("at")).alias("_last"))
    before = last.select(*DAY, F.lag("_last").over(days).alias("_before"))
    previous = F.coalesce(F.lag("digest").over(within), F.col("_before"))
    starts = moments.join(before, DAY).withColumn("_previous", previous).filter(
        F.col("_previous").isNull() | (F.col("_previous") != F.col("digest"))).select(*DAY, "at")

    daily = starts.groupBy(*DAY).agg(F.count(F.lit(1)).alias("_n"), F.min("at").alias("_first"))
    daily = daily.select(*DAY, F.lead("_first").over(days).alias("_next_day"),
                         F.coalesce(F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    return starts.join(daily, DAY).select(
        *DAY, "at", (F.col("_earlier") + F.row_number().over(within)).cast("int").alias("version"),
        F.coalesce(F.lead("at").over(within), F.col("_next_day")).alias("valid_to"))


def word_changes(versions: DataFrame) -> DataFrame:
    """Per paper_id and version, the words gained and lost since the version before; order doesn't matter, repeats count.

    A text adds its words to its own version and takes them from the next one.
    """

    def side(version: Column, sign: int) -> Column:
        return F.struct(version.alias("version"), F.lit(sign).alias("sign"))

    own, following = side(F.col("version"), 1), side(F.col("version") + 1, -1)
    sides = F.when(F.col("valid_to").isNull(), F.array(own)).otherwise(F.array(own, following))
    counted = versions.select("paper_id", "version", "valid_to", F.explode(words("full_text")).alias("word")).select(
        "paper_id", "word", F.explode(sides).alias("s"))
    change = counted.groupBy("paper_id", "s.version", "word").agg(F.sum("s.sign").alias("n"))
    return change.groupBy("paper_id", "version").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("words_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("words_removed"))


def text_history(papers: DataFrame, staging_dir: str) -> DataFrame:
    """One row per version of a paper's text, with the time it was valid and the words it gained and lost.

    Of several rows of one moment the greatest text counts.  Rows without a
    time form the earliest moment.
    """
    moments = papers.groupBy("paper_id", "processed_timestamp").agg(F.max("full_text").alias("full_text"))
    # A null text is a text of its own; nulls in "at" come first, on a day before all others.
    moments = stage(moments.select(
        "paper_id", F.coalesce(F.to_date("processed_timestamp"), F.lit("0001-01-01").cast("date")).alias("day"),
        F.col("processed_timestamp").alias("at"), F.coalesce(F.sha2("full_text", 256), F.lit("")).alias("digest"), "full_text",
    ), f"{staging_dir}/moments")
    found = _versions(moments.drop("full_text")).withColumnRenamed("at", "valid_from")
    texts = moments.select(*DAY, F.col("at").alias("_at"), "full_text")
    same = [found[c] == texts[c] for c in DAY] + [found["valid_from"].eqNullSafe(texts["_at"])]
    versions = stage(found.join(texts, same).select(found["paper_id"], "version", "full_text", "valid_from", "valid_to"),
                     f"{staging_dir}/versions")
    none = F.lit(0).cast("bigint")
    return versions.join(word_changes(versions), ["paper_id", "version"], "left").select(
        *versions.columns, F.coalesce("words_added", none).alias("words_added"), F.coalesce("words_removed", none).alias("words_removed"))


def paper_text_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every text a paper has had, when it was the current one, and the size of each revision."""
    papers = Lake(spark, lake_dir).table("papers").select("paper_id", "processed_timestamp", "full_text")
    return text_history(papers, run_dir(spark, "text-history"))


PAPER_TEXT_HISTORY_SQL = f"""
WITH moments AS (SELECT paper_id, processed_timestamp AS ts, max(full_text) AS t FROM papers GROUP BY ALL),
marked AS (SELECT *, row_number() OVER w AS k, lag(t) OVER w AS before FROM moments
           WINDOW w AS (PARTITION BY paper_id ORDER BY ts NULLS FIRST)),
v AS (SELECT paper_id, t, ts, CAST(row_number() OVER w AS INTEGER) AS version, lead(ts) OVER w AS valid_to
      FROM marked WHERE k = 1 OR t IS DISTINCT FROM before WINDOW w AS (PARTITION BY paper_id ORDER BY ts NULLS FIRST)),
bag AS (SELECT paper_id, version, word, count(*) AS n
        FROM (SELECT paper_id, version, unnest(regexp_extract_all(coalesce(t, ''), '{WORDS_RE_SQL}')) AS word FROM v) GROUP BY ALL),
added AS (SELECT a.paper_id, a.version, sum(greatest(a.n - coalesce(b.n, 0), 0)) AS n
          FROM bag a LEFT JOIN bag b ON b.paper_id = a.paper_id AND b.version = a.version - 1 AND b.word = a.word GROUP BY ALL),
removed AS (SELECT b.paper_id, b.version + 1 AS version, sum(greatest(b.n - coalesce(a.n, 0), 0)) AS n
            FROM bag b LEFT JOIN bag a ON a.paper_id = b.paper_id AND a.version = b.version + 1 AND a.word = b.word GROUP BY ALL)
SELECT v.paper_id, v.version, v.t AS full_text, v.ts AS valid_from, v.valid_to,
       CAST(coalesce(added.n, 0) AS BIGINT) AS words_added, CAST(coalesce(removed.n, 0) AS BIGINT) AS words_removed
FROM v LEFT JOIN added USING (paper_id, version) LEFT JOIN removed USING (paper_id, version)
"""
