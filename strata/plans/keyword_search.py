"""Full-text search over the current papers for every tracked search keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import normalize_keyword
from strata.operators import textsim
from strata.operators.current import latest_papers
from strata.operators.embedding import stage
from strata.plans.similarity import TERMS_CTE
from strata.plans.sql_common import WORDS_RE_SQL
from strata.session import run_dir
from strata.sources.lake import Lake

K1, B = 1.2, 0.75


def tracked_keywords(responses: DataFrame) -> DataFrame:
    """Every non-empty keyword that was ever searched, once, in lower case with single spaces."""
    return responses.select(normalize_keyword("keyword").alias("norm_keyword")).filter("norm_keyword <> ''").distinct()


def bm25(queries: DataFrame, papers: DataFrame, staging_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` papers (paper_id, full_text) that score highest by BM25 for each norm_keyword of ``queries``.

    Only occurrences of query terms leave the scan; they are written to
    ``staging_dir`` once, since document counts and scores both read them.
    """
    wanted = queries.select("norm_keyword", F.explode(F.array_distinct(textsim.terms("norm_keyword"))).alias("term"))
    words = papers.select("paper_id", textsim.terms("full_text").alias("_t")).select(
        "paper_id", "_t", F.size("_t").alias("len")).filter("len > 0")
    found = words.select("paper_id", "len", F.explode("_t").alias("term")).join(
        wanted.select("term").distinct(), "term").groupBy("paper_id", "len", "term").agg(F.count(F.lit(1)).alias("tf"))
    found = stage(found, staging_dir)
    corpus = words.agg(F.count(F.lit(1)).alias("n"), F.avg("len").alias("avg"))
    df = found.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = df.join(F.broadcast(corpus)).select(
        "term", "avg", F.log(1 + (F.col("n") - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"))
    tf = F.col("tf")
    part = F.col("idf") * (K1 + 1) * tf / (tf + K1 * (1 - B + B * F.col("len") / F.col("avg")))
    scored = found.join(weights, "term").select("paper_id", "term", part.alias("part")).join(wanted, "term")
    scored = scored.groupBy("norm_keyword", "paper_id").agg(
        F.count(F.lit(1)).cast("int").alias("matched"), F.round(F.sum("part"), 9).alias("score"))
    best = Window.partitionBy("norm_keyword").orderBy(F.col("score").desc(), "paper_id")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "norm_keyword", "rank", "paper_id", "matched", "score")


def keyword_top_papers(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """For every tracked keyword, the current papers that match its words best."""
    lake = Lake(spark, lake_dir)
    return bm25(tracked_keywords(lake.table("feed_responses")), latest_papers(lake.table("papers")),
                run_dir(spark, "keyword-terms"), k)


KEYWORD_TOP_PAPERS_SQL = f"""
WITH {TERMS_CTE},
kw AS (SELECT DISTINCT lower(array_to_string(regexp_extract_all(keyword, '{WORDS_RE_SQL}'), ' ')) AS norm_keyword
       FROM feed_responses),
q AS (SELECT DISTINCT norm_keyword, regexp_replace(unnest(string_split(norm_keyword, ' ')),
             '^[^\\pL\\pN]+|[^\\pL\\pN]+$', '', 'g') AS term FROM kw WHERE norm_keyword <> ''),
lens AS (SELECT paper_id, sum(tf) AS len FROM tf GROUP BY paper_id),
corpus AS (SELECT count(*) AS n, avg(len) AS avg_len FROM lens),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
s AS (SELECT norm_keyword, paper_id, CAST(count(*) AS INTEGER) AS matched,
             round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / avg_len))), 9) AS score
      FROM q JOIN tf USING (term) JOIN df USING (term) JOIN lens USING (paper_id), corpus GROUP BY norm_keyword, paper_id),
r AS (SELECT *, row_number() OVER (PARTITION BY norm_keyword ORDER BY score DESC, paper_id) AS rank FROM s)
SELECT norm_keyword, CAST(rank AS INTEGER) AS rank, paper_id, matched, score FROM r WHERE rank <= 10
"""
