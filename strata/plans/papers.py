"""Reports over the extracted-paper table: current rows, words and chunks.

Every function takes ``(spark, lake_dir)`` and returns a lazy DataFrame over
the lake at ``lake_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import chunking
from strata.operators.current import latest_papers as _latest_papers
from strata.plans.sql_common import PAPER_CHUNKS_CTE, PAPER_WORDS_CTE, CURRENT_PAPERS_CTE
from strata.sources.lake import Lake


def current_papers(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _latest_papers(Lake(spark, lake_dir).table("papers"))


def latest_papers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One current row per paper of the append-only paper table, with copies."""
    return _latest_papers(Lake(spark, lake_dir).table("papers"), with_copies=True)


LATEST_PAPERS_SQL = f"""
WITH {CURRENT_PAPERS_CTE}
SELECT c.paper_id, c.title, c.abstract, c.full_text, c.processed_timestamp,
       (SELECT count(*) FROM papers p WHERE p.paper_id = c.paper_id) AS copies
FROM current_papers c
"""


def chunk_papers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 200-word, 40-overlap windows of every current paper, with stable ids."""
    return chunking.chunk_papers(current_papers(spark, lake_dir))


CHUNK_PAPERS_SQL = f"""
WITH {PAPER_CHUNKS_CTE}
SELECT 'chk_' || left(sha256(concat_ws('|', paper_id, chunk_index, chunk_text)), 32) AS chunk_id,
       paper_id, chunk_index, chunk_text, n_words, title
FROM expected_chunks
"""


def paper_word_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per current paper: words, windows, words in the last window, longest word."""
    return chunking.word_counts(current_papers(spark, lake_dir))


PAPER_WORD_COUNTS_SQL = f"""
WITH {PAPER_WORDS_CTE}
SELECT paper_id, CAST(len(w) AS BIGINT) AS n_words,
       CAST(CASE WHEN len(w) = 0 THEN 0
                 ELSE 1 + greatest(0, ceil((len(w) - 200) / 160.0)) END AS BIGINT) AS n_chunks,
       CAST(CASE WHEN len(w) = 0 THEN NULL
                 ELSE len(w) - 160 * (CASE WHEN len(w) <= 200 THEN 0
                                           ELSE ceil((len(w) - 200) / 160.0) END) END AS INTEGER)
         AS last_chunk_words,
       CAST(CASE WHEN len(w) = 0 THEN NULL
                 ELSE list_max(list_transform(w, lambda x: length(x))) END AS INTEGER) AS longest_word
FROM paper_words
"""


def request_batches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Encoder requests of at most 32 consecutive chunks per current paper."""
    chunks = chunking.chunk_papers(current_papers(spark, lake_dir))
    return chunking.request_batches(chunks)


REQUEST_BATCHES_SQL = f"""
WITH {PAPER_CHUNKS_CTE}
SELECT paper_id, CAST(chunk_index // 32 AS INTEGER) AS batch_no,
       CAST((chunk_index // 32) * 32 AS INTEGER) AS "offset",
       CAST(count(*) AS INTEGER) AS size, CAST(sum(length(chunk_text)) AS BIGINT) AS chars
FROM expected_chunks GROUP BY paper_id, chunk_index // 32
"""


def document_length_quantiles(spark: SparkSession, lake_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of current paper lengths in words.

    ``percentile_approx`` keeps a mergeable quantile sketch per partition, so
    the cost does not grow with the number of distinct lengths; with the
    default accuracy the rank error is at most 1/10000.
    """
    counts = chunking.word_counts(current_papers(spark, lake_dir))
    q = F.percentile_approx("n_words", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(
        F.count(F.lit(1)).alias("papers"), F.max("n_words").alias("max_words"), q.alias("_q")
    ).select(
        "papers",
        "max_words",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def _pending_papers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Whole rows of current papers with no chunk in the chunk table yet."""
    done = Lake(spark, lake_dir).table("chunks").select("paper_id").distinct()
    return current_papers(spark, lake_dir).join(done, "paper_id", "left_anti")


def unprocessed_papers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The embedding work list: current papers without any chunk, and their lengths in characters."""
    size = F.coalesce(F.length("full_text"), F.lit(0)).cast("bigint")
    return _pending_papers(spark, lake_dir).select("paper_id", "title", "processed_timestamp", size.alias("n_chars"))


UNPROCESSED_PAPERS_SQL = f"""
WITH {CURRENT_PAPERS_CTE}
SELECT paper_id, title, processed_timestamp, CAST(coalesce(length(full_text), 0) AS BIGINT) AS n_chars
FROM current_papers WHERE paper_id NOT IN (SELECT paper_id FROM chunks WHERE paper_id IS NOT NULL)
"""


def gold_backlog_daily(spark: SparkSession, lake_dir: str, batch_size: int = chunking.BATCH_SIZE) -> DataFrame:
    """Embedding backlog by extraction day: current papers with no chunk yet.

    Per UTC day of processed_timestamp: papers waiting, their words, the
    chunks they will yield and the encoder requests (at most ``batch_size``
    chunks of one paper each) the embedding job will send for them.
    """
    pending = chunking.with_words(_pending_papers(spark, lake_dir)).select(
        F.to_date("processed_timestamp").alias("day"), F.size("_words").alias("n_words"))
    n_chunks = chunking.chunk_count(F.col("n_words"))
    return pending.groupBy("day").agg(
        F.count(F.lit(1)).alias("papers"),
        F.sum("n_words").cast("bigint").alias("words"),
        F.sum(n_chunks).cast("bigint").alias("chunks"),
        F.sum(F.ceil(n_chunks / F.lit(batch_size))).cast("bigint").alias("requests"),
    )


GOLD_BACKLOG_DAILY_SQL = f"""
WITH {PAPER_WORDS_CTE},
pending AS (SELECT w.paper_id, len(w.w) AS n, c.processed_timestamp
            FROM paper_words w JOIN current_papers c USING (paper_id)
            WHERE w.paper_id NOT IN (SELECT paper_id FROM chunks WHERE paper_id IS NOT NULL)),
k AS (SELECT *, CASE WHEN n = 0 THEN 0 ELSE 1 + greatest(0, ceil((n - 200) / 160.0)) END AS n_chunks FROM pending)
SELECT CAST(timezone('UTC', processed_timestamp) AS DATE) AS day, count(*) AS papers,
       CAST(sum(n) AS BIGINT) AS words, CAST(sum(n_chunks) AS BIGINT) AS chunks,
       CAST(sum(ceil(n_chunks / 32.0)) AS BIGINT) AS requests
FROM k GROUP BY 1
"""
