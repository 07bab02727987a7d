"""Gold jobs: chunk and embed papers into the chunk table, rebuild and compact it.

The embedding job finds papers that have no chunk yet, chunks them (200 words,
40 overlap), embeds the chunks in requests of at most 32 through the caller's
encoder, stages the outcome once and appends only whole papers.  A second run
finds nothing to do.  Rebuild and compaction replace the table so readers see
the old or the new rows, never a mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.vectors import format_vector
from strata.operators import chunking
from strata.operators.current import latest_chunks, latest_papers
from strata.operators.embedding import (
    Encoder,
    HashingEncoder,
    Md5Encoder,
    embed_requests,
    split_whole_papers,
    stage,
)
from strata.operators.retry import EMBEDDINGS, RetryPolicy
from strata.plans.sql_common import CURRENT_CHUNKS_CTE, PAPER_CHUNKS_CTE
from strata.session import run_dir
from strata.sources.lake import Lake, read_current, replace_table

DEFAULT_RUN_TS = "2026-04-16 00:00:00"
GOLD_COLS = ["chunk_id", "paper_id", "title", "chunk_index", "chunk_text", "embedding", "vector_string", "created_at"]


def embed_papers(
    papers: DataFrame,
    make_encoder: Callable[[], Encoder],
    run_ts: str,
    staging_dir: str,
    dim: int | None = None,
    retries: int | RetryPolicy = EMBEDDINGS,
    in_flight: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Chunk and embed paper rows (paper_id, title, full_text).

    Returns (gold rows of papers whose every chunk embedded, one reject row
    per failed paper).  The encoder outcome is written once to
    ``staging_dir`` and both results are read from it.
    """
    chunks = chunking.chunk_papers(papers)
    emb = embed_requests(chunks, make_encoder, keys=["paper_id", "chunk_index", "chunk_id", "title", "chunk_text"],
                         dim=dim, retries=retries, in_flight=in_flight)
    staged = stage(emb, staging_dir)
    good, rejects = split_whole_papers(staged)
    rows = good.select(
        "chunk_id", "paper_id", "title", "chunk_index", "chunk_text", "embedding",
        format_vector("embedding").alias("vector_string"),
        F.lit(run_ts).cast("timestamp").alias("created_at"),
    )
    return rows, rejects


def embed_new_papers(
    spark: SparkSession,
    papers: DataFrame,
    existing_chunks: list[DataFrame],
    target_dir: str,
    make_encoder: Callable[[], Encoder] = Md5Encoder,
    run_ts: str = DEFAULT_RUN_TS,
    dim: int | None = None,
    fmt: str = "parquet",
    retries: int | RetryPolicy = EMBEDDINGS,
    in_flight: int = 1,
) -> DataFrame:
    """Append chunks of papers absent from every ``existing_chunks`` table to the
    chunk table of the lake at ``target_dir``; rejects go to ``chunk_rejects``.

    Returns the rows appended by this run.
    """
    target = Lake(spark, target_dir, fmt)
    # Distinct ids first: a paper holding many chunk rows is reduced on the map side.
    done = target.table_or_empty("chunks").select("paper_id")
    for c in existing_chunks:
        done = done.unionByName(c.select("paper_id"))
    done = done.distinct()
    work = latest_papers(papers).join(done, "paper_id", "left_anti")
    rows, rejects = embed_papers(work, make_encoder, run_ts, run_dir(spark, "gold-staging"), dim, retries, in_flight)
    target.append(rows, "chunks")
    target.append(rejects.withColumn("run_ts", F.lit(run_ts).cast("timestamp")), "chunk_rejects")
    # Both are derived from the staged outcome, so reading them again calls no encoder.
    return rows.select(*GOLD_COLS)


def gold_embed_job(spark: SparkSession, lake_dir: str, run_ts: str = DEFAULT_RUN_TS,
                   target_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Embed the papers not yet in the chunk table with the stand-in encoder.

    New rows go to the chunk table of ``target_dir`` (a fresh run folder by
    default); chunks of the lake at ``lake_dir`` and of the target count as
    done, so running again adds nothing.
    """
    lake = Lake(spark, lake_dir, fmt)
    if not lake.exists("papers"):
        return spark.createDataFrame([], "chunk_id string, paper_id string, title string, chunk_index int, "
                                         "chunk_text string, embedding array<double>, vector_string string, "
                                         "created_at timestamp")
    target = target_dir or run_dir(spark, "gold")
    return embed_new_papers(spark, lake.table("papers"), [lake.table_or_empty("chunks")], target, Md5Encoder, run_ts, fmt=fmt)


def embed_chunks_model(spark: SparkSession, lake_dir: str, make_encoder: Callable[[], Encoder] | None = None,
                       dim: int = 64, run_ts: str = DEFAULT_RUN_TS, target_dir: str | None = None, fmt: str = "parquet",
                       retries: int | RetryPolicy = EMBEDDINGS, in_flight: int = 1) -> DataFrame:
    """Embed every pending chunk with a real embedding model, 32 chunks per request, and append whole papers.

    Pending chunks are those of current papers without any chunk yet.  The
    model defaults to a weight-free hashing model of ``dim`` dimensions; pass
    ``make_encoder`` to use another one.  Replies of the wrong length or
    dimension reject the paper, which gives a row in ``chunk_rejects``, and so
    does a request that stays without a reply.  A task has ``in_flight`` requests
    open at a time.
    """
    lake = Lake(spark, lake_dir, fmt)
    return embed_new_papers(spark, lake.table("papers"), [lake.table_or_empty("chunks")],
                            target_dir or run_dir(spark, "model"), make_encoder or (lambda: HashingEncoder(dim)), run_ts, dim, fmt, retries, in_flight)


def rebuild_rows(spark: SparkSession, papers: DataFrame, run_ts: str,
                 make_encoder: Callable[[], Encoder] = Md5Encoder) -> DataFrame:
    rows, _ = embed_papers(latest_papers(papers), make_encoder, run_ts, run_dir(spark, "rebuild-staging"))
    return rows


def gold_full_rebuild(spark: SparkSession, lake_dir: str, run_ts: str = DEFAULT_RUN_TS,
                      target_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Rebuild the whole chunk table from the current papers and replace it atomically."""
    lake = Lake(spark, lake_dir, fmt)
    path = target_path or run_dir(spark, "chunks-rebuilt")
    replace_table(rebuild_rows(spark, lake.table("papers"), run_ts), path, fmt)
    return read_current(spark, path, fmt).select(*GOLD_COLS)


def compact_chunks(chunks: DataFrame) -> DataFrame:
    """One current row per (paper_id, chunk_index), chunk columns unchanged."""
    return latest_chunks(chunks).select(
        "chunk_id", "paper_id", "title", "chunk_index", "chunk_text", "vector_string", "created_at")


def gold_table_compaction(spark: SparkSession, lake_dir: str, target_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Rewrite the chunk table without rerun copies, as one atomic replace.

    Running it again on its own output writes the same rows.
    """
    path = target_path or run_dir(spark, "chunks-compacted")
    replace_table(compact_chunks(Lake(spark, lake_dir, fmt).table("chunks")), path, fmt)
    return read_current(spark, path, fmt)


def reembed_chunks(spark: SparkSession, lake_dir: str, make_encoder: Callable[[], Encoder] = Md5Encoder, fmt: str = "parquet",
                   retries: int | RetryPolicy = EMBEDDINGS, in_flight: int = 1) -> DataFrame:
    """Re-embed every distinct stored chunk text with a replacement encoder.

    Chunks are sent 32 per request; chunks whose reply is missing become
    reject rows in a side table.  Returns the re-embedded rows.
    """
    c = Lake(spark, lake_dir, fmt).table("chunks").filter(F.col("chunk_text").isNotNull())
    distinct = c.groupBy("paper_id", "chunk_index", "chunk_text").agg(F.count(F.lit(1)).alias("copies"))
    emb = embed_requests(distinct, make_encoder, keys=["paper_id", "chunk_index", "chunk_text", "copies"],
                         text="chunk_text", retries=retries, in_flight=in_flight)
    out = run_dir(spark, "reembed")
    staged = stage(emb, f"{out}/outcome")
    staged.filter(F.col("error").isNotNull()).write.mode("errorifexists").parquet(f"{out}/rejects")
    return staged.filter(F.col("error").isNull()).select(
        "paper_id", "chunk_index", "chunk_text", "embedding", format_vector("embedding").alias("vector_string"), "copies")


# Expected rows of the embedding job with the stand-in encoder, in SQL.
GOLD_EMBED_JOB_SQL = """
WITH {cte}
SELECT 'chk_' || left(sha256(concat_ws('|', paper_id, chunk_index, chunk_text)), 32) AS chunk_id,
       paper_id, title, chunk_index, chunk_text, {vec} AS embedding,
       array_to_string(list_transform({vec}, lambda x: CAST(x AS VARCHAR)), ',') AS vector_string,
       TIMESTAMPTZ '2026-04-16 00:00:00+00' AS created_at
FROM expected_chunks WHERE paper_id NOT IN (SELECT paper_id FROM chunks WHERE paper_id IS NOT NULL)
""".format(cte=PAPER_CHUNKS_CTE,
           vec="list_transform(range(0, 8), lambda j: CAST(('0x' || substr(md5(chunk_text), 2 * j + 1, 2)) AS INTEGER) / 256.0)")

GOLD_FULL_REBUILD_SQL = GOLD_EMBED_JOB_SQL.replace(
    "FROM expected_chunks WHERE paper_id NOT IN (SELECT paper_id FROM chunks WHERE paper_id IS NOT NULL)",
    "FROM expected_chunks")

GOLD_TABLE_COMPACTION_SQL = f"""
WITH {CURRENT_CHUNKS_CTE}
SELECT chunk_id, paper_id, title, chunk_index, chunk_text, vector_string, created_at FROM current_chunks
"""

REEMBED_CHUNKS_SQL = """
WITH c AS (SELECT paper_id, chunk_index, chunk_text, count(*) AS copies FROM chunks
           WHERE chunk_text IS NOT NULL GROUP BY paper_id, chunk_index, chunk_text)
SELECT paper_id, chunk_index, chunk_text, {vec} AS embedding,
       array_to_string(list_transform({vec}, lambda x: CAST(x AS VARCHAR)), ',') AS vector_string, copies
FROM c
""".format(vec="list_transform(range(0, 8), lambda j: CAST(('0x' || substr(md5(chunk_text), 2 * j + 1, 2)) AS INTEGER) / 256.0)")
