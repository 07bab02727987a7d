"""Bring the chunk table in line with the current papers, embedding only what changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.vectors import format_vector, parse_vector
from strata.operators import chunking
from strata.operators.current import latest_chunks, latest_papers
from strata.operators.embedding import Encoder, Md5Encoder, embed_requests, split_whole_papers, stage
from strata.operators.retry import EMBEDDINGS, RetryPolicy
from strata.plans.gold import DEFAULT_RUN_TS
from strata.plans.sql_common import CURRENT_CHUNKS_CTE, PAPER_CHUNKS_CTE
from strata.session import run_dir
from strata.sources.lake import CHUNKS_SCHEMA, Lake, append, conform, current_version, read_current, replace_table

KEY = ["paper_id", "chunk_index"]


def chunk_changes(papers: DataFrame, chunks: DataFrame) -> DataFrame:
    """Expected and stored chunks side by side, with the action each needs.

    'delete': no current text yields it; 'keep': stored with the same text
    and a usable vector; 'embed': all others.
    """
    new = chunking.chunk_papers(latest_papers(papers)).select(
        *KEY, F.struct("chunk_id", "title", "chunk_text").alias("new"))
    old = latest_chunks(chunks).select(*KEY, F.struct(
        "chunk_id", "title", "chunk_text", "vector_string", "created_at",
        parse_vector("vector_string").alias("embedding")).alias("old"))
    same = (F.col("new.chunk_text") == F.col("old.chunk_text")) & F.col("old.embedding").isNotNull()
    action = F.when(F.col("new").isNull(), F.lit("delete")).when(same, F.lit("keep")).otherwise(F.lit("embed"))
    return new.join(old, KEY, "full_outer").withColumn("action", action)


def gold_refresh_job(spark: SparkSession, lake_dir: str, run_ts: str = DEFAULT_RUN_TS, target_path: str | None = None,
                     make_encoder: Callable[[], Encoder] = Md5Encoder, fmt: str = "parquet",
                     retries: int | RetryPolicy = EMBEDDINGS, in_flight: int = 1) -> DataFrame:
    """Refresh the chunk table; returns every chunk found with what was done to it.

    The new table replaces the one at ``target_path`` in one step.  If that
    already holds a table, its rows are the stored ones, so a second run
    embeds and deletes nothing.  A paper with a failed encoder request keeps
    all of its stored chunks and gives a row in ``chunk_rejects`` beside the table.
    """
    lake = Lake(spark, lake_dir, fmt)
    target = target_path or f"{run_dir(spark, 'refresh')}/chunks.{fmt}"
    stored = read_current(spark, target, fmt) if current_version(spark, target) else lake.table_or_empty("chunks")
    staging = run_dir(spark, "refresh-staging")
    changes = stage(chunk_changes(lake.table("papers"), stored), f"{staging}/changes")
    todo = changes.filter(F.col("action") == "embed").select(*KEY, "new.chunk_text")
    good, rejects = split_whole_papers(stage(embed_requests(todo, make_encoder, retries=retries, in_flight=in_flight), f"{staging}/vectors"))
    append(rejects.withColumn("run_ts", F.lit(run_ts).cast("timestamp")), f"{target.rstrip('/')}_rejects", fmt)

    rows = changes.join(good.select(*KEY, F.col("embedding").alias("vector")), KEY, "left")
    rows = rows.join(rejects.select("paper_id", F.lit(True).alias("failed")), "paper_id", "left")
    # A failed paper's stored chunks stay as they are; what it only would have gained is left out.
    rows = rows.filter(F.col("failed").isNull() | F.col("old").isNotNull()).withColumn(
        "action", F.when(F.col("failed"), F.lit("keep")).otherwise(F.col("action")))
    embed = F.col("action") == "embed"
    out = rows.select(
        *KEY, "action",
        *[F.when(embed, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in ["chunk_id", "title", "chunk_text"]],
        F.when(embed, F.col("vector")).when(F.col("action") == "keep", F.col("old.embedding")).alias("embedding"),
        F.when(embed, F.lit(run_ts).cast("timestamp")).otherwise(F.col("old.created_at")).alias("created_at"),
        F.when(embed, format_vector("vector")).otherwise(F.col("old.vector_string")).alias("vector_string"),
    )
    replace_table(conform(out.filter(F.col("action") != "delete"), CHUNKS_SCHEMA), target, fmt)
    return out.drop("vector_string")


GOLD_REFRESH_JOB_SQL = f"""
WITH {PAPER_CHUNKS_CTE}, {CURRENT_CHUNKS_CTE},
old AS (SELECT *, CASE WHEN vector_string <> '' AND list_bool_and(list_transform(string_split(vector_string, ','), lambda x:
                 regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE))))
               THEN list_transform(string_split(vector_string, ','), lambda x: TRY_CAST(x AS DOUBLE)) END AS embedding
        FROM current_chunks),
j AS (SELECT coalesce(e.paper_id, o.paper_id) AS paper_id, coalesce(e.chunk_index, o.chunk_index) AS chunk_index,
             CASE WHEN e.paper_id IS NULL THEN 'delete'
                  WHEN e.chunk_text = o.chunk_text AND o.embedding IS NOT NULL THEN 'keep' ELSE 'embed' END AS action,
             e.title AS new_title, e.chunk_text AS new_text, o.*
      FROM expected_chunks e FULL OUTER JOIN old o ON e.paper_id = o.paper_id AND e.chunk_index = o.chunk_index)
SELECT paper_id, CAST(chunk_index AS INTEGER) AS chunk_index, action,
       CASE WHEN action = 'embed' THEN 'chk_' || left(sha256(concat_ws('|', paper_id, chunk_index, new_text)), 32)
            ELSE chunk_id END AS chunk_id,
       CASE WHEN action = 'embed' THEN new_title ELSE title END AS title,
       CASE WHEN action = 'embed' THEN new_text ELSE chunk_text END AS chunk_text,
       CASE action WHEN 'keep' THEN embedding WHEN 'embed' THEN list_transform(range(0, 8), lambda i:
            CAST(('0x' || substr(md5(new_text), 2 * i + 1, 2)) AS INTEGER) / 256.0) END AS embedding,
       CASE WHEN action = 'embed' THEN TIMESTAMPTZ '2026-04-16 00:00:00+00' ELSE created_at END AS created_at
FROM j
"""
