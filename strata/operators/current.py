"""Reduce append-only tables to one current row per key.

The paper and chunk tables are appended by every run, so keys repeat.  The
current row is the greatest by an ordering (a timestamp, then tie-breakers).
It is computed as ``max(struct(order..., payload...))`` per key: a hash
shuffle on the key with a partial aggregate before it, so a key that holds a
third of all rows is reduced on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (nulls lowest).

    Columns that are not keys and not in ``order`` follow as final
    tie-breakers, so the choice is deterministic.  ``count_as`` adds the
    number of rows per key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_r")
    aggs = [F.max(packed).alias("_r")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_r.{c}").alias(c) for c in order + rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*df.columns, *([count_as] if count_as else []))


def latest_papers(papers: DataFrame, with_copies: bool = False) -> DataFrame:
    """Current paper rows: latest processed_timestamp, then greatest full_text, then title."""
    cols = ["paper_id", "title", "abstract", "full_text", "processed_timestamp"]
    return latest_by(
        papers.select(*cols),
        ["paper_id"],
        ["processed_timestamp", "full_text", "title"],
        count_as="copies" if with_copies else None,
    )


def latest_chunks(chunks: DataFrame, with_copies: bool = False) -> DataFrame:
    """Current chunk rows per (paper_id, chunk_index): latest created_at, then
    greatest chunk_id, then greatest vector_string."""
    cols = ["chunk_id", "paper_id", "title", "chunk_index", "chunk_text", "vector_string", "created_at"]
    return latest_by(
        chunks.select(*cols),
        ["paper_id", "chunk_index"],
        ["created_at", "chunk_id", "vector_string"],
        count_as="copies" if with_copies else None,
    )
