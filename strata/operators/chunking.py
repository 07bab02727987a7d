"""Overlapping word windows over paper texts.

A text of ``n`` words gives windows of ``size`` words that start ``size -
overlap`` apart; the windows stop after the first one that reaches the last
word.  Everything is a built-in array expression evaluated per row, then
``posexplode``: no Python, no shuffle.  The word array is projected once and
reused, so the tokenizing regex runs once per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.ids import chunk_id
from strata.functions.text import words

CHUNK_SIZE = 200
CHUNK_OVERLAP = 40
BATCH_SIZE = 32


def _check(size: int, overlap: int) -> int:
    if not 0 <= overlap < size:
        raise ValueError("chunking needs 0 <= overlap < size")
    return size - overlap


def chunk_starts(n_words: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Start offsets of the windows for ``n_words`` words (empty when 0)."""
    stride = _check(size, overlap)
    return F.when(
        n_words > 0,
        F.sequence(F.lit(0), F.greatest(n_words - overlap - 1, F.lit(0)), F.lit(stride)),
    ).otherwise(F.array().cast("array<int>"))


def chunk_count(n_words: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Number of windows: 0 for no words, else 1 + max(0, ceil((n - size) / stride))."""
    stride = _check(size, overlap)
    return F.when(n_words <= 0, F.lit(0)).otherwise(
        1 + F.greatest(F.lit(0), F.ceil((n_words - size) / F.lit(stride)))
    ).cast("bigint")


def last_chunk_words(n_words: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Words in the last window, null when there is none."""
    stride = _check(size, overlap)
    last_start = (chunk_count(n_words, size, overlap) - 1) * stride
    return F.when(n_words > 0, F.least(F.lit(size), n_words - last_start).cast("int"))


def with_words(df: DataFrame, text_col: str = "full_text", out: str = "_words") -> DataFrame:
    """Add the word array of ``text_col`` once."""
    return df.withColumn(out, words(text_col))


def explode_chunks(
    df: DataFrame,
    words_col: str = "_words",
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per window: ``keep`` columns, chunk_index, chunk_text, n_words."""
    keep = keep if keep is not None else [c for c in df.columns if c != words_col]
    w = F.col(words_col)
    starts = chunk_starts(F.size(w), size, overlap)
    windows = F.transform(starts, lambda s: F.slice(w, s + 1, size))
    return (
        df.select(*keep, F.posexplode(windows).alias("chunk_index", "_win"))
        .select(
            *keep,
            F.col("chunk_index").cast("int").alias("chunk_index"),
            F.array_join("_win", " ").alias("chunk_text"),
            F.size("_win").cast("int").alias("n_words"),
        )
    )


def chunk_papers(papers: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Chunks of paper rows (paper_id, title, full_text) with stable chunk ids."""
    base = with_words(papers.select("paper_id", "title", "full_text")).drop("full_text")
    ch = explode_chunks(base, size=size, overlap=overlap, keep=["paper_id", "title"])
    return ch.select(
        chunk_id("paper_id", "chunk_index", "chunk_text").alias("chunk_id"),
        "paper_id",
        "chunk_index",
        "chunk_text",
        "n_words",
        "title",
    )


def word_counts(papers: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Per paper: n_words, n_chunks, last_chunk_words and longest_word."""
    w = with_words(papers.select("paper_id", "full_text")).select("paper_id", "_words")
    n = F.size("_words")
    longest = F.aggregate(
        F.col("_words"), F.lit(0), lambda acc, x: F.greatest(acc, F.char_length(x))
    )
    return w.select(
        "paper_id",
        n.cast("bigint").alias("n_words"),
        chunk_count(n, size, overlap).alias("n_chunks"),
        last_chunk_words(n, size, overlap).alias("last_chunk_words"),
        F.when(n > 0, longest).cast("int").alias("longest_word"),
    )


def request_batches(chunks: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive encoder requests of at most ``batch_size`` chunks per paper.

    Grouping by (paper_id, batch_no) bounds every group by ``batch_size``
    rows, so a paper with very many chunks is spread over many groups.
    """
    return (
        chunks.select(
            "paper_id",
            F.floor(F.col("chunk_index") / batch_size).cast("int").alias("batch_no"),
            F.char_length("chunk_text").alias("_chars"),
        )
        .groupBy("paper_id", "batch_no")
        .agg(F.count(F.lit(1)).cast("int").alias("size"), F.sum("_chars").cast("bigint").alias("chars"))
        .select("paper_id", "batch_no", (F.col("batch_no") * batch_size).cast("int").alias("offset"), "size", "chars")
    )
