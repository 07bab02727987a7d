"""Build the paper table from landed PDF files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.ids import PLACEHOLDER_TITLE
from strata.functions.text import abstract_of, squeeze_ws
from strata.operators.embedding import stage
from strata.session import run_dir
from strata.sources.documents import extract_with
from strata.sources.lake import PAPERS_SCHEMA, Lake, append, conform, replace_table
from strata.sources.pdf import pdf_pages

DEFAULT_RUN_TS = "2026-04-16 00:00:00"


def pdf_extract_job(spark: SparkSession, lake_dir: str, run_ts: str = DEFAULT_RUN_TS, target_dir: str | None = None,
                    make_extractor: Callable[[], Callable[[bytes], list[str]]] = lambda: pdf_pages) -> DataFrame:
    """One paper row per paper from its latest landed PDF that holds text, with storage key and page count.

    ``make_extractor`` returns a function from a file's bytes to its page
    texts; it runs once per file, and twice more if it fails.  Files that
    cannot be read go to ``extract_rejects``; the paper table is replaced in one step.
    """
    lake, target = Lake(spark, lake_dir), Lake(spark, target_dir or run_dir(spark, "pdf-papers"))
    files = lake.table("pdf_documents").select("storage_path", "paper_id", "modified", "content")
    pages = F.transform("pages", squeeze_ws)
    read = stage(extract_with(files, make_extractor, retries=2).select(
        "storage_path", "error", F.size("pages").alias("pages"),
        F.array_join(F.filter(pages, lambda p: p != ""), "\n").alias("full_text")), run_dir(spark, "pdf-staging"))

    keys = files.drop("content")
    ts = F.lit(run_ts).cast("timestamp")
    failed = read.filter(F.col("error").isNotNull()).join(keys, "storage_path")
    append(failed.select("paper_id", "storage_path", F.lit("unreadable").alias("reason"), "error",
                         F.to_date(ts).alias("run_date")), target.path("extract_rejects"))

    # The latest file is chosen by keys alone; its text is joined afterwards.
    usable = read.filter(F.col("error").isNull() & (F.col("full_text") != ""))
    latest = usable.select("storage_path").join(keys, "storage_path").groupBy("paper_id").agg(
        F.max(F.struct("modified", "storage_path")).alias("_l")).select("paper_id", "_l.storage_path")
    rows = usable.join(latest, "storage_path").select(
        "paper_id", "storage_path", F.lit(PLACEHOLDER_TITLE).alias("title"), abstract_of("full_text").alias("abstract"),
        "full_text", "pages", ts.alias("processed_timestamp"))
    replace_table(conform(rows, PAPERS_SCHEMA), target.path("papers"))
    return rows
