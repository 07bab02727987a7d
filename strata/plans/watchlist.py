"""Land papers starting from the tracked keywords: search each, download what is found, log the outcome."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.ids import (
    DEFAULT_MAX_RESULTS,
    FAILED_PREFIX,
    INGESTED,
    event_id,
    paper_id_of,
    pdf_url,
    search_url,
    storage_key,
)
from strata.operators.embedding import stage
from strata.operators.fetch import Transport, fetch_with_retry, lookup_fetch
from strata.operators.retry import DOWNLOADS, RetryPolicy
from strata.plans.keyword_search import tracked_keywords
from strata.session import run_dir
from strata.sources import feeds
from strata.sources.lake import AUDIT_SCHEMA, RAW_SCHEMA, Lake, conform

RETRIES = 3


def stored_replies(responses: DataFrame, retries: int = RETRIES) -> DataFrame:
    """Stand-in search: a keyword's n-th attempt gets its n-th stored response.

    Returns per norm_keyword the reply that ended its search, parsed: the
    first feed, or else the last of at most ``retries`` + 1 responses.
    """
    turn = Window.partitionBy("norm_keyword").orderBy("fetched_at", "response_id")
    tried = feeds.with_norm_keyword(responses).filter("norm_keyword <> ''").withColumn(
        "attempts", F.row_number().over(turn)).filter(F.col("attempts") <= retries + 1)
    parsed = feeds.parse_feeds(tried)
    # A feed ranks by how early it came, before any failure; failures by how late.
    good = F.col("reason").isNull()
    rank = F.when(good, F.col("attempts")).otherwise(F.lit(2 * retries + 3) - F.col("attempts"))
    last = F.min_by(F.struct("attempts", "entries", "reason", "error"), rank).alias("_r")
    return parsed.groupBy("norm_keyword").agg(last).select("norm_keyword", "_r.*")


def searched(keywords: DataFrame, make_transport: Callable[[], Transport], retries: int | RetryPolicy = DOWNLOADS) -> DataFrame:
    """The same columns from a search service reached through ``make_transport``."""
    requests = keywords.select(F.col("norm_keyword").alias("keyword"), F.lit(DEFAULT_MAX_RESULTS).alias("max_results"))
    replies = feeds.search_feeds(requests, make_transport, retries=retries).drop("error")
    return feeds.parse_feeds(replies).select(F.col("keyword").alias("norm_keyword"), "attempts", "entries", "reason", "error")


def keyword_watchlist_ingest(spark: SparkSession, lake_dir: str, run_date: str = "2026-04-16",
                             target_dir: str | None = None,
                             make_transport: Callable[[], Transport] | None = None,
                             retries: int | RetryPolicy = DOWNLOADS, fmt: str = "parquet") -> DataFrame:
    """Search every tracked keyword and land the papers found, each once; one row per keyword.

    Searches and downloads go through ``make_transport``; without one, stored
    responses and documents of the lake answer them.  Documents are written
    before audit rows; failed searches go to ``search_rejects``.
    """
    lake, target = Lake(spark, lake_dir, fmt), Lake(spark, target_dir or run_dir(spark, "watchlist"), fmt)
    staging = run_dir(spark, "watchlist-staging")
    responses, raw = lake.table("feed_responses"), lake.table("raw_documents")
    replies = searched(tracked_keywords(responses), make_transport, retries) if make_transport else stored_replies(responses)
    papers = F.transform(F.slice("entries", 1, DEFAULT_MAX_RESULTS), lambda e: paper_id_of(e["id"]))
    searches = stage(replies.select(
        "norm_keyword", search_url("norm_keyword", F.lit(DEFAULT_MAX_RESULTS)).alias("search_url"), "attempts",
        F.col("reason").isNull().alias("found"), F.coalesce(papers, F.array().cast("array<string>")).alias("papers"),
        "reason", "error"), f"{staging}/searches")
    target.append(searches.filter(~F.col("found")).select("norm_keyword", "search_url", "attempts", "reason", "error",
                                                   F.lit(run_date).cast("date").alias("run_date")),
                  "search_rejects")

    wanted = searches.select(F.explode("papers").alias("paper_id")).distinct().withColumn("download_url", pdf_url("paper_id"))
    fetched = (fetch_with_retry(wanted, make_transport, retries) if make_transport
               else lookup_fetch(wanted, raw, RETRIES, with_content=True))
    ok = F.col("http_status") == 200
    day = F.lit(run_date).cast("date")
    outcomes = stage(fetched.select("paper_id", "content", "error", F.when(ok, storage_key("paper_id", day)).alias("storage_path")),
                     f"{staging}/downloads")

    now = F.to_timestamp(day)
    documents = outcomes.filter(F.col("storage_path").isNotNull()).join(
        target.table_or_empty("raw_documents").select("storage_path"), "storage_path", "left_anti")
    target.append(conform(documents.withColumns({"ingestion_date": day, "modified": now}), RAW_SCHEMA),
                  "raw_documents", partition_by=["ingestion_date"])
    landed = F.col("storage_path").isNotNull()
    target.append(conform(outcomes.select(
        event_id(now, "paper_id").alias("event_id"), "paper_id", F.coalesce("storage_path", F.lit("")).alias("storage_path"),
        F.when(landed, F.lit(INGESTED)).otherwise(F.concat(F.lit(FAILED_PREFIX), "error")).alias("status"),
        now.alias("timestamp")), AUDIT_SCHEMA), "audit_events")

    # At most three papers a keyword, put back in feed order.
    hits = searches.select("norm_keyword", F.posexplode("papers").alias("pos", "paper_id")).join(
        outcomes.filter(landed).select("paper_id", "storage_path"), "paper_id")
    paths = hits.groupBy("norm_keyword").agg(F.array_sort(F.collect_list(F.struct("pos", "storage_path"))).alias("_h"))
    return searches.join(paths, "norm_keyword", "left").select(
        "norm_keyword", "search_url", "attempts", "found", "papers",
        F.coalesce(F.col("_h.storage_path"), F.array().cast("array<string>")).alias("landed"))
