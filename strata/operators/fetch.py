"""Document download: a transport per partition, bounded retries, one outcome per request.

Two transports share one outcome schema (paper_id, download_url, http_status,
content, content_length, attempts, error):

* ``lookup_fetch`` serves documents out of a landed-document table with a
  join.  It answers the same way on every attempt, so a miss costs
  ``retries + 1`` attempts.  This is the stand-in used when no network exists.
* ``fetch_with_retry`` calls a caller-supplied transport (for example an HTTP
  client) inside ``mapInPandas``, with per-row retries.  Repartition the
  requests first: the partition count bounds the number of concurrent clients.

Callers that feed two sinks from one fetch stage the outcome once
(``strata.plans.bronze``) so both read the same bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.retry import Retrying, RetryPolicy
from strata.session import ship_package

OUTCOME_SCHEMA = (
    "paper_id string, download_url string, http_status int, content binary, "
    "content_length bigint, attempts int, error string"
)


def download_error(url: Column, status: Column) -> Column:
    return F.concat(F.lit("Failed to download PDF from "), url, F.lit(", status code: "), status.cast("string"))


def latest_document_keys(raw: DataFrame) -> DataFrame:
    """Per paper, the storage key and size of its latest modified document.

    Only keys and lengths travel through the shuffle; the bytes stay in the
    scan until a caller joins them back by storage key.
    """
    best = F.max(F.struct("modified", "storage_path", F.length("content").alias("n"))).alias("_b")
    return raw.groupBy("paper_id").agg(best).select(
        "paper_id", F.col("_b.storage_path").alias("served_path"), F.col("_b.n").cast("bigint").alias("served_length")
    )


def lookup_fetch(requests: DataFrame, raw: DataFrame, retries: int = 3, with_content: bool = False) -> DataFrame:
    """Outcomes of fetching ``requests`` (paper_id, download_url) from ``raw``.

    With ``with_content`` the served bytes are joined back by storage key.
    """
    served = latest_document_keys(raw)
    out = requests.join(served, "paper_id", "left")
    hit = F.col("served_path").isNotNull()
    status = F.when(hit, F.lit(200)).otherwise(F.lit(404))
    out = out.select(
        "paper_id", "download_url", "served_path",
        status.alias("http_status"),
        F.when(hit, F.col("served_length")).alias("content_length"),
        F.when(hit, F.lit(1)).otherwise(F.lit(retries + 1)).alias("attempts"),
        F.when(~hit, download_error(F.col("download_url"), status)).alias("error"),
    )
    if with_content:
        bytes_ = raw.select(F.col("storage_path").alias("served_path"), "content")
        out = out.join(bytes_, "served_path", "left")
    return out


class Transport(Protocol):
    """A client that fetches one URL: returns (HTTP status, body or None)."""

    def get(self, url: str) -> tuple[int, bytes | None]: ...


class HttpStatusError(Exception):
    def __init__(self, message: str, status: int) -> None:
        super().__init__(message)
        self.status = status


def fetch_urls(
    requests: DataFrame,
    make_transport: Callable[[], Transport],
    keys: list[str],
    url: str = "url",
    retries: int | RetryPolicy = 3,
    failure: Callable[[str, int], str] | None = None,
) -> DataFrame:
    """Fetch every row's ``url`` through a transport with bounded retries.

    Returns ``keys``, the url, http_status of the last attempt, content
    (bytes, null on failure), content_length, attempts and error.  Any status
    but 200 is a failure and is retried.
    """
    ship_package(requests.sparkSession)
    message = failure or (lambda u, st: f"request to {u} failed with status code: {st}")
    cols = keys + [url]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport, retrying = make_transport(), Retrying(retries)
        for pdf in batches:
            out = {k: list(pdf[k]) for k in cols}
            extra = {k: [] for k in ["http_status", "content", "content_length", "attempts", "error"]}
            for u in pdf[url]:
                last = {"status": None}

                def attempt(_: int, u=u, last=last):
                    status, body = transport.get(u)
                    last["status"] = status
                    if status != 200:
                        raise HttpStatusError(message(u, status), status)
                    return body

                body, n, err = retrying(attempt)
                extra["http_status"].append(last["status"])
                extra["content"].append(body if err is None else None)
                extra["content_length"].append(len(body) if err is None and body is not None else None)
                extra["attempts"].append(n)
                extra["error"].append(None if err is None else err.split(": ", 1)[-1])
            frame = pd.DataFrame({**out, **extra})
            frame["http_status"] = frame["http_status"].astype("Int32")
            frame["content_length"] = frame["content_length"].astype("Int64")
            frame["attempts"] = frame["attempts"].astype("int32")
            frame["content"] = frame["content"].astype(object)
            frame["error"] = frame["error"].astype(object)
            yield frame

    key_schema = ", ".join(f"{k} {requests.schema[k].dataType.simpleString()}" for k in cols)
    schema = (f"{key_schema}, http_status int, content binary, content_length bigint, attempts int, "
              "error string")
    return requests.select(*cols).mapInPandas(run, schema)


def fetch_with_retry(
    requests: DataFrame,
    make_transport: Callable[[], Transport],
    retries: int | RetryPolicy = 3,
) -> DataFrame:
    """Fetch every (paper_id, download_url) document through a transport with retries."""
    out = fetch_urls(requests, make_transport, ["paper_id"], url="download_url", retries=retries,
                     failure=lambda u, st: f"Failed to download PDF from {u}, status code: {st}")
    return out.select("paper_id", "download_url", "http_status", "content", "content_length", "attempts", "error")
