"""Batched embedding of chunk rows with a caller-supplied encoder.

Requests hold at most ``batch_size`` consecutive chunks of one paper
(chunk_index div batch_size), so a request never mixes papers and one bad
text cannot reject its neighbours' papers.  Rows are spread over tasks by
(paper_id, batch) - a paper with very many chunks spreads over many tasks -
and sorted within each task so a request's rows are adjacent.  The encoder is
built once per task inside ``mapInPandas``; every request gets bounded retries
and its reply is checked for length, dimension and finite values.

A failed request marks its rows with ``error``.  Callers stage the outcome
once (``stage``) and keep whole papers only (``split_whole_papers``), so a
paper is written with all of its chunks or not at all.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.retry import Retrying, RetryPolicy, in_order
from strata.session import ship_package

BATCH_SIZE = 32
#: Replies that a task hands on together.
REPLIES_AT_ONCE = 64


class Encoder(Protocol):
    """Turns a list of texts into one vector per text, in order."""

    def encode(self, texts: list[str]) -> list[list[float]]: ...


class Md5Encoder:
    """Stand-in encoder: component j is byte j of MD5(UTF-8 text) / 256.

    It has no semantic meaning; it is deterministic and reproducible in SQL,
    which makes pipeline results checkable.
    """

    dim = 8

    def encode(self, texts: list[str]) -> list[list[float]]:
        return [[b / 256 for b in hashlib.md5(t.encode("utf-8")).digest()[: self.dim]] for t in texts]


class HashingEncoder:
    """A weight-free bag-of-words embedding model: signed feature hashing, L2-normalized.

    Lower-cased word tokens are hashed (BLAKE2b) into ``dim`` buckets with a
    sign bit, counts are damped with log(1 + tf) and the vector is scaled to
    unit length.  Texts sharing words get a positive cosine.
    """

    _word = re.compile(r"\w+", re.UNICODE)

    def __init__(self, dim: int = 64) -> None:
        self.dim = dim

    def _bucket(self, token: str) -> tuple[int, float]:
        h = int.from_bytes(hashlib.blake2b(token.encode("utf-8"), digest_size=8).digest(), "little")
        return h % self.dim, 1.0 if (h >> 63) & 1 else -1.0

    def encode(self, texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            counts: dict[str, int] = {}
            for tok in self._word.findall(t.lower()):
                counts[tok] = counts.get(tok, 0) + 1
            v = np.zeros(self.dim)
            for tok, n in counts.items():
                i, s = self._bucket(tok)
                v[i] += s * math.log1p(n)
            nrm = np.linalg.norm(v)
            out.append((v / nrm if nrm > 0 else v).tolist())
        return out


class EncoderReplyError(Exception):
    pass


def _checked(reply, n: int, dim: int | None) -> list[list[float]]:
    if reply is None or len(reply) != n:
        raise EncoderReplyError(f"encoder returned {0 if reply is None else len(reply)} vectors for {n} texts")
    vecs = [list(map(float, v)) for v in reply]
    want = dim or (len(vecs[0]) if vecs else 0)
    for v in vecs:
        if len(v) != want or want == 0:
            raise EncoderReplyError(f"encoder returned a vector of dimension {len(v)}, expected {want}")
        if not all(math.isfinite(x) for x in v):
            raise EncoderReplyError("encoder returned a non-finite component")
    return vecs


def embed_requests(
    chunks: DataFrame,
    make_encoder: Callable[[], Encoder],
    keys: list[str] | None = None,
    text: str = "chunk_text",
    batch_size: int = BATCH_SIZE,
    retries: int | RetryPolicy = 3,
    dim: int | None = None,
    partitions: int | None = None,
    in_flight: int = 1,
) -> DataFrame:
    """Embed every chunk row: ``keys``, ``embedding`` (null on failure), ``error``, ``attempts``.

    ``keys`` must start with paper_id and chunk_index (the request key).  A task
    keeps ``in_flight`` requests open at a time; with more than one, ``encode``
    is called from several threads.  Replies are matched by position, whatever
    order they come in.
    """
    ship_package(chunks.sparkSession)
    keys = keys or ["paper_id", "chunk_index"]
    if keys[:2] != ["paper_id", "chunk_index"]:
        raise ValueError("keys must start with paper_id, chunk_index")
    req = F.floor(F.col("chunk_index") / batch_size).cast("int")
    rows = chunks.select(*keys, *([text] if text not in keys else [])).withColumn("_req", req)
    rows = (rows.repartition(partitions, "paper_id", "_req") if partitions else rows.repartition("paper_id", "_req"))
    rows = rows.sortWithinPartitions("paper_id", "_req", "chunk_index")

    def requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rows of each request; several texts may share a chunk index, so a group can exceed one."""
        carry = None
        for pdf in chain(batches, [None]):
            if pdf is None:
                ready, carry = carry, None
            else:
                pdf = pdf if carry is None else pd.concat([carry, pdf], ignore_index=True)
                if pdf.empty:
                    continue
                tail = (pdf["paper_id"] == pdf["paper_id"].iloc[-1]) & (pdf["_req"] == pdf["_req"].iloc[-1])
                carry, ready = pdf[tail], pdf[~tail]
            if ready is not None and not ready.empty:
                for _, g in ready.groupby(["paper_id", "_req"], sort=False):
                    yield from (g.iloc[k : k + batch_size] for k in range(0, len(g), batch_size))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, retrying = make_encoder(), Retrying(retries)

        def embed(g: pd.DataFrame) -> pd.DataFrame:
            texts = [t if t is not None else "" for t in g[text]]
            reply, attempts, err = retrying(lambda _: _checked(encoder.encode(texts), len(texts), dim))
            out = g[keys].copy()
            out["embedding"] = reply if err is None else [None] * len(g)
            out["error"] = err
            out["attempts"] = attempts
            return out

        done = in_order(embed, requests(batches), in_flight)
        while some := list(islice(done, REPLIES_AT_ONCE)):
            yield pd.concat(some)

    key_schema = ", ".join(f"{k} {chunks.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_schema}, embedding array<double>, error string, attempts int"
    return rows.mapInPandas(run, schema)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an outcome once to a new ``path`` and read it back, so outside calls are never repeated."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def split_whole_papers(staged: DataFrame, key: str = "paper_id") -> tuple[DataFrame, DataFrame]:
    """(rows of papers without any failed chunk, one reject row per failed paper)."""
    failed = staged.filter(F.col("error").isNotNull())
    rejects = failed.groupBy(key).agg(
        F.count(F.lit(1)).alias("failed_chunks"), F.min("error").alias("error"), F.max("attempts").alias("attempts")
    )
    good = staged.join(failed.select(key).distinct(), key, "left_anti")
    return good, rejects
