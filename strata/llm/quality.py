"""Text quality by a factorisation machine over hashed words and structure statistics.

Each feature has a weight and a short vector; the product of two features' vectors
is the weight of their pair.  All pairs together cost one pass over the features,
since their sum is half the squared sum less the sum of squares.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import hash_words, texts_of
from strata.llm.workers import prepare_workers

#: Labelled texts that a model is fitted on, buckets of hashed words, and length of the features' vectors.
MOST_TEXTS, BUCKETS, RANK = 2000, 1 << 14, 6
#: Steps between 0 and 1 that a statistic is divided in.
_STEPS = 12
#: Bytes whose share in a text is a statistic.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"#$%&*+/<=>@[\\]^_`{|}~", b" \t\r\n")
#: Statistics: shares of the kinds of bytes, share of distinct words, mean word length, and length of the text.
_STATISTICS = len(_KINDS) + 3
_SIZE = BUCKETS + _STATISTICS * (_STEPS + 1)


class QualityModel(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


class Features(NamedTuple):
    """Feature numbers and values of consecutive texts, and where each text begins."""

    index: np.ndarray
    value: np.ndarray
    begin: np.ndarray


def _statistics(text: bytes, words: int, distinct: int) -> list[float]:
    size = max(1, len(text))
    shares = [(len(text) - len(text.translate(None, kind))) / size for kind in _KINDS]
    # Longer texts repeat more words, so distinct ones are compared with a power of their number.
    return [*shares, distinct / max(1.0, words**0.9), min(1.0, size / max(1, words) / 16), min(1.0, np.log2(size) / 20)]


def features(texts: pa.Array):
    """Features of all texts, a bounded number of texts at a time."""
    raw = texts.fill_null("").cast(pa.binary())
    for docs in hash_words(texts_of(texts)):
        n = len(docs.counts)
        doc = np.repeat(np.arange(n), docs.counts)
        # Each distinct word of a text once; together they weigh as much in any text.
        pairs = np.unique(doc * BUCKETS + (docs.hashes % np.uint64(BUCKETS)).astype(np.int64))
        words = np.bincount(pairs // BUCKETS, minlength=n)
        stats = np.array([_statistics(raw[docs.first + k].as_py(), int(docs.counts[k]), int(words[k])) for k in range(n)])
        step = BUCKETS + np.arange(_STATISTICS) * (_STEPS + 1) + np.minimum(np.sqrt(stats) * _STEPS, _STEPS).astype(np.int64)
        index = np.concatenate([pairs % BUCKETS, step.ravel()])
        value = np.concatenate([1 / np.sqrt(words[pairs // BUCKETS]), np.ones(step.size)])
        owner = np.concatenate([pairs // BUCKETS, np.repeat(np.arange(n), _STATISTICS)])
        order = np.argsort(owner, kind="stable")
        yield Features(index[order], value[order], np.searchsorted(owner[order], np.arange(n)))


def raw_scores(model: QualityModel, x: Features) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output for each text, and the sums of its features' vectors."""
    scaled = model.vectors[x.index] * x.value[:, None]
    sums = np.add.reduceat(scaled, x.begin, axis=0)
    squares = np.add.reduceat((scaled**2).sum(axis=1), x.begin)
    linear = np.add.reduceat(model.weights[x.index] * x.value, x.begin)
    return model.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_quality(texts: list[str], labels: list[int], steps: int = 60) -> QualityModel:
    """A model from labelled texts (1: good), by gradient steps (Adam); without any, all texts score one half."""
    vectors = np.random.default_rng(1).normal(0, 0.05, (_SIZE, RANK))
    params = np.concatenate([np.zeros((_SIZE, 1)), vectors], axis=1)
    bias, m, v = 0.0, np.zeros_like(params), np.zeros_like(params)
    blocks, first = [], 0
    for x in features(pa.array(texts, pa.string())):
        n = len(x.begin)
        blocks.append((x, np.array(labels[first : first + n], np.float64), np.repeat(np.arange(n), np.diff(x.begin, append=len(x.index)))))
        first += n
    for step in range(1, steps + 1 if blocks else 1):
        gradient, to_bias = 2e-5 * params, 0.0
        for x, y, owner in blocks:
            score, sums = raw_scores(QualityModel(bias, params[:, 0], params[:, 1:]), x)
            error = (_logistic(score) - y) / len(labels)
            e = error[owner] * x.value
            pull = e[:, None] * (sums[owner] - params[x.index, 1:] * x.value[:, None])
            gradient[:, 0] += np.bincount(x.index, e, _SIZE)
            for k in range(RANK):
                gradient[:, k + 1] += np.bincount(x.index, pull[:, k], _SIZE)
            to_bias += error.sum()
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        params = params - 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        bias -= 0.5 * to_bias
    return QualityModel(bias, params[:, 0], params[:, 1:])


def quality(text: Column, model: QualityModel) -> Column:
    """How likely a text is a good one, from 0 to 1; null and empty texts are scored by their statistics."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(_logistic(raw_scores(model, x)[0]) for x in features(texts))]))

    return score(text)


def held_out(key: Column) -> Column:
    """Whether a document's label is kept from fitting: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from ``labels`` (doc_id, quality 0/1) on a bounded choice of documents that aren't held out."""
    order = F.xxhash64("doc_id")
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    picked = F.broadcast(usable.orderBy(order, "doc_id", "quality").limit(MOST_TEXTS))
    # A text whose copies have different labels counts as a bad one.
    marked = docs.select("doc_id", "text").join(picked, "doc_id").groupBy("text").agg(F.min("quality").alias("quality"))
    rows = marked.orderBy(F.xxhash64("text"), "text").toArrow()
    return fit_quality(rows["text"].to_pylist(), rows["quality"].to_pylist())


def quality_scores(spark: SparkSession, lake: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    prepare_workers(spark)
    docs = spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{lake}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
