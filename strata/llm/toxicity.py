"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

Features are words and word beginnings.  A few telling ones are picked from
labelled texts, each to explain toxic texts that the ones before it leave
unexplained.  One set of weights serves all severity grades; each grade has a
threshold of its own, and a text's expected severity is the sum of its chances
to lie above each of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import hash_words, texts_of
from strata.llm.workers import prepare_workers

#: Labelled texts that a model is fitted on, for each of the two labels.
MOST_TOXIC, MOST_CLEAN = 2000, 3000
#: Lengths in bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Most features of a model, and the least share of the toxic texts (and their least number) that one must explain.
MOST_FEATURES, LEAST_SHARE, LEAST_TEXTS = 300, 0.01, 3
#: Severity grades above 0 that toxic texts are ranked in.
GRADES = 3
_TABLE_BITS = 20


class SeverityModel(NamedTuple):
    """Sorted feature hashes with their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, signal: np.ndarray) -> np.ndarray:
        """Expected grade, from 0 to the number of thresholds."""
        return (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - signal[:, None], -50, 50)))).sum(axis=1)


def _features(texts: pa.Array):
    """For a few texts at a time: the first one's number, the text of each word, and a row of hashes for words and beginnings."""
    for docs in hash_words(texts_of(texts), BEGINNINGS):
        yield docs.first, np.repeat(np.arange(len(docs.counts)), docs.counts), np.vstack([docs.hashes, docs.prefixes])


def _distinct_features(texts: list[str]) -> list[np.ndarray]:
    out = []
    for text in texts:
        found = [np.unique(hashes) for _, _, hashes in _features(pa.array([text], pa.string()))]
        out.append(found[0] if found else np.zeros(0, np.uint64))
    return out


def _one_of_near_copies(features: list[np.ndarray]) -> list[int]:
    """Places of texts whose smallest feature hashes no earlier text has, so that a much-copied text counts once."""
    seen: dict[bytes, int] = {}
    for k, f in enumerate(features):
        seen.setdefault(f[:4].tobytes(), k)
    return sorted(seen.values())


def _telling(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """Features picked one by one: each explains most of what is left of the toxic texts and hardly occurs in clean ones."""
    names, column = np.unique(np.concatenate([*toxic, np.zeros(0, np.uint64)]), return_inverse=True)
    row = np.repeat(np.arange(len(toxic)), [len(f) for f in toxic])
    in_clean = np.zeros(len(names))
    for f in clean:
        at = np.searchsorted(names, f)
        at = at[at < len(names)]
        in_clean[at[np.isin(names[at], f)]] += 1
    usable = in_clean / max(1, len(clean)) < 0.02 * np.bincount(column, minlength=len(names)) / max(1, len(toxic))
    column, row = column[keep := usable[column]], row[keep]
    left, picked = np.ones(len(toxic)), []
    while len(picked) < MOST_FEATURES and len(column):
        explained = np.bincount(column, left[row], len(names))
        best = int(explained.argmax())
        if explained[best] < max(LEAST_TEXTS, LEAST_SHARE * len(toxic)) / 2 or np.count_nonzero(column == best) < LEAST_TEXTS:
            break
        picked.append(best)
        left[row[column == best]] /= 2
        row, column = row[column != best], column[column != best]
    return np.sort(names[picked])


def _regress(x: np.ndarray, grade: np.ndarray, grades: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of P(grade > k) = logistic(x w - threshold k), by gradient steps (Adam)."""
    w, first, gaps = np.zeros(x.shape[1]), np.array([1.0]), np.zeros(grades - 1)
    params = np.concatenate([w, first, gaps])
    m, v = np.zeros_like(params), np.zeros_like(params)
    above = grade[:, None] > np.arange(grades)[None, :]
    # Each label has half of the weight, however rare it is.
    weight = np.where(grade > 0, 0.5 / max(1, (grade > 0).sum()), 0.5 / max(1, (grade == 0).sum()))[:, None]
    for step in range(1, steps + 1):
        w, gap = params[: x.shape[1]], np.exp(params[x.shape[1] + 1 :])
        thresholds = params[x.shape[1]] + np.concatenate([[0], np.cumsum(gap)])
        error = weight * (1 / (1 + np.exp(np.clip(thresholds - (x @ w)[:, None], -50, 50))) - above)
        to_threshold = -error.sum(axis=0)
        later = np.cumsum(to_threshold[::-1])[::-1]
        gradient = np.concatenate([x.T @ error.sum(axis=1) + 5e-4 * w, later[:1], later[1:] * gap])
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        params = params - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    w, gap = params[: x.shape[1]], np.exp(params[x.shape[1] + 1 :])
    return w, params[x.shape[1]] + np.concatenate([[0], np.cumsum(gap)])


def fit_severity(toxic: list[str], clean: list[str]) -> SeverityModel:
    """A model from labelled texts.

    The labels only say toxic or not; toxic texts are graded 1 to GRADES by how
    much telling vocabulary they hold, in equal parts.  Without usable labels of
    both kinds the model finds nothing toxic.
    """
    bad, good = _distinct_features(toxic), _distinct_features(clean)
    bad, good = [bad[k] for k in _one_of_near_copies(bad)], [good[k] for k in _one_of_near_copies(good)]
    features = _telling(bad, good) if bad and good else np.zeros(0, np.uint64)
    if not len(features):
        return SeverityModel(features, np.zeros(0), np.full(GRADES, 50.0))
    x = np.array([np.isin(features, f) for f in bad + good], np.float64)
    amount = x[: len(bad)].sum(axis=1)
    rank = np.searchsorted(np.quantile(amount[amount > 0], np.arange(1, GRADES) / GRADES), amount)
    # A text marked toxic without any telling word says nothing about the words.
    known = np.concatenate([amount > 0, np.ones(len(good), bool)])
    grade = np.concatenate([1 + rank, np.zeros(len(good), np.int64)])
    return SeverityModel(features, *_regress(x[known], grade[known], GRADES))


def severity(text: Column, model: SeverityModel) -> Column:
    """Expected severity of a text, from 0 to GRADES; null and empty texts have the least."""
    maybe = np.zeros(1 << _TABLE_BITS, np.bool_)
    maybe[model.features >> np.uint64(64 - _TABLE_BITS)] = True

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        signal = np.zeros(len(texts))
        for first, doc, hashes in _features(texts):
            kind, at = np.nonzero(maybe[hashes >> np.uint64(64 - _TABLE_BITS)])
            found = hashes[kind, at]
            place = np.minimum(np.searchsorted(model.features, found), max(0, len(model.features) - 1))
            real = np.flatnonzero(model.features[place] == found) if len(found) else place
            # A feature counts once for a text, however often it occurs.
            pairs = np.unique(doc[at[real]] * len(model.features) + place[real])
            if len(pairs):
                np.add.at(signal, first + pairs // len(model.features), model.weights[pairs % len(model.features)])
        return pa.array(model.severity(signal))

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """A model from ``labels`` (doc_id, toxic 0/1) on a bounded choice of labelled documents, the same for the same table."""
    order = F.xxhash64("doc_id")
    chosen = [labels.filter(F.col("toxic") == t).select("doc_id", "toxic").distinct().orderBy(order, "doc_id").limit(n)
              for t, n in ((1, MOST_TOXIC), (0, MOST_CLEAN))]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))
    # A text whose copies have different labels counts as toxic.
    marked = docs.select("doc_id", "text").join(picked, "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    rows = marked.orderBy(F.xxhash64("text"), "text").toArrow()
    toxic = rows["toxic"].to_pylist()
    texts = [t or "" for t in rows["text"].to_pylist()]
    return fit_severity([t for t, x in zip(texts, toxic, strict=True) if x], [t for t, x in zip(texts, toxic, strict=True) if not x])


def with_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``severity`` and ``toxic`` (severity of 0.5 or more); input columns of these names are replaced."""
    prepare_workers(docs.sparkSession)
    return docs.withColumn("severity", severity(F.col(text), model)).withColumn("toxic", F.col("severity") >= 0.5)


def toxicity_scores(spark: SparkSession, lake: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text")
    return with_severity(docs, fit_on_labels(docs, spark.read.parquet(f"{lake}/labels.parquet"))).select("doc_id", "severity", "toxic")
