"""Hard negatives for contrastive training: close vectors of another label, for each anchor and each of its positives.

Every vector is stored with its angle to the nearest of a few reference
directions, in blocks sorted by that angle.  By the triangle inequality, two
angles to one reference bound the angle between two vectors, and with their norms
their inner product.  An anchor is only compared with the stretch of a block
where these bounds leave room for a score that it looks for.  Scores are exact
inner products of whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.workers import prepare_workers
from strata.session import run_dir

#: Reference directions, vectors that they are chosen from, vectors in a block, and anchors compared with a block at a time.
REFERENCES, SAMPLE, BLOCK, PACK = 32, 4096, 2048, 256
#: Vectors become whole numbers in units of 1 / SCALE; one with a larger number takes no part, as its scores may not fit 64 bits.
SCALE, LARGEST = 256, 1 << 24
#: More than the error of any angle computed here, in radians, and a score that no pair reaches.
_MARGIN, _BEYOND = 1e-6, 1 << 62
_BLOCK = "block bigint, reference int, nearest double, farthest double, ids binary, labels binary, angles binary, vectors binary, ranges binary"


class _Space(NamedTuple):
    """What every task knows: vector length, least and greatest norm, reference directions, and a sample of ids, labels and vectors."""

    width: int
    least: float
    most: float
    references: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    sample: np.ndarray


def whole_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """id, label and vector (whole numbers, rounded down) of the rows without nulls whose components are all finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    return rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & usable).select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))


def _matrix(lists: pa.Array, width: int, kind: type = np.int32, missing: int = 0) -> np.ndarray:
    """Lists of numbers as rows, filled up with ``missing``."""
    size = pc.list_value_length(lists).to_numpy().astype(np.int64)
    out = np.full((len(lists), width), missing, kind)
    out[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = lists.flatten().to_numpy()
    return out


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles to each reference direction; a zero vector is at right angles to all."""
    norms = np.maximum(np.linalg.norm(vectors.astype(float), axis=1, keepdims=True), 1e-300)
    return np.arccos(np.clip(vectors @ references.T / norms, -1, 1))


def _directions(sample: np.ndarray) -> np.ndarray:
    """Directions of the sample far from each other, one after the other."""
    norms = np.linalg.norm(sample.astype(float), axis=1)
    if not norms.any():
        return np.eye(1, sample.shape[1])
    units = sample[norms > 0] / norms[norms > 0, None]
    chosen, closest = [0], units @ units[0]
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def window(angle: np.ndarray, norm: np.ndarray, low: np.ndarray, high: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Where vectors of norms ``least`` to ``most`` may score ``low`` to ``high`` with an anchor, as angles to the reference that ``angle`` refers to."""
    with np.errstate(all="ignore"):
        reach = np.arccos(np.clip(np.nan_to_num(low / (norm * np.where(low > 0, most, least)), nan=-1, posinf=1, neginf=-1), -1, 1))
        near = np.arccos(np.clip(np.nan_to_num(high / (norm * np.where(high < 0, most, least)), nan=1, posinf=1, neginf=-1), -1, 1))
    return np.maximum(angle - reach, near - angle) - _MARGIN, angle + reach + _MARGIN


def _blocks(located: DataFrame, size: int, shared: Broadcast, name: str) -> DataFrame:
    """Vectors in blocks of at most ``size`` that share their nearest reference, sorted by the angle to it."""
    spark = located.sparkSession

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            reference, angle, ids, labels = (batch.column(k).to_numpy() for k in range(4))
            most = pc.max(pc.list_value_length(batch.column(5))).as_py() or 0
            vectors, ranges = _matrix(batch.column(4), shared.value.width), _matrix(batch.column(5), most, np.int64, _BEYOND)
            edges = np.unique(np.concatenate([np.arange(0, len(ids), size), np.flatnonzero(np.diff(reference)) + 1, [len(ids)]]))
            out = []
            for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                out.append((number, int(reference[lo]), float(angle[lo]), float(angle[hi - 1]), *(x[lo:hi].tobytes() for x in (ids, labels, angle, vectors, ranges))))
                number += 1
            kinds = (pa.int64(), pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 5)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)], [x.split()[0] for x in _BLOCK.split(", ")])

    folder = run_dir(spark, name)
    ordered = located.select("at.reference", "at.angle", "id", "label", "vector", "ranges").repartitionByRange("reference", "angle", "id")
    ordered.sortWithinPartitions("reference", "angle", "id").mapInArrow(packed, _BLOCK).write.parquet(folder)
    return spark.read.parquet(folder)


def _best(found: DataFrame, count: int) -> DataFrame:
    """The first rows of each anchor and range, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _search(anchors: DataFrame, blocks: DataFrame, shared: Broadcast, count: int, same_label: bool) -> DataFrame:
    """For each anchor and each of its score ranges (low, high, low, high ... in ``ranges``) the ``count`` best rows: anchor_id, high, id, score, rank."""
    packs = _blocks(anchors, PACK, shared, "anchors")

    def parts(row: dict) -> tuple[np.ndarray, ...]:
        ids, labels, angles, ranges = (np.frombuffer(row[k], t) for k, t in (("ids", np.int64), ("labels", np.int64), ("angles", np.float64), ("ranges", np.int64)))
        vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(ids), shared.value.width)
        return ids, labels, angles, vectors, np.linalg.norm(vectors.astype(float), axis=1), ranges.reshape(len(ids), -1)

    @F.arrow_udf("array<struct<reference:int,lo:double,hi:double>>")
    def reach(vectors: pa.Array, ranges: pa.Array) -> pa.Array:
        """The angles to each reference between which any anchor of a pack may find something."""
        out, space = [], shared.value
        for v, r in zip(vectors.to_pylist(), ranges.to_pylist(), strict=True):
            own = np.frombuffer(v, np.int32).reshape(-1, space.width)
            wanted, norm = np.frombuffer(r, np.int64).reshape(len(own), -1), np.linalg.norm(own.astype(float), axis=1)
            low, high = _outer(wanted)
            bounds = [window(a, norm, low, high, space.least, space.most) for a in _angles(own, space.references).T]
            out.append([{"reference": k, "lo": lo.min(), "hi": hi.max()} for k, (lo, hi) in enumerate(bounds)])
        return pa.array(out, pa.list_(pa.struct([("reference", pa.int32()), ("lo", pa.float64()), ("hi", pa.float64())])))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            ids, labels, angles, vectors, norms, _ = parts(row["other"])
            own_ids, own_labels, _, own, own_norms, ranges = parts(row["own"])
            low, high = _outer(ranges)
            at = _angles(own, shared.value.references[row["other"]["reference"]][None])[:, 0]
            lo, hi = window(at, own_norms, low, high, norms.min(), norms.max())
            first, last = np.searchsorted(angles, lo), np.searchsorted(angles, hi, "right")
            # No sum on the way exceeds the norms' product, so doubles are exact below 2^53.
            kind = np.float64 if norms.max() * own_norms.max() < 2**53 else np.int64
            vectors, own = vectors.astype(kind), own.astype(kind)
            out: list[tuple[np.ndarray, ...]] = []
            for a in np.flatnonzero(first < last).tolist():
                here = slice(first[a], last[a])
                scores = (vectors[here] @ own[a]).astype(np.int64)
                allowed = (labels[here] == own_labels[a]) == same_label
                allowed &= ids[here] != own_ids[a]
                for least, most in ranges[a].reshape(-1, 2).tolist():
                    chosen = np.flatnonzero(allowed & (scores >= least) & (scores <= most))
                    if len(chosen) > count:
                        chosen = chosen[scores[chosen] >= np.partition(scores[chosen], -count)[-count]]
                        chosen = chosen[np.lexsort((ids[here][chosen], -scores[chosen]))[:count]]
                    out.append((np.full(len(chosen), own_ids[a]), np.full(len(chosen), most), ids[here][chosen], scores[chosen]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)], ["anchor_id", "high", "id", "score"])

    asked = packs.select(F.col("block").alias("pack"), F.inline(reach("vectors", "ranges")))
    pairs = asked.join(blocks.select("block", "reference", "nearest", "farthest"), "reference").filter("lo <= farthest AND hi >= nearest").select("pack", "block")

    def whole(side: DataFrame, key: str, name: str) -> DataFrame:
        return side.select(F.col("block").alias(key), F.struct("reference", "ids", "labels", "angles", "vectors", "ranges").alias(name))

    compared = pairs.join(whole(packs, "pack", "own"), "pack").join(whole(blocks, "block", "other"), "block").select("own", "other")
    return _best(compared.mapInArrow(scored, "anchor_id bigint, high bigint, id bigint, score bigint"), count)


def _outer(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and the highest score that each anchor looks for; a range from _BEYOND on only fills the row up."""
    low, high = ranges[:, ::2], ranges[:, 1::2]
    return low.min(axis=1).astype(float), np.where(low == _BEYOND, -_BEYOND, high).max(axis=1).astype(float)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best rows of other labels that score ``percent`` of the positive's score to all of it.

    ``vectors`` has ids that don't repeat, labels and whole vectors as
    ``whole_vectors`` returns them; shorter vectors count as filled up with zeros.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Ties go to the smaller id.  Anchors without positives or
    negatives, and empty tables, give no rows.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    folder = run_dir(spark, "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    vectors.withColumn("squares", squares).write.parquet(folder)
    staged = spark.read.parquet(folder)
    known = staged.agg(F.max(F.size("vector")), F.min("squares"), F.max("squares")).first()
    rows = staged.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "label", "vector").toArrow()
    width = max(known[0] or 0, 1)
    sample = _matrix(rows["vector"].combine_chunks(), width)
    shared = spark.sparkContext.broadcast(
        _Space(width, (known[1] or 0) ** 0.5, (known[2] or 0) ** 0.5, _directions(sample), rows["id"].to_numpy(), rows["label"].to_numpy(), sample.astype(float)))

    @F.arrow_udf("struct<reference:int,angle:double>")
    def locate(vector: pa.Array) -> pa.Array:
        angles = _angles(_matrix(vector, shared.value.width), shared.value.references)
        return pa.StructArray.from_arrays([pa.array(angles.argmin(axis=1), pa.int32()), pa.array(angles.min(axis=1))], ["reference", "angle"])

    @F.arrow_udf("bigint")
    def least_score(ids: pa.Array, labels: pa.Array, vector: pa.Array) -> pa.Array:
        """What the last positive scores at least: its rank in the sample can't be better than in all rows."""
        space = shared.value
        scores = _matrix(vector, space.width) @ space.sample.T
        scores[(labels.to_numpy()[:, None] != space.labels) | (ids.to_numpy()[:, None] == space.ids)] = -_BEYOND
        if scores.shape[1] < positives:
            return pa.array(np.full(len(ids), -_BEYOND))
        return pa.array(np.floor(np.partition(scores, -positives, axis=1)[:, -positives]).astype(np.int64) - 1)

    located = staged.withColumn("at", locate("vector"))
    blocks = _blocks(located.withColumn("ranges", F.array().cast("array<bigint>")), BLOCK, shared, "blocks")
    anchors = located.filter(is_anchor)
    open_ended = anchors.withColumn("ranges", F.array(least_score("id", "label", "vector"), F.lit(_BEYOND)))
    first = _search(open_ended, blocks, shared, positives, True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    folder = run_dir(spark, "positives")
    first.write.parquet(folder)
    first = spark.read.parquet(folder)
    # No score lies between a share of a negative score and all of it.
    wanted = first.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    ranges = F.expr(f"flatten(transform(scores, s -> array((s * {percent} + 99) div 100, s)))")
    second = _search(anchors.join(wanted, "id").withColumn("ranges", ranges), blocks, shared, negatives, False)
    return first.join(second.withColumnRenamed("high", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
