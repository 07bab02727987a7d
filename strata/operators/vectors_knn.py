"""Nearest neighbours and clustering of vector tables.

* ``tiled_topk`` is the exact k nearest neighbours by cosine, computed on
  tiles: queries and data are each cut into blocks, every (query block, data
  block) tile is scored in one task with a NumPy matrix product, and only the
  k best per query leave the tile.  Memory per task is two blocks; the cost is
  O(n_queries * n_data).
* ``ivf_topk`` is approximate, by cluster pruning (Chierichetti et al.,
  "Finding Near Neighbors Through Cluster Pruning", PODS 2007): some
  vectors drawn at random lead a list each, every vector joins its nearest
  leader's list, and a query scores only the members of its nearest lists.
* ``spherical_kmeans`` runs Lloyd iterations to a fixed point; the centroids
  (k x dim numbers) and a bounded number of vectors between clusters are the
  only state that visits the driver.

Vector tables have an ``id`` column (any type), ``dim`` and a unit-length
``v array<double>``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ship_package

#: Decimals of a cosine that count; equal vectors may differ in the last bits of their products.
DECIMALS = 12
#: Scores held at once while a tile is searched, and pairs of vectors gathered at once.
CELLS, GATHERED = 1 << 22, 1 << 16
#: Lists of a table whose lists would otherwise be fewer.
LISTS = 8


def _topk_rows(q_ids, q, d_ids, d, k: int, exclude_self: bool) -> pd.DataFrame:
    """Best ``k`` data rows per query row (cosine of unit vectors), ties by data id.

    Single-precision products of a few query rows at a time leave out what
    cannot be among the best; the rest is scored in double precision.
    """
    found = []
    n = len(d_ids)
    if len(q_ids) and n:
        k = min(k, n)
        place = {x: j for j, x in enumerate(d_ids)} if exclude_self else {}
        by_id = np.empty(n, dtype=np.int64)
        by_id[sorted(range(n), key=lambda j: str(d_ids[j]))] = np.arange(n)
        near, slack = d.astype(np.float32).T, d.shape[1] * 2.0**-21
        width = max(1, n // max(256, 8 * k))
        step = max(1, CELLS // n)
        for at in range(0, len(q_ids), step):
            s = q[at:at + step].astype(np.float32) @ near
            own = [(i, place[x]) for i, x in enumerate(q_ids[at:at + step]) if x in place]
            if own:
                s[tuple(np.array(own).T)] = -np.inf
            # The k-th highest of the maxima of groups of columns is no higher than the k-th best score.
            top = s[:, :n // width * width].reshape(len(s), -1, width).max(axis=2)
            worst = np.partition(top, -k, axis=1)[:, -k] - np.float32(slack)
            row, col = np.nonzero((s >= worst[:, None]) & np.isfinite(s))
            score = np.concatenate([np.einsum("ij,ij->i", q[at + row[i:i + GATHERED]], d[col[i:i + GATHERED]])
                                    for i in range(0, len(row), GATHERED)] or [np.zeros(0)]).round(DECIMALS)
            order = np.lexsort((by_id[col], -score, row))
            row, col, score = row[order], col[order], score[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((at + row[best], col[best], score[best]))
    row, col, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else ([], [], [])
    # Object columns, so Arrow converts an empty result to the declared id type.
    return pd.DataFrame({"qid": pd.Series([q_ids[i] for i in row], dtype=object),
                         "nid": pd.Series([d_ids[j] for j in col], dtype=object), "score": pd.Series(score, dtype=float)})


def _stack(series) -> np.ndarray:
    return np.vstack([np.asarray(x, dtype=float) for x in series]) if len(series) else np.zeros((0, 0))


def _score_tiles(queries: DataFrame, data: DataFrame, keys: list[str], k: int, exclude_self: bool,
                 id_type: str) -> DataFrame:
    """Cogroup queries and data on ``keys`` and keep the k best per query per group.

    A key has the same type on both sides: equal numbers of two types go to different partitions.
    """
    ship_package(queries.sparkSession)

    def score(qp: pd.DataFrame, dp: pd.DataFrame) -> pd.DataFrame:
        out = _topk_rows(list(qp["id"]), _stack(qp["v"]), list(dp["id"]), _stack(dp["v"]), k, exclude_self)
        return out

    schema = f"qid {id_type}, nid {id_type}, score double"
    return queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(score, schema)


def _best(partial: DataFrame, k: int) -> DataFrame:
    """The k best (qid, nid) per qid over partial lists (each bounded by k per tile)."""
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("nid").cast("string"))
    # Dealt out by query first, both the grouping and the window find their rows in place.
    dedup = partial.repartition("qid").groupBy("qid", "nid").agg(F.max("score").alias("score"))
    return dedup.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def tiled_topk(queries: DataFrame, data: DataFrame, k: int, block: int = 2048, exclude_self: bool = True) -> DataFrame:
    """Exact k nearest data rows per query row, within the same ``dim``.

    Returns (qid, nid, score, rank).  Block counts come from the row counts.
    """
    nq, nd = queries.count(), data.count()
    bq, bd = max(1, math.ceil(nq / block)), max(1, math.ceil(nd / block))
    id_type = queries.schema["id"].dataType.simpleString()
    q = queries.select("id", "dim", "v", F.pmod(F.xxhash64("id"), F.lit(bq)).cast("int").alias("qb"),
                       F.explode(F.sequence(F.lit(0), F.lit(bd - 1))).alias("db"))
    d = data.select("id", "dim", "v", F.pmod(F.xxhash64("id"), F.lit(bd)).cast("int").alias("db"),
                    F.explode(F.sequence(F.lit(0), F.lit(bq - 1))).alias("qb"))
    return _best(_score_tiles(q, d, ["dim", "qb", "db"], k, exclude_self, id_type), k)


def _assign(v: np.ndarray, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster (first best on ties, so the smaller index) and cosine per unit row."""
    s = v @ cents.T
    a = np.argmax(s, axis=1)
    return a, s[np.arange(len(a)), a]


def _leads(v: np.ndarray, cents: np.ndarray) -> np.ndarray:
    """By how much each row's best cosine leads the second best."""
    if len(cents) < 2:
        return np.full(len(v), np.inf)
    s = np.partition(v @ cents.T, -2, axis=1)
    return s[:, -1] - s[:, -2]


def _sums(v: np.ndarray, a: np.ndarray, k: int) -> np.ndarray:
    return np.stack([v[a == j].sum(axis=0) for j in range(k)])


def _to_unit(s: np.ndarray) -> np.ndarray:
    return s / np.maximum(np.linalg.norm(s, axis=1), 1e-300)[:, None]


def _drift(new: np.ndarray, old: np.ndarray) -> float:
    """The most by which any row's lead can have changed between two sets of centroids."""
    return float(np.sort(np.linalg.norm(new - old, axis=1))[-2:].sum())


def _settle_border(border: np.ndarray, rest: np.ndarray, rest_n: np.ndarray, old: np.ndarray, new: np.ndarray,
                   lead: float) -> np.ndarray:
    """Further rounds from the centroids ``new``, for as long as only ``border`` vectors can change cluster.

    All others, with sums ``rest`` and counts ``rest_n``, led by ``lead`` or more at the centroids ``old``.
    """
    k = len(old)
    while _drift(new, old) < lead:
        a, _ = _assign(border, new)
        if not (rest_n + np.bincount(a, minlength=k)).all():
            break
        last, new = new, _to_unit(rest + _sums(border, a, k))
        if np.max(np.abs(new - last)) <= 10.0**-DECIMALS:
            break
    return new


def spherical_kmeans(vecs: DataFrame, k: int, seed: int = 17, border: int = 1 << 22) -> tuple[DataFrame, np.ndarray]:
    """Spherical k-means on unit vectors ``v`` (one dim) to a fixed point.

    Returns (rows id, cluster, similarity; centroids).  Each vector goes to
    the centroid with the highest cosine (ties: the smaller cluster); each
    centroid is the unit-length mean of its members; an emptied cluster is
    re-seeded with the vector least similar to its own centroid.  Sums are
    added up per cluster in Spark, so k rows a round reach the driver.

    Large tables without clear clusters take thousands of rounds, in most of
    which only vectors between two clusters move.  Once a round's step is small,
    those vectors (a quarter of the table and ``border`` numbers at most) visit
    the driver, which goes through the rounds that no other vector can take part
    in.  The result is that of rounds over the whole table, and such a round ends it.
    """
    ship_package(vecs.sparkSession)
    vecs = vecs.select("id", "v").persist()
    init = vecs.orderBy(F.xxhash64("id", F.lit(seed))).limit(k).collect()
    if len(init) < k:
        raise ValueError(f"need at least {k} vectors, got {len(init)}")
    cents = np.array([r.v for r in init], dtype=float)
    dim = cents.shape[1]
    share = min(1 / 4, border / (dim * vecs.count()))

    def pack(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"b": [_stack(pdf["v"]).tobytes()]})

    # One row for each Arrow batch of vectors, which every round reads.
    packed = vecs.select("v").mapInPandas(pack, "b binary").persist()

    def blocks(batches):
        for pdf in batches:
            for b in pdf["b"]:
                yield np.frombuffer(b).reshape(-1, dim)

    def summed(c: np.ndarray) -> list:
        """Per cluster its members' number, sum and least similar vector, and a lead that at most ``share`` of all rows fall short of."""

        def run(batches):
            for v in blocks(batches):
                a, sim = _assign(v, c)
                short = int(share * len(v))
                lead = float(np.partition(_leads(v, c), short)[short])
                for j in np.unique(a):
                    mine = np.flatnonzero(a == j)
                    far = mine[np.argmin(sim[mine])]
                    yield pd.DataFrame({"cluster": [int(j)], "n": [len(mine)], "s": [v[mine].sum(axis=0).tolist()],
                                        "sim": [float(sim[far])], "far": [v[far].tolist()], "lead": [lead]})

        sums = packed.mapInPandas(run, "cluster int, n long, s array<double>, sim double, far array<double>, lead double")
        return sums.groupBy("cluster").agg(F.sum("n").alias("n"), vector_to_array(Summarizer.sum(array_to_vector("s"))).alias("s"),
                                           F.min(F.struct("sim", "far")).alias("w"), F.min("lead").alias("lead")).collect()

    def between(c: np.ndarray, lead: float) -> np.ndarray:
        """The vectors whose best cosine leads by less than ``lead``."""

        def run(batches):
            for v in blocks(batches):
                yield pd.DataFrame({"b": [v[_leads(v, c) < lead].tobytes()]})

        return np.frombuffer(b"".join(bytes(r.b) for r in packed.mapInPandas(run, "b binary").collect())).reshape(-1, dim)

    while True:
        rows = summed(cents)
        acc, n = np.zeros_like(cents), np.zeros(k, dtype=np.int64)
        for r in rows:
            acc[r.cluster], n[r.cluster] = r.s, r.n
        empty = np.flatnonzero(n == 0)
        for j, w in zip(empty, sorted((r.w.sim, r.w.far) for r in rows), strict=False):
            acc[j] = w[1]
        old, cents = cents, _to_unit(acc)
        # The order of additions may change the last bits of a sum.
        if not len(empty) and np.max(np.abs(cents - old)) <= 10.0**-DECIMALS:
            break
        lead = min(r.lead for r in rows)
        if not len(empty) and _drift(cents, old) < lead:
            v = between(old, lead)
            a, _ = _assign(v, old)
            cents = _settle_border(v, acc - _sums(v, a, k), n - np.bincount(a, minlength=k), old, cents, lead)
    packed.unpersist()
    final = cents

    def label(batches):
        for pdf in batches:
            a, sim = _assign(_stack(pdf["v"]), final)
            yield pd.DataFrame({"id": pdf["id"], "cluster": a.astype("int32"), "similarity": sim})

    id_type = vecs.schema["id"].dataType.simpleString()
    return vecs.mapInPandas(label, f"id {id_type}, cluster int, similarity double"), cents


def ivf_topk(vecs: DataFrame, k: int = 10, target_recall: float = 0.95, sample: int = 256, block: int = 1 << 17,
             seed: int = 17) -> DataFrame:
    """Approximate k nearest neighbours of every vector, within the same ``dim``.

    Returns (qid, nid, score, rank); no vectors give no rows.  Each dim has
    about ``LISTS`` lists, or as many as hold ``block`` vectors each: a query is
    copied to every list it reads, so few long lists keep the shuffle small.
    Leaders and the sample are the only vectors that visit the driver.  How many lists a query reads follows from
    the exact neighbours of ``sample`` random queries: enough to hold
    ``target_recall`` of them.  A list's members and its queries are
    cut into tiles of about ``block`` rows a side.
    """
    spark = vecs.sparkSession
    ship_package(spark)
    vecs = vecs.select("id", "dim", "v")
    id_type = vecs.schema["id"].dataType.simpleString()
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40))
    drawn = vecs.withColumn("draw", draw)
    sizes = drawn.groupBy("dim").agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("least"))
    lists = F.greatest(F.least(F.sqrt("n"), F.lit(float(LISTS))), F.col("n") / F.lit(block))
    chosen = (F.col("draw") < F.lit(float(1 << 40)) * lists / F.col("n")) | (F.col("draw") == F.col("least"))
    leaders: dict[int, list] = {}
    for r in drawn.join(sizes, "dim").filter(chosen).select("dim", "v").collect():
        leaders.setdefault(r.dim, []).append(r.v)
    first, table = 0, {}
    for dim, rows in leaders.items():
        table[dim] = (first, np.array(rows, dtype=float))
        first += len(rows)
    shared = spark.sparkContext.broadcast(table)

    def with_lists(df: DataFrame, probes: int) -> DataFrame:
        """``df`` with the numbers of each vector's nearest lists."""

        def run(batches):
            for pdf in batches:
                lists = [[]] * len(pdf)
                for dim, at in pdf.groupby("dim").indices.items():
                    start, lead = shared.value[dim]
                    near = np.argsort(-(_stack(pdf["v"].iloc[at]) @ lead.T), axis=1, kind="stable")[:, :probes] + start
                    for i, row in zip(at, near.tolist(), strict=True):
                        lists[i] = row
                yield pdf.assign(lists=lists)

        return df.mapInPandas(run, f"id {id_type}, dim int, v array<double>, lists array<int>")

    data = with_lists(vecs, 1).select("id", "dim", "v", F.col("lists")[0].alias("list")).checkpoint()

    # The list of each true neighbour, by its place among the query's nearest lists.
    queries = data.orderBy(F.xxhash64("id", F.lit(seed + 1))).limit(sample).select("id", "dim", "v").checkpoint()
    vectors = {r.id: (r.dim, r.v) for r in queries.collect()}
    true = tiled_topk(queries, data, k).select("qid", F.col("nid").alias("id")).join(data.select("id", "list"), "id")
    places = []
    for r in true.collect():
        start, lead = table[vectors[r.qid][0]]
        near = lead @ np.array(vectors[r.qid][1])
        places.append(int((near > near[r.list - start]).sum()))
    probes = sorted(places)[math.ceil(target_recall * len(places)) - 1] + 1 if places else 1

    asked = with_lists(data.select("id", "dim", "v"), probes).select("id", "dim", "v", F.explode("lists").alias("list"))

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias(name))

    both = parts(data, "db_n").join(parts(asked, "qb_n"), "list").checkpoint()

    def tiles(df: DataFrame, own: str, other: str) -> DataFrame:
        split = df.join(F.broadcast(both), "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_n")).cast("int"))
        return split.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_n") - 1))).select("id", "v", "list", own, other)

    return _best(_score_tiles(tiles(asked, "qb", "db"), tiles(data, "db", "qb"), ["list", "qb", "db"], k, True, id_type), k)
