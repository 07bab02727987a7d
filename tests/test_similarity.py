import collections
import itertools

import numpy as np
import pandas as pd
import pytest

from strata.operators import textsim, vectors_knn
from strata.operators.vectors_knn import ivf_topk, tiled_topk
from strata.plans import similarity as S
from tests.conftest import assert_same, lake_dir

LAKES = ["sf0.01", "odd"]
WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


@pytest.mark.parametrize("lake", LAKES)
def test_tfidf_and_vocabulary(spark, lake):
    assert_same(S.tfidf_top_terms(spark, lake_dir(lake)), S.TFIDF_TOP_TERMS_SQL, lake_dir(lake))
    assert_same(S.vocabulary_stats(spark, lake_dir(lake)), S.VOCABULARY_STATS_SQL, lake_dir(lake))


def _current_texts(lake):
    p = pd.read_parquet(f"{lake}/papers.parquet")
    p["ts"] = p.processed_timestamp.fillna(pd.Timestamp.min.tz_localize("UTC"))
    p["ft"] = p.full_text.fillna("")
    best = {}
    for r in p.itertuples():
        key = (r.ts, r.full_text is not None, r.ft)
        if r.paper_id not in best or key > best[r.paper_id][0]:
            best[r.paper_id] = (key, r.full_text)
    return {k: v[1] for k, v in best.items()}


def _shingles(text):
    w = [x.lower() for x in "".join(" " if c in WS else c for c in (text or "")).split()]
    return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else None


def _pairs(lake):
    sets = {p: s for p, s in ((p, _shingles(t)) for p, t in _current_texts(lake).items()) if s}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        out[(a, b)] = j
    return sets, out


@pytest.mark.parametrize("lake", LAKES)
def test_near_duplicates_match_reference_sql(spark, lake):
    assert_same(S.near_duplicate_papers(spark, lake_dir(lake)), S.NEAR_DUPLICATE_PAPERS_SQL, lake_dir(lake))


@pytest.mark.parametrize("lake", LAKES)
def test_near_duplicates_and_clusters(spark, lake):
    sets, pairs = _pairs(lake_dir(lake))
    got = {(r.paper_a, r.paper_b): r.jaccard for r in S.near_duplicate_papers(spark, lake_dir(lake)).collect()}
    for (a, b), j in pairs.items():
        if j >= 0.9:
            assert (a, b) in got
    for k, j in got.items():
        assert pairs[k] >= 0.7 and abs(pairs[k] - j) <= 0.1
    # Clusters: connected components of J >= 0.8 links.
    parent = {p: p for p in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), j in pairs.items():
        if j >= 0.8:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = collections.defaultdict(list)
    for p in sets:
        comp[find(p)].append(p)
    want = {p: (min(m), len(m)) for m in comp.values() if len(m) >= 2 for p in m}
    got = {r.paper_id: (r.cluster_id, r.cluster_size) for r in S.duplicate_paper_clusters(spark, lake_dir(lake)).collect()}
    assert got == want


def _stored(lake, dim=None):
    from tests.conftest import duck_rows
    from strata.plans.sql_common import STORED_VECTORS_CTE
    _, rows = duck_rows(f"WITH {STORED_VECTORS_CTE} SELECT paper_id, chunk_index, v, dim FROM stored_vectors "
                        "WHERE list_dot_product(v, v) > 0", lake)
    return [r for r in rows if dim is None or r[3] == dim]


@pytest.mark.parametrize("lake", LAKES)
def test_paper_neighbors_exact(spark, lake):
    rows = _stored(lake_dir(lake), 64)
    by = collections.defaultdict(list)
    for p, _, v, _ in rows:
        by[p].append(np.array(v))
    cents = {p: np.mean(vs, axis=0) for p, vs in by.items()}
    cents = {p: c / np.linalg.norm(c) for p, c in cents.items() if np.linalg.norm(c) > 0}
    got = {(r.paper_id, r.rank): (r.neighbor, r.score) for r in S.paper_neighbors(spark, lake_dir(lake)).collect()}
    ids = sorted(cents)
    for p in ids:
        sims = sorted(((-float(cents[p] @ cents[q]), q) for q in ids if q != p))[:5]
        for i, (s, q) in enumerate(sims, 1):
            g = got[(p, i)]
            assert abs(g[1] + s) < 1e-9 and (g[0] == q or abs(float(cents[p] @ cents[g[0]]) + s) < 1e-12)


@pytest.mark.parametrize("lake", LAKES)
def test_topic_clusters_are_a_fixed_point(spark, lake):
    got = S.chunk_topic_clusters(spark, lake_dir(lake)).collect()
    vec = {(p, i): np.array(v) / np.linalg.norm(v) for p, i, v, _ in _stored(lake_dir(lake), 64)}
    assert {(r.paper_id, r.chunk_index) for r in got} == set(vec)
    members = collections.defaultdict(list)
    for r in got:
        members[r.cluster].append(vec[(r.paper_id, r.chunk_index)])
    assert set(members) == set(range(8))
    cents = np.array([np.mean(members[c], axis=0) for c in range(8)])
    cents = cents / np.linalg.norm(cents, axis=1)[:, None]
    for r in got:
        s = cents @ vec[(r.paper_id, r.chunk_index)]
        assert int(np.argmax(s)) == r.cluster and abs(s[r.cluster] - r.similarity) < 1e-9


def _check_ann(rows, stored):
    vec = {(p, i): (np.array(v) / np.linalg.norm(v), d) for p, i, v, d in stored}
    got = collections.defaultdict(list)
    for r in rows:
        got[(r.paper_id, r.chunk_index)].append(r)
    hits = total = 0
    for q, (qv, d) in vec.items():
        others = sorted(((float(qv @ v), o) for o, (v, dd) in vec.items() if dd == d and o != q), reverse=True)
        if not others:
            continue
        top = others[:10]
        cut = top[-1][0] - 1e-12
        mine = got[q]
        assert len({(m.nb_paper_id, m.nb_chunk_index) for m in mine}) == len(mine)
        for m in mine:
            nb = (m.nb_paper_id, m.nb_chunk_index)
            assert nb != q and abs(float(qv @ vec[nb][0]) - m.score) < 1e-6
        hits += min(len(top), sum(1 for m in mine if m.score >= cut))
        total += len(top)
    return hits / total


@pytest.mark.parametrize("lake", LAKES)
def test_ann_chunk_neighbors_recall(spark, lake):
    rows = S.ann_chunk_neighbors(spark, lake_dir(lake)).collect()
    assert _check_ann(rows, _stored(lake_dir(lake))) >= 0.9


@pytest.mark.parametrize("block", [64, 16])
def test_ivf_index_path_recall(spark, block):
    from pyspark.sql import functions as F
    vecs = S.stored_unit_vectors(spark, lake_dir("sf0.01")).select("id", "dim", "v")
    # Small blocks force the index path and the splitting of large lists.
    nn = ivf_topk(vecs, k=10, block=block, sample=64)
    rows = nn.select(*S._split_id("qid", ""), F.col("rank"), *S._split_id("nid", "nb_"), "score").collect()
    assert _check_ann(rows, _stored(lake_dir("sf0.01"))) >= 0.9


#: Overlaps at and just below the threshold, and small sets that share only frequent tokens.
SETS = {"a": range(35), "b": range(7, 35), "c": range(8, 35), "d": [*range(30), *range(100, 108)], "e": range(5), "f": range(4)}


def _joined_sets(spark):
    rows = [(k, list(v), len(v)) for k, v in SETS.items()]
    return textsim.similar_sets(spark.createDataFrame(rows, "paper_id string, tokens array<bigint>, size int"), 0.8)


def test_set_join_is_exact_at_the_threshold(spark):
    want = {(a, b): len({*SETS[a]} & {*SETS[b]}) / len({*SETS[a]} | {*SETS[b]}) for a, b in itertools.combinations(SETS, 2)}
    assert {(r.paper_a, r.paper_b): r.jaccard for r in _joined_sets(spark).collect()} == {k: j for k, j in want.items() if j >= 0.8}


def test_set_join_never_broadcasts_shingles(spark):
    assert "Broadcast" not in _joined_sets(spark)._jdf.queryExecution().executedPlan().toString()


def _tiny_papers(tmp_path):
    """Three copies of one text and one near copy, made up for the test."""
    text = " ".join(f"w{i}" for i in range(60))
    texts = {"p3": text, "p1": text.upper(), "p2": text, "p0": text + " more", "p4": "another text of just six words"}
    ts = pd.Timestamp("2026-03-01", tz="UTC")
    pd.DataFrame([{"paper_id": k, "title": "t", "abstract": "", "full_text": v, "processed_timestamp": ts} for k, v in texts.items()]
                 ).to_parquet(f"{tmp_path}/papers.parquet", coerce_timestamps="us")
    return str(tmp_path)


def test_near_duplicates_send_no_table_through_the_driver(spark, tmp_path):
    lake, key = _tiny_papers(tmp_path), "spark.sql.maxBroadcastTableSize"
    was = spark.conf.get(key)
    spark.conf.set(key, "1b")  # any broadcast, in whichever step, fails
    try:
        near = S.near_duplicate_papers(spark, lake)
        got = {(r.paper_a, r.paper_b): r.jaccard for r in near.collect()}
    finally:
        spark.conf.set(key, was)
    copies = {("p1", "p2"): 1.0, ("p1", "p3"): 1.0, ("p2", "p3"): 1.0}
    assert got == copies | {("p0", p): 56 / 57 for p in ("p1", "p2", "p3")}
    # Earlier steps are done and written, so the driver plans the last few joins only.
    assert near._jdf.queryExecution().optimizedPlan().toString().count("Join") <= 2


def test_every_tile_meets_its_queries(spark):
    """Also when tiles stay in partitions of their own, as in large tables."""
    rng = np.random.default_rng(5)
    v = rng.normal(size=(300, 8))
    v /= np.linalg.norm(v, axis=1)[:, None]
    vecs = spark.createDataFrame([(f"v{i}", 8, x.tolist()) for i, x in enumerate(v)], "id string, dim int, v array<double>")
    s = v @ v.T - 9 * np.eye(300)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    was = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        exact = tiled_topk(vecs, vecs, 5, block=100).collect()
        near = ivf_topk(vecs, k=5, block=100).collect()
    finally:
        spark.conf.set(key, was)
    want = {(f"v{i}", f"v{j}") for i, row in enumerate(s) for j in np.argsort(-row)[:5]}
    assert {(r.qid, r.nid) for r in exact} == want
    assert len({(r.qid, r.nid) for r in near} & want) >= 0.9 * len(want)


def test_border_rounds_follow_those_over_all_vectors():
    rng = np.random.default_rng(6)
    v = rng.normal(size=(4000, 8))
    v /= np.linalg.norm(v, axis=1)[:, None]

    def following(c):
        return vectors_knn._to_unit(vectors_knn._sums(v, vectors_knn._assign(v, c)[0], 4))

    old = v[:4]
    while vectors_knn._drift(following(old), old) > 0.01:
        old = following(old)
    a, _ = vectors_knn._assign(v, old)
    border = vectors_knn._leads(v, old) < 0.05
    got = vectors_knn._settle_border(v[border], vectors_knn._sums(v[~border], a[~border], 4), np.bincount(a[~border], minlength=4),
                                     old, following(old), 0.05)
    path = [following(old)]
    while np.abs(path[-1] - got).max() > 1e-9 and len(path) < 2000:
        path.append(following(path[-1]))
    assert 1 < len(path) < 2000  # some rounds further on the same path
