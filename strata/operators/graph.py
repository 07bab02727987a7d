"""Graph operators on DataFrames: tree depth by pointer jumping, connected components.

Both iterate a join a logarithmic or small number of times; the driver only
decides when to stop.  Each round is checkpointed (reliable checkpoint in the
session's checkpoint folder) so the lineage stays short and a lost executor
recomputes one round, not the whole history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import work_dir


def tree_depth(nodes: DataFrame, group: list[str], node: str, parent: str) -> DataFrame:
    """Depth and root of every node of forests given by parent links.

    ``nodes`` holds one row per (group..., node) with its ``parent`` (null at a
    root).  A node whose chain meets a parent missing from its group, or a
    cycle, gets null depth and root.  Pointer jumping doubles the distance
    covered each round, so a chain of length n resolves in about log2(n)
    rounds.  Returns the input columns plus ``depth`` and ``root``.
    """
    spark = nodes.sparkSession
    work_dir(spark)
    keys = group + [node]
    # The nodes are read twice below (as children and as parents): materialize them once.
    nodes = nodes.select(*keys, parent).checkpoint()
    gk = [f"_g{i}" for i in range(len(group))]
    ids = nodes.select(*[F.col(c).alias(g) for c, g in zip(group, gk)], F.col(node).alias("_pid"),
                       F.lit(True).alias("_has"))
    cond = [F.col(c) == F.col(g) for c, g in zip(group, gk)] + [F.col(parent) == F.col("_pid")]
    base = nodes.select(*keys, parent).join(ids, cond, "left").select(*keys, parent, "_has")
    is_root = F.col(parent).isNull()
    state = base.select(
        *keys,
        parent,
        F.when(is_root | F.col("_has").isNull(), F.lit(None).cast("string")).otherwise(F.col(parent)).alias("_anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("_dist"),
        F.when(is_root, F.lit(0)).cast("bigint").alias("depth"),
        F.when(is_root, F.col(node)).alias("root"),
    ).checkpoint()
    longest = state.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    for _ in range(int(math.log2(max(longest, 1))) + 3):
        pending = state.filter(F.col("_anc").isNotNull())
        if pending.isEmpty():
            break
        look = state.select(
            *[F.col(c).alias(g) for c, g in zip(group, gk)], F.col(node).alias("_a"), F.col("_anc").alias("_a_anc"),
            F.col("_dist").alias("_a_dist"), F.col("depth").alias("_a_depth"), F.col("root").alias("_a_root"),
        )
        cond = [F.col(c) == F.col(g) for c, g in zip(group, gk)] + [F.col("_anc") == F.col("_a")]
        j = pending.join(look, cond, "left")
        a_done = F.col("_a_anc").isNull()
        dist = F.col("_dist") + F.col("_a_dist")
        cycle = ~a_done & (dist > longest)
        moved = j.select(
            *keys,
            parent,
            F.when(a_done | cycle, F.lit(None).cast("string")).otherwise(F.col("_a_anc")).alias("_anc"),
            F.when(a_done, F.col("_dist")).otherwise(dist).alias("_dist"),
            F.when(a_done, F.col("_dist") + F.col("_a_depth")).alias("depth"),
            F.when(a_done, F.col("_a_root")).alias("root"),
        )
        nxt = state.filter(F.col("_anc").isNull()).unionByName(moved)
        # Each round reads the state three times, so it is written once; a lost executor repeats one round only.
        state = nxt.checkpoint()
    return state.select(*keys, parent, "depth", "root")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph given as an edge list.

    Returns (node, component) with component = the smallest node id of the
    component.  Uses alternating large-star / small-star rounds (Kiveris et
    al., "Connected Components in MapReduce and Beyond"): every round is two
    aggregations and a join on node ids, with no per-group collection, and
    the number of rounds grows with log(n).
    """
    spark = edges.sparkSession
    work_dir(spark)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter(F.col("u") != F.col("v"))
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint()
    seen = _fingerprint(e)
    while True:
        # Large star: link every neighbour larger than u to the smallest of u's closed neighbourhood.
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter(F.col("u") != F.col("v")).distinct()
        # Small star: link u and its smaller neighbours to the smallest of them.
        sm = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        m2 = sm.groupBy("u").agg(F.min("v").alias("m"))
        small = sm.join(m2, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            m2.select(F.col("u").alias("a"), F.col("m").alias("b")))
        nxt = small.filter(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct().checkpoint()
        now = _fingerprint(nxt)
        e, changed, seen = nxt, now != seen, now
        if not changed:
            break
    # At the fixed point every edge joins a node to its component's smallest node.
    labels = e.groupBy("v").agg(F.min("u").alias("component")).select(F.col("v").alias("node"), "component")
    roots = e.select(F.col("u").alias("node")).distinct().join(labels, "node", "left_anti").select(
        "node", F.col("node").alias("component"))
    return labels.unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash sums of an edge set: one aggregation, no shuffle of edges."""
    h = F.xxhash64("u", "v")
    r = edges.agg(F.count(F.lit(1)), F.sum(h % F.lit(1_000_000_007)), F.bit_xor(h)).first()
    return tuple(r)
