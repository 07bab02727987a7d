"""Hard negatives against a comparison of each anchor with all rows, on made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F
from strata.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows):
    kept = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, _ in rows
            if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) and abs(x) < 2**16 for x in v)]
    out = set()
    for a, u, label in kept:
        if a % 5:
            continue
        scored = sorted(((-sum(x * y for x, y in zip(u, v, strict=False)), i, y) for i, v, y in kept if i != a))
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [(s, i) for s, i, y in scored if y != label and -80 * p <= -100 * s <= -100 * p][:5]
            out |= {(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize(("seed", "block"), [(1, 2048), (2, 7)])
def test_as_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    monkeypatch.setattr(hn, "PACK", block)
    monkeypatch.setattr(hn, "SAMPLE", 60)
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(400):
        centre, length = rng.choice(centres), rng.choice([0.1, 1, 1, 3])
        rows.append((i, [length * (x + rng.gauss(0, 0.2)) for x in centre], rng.randrange(3), "clash"))
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8, [0.5], [1.0] * 8, [1.0] * 8, [-1.0] * 8]
    rows += [(400 + k, v, k % 2, None) for k, v in enumerate(odd)]
    rows += [(500 + k, rows[0][1], k % 2, None) for k in range(40)]  # copies of one vector
    rows += [(600, [1.0] * 8, None, None), (None, [1.0] * 8, 1, None), (605, [2.0] * 8, 9, None)]
    vectors = hn.whole_vectors(spark.createDataFrame(rows, ROWS))
    got = [tuple(r) for r in hn.hard_negatives(vectors, F.col("id") % 5 == 0).collect()]
    # Vectors are stored as floats.
    stored = [tuple(r) for r in spark.createDataFrame(rows, ROWS).collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == expected(stored)


def test_tables_without_pairs(spark):
    empty = hn.whole_vectors(spark.createDataFrame([], ROWS))
    one = hn.whole_vectors(spark.createDataFrame([(0, [1.0], 1, None)], ROWS))
    assert hn.hard_negatives(empty, F.lit(True)).count() == hn.hard_negatives(one, F.lit(True)).count() == 0
