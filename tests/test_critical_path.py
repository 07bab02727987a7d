"""Critical paths against a walk back through each trace, step by step."""

import random

import pytest

from strata.plans import critical_path
from strata.plans.spans import spans
from tests.conftest import lake_dir


def walked(rows):
    """Charged microseconds by (trace_id, span_id); rows are (trace_id, span_id, parent_span_id, lo, hi)."""
    children, charged = {}, {}
    for r in rows:
        if r[1] != r[2]:
            children.setdefault((r[0], r[2]), []).append(r)
    for trace in {r[0] for r in rows}:
        roots = [r for r in children.get((trace, None), [])]
        open_spans = [(min(roots, key=lambda r: (r[3], r[1])), float("-inf"))] if roots else []
        while open_spans:
            (_, span, _, lo, t), above = open_spans.pop()
            limit, own = max(lo, above), 0
            while ready := [c for c in children.get((trace, span), []) if c[4] > c[3] and limit < c[4] <= t]:
                child = min(ready, key=lambda c: (-c[4], c[3], c[1]))
                own += t - child[4]
                open_spans.append((child, limit))
                t = max(child[3], limit)
            charged[trace, span] = own + t - limit
    return {k: us for k, us in charged.items() if us > 0}


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
def test_lake_traces_match_the_walk(spark, lake):
    s = spans(spark, lake_dir(lake)).selectExpr("trace_id", "span_id", "parent_span_id", "unix_micros(start_time)", "unix_micros(end_time)")
    got = critical_path.trace_critical_path(spark, lake_dir(lake)).collect()
    assert {(r.trace_id, r.span_id): r.critical_us for r in got} == walked([tuple(r) for r in s.collect()]) and got


def test_random_deep_traces_match_the_walk(spark):
    """Small whole times give many ties, spans without length, children outside their parents, and a cycle in each trace."""
    rng, rows = random.Random(3), []
    for trace in range(60):
        times = [(0, 400)]
        rows.append((str(trace), "0", None, 0, 400))
        for i in range(1, 60):
            up = rng.choice([i - 1, i - 1, rng.randrange(i), 0])
            start, end = times[up]
            lo = rng.randint(start - 1, max(start, end - 1))
            times.append((lo, rng.choice([lo, rng.randint(lo, max(lo, end)), rng.randint(lo, max(lo, end)), max(lo, end - 1), max(lo, end + 1)])))
            rows.append((str(trace), str(i), None if rng.random() < 0.01 else str(up), *times[i]))
        rows += [(str(trace), "a", "b", 1, 9), (str(trace), "b", "a", 1, 9), (str(trace), "self", "self", 1, 9)]
    path = critical_path.critical_spans(spark.createDataFrame(rows, "trace_id string, span_id string, parent_span_id string, lo long, hi long"))
    got = {}
    for r in path.collect():
        for span, sign in ((r.span_id, 1), (r.parent_span_id, -1)):
            got[r.trace_id, span] = got.get((r.trace_id, span), 0) + sign * (r.hi - r.limit)
    want = walked(rows)
    assert {k: us for k, us in got.items() if k[1] and us > 0} == want
    assert len(want) > 200
