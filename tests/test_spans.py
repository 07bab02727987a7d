import collections
import math

import pytest

from strata.plans import spans
from tests import span_oracle
from tests.conftest import assert_same, lake_dir

LAKES = ["sf0.01", "odd", "sf0.1"]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("lake", LAKES)
def test_spans_parsed(spark, lake):
    msgs = span_oracle.messages(lake_dir(lake))
    got = {r.message_id: r.asDict() for r in spans.spans_parsed(spark, lake_dir(lake)).collect()}
    want = {mid: m for mid, m in msgs.items() if m["reason"] is None}
    assert set(got) == set(want)
    for mid, m in want.items():
        for k, v in m["span"].items():
            assert _close(got[mid][k], v), (mid, k, got[mid][k], v)
        assert got[mid]["publish_time"] == m["publish_time"]


@pytest.mark.parametrize("lake", LAKES)
def test_span_quarantine_and_redelivery(spark, lake):
    msgs = span_oracle.messages(lake_dir(lake))
    got = {r.message_id: (r.reason, r.deliveries, r.max_attempt) for r in spans.span_quarantine(spark, lake_dir(lake)).collect()}
    want = {mid: (m["reason"], len(m["attempts"]), max(m["attempts"])) for mid, m in msgs.items() if m["reason"]}
    assert got == want
    stats = collections.defaultdict(lambda: [0, 0, 0])
    for m in msgs.values():
        s = stats[max(m["attempts"])]
        s[0] += 1
        s[1] += m["reason"] is None
        s[2] += m["rows"]
    got = {r.attempts: [r.messages, r.valid_messages, r.rows] for r in spans.redelivery_stats(spark, lake_dir(lake)).collect()}
    assert got == dict(stats)


@pytest.mark.parametrize("lake", LAKES)
def test_span_aggregates(spark, lake):
    kept = span_oracle.spans(lake_dir(lake))
    tok = collections.defaultdict(lambda: [0, 0, 0, set()])
    err = collections.defaultdict(lambda: [0, 0, 0])
    late = {}
    for s in kept.values():
        t = tok[(s["start_time"].date(), s["model"])]
        t[0] += 1
        t[1] += s["input_tokens"] or 0
        t[2] += s["output_tokens"] or 0
        t[3].add(s["trace_id"])
        e = err[(s["service"], s["start_time"].replace(minute=0, second=0, microsecond=0))]
        e[0] += 1
        e[1] += s["status_code"] == "ERROR"
        e[2] += s["status_code"] in (None, "UNSET")
        delay = (s["publish_time"] - s["end_time"]).total_seconds() / 3600
        if delay > 1:
            late[s["message_id"]] = delay
    got = {(r.day, r.model): [r.spans, r.input_tokens, r.output_tokens, r.traces]
           for r in spans.token_usage_daily(spark, lake_dir(lake)).collect()}
    assert got == {k: [a, b, c, len(d)] for k, (a, b, c, d) in tok.items()}
    got = {(r.service, r.hour): [r.spans, r.errors, r.unset] for r in spans.service_error_rate_hourly(spark, lake_dir(lake)).collect()}
    assert got == {k: v for k, v in err.items()}
    got = {r.message_id: r.delay_hours for r in spans.late_spans(spark, lake_dir(lake)).collect()}
    assert got.keys() == late.keys() and all(_close(got[k], late[k]) for k in late)


@pytest.mark.parametrize("lake", LAKES)
def test_latency_quantiles_are_actual_values_near_rank(spark, lake):
    by = collections.defaultdict(list)
    for s in span_oracle.spans(lake_dir(lake)).values():
        by[s["service"]].append(s["duration_ms"])
    for r in spans.approx_latency_quantiles(spark, lake_dir(lake)).collect():
        vals = sorted(by[r.service])
        assert r.spans == len(vals)
        for q, v in [(0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            idx = [i for i, x in enumerate(vals) if _close(x, v)]
            assert idx, (r.service, q, v)
            n = len(vals)
            assert any(abs((i + 1) / n - q) <= 0.01 + 1.0 / n for i in idx)


@pytest.mark.parametrize("lake", LAKES)
def test_trace_depth(spark, lake):
    kept = span_oracle.spans(lake_dir(lake))
    parent = {k: s["parent_span_id"] for k, s in kept.items()}

    def walk(t, sid):
        seen, d = set(), 0
        while True:
            p = parent[(t, sid)]
            if p is None:
                return d, sid
            if (t, p) not in parent or sid in seen:
                return None, None
            seen.add(sid)
            sid, d = p, d + 1

    got = {(r.trace_id, r.span_id): (r.depth, r.root_span_id) for r in spans.trace_depth(spark, lake_dir(lake)).collect()}
    assert got == {k: walk(*k) for k in kept}


def test_trace_depth_with_cycles_and_missing_parents(spark):
    from strata.operators.graph import tree_depth
    rows = [("t", "a", None), ("t", "b", "a"), ("t", "c", "b"), ("t", "d", "c"), ("t", "e", "zz"), ("t", "f", "e"),
            ("t", "x", "y"), ("t", "y", "x"), ("t", "z", "x"), ("u", "a", "b"), ("u", "b", None)]
    df = spark.createDataFrame(rows, "g string, n string, p string")
    got = {(r.g, r.n): (r.depth, r.root) for r in tree_depth(df, ["g"], "n", "p").collect()}
    assert got == {("t", "a"): (0, "a"), ("t", "b"): (1, "a"), ("t", "c"): (2, "a"), ("t", "d"): (3, "a"),
                   ("t", "e"): (None, None), ("t", "f"): (None, None), ("t", "x"): (None, None),
                   ("t", "y"): (None, None), ("t", "z"): (None, None), ("u", "a"): (1, "b"), ("u", "b"): (0, "b")}


@pytest.mark.parametrize("lake", ["sf0.01"])
def test_retry_outcomes(spark, lake):
    for r in spans.retry_outcomes(spark, lake_dir(lake)).collect():
        f = r.message_id % 7
        assert r.attempts == min(f + 1, 4) and r.succeeded == (f <= 3) and (r.error is None) == (f <= 3)


SQL_CASES = [
    (spans.spans_parsed, spans.SPANS_PARSED_SQL),
    (spans.span_quarantine, spans.SPAN_QUARANTINE_SQL),
    (spans.redelivery_stats, spans.REDELIVERY_STATS_SQL),
    (spans.token_usage_daily, spans.TOKEN_USAGE_DAILY_SQL),
    (spans.service_error_rate_hourly, spans.SERVICE_ERROR_RATE_HOURLY_SQL),
    (spans.late_spans, spans.LATE_SPANS_SQL),
    (spans.trace_depth, spans.TRACE_DEPTH_SQL),
    (spans.trace_summary, spans.TRACE_SUMMARY_SQL),
]


@pytest.mark.parametrize("lake", LAKES)
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, lake, query, sql):
    assert_same(query(spark, lake_dir(lake)), sql, lake_dir(lake))
