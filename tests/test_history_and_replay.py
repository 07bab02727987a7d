"""Text history and dead-letter replay against SQL, and their own rules."""

import json

import pytest

from strata.plans import history, replay
from tests.conftest import assert_same, lake_dir


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (history.paper_text_history, history.PAPER_TEXT_HISTORY_SQL),
    (replay.span_dead_letter_replay, replay.SPAN_DEAD_LETTER_REPLAY_SQL),
])
def test_matches_sql(spark, query, sql, lake):
    assert_same(query(spark, lake_dir(lake)), sql, lake_dir(lake))


def test_history_of_one_paper(spark, tmp_path):
    rows = [(None, "old"), (None, None), ("2026-01-01 01:00:00", "a b b"), ("2026-01-01 02:00:00", "a b b"), ("2026-01-01 03:00:00", "b a a c"),
            ("2026-01-04 00:00:00", "b a a c"), ("2026-01-05 00:00:00", None), ("2026-01-06 00:00:00", ""), ("2026-01-07 00:00:00", "a b b"),
            ("2026-01-07 00:00:00", "a b")]
    papers = spark.createDataFrame([("p", *r) for r in rows + rows[2:4]], "paper_id string, t string, full_text string").selectExpr(
        "paper_id", "cast(t as timestamp) as processed_timestamp", "full_text")
    found = history.text_history(papers, f"{tmp_path}/staging").orderBy("version").collect()
    assert [(r.version, r.full_text, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.words_added, r.words_removed) for r in found] == [
        (1, "old", None, 1, 1, 0), (2, "a b b", 1, 1, 3, 1), (3, "b a a c", 1, 5, 2, 1), (4, None, 5, 6, 0, 4), (5, "", 6, 7, 0, 0), (6, "a b b", 7, None, 3, 0)]


def test_replay_repairs_messages_once(spark, tmp_path):
    """Messages made up for the test."""
    iso = {"start_time": "2026-01-01T00:00:00Z", "end_time": "2026-01-01T00:00:01Z"}
    millis = {"start_time": 1767225600000, "end_time": 1767225601500}
    payloads = {
        1: {"trace_id": "t", "span_id": "valid", "service": "s", **iso},
        2: {"span_id": "no-trace", "service": "s", **iso},
        3: {"trace_id": "", "span_id": "no-trace", "service": "s", **iso},
        4: {"trace_id": "t", "span_id": "valid", "service": "s", **millis},
        5: {"trace_id": None, "span_id": "numbers", "service": "s", **millis},
        6: {"trace_id": 7, "span_id": "x", "service": "s", **iso},
        7: {"trace_id": "t", "span_id": "x", "service": "s", "start_time": 10**17, "end_time": 10**17},
        8: "cut off",
        9: {"span_id": "four-deliveries", "service": "s", **iso},
    }
    rows = [(m, a, json.dumps(p), "t") for m, p in payloads.items() for a in range(1, 5 if m == 9 else 6)]
    spark.createDataFrame(rows, "message_id long, delivery_attempt int, payload string, ordering_key string").selectExpr(
        "*", "timestamp'2026-01-02' as publish_time").write.parquet(f"{tmp_path}/span_messages.parquet")

    def run():
        found = replay.span_dead_letter_replay(spark, str(tmp_path), f"{tmp_path}/out")
        return {r.message_id: (r.outcome, r.trace_id, r.span_id) for r in found.collect()}

    lost = dict.fromkeys((6, 7, 8), ("lost", None, None))
    assert run() == lost | {2: ("replayed", "t", "no-trace"), 3: ("known", "t", "no-trace"), 4: ("known", "t", "valid"), 5: ("replayed", "t", "numbers")}
    assert {o for o, *_ in run().values()} == {"lost", "known"}
    spans, kept = (spark.read.parquet(f"{tmp_path}/out/{name}.parquet") for name in ("spans", "lost_messages"))
    assert sorted((r.span_id, r.duration_ms) for r in spans.collect()) == [("no-trace", 1000.0), ("numbers", 1500.0)]
    assert sorted((r.message_id, r.reason, r.payload is not None) for r in kept.collect()) == [
        (6, "missing_field", True), (7, "bad_time", True), (8, "not_object", True)]
