"""Chunk refresh, keyword search and span calls against SQL, and their own rules."""

import random

import pytest

from strata.operators.embedding import Md5Encoder
from strata.plans import keyword_search, refresh, span_calls
from tests.conftest import assert_same, lake_dir


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (refresh.gold_refresh_job, refresh.GOLD_REFRESH_JOB_SQL),
    (keyword_search.keyword_top_papers, keyword_search.KEYWORD_TOP_PAPERS_SQL),
    (span_calls.service_dependencies, span_calls.SERVICE_DEPENDENCIES_SQL),
    (span_calls.operation_self_time, span_calls.OPERATION_SELF_TIME_SQL),
])
def test_matches_sql(spark, query, sql, lake):
    assert_same(query(spark, lake_dir(lake)), sql, lake_dir(lake))


def test_covered_time_of_overlapping_runs(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for group, span in enumerate([1, 50, 1000, 1000]):
        busy = set()
        for _ in range(200):
            a = rng.randrange(span)
            b = min(span, a + rng.choice([1, 3, 40]))
            rows.append((group, 0, span, a, b))
            busy.update(range(a, b))
        want[group] = len(busy)
    df = spark.createDataFrame(rows, "g int, lo long, hi long, start long, end long")
    assert {r.g: r.covered for r in span_calls.covered_time(df, ["g"], slices=7).collect()} == want


class ShortReplies(Md5Encoder):
    """Made-up fault: texts with the word 'broken' get no vector."""

    def encode(self, texts):
        return super().encode([t for t in texts if "broken" not in t])


def test_refresh_keeps_failed_papers_and_runs_again_without_work(spark, tmp_path):
    day = "timestamp'2026-01-01'"
    spark.sql(f"SELECT * FROM VALUES ('a', 'A', '', 'new words', {day}), ('b', 'B', '', 'broken words', {day}), "
              f"('c', 'C', '', 'same words', {day}) AS t(paper_id, title, abstract, full_text, processed_timestamp)"
              ).write.parquet(f"{tmp_path}/papers.parquet")
    spark.sql(f"SELECT * FROM VALUES ('1', 'a', 'A', 0, 'old words', '0.5', {day}), ('2', 'a', 'A', 1, 'gone', '0.5', {day}), "
              f"('3', 'b', 'B', 0, 'old', '0.5', {day}), ('4', 'b', 'B', 1, 'older', '0.5', {day}), "
              f"('5', 'c', 'C', 0, 'same words', '0.5', {day}) "
              "AS t(chunk_id, paper_id, title, chunk_index, chunk_text, vector_string, created_at)"
              ).write.parquet(f"{tmp_path}/chunks.parquet")
    target = f"{tmp_path}/out/chunks.parquet"

    def actions(encoder):
        out = refresh.gold_refresh_job(spark, str(tmp_path), target_path=target, make_encoder=encoder, retries=3)
        return {(r.paper_id, r.chunk_index): r.action for r in out.collect()}

    assert actions(ShortReplies) == {("a", 0): "embed", ("a", 1): "delete", ("b", 0): "keep", ("b", 1): "keep", ("c", 0): "keep"}
    assert [r.paper_id for r in spark.read.parquet(f"{target}_rejects").collect()] == ["b"]
    assert actions(Md5Encoder) == {("a", 0): "keep", ("b", 0): "embed", ("b", 1): "delete", ("c", 0): "keep"}
    assert set(actions(Md5Encoder).values()) == {"keep"}
