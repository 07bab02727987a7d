"""Replay of dead-lettered span messages: repair what can be repaired, and add each span once.

Some producers leave out the trace id, which the message's ordering key still
holds, or send times as milliseconds.  Such messages fail every delivery and
end as dead letters, although their spans are known in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.spans import with_span
from strata.operators.embedding import stage
from strata.plans.spans import SPAN_FIELDS, SPANS_CTE, first_deliveries
from strata.session import run_dir
from strata.sources.lake import Lake
from strata.streaming.jobs import DEAD_LETTER_AFTER

SPAN = ["trace_id", "span_id"]


def judge_dead_letters(messages: DataFrame, replayed: DataFrame, staging_dir: str, attempts: int = DEAD_LETTER_AFTER) -> DataFrame:
    """Every dead letter (message_id, payload, publish_time), its repaired ``span`` and the ``outcome`` of a replay.

    'lost': the span is still invalid, for the reason it names.  'known': the
    span came with a valid message, is among the spans ``replayed`` before, or
    is that of a dead letter with a lower message_id.  Else 'replayed'.
    """
    first = with_span(first_deliveries(messages, ["ordering_key"]), out="sent")
    first = stage(first.select("message_id", "payload", "publish_time", "ordering_key", "max_attempt", "sent"), f"{staging_dir}/messages")
    valid = F.col("sent.reason").isNull()
    dead = with_span(first.filter(~valid & (F.col("max_attempt") >= attempts)), trace_if_missing="ordering_key").select(
        "message_id", "payload", "publish_time", "span")
    dead = stage(dead, f"{staging_dir}/dead")

    repaired = dead.filter("span.reason IS NULL").groupBy("span.trace_id", "span.span_id").agg(F.min("message_id").alias("message_id"))
    known = first.filter(valid).select("sent.trace_id", "sent.span_id").unionByName(replayed.select(*SPAN))
    new = repaired.join(known, SPAN, "left_anti").select("message_id", F.lit(True).alias("_new"))
    outcome = F.when(F.col("span.reason").isNotNull(), "lost").when(F.col("_new"), "replayed").otherwise("known")
    return dead.join(new, "message_id", "left").withColumn("outcome", outcome).drop("_new")


def span_dead_letter_replay(spark: SparkSession, lake_dir: str, target_dir: str | None = None) -> DataFrame:
    """Repair the dead letters of the span subscription and append their spans to the table ``spans`` of ``target_dir``.

    Messages that stay invalid go to ``lost_messages`` with their payload and
    the reason.  Both tables are read first, so another replay adds nothing.
    """
    target = Lake(spark, target_dir or run_dir(spark, "replayed"))
    staging = run_dir(spark, "replay-staging")
    messages = Lake(spark, lake_dir).table("span_messages").select("message_id", "delivery_attempt", "payload", "publish_time", "ordering_key")
    spans_schema = with_span(messages).select("message_id", "publish_time", "span.*").select("message_id", "publish_time", *SPAN_FIELDS).schema
    judged = stage(judge_dead_letters(messages, target.table_or_empty("spans", spans_schema), staging), f"{staging}/judged")

    target.append(judged.filter("outcome = 'replayed'").select("message_id", "publish_time", *[f"span.{c}" for c in SPAN_FIELDS]), "spans")
    lost = judged.filter("outcome = 'lost'").select("message_id", "payload", F.col("span.reason").alias("reason"))
    target.append(lost.join(target.table_or_empty("lost_messages", lost.schema).select("message_id"), "message_id", "left_anti"), "lost_messages")
    found = F.col("outcome") != "lost"
    return judged.select("message_id", "outcome", *[F.when(found, F.col(f"span.{c}")).alias(c) for c in [*SPAN, "service", "start_time", "end_time"]])


def _repaired_time(field: str) -> str:
    """SQL for a time that may also be a whole number of milliseconds."""
    return (f"CASE WHEN d.obj AND json_type(d.payload, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN to_timestamp(CAST(json_extract(d.payload, '$.{field}') AS BIGINT) / 1000.0) ELSE d.{field} END AS {field}")


SPAN_DEAD_LETTER_REPLAY_SQL = f"""
WITH {SPANS_CTE},
keys AS (SELECT message_id, arg_min_null(ordering_key, delivery_attempt) AS ordering_key FROM span_messages GROUP BY message_id),
mended AS (
  SELECT d.message_id, d.obj, d.span_id, d.service, {_repaired_time("start_time")}, {_repaired_time("end_time")},
         CASE WHEN coalesce(json_type(d.payload, '$.trace_id'), 'NULL') = 'NULL' OR d.trace_id = '' THEN k.ordering_key ELSE d.trace_id END AS trace_id
  FROM (SELECT * REPLACE (CASE WHEN obj THEN payload END AS payload) FROM judged WHERE reason IS NOT NULL AND max_attempt >= 5) d
  JOIN keys k USING (message_id)),
tried AS (SELECT *, coalesce(obj AND trace_id <> '' AND span_id <> '' AND service IS NOT NULL AND end_time >= start_time, false) AS ok FROM mended),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ok, trace_id, span_id ORDER BY message_id) AS k FROM tried)
SELECT r.message_id,
       CASE WHEN NOT ok THEN 'lost' WHEN k > 1 OR s.span_id IS NOT NULL THEN 'known' ELSE 'replayed' END AS outcome,
       CASE WHEN ok THEN r.trace_id END AS trace_id, CASE WHEN ok THEN r.span_id END AS span_id, CASE WHEN ok THEN r.service END AS service,
       CASE WHEN ok THEN r.start_time END AS start_time, CASE WHEN ok THEN r.end_time END AS end_time
FROM ranked r LEFT JOIN kept s ON s.trace_id = r.trace_id AND s.span_id = r.span_id
"""
