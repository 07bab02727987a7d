"""Agent-trace analytics over span messages read from a message subscription.

Messages are redelivered (higher ``delivery_attempt``) and copied, so every
report starts from the first delivery of each message, parses its payload
once, and keeps one span per (trace_id, span_id) - the lowest message_id.
Both reductions are ``min_by`` aggregations with map-side partial
aggregation, so a hot trace or service is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.spans import with_span
from strata.operators.graph import tree_depth
from strata.operators.retry import with_retries
from strata.session import run_dir
from strata.sources.lake import Lake, append

SPAN_FIELDS = ["trace_id", "span_id", "parent_span_id", "name", "service", "status_code", "model",
               "start_time", "end_time", "duration_ms", "input_tokens", "output_tokens"]


def first_deliveries(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per message_id: payload, publish_time and the columns ``keep`` of its lowest
    delivery_attempt, the largest attempt, distinct attempts and all rows."""
    keep = keep or []
    # Rows equal in (message_id, delivery_attempt) are copies, so min_by on the attempt is exact.
    first = F.min_by(F.struct("payload", "publish_time", *keep), "delivery_attempt").alias("_f")
    return messages.groupBy("message_id").agg(
        first,
        F.max("delivery_attempt").alias("max_attempt"),
        F.countDistinct("delivery_attempt").alias("deliveries"),
        F.count(F.lit(1)).alias("rows"),
    ).select("message_id", "_f.payload", "_f.publish_time", *[f"_f.{c}" for c in keep], "max_attempt", "deliveries", "rows")


def parsed_messages(messages: DataFrame) -> DataFrame:
    """First deliveries with the parsed span struct ``span`` (reason null when valid)."""
    return with_span(first_deliveries(messages))


def valid_spans(parsed: DataFrame) -> DataFrame:
    """One span per (trace_id, span_id) among valid messages, the lowest message_id."""
    v = parsed.filter(F.col("span.reason").isNull()).select(
        "message_id", "publish_time", *[F.col(f"span.{c}").alias(c) for c in SPAN_FIELDS]
    )
    rest = [c for c in v.columns if c not in ("trace_id", "span_id", "message_id")]
    # message_id is unique per message, so the lowest one picks exactly one row.
    best = F.min_by(F.struct(*rest), "message_id").alias("_b")
    return v.groupBy("trace_id", "span_id").agg(best, F.min("message_id").alias("message_id")).select(
        "trace_id", "span_id", "message_id", *[F.col(f"_b.{c}").alias(c) for c in rest]
    )


def _messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    return Lake(spark, lake_dir).table("span_messages").select(
        "message_id", "delivery_attempt", "payload", "publish_time"
    )


def spans(spark: SparkSession, lake_dir: str) -> DataFrame:
    return valid_spans(parsed_messages(_messages(spark, lake_dir)))


def spans_parsed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One typed span row per message with a valid first-delivery payload."""
    p = parsed_messages(_messages(spark, lake_dir)).filter(F.col("span.reason").isNull())
    return p.select("message_id", *[F.col(f"span.{c}").alias(c) for c in SPAN_FIELDS], "publish_time")


def quarantined_messages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("span.reason").isNotNull()).select(
        "message_id", F.col("span.reason").alias("reason"), "deliveries", "max_attempt", "payload"
    )


def span_quarantine(spark: SparkSession, lake_dir: str, target_path: str | None = None) -> DataFrame:
    """Messages whose first-delivery payload cannot become a span, with the reason, written to a side table."""
    path = target_path or run_dir(spark, "span-quarantine")
    append(quarantined_messages(parsed_messages(_messages(spark, lake_dir))), path)
    return spark.read.parquet(path)


def redelivery_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Messages, valid messages and rows per number of deliveries (largest attempt)."""
    p = parsed_messages(_messages(spark, lake_dir))
    return p.groupBy(F.col("max_attempt").alias("attempts")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("span.reason").isNull(), F.lit(1))).alias("valid_messages"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def late_spans(spark: SparkSession, lake_dir: str, hours: float = 1.0) -> DataFrame:
    """Kept spans published more than ``hours`` after they ended."""
    s = spans(spark, lake_dir)
    delay = (F.unix_micros("publish_time") - F.unix_micros("end_time")) / F.lit(3_600_000_000.0)
    return s.select("message_id", "trace_id", "span_id", "service", "end_time", "publish_time",
                    delay.alias("delay_hours")).filter(F.col("delay_hours") > hours)


def token_usage_daily(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily token use per model (absent model is its own group)."""
    s = spans(spark, lake_dir)
    return s.groupBy(F.to_date("start_time").alias("day"), "model").agg(
        F.count(F.lit(1)).alias("spans"),
        F.sum(F.coalesce("input_tokens", F.lit(0))).cast("bigint").alias("input_tokens"),
        F.sum(F.coalesce("output_tokens", F.lit(0))).cast("bigint").alias("output_tokens"),
        F.countDistinct("trace_id").alias("traces"),
    )


def service_error_rate_hourly(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per service and UTC hour: spans, errors, unset status and the error share."""
    s = spans(spark, lake_dir)
    g = s.groupBy("service", F.date_trunc("hour", "start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("spans"),
        F.count(F.when(F.col("status_code") == "ERROR", F.lit(1))).alias("errors"),
        F.count(F.when(F.col("status_code").isNull() | (F.col("status_code") == "UNSET"), F.lit(1))).alias("unset"),
    )
    return g.withColumn("error_rate", (F.col("errors") / F.col("spans")).cast("double"))


def approx_latency_quantiles(spark: SparkSession, lake_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per service: span count and approximate p50/p95/p99 latency.

    ``percentile_approx`` merges fixed-size sketches, so a service holding a
    large share of spans costs no more memory than any other; each result is
    an actual duration within 1/accuracy of the target rank.
    """
    s = spans(spark, lake_dir)
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return s.groupBy("service").agg(F.count(F.lit(1)).alias("spans"), q.alias("_q")).select(
        "service", "spans", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])]
    )


def trace_depth(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Depth and root of every span in its trace tree (null on a missing parent or a cycle)."""
    s = spans(spark, lake_dir).select("trace_id", "span_id", "parent_span_id")
    return tree_depth(s, ["trace_id"], "span_id", "parent_span_id").select(
        "trace_id", "span_id", "parent_span_id", F.col("depth").cast("int"), F.col("root").alias("root_span_id")
    )


def trace_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per trace: spans, services, root operation, time span, errors, tokens.

    The root operation is the name of the span without a parent (the earliest,
    then the smallest span_id, when a trace has several).
    """
    s = spans(spark, lake_dir)
    root = F.min(F.when(F.col("parent_span_id").isNull(), F.struct("start_time", "span_id", "name")))
    g = s.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("spans"),
        F.countDistinct("service").alias("services"),
        root.alias("_root"),
        F.min("start_time").alias("start"),
        F.max("end_time").alias("end"),
        F.count(F.when(F.col("status_code") == "ERROR", F.lit(1))).alias("errors"),
        F.sum(F.coalesce("input_tokens", F.lit(0))).cast("bigint").alias("input_tokens"),
        F.sum(F.coalesce("output_tokens", F.lit(0))).cast("bigint").alias("output_tokens"),
    )
    return g.select(
        "trace_id", "spans", "services",
        F.col("_root.name").alias("root_name"), "start", "end",
        ((F.unix_micros("end") - F.unix_micros("start")) / F.lit(1000.0)).alias("duration_ms"),
        "errors", "input_tokens", "output_tokens",
    )


class FlakyCall:
    """Stand-in outside call that fails the first ``item mod modulus`` attempts."""

    def __init__(self, modulus: int = 7) -> None:
        self.modulus = modulus

    def __call__(self, item: int, attempt: int) -> bool:
        if attempt <= item % self.modulus:
            raise RuntimeError(f"attempt {attempt} of item {item} failed")
        return True


def retry_outcomes(spark: SparkSession, lake_dir: str, retries: int = 3) -> DataFrame:
    """The bounded per-row retry rule applied to every distinct message."""
    items = Lake(spark, lake_dir).table("span_messages").select("message_id").distinct()
    return with_retries(items, "message_id", lambda: FlakyCall(7), retries=retries)


# Spans in SQL: first delivery per message, JSON typed field by field, validity rules.
_SPAN_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_STR = "CASE WHEN obj AND json_type(payload, '$.{f}') = 'VARCHAR' THEN json_extract_string(payload, '$.{f}') END AS {f}"
_INT = ("CASE WHEN obj AND json_type(payload, '$.{f}') IN ('BIGINT', 'UBIGINT') "
        "THEN CAST(json_extract(payload, '$.{f}') AS BIGINT) END AS {f}")
SPANS_CTE = f"""
firsts AS (
  SELECT message_id, arg_min_null(payload, delivery_attempt) AS payload,
         arg_min_null(publish_time, delivery_attempt) AS publish_time,
         max(delivery_attempt) AS max_attempt, count(DISTINCT delivery_attempt) AS deliveries, count(*) AS n_rows
  FROM span_messages GROUP BY message_id),
objs AS (
  SELECT *, coalesce(regexp_matches(payload, '^\\s*[{{].*[}}]\\s*$', 's')
                     AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS obj
  FROM firsts),
typed AS (
  SELECT *, {", ".join(_STR.format(f=f) for f in ["trace_id", "span_id", "parent_span_id", "name", "service",
                                                  "status_code", "model", "start_time", "end_time"])},
         {", ".join(_INT.format(f=f) for f in ["input_tokens", "output_tokens"])}
  FROM objs),
timed AS (
  SELECT * REPLACE (
           CASE WHEN regexp_matches(start_time, '{_SPAN_ISO}') THEN TRY_CAST(replace(start_time, 'z', 'Z') AS TIMESTAMPTZ) END AS start_time,
           CASE WHEN regexp_matches(end_time, '{_SPAN_ISO}') THEN TRY_CAST(replace(end_time, 'z', 'Z') AS TIMESTAMPTZ) END AS end_time)
  FROM typed),
judged AS (
  SELECT *, CASE WHEN NOT obj THEN 'not_object'
                 WHEN NOT coalesce(trace_id <> '' AND span_id <> '' AND service IS NOT NULL, false) THEN 'missing_field'
                 WHEN NOT coalesce(end_time >= start_time, false) THEN 'bad_time' END AS reason
  FROM timed),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id ORDER BY message_id) AS rn
                 FROM judged WHERE reason IS NULL) WHERE rn = 1)
"""

SPANS_PARSED_SQL = f"""
WITH {SPANS_CTE}
SELECT message_id, trace_id, span_id, parent_span_id, name, service, status_code, model, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1000.0 AS duration_ms, input_tokens, output_tokens, publish_time
FROM judged WHERE reason IS NULL
"""

SPAN_QUARANTINE_SQL = f"""
WITH {SPANS_CTE}
SELECT message_id, reason, deliveries, max_attempt, payload FROM judged WHERE reason IS NOT NULL
"""

REDELIVERY_STATS_SQL = f"""
WITH {SPANS_CTE}
SELECT max_attempt AS attempts, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid_messages,
       CAST(sum(n_rows) AS BIGINT) AS "rows"
FROM judged GROUP BY max_attempt
"""

TOKEN_USAGE_DAILY_SQL = f"""
WITH {SPANS_CTE}
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, model, count(*) AS spans,
       CAST(sum(coalesce(input_tokens, 0)) AS BIGINT) AS input_tokens,
       CAST(sum(coalesce(output_tokens, 0)) AS BIGINT) AS output_tokens, count(DISTINCT trace_id) AS traces
FROM kept GROUP BY 1, 2
"""

SERVICE_ERROR_RATE_HOURLY_SQL = f"""
WITH {SPANS_CTE}
SELECT service, date_trunc('hour', timezone('UTC', start_time)) AS hour, count(*) AS spans,
       count(*) FILTER (WHERE status_code = 'ERROR') AS errors,
       count(*) FILTER (WHERE status_code IS NULL OR status_code = 'UNSET') AS unset,
       count(*) FILTER (WHERE status_code = 'ERROR') / count(*) AS error_rate
FROM kept GROUP BY 1, 2
"""

LATE_SPANS_SQL = f"""
WITH {SPANS_CTE}
SELECT message_id, trace_id, span_id, service, end_time, publish_time,
       (epoch_us(publish_time) - epoch_us(end_time)) / 3600000000.0 AS delay_hours
FROM kept WHERE (epoch_us(publish_time) - epoch_us(end_time)) / 3600000000.0 > 1
"""

# Depth by walking up parent links; a walk that never reaches a root (missing parent, or a
# cycle, which repeats past the trace's span count) yields null.
TRACE_DEPTH_SQL = f"""
WITH RECURSIVE {SPANS_CTE},
nodes AS (SELECT trace_id, span_id, parent_span_id FROM kept),
sizes AS (SELECT trace_id, count(*) AS n FROM nodes GROUP BY trace_id),
walk(trace_id, span_id, node, parent, depth) AS (
  SELECT trace_id, span_id, span_id, parent_span_id, 0 FROM nodes
  UNION ALL
  SELECT w.trace_id, w.span_id, p.span_id, p.parent_span_id, w.depth + 1
  FROM walk w JOIN nodes p ON p.trace_id = w.trace_id AND p.span_id = w.parent
  JOIN sizes z ON z.trace_id = w.trace_id
  WHERE w.parent IS NOT NULL AND w.depth < z.n),
roots AS (SELECT trace_id, span_id, depth, node FROM walk WHERE parent IS NULL)
SELECT n.trace_id, n.span_id, n.parent_span_id, CAST(r.depth AS INTEGER) AS depth, r.node AS root_span_id
FROM nodes n LEFT JOIN roots r ON r.trace_id = n.trace_id AND r.span_id = n.span_id
"""

TRACE_SUMMARY_SQL = f"""
WITH {SPANS_CTE},
roots AS (SELECT trace_id, arg_min_null(name, (start_time, span_id)) AS root_name
          FROM kept WHERE parent_span_id IS NULL GROUP BY trace_id)
SELECT k.trace_id, count(*) AS spans, count(DISTINCT service) AS services,
       any_value(r.root_name) AS root_name,
       min(start_time) AS "start", max(end_time) AS "end",
       (epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1000.0 AS duration_ms,
       count(*) FILTER (WHERE status_code = 'ERROR') AS errors,
       CAST(sum(coalesce(input_tokens, 0)) AS BIGINT) AS input_tokens,
       CAST(sum(coalesce(output_tokens, 0)) AS BIGINT) AS output_tokens
FROM kept k LEFT JOIN roots r ON r.trace_id = k.trace_id
GROUP BY k.trace_id
"""
