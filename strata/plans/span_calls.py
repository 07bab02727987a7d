"""Reports on how agent spans call each other: who calls whom, and where time is spent.

Both follow the link from a span to its parent within one trace.  The spans
are parsed once and written down in a slim form, which the joins then read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.embedding import stage
from strata.plans.spans import SPANS_CTE, spans
from strata.session import run_dir

SPAN = ["trace_id", "span_id"]


def service_dependencies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per day, calling service and called service: calls, errors, traces and the longest call.

    A call is a span whose parent belongs to another service; its day is the
    UTC date on which the called span starts.
    """
    cols = [*SPAN, "parent_span_id", "service", "status_code", "start_time", "duration_ms"]
    s = stage(spans(spark, lake_dir).select(*cols), run_dir(spark, "span-calls"))
    parents = s.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("service").alias("caller"))
    calls = s.join(parents, ["trace_id", "parent_span_id"]).filter(F.col("caller") != F.col("service"))
    return calls.groupBy(F.to_date("start_time").alias("day"), "caller", F.col("service").alias("callee")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("status_code") == "ERROR", F.lit(1))).alias("errors"),
        F.countDistinct("trace_id").alias("traces"),
        F.max("duration_ms").alias("max_duration_ms"),
    )


SERVICE_DEPENDENCIES_SQL = f"""
WITH {SPANS_CTE}
SELECT CAST(timezone('UTC', c.start_time) AS DATE) AS day, p.service AS caller, c.service AS callee,
       count(*) AS calls, count(*) FILTER (WHERE c.status_code = 'ERROR') AS errors,
       count(DISTINCT c.trace_id) AS traces,
       max((epoch_us(c.end_time) - epoch_us(c.start_time)) / 1000.0) AS max_duration_ms
FROM kept c JOIN kept p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id AND p.service <> c.service
GROUP BY 1, 2, 3
"""


def covered_time(intervals: DataFrame, keys: list[str], slices: int = 64) -> DataFrame:
    """Per ``keys``, the length ``covered`` by the union of its intervals.

    ``intervals`` holds the keys, the bounds ``lo`` <= ``hi`` of each group and
    one interval [``start``, ``end``) within them.  An interval adds what lies
    beyond the furthest end of those before it.  A group is cut into
    ``slices`` by start, and the furthest end of the slices before is passed
    on, so that no task has to order a whole group.
    """
    width = F.greatest(F.col("hi") - F.col("lo"), F.lit(1))
    part = F.floor((F.col("start") - F.col("lo")) / width * slices).alias("part")
    runs = intervals.select(*keys, part, "start", "end").groupBy(*keys, "part", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    reach = runs.groupBy(*keys, "part").agg(F.max("end").alias("_end")).select(
        *keys, "part", F.max("_end").over(earlier).alias("_before"))
    within = Window.partitionBy(*keys, "part").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    done = F.greatest("start", "_before", F.max("end").over(within))
    added = runs.join(reach, [*keys, "part"]).select(*keys, F.greatest(F.col("end") - done, F.lit(0)).alias("_added"))
    return added.groupBy(*keys).agg(F.sum("_added").alias("covered"))


def operation_self_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per service and operation: spans, their total time and the part in which no child span ran.

    Times are whole microseconds.  Children that overlap count once, and only
    while their parent runs.
    """
    s = stage(spans(spark, lake_dir).select(
        *SPAN, "parent_span_id", "service", "name",
        F.unix_micros("start_time").alias("lo"), F.unix_micros("end_time").alias("hi")), run_dir(spark, "span-times"))
    children = s.filter(F.col("parent_span_id") != F.col("span_id")).select(
        "trace_id", F.col("parent_span_id").alias("span_id"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    running = children.join(s.select(*SPAN, "lo", "hi"), SPAN).withColumns(
        {"start": F.greatest("lo", "_lo"), "end": F.least("hi", "_hi")}).filter(F.col("end") > F.col("start"))
    total = F.col("hi") - F.col("lo")
    own = total - F.coalesce("covered", F.lit(0))
    return s.join(covered_time(running, SPAN), SPAN, "left").groupBy("service", "name").agg(
        F.count(F.lit(1)).alias("spans"), F.sum(total).alias("total_us"), F.sum(own).alias("self_us"),
    ).withColumn("self_share", F.try_divide(F.col("self_us").cast("double"), F.col("total_us")))


OPERATION_SELF_TIME_SQL = f"""
WITH {SPANS_CTE},
t AS (SELECT trace_id, span_id, parent_span_id, service, name, epoch_us(start_time) AS lo, epoch_us(end_time) AS hi FROM kept),
run AS (SELECT p.trace_id, p.span_id, greatest(p.lo, c.lo) AS a, least(p.hi, c.hi) AS b
        FROM t p JOIN t c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id
        WHERE least(p.hi, c.hi) > greatest(p.lo, c.lo)),
seen AS (SELECT *, max(b) OVER (PARTITION BY trace_id, span_id ORDER BY a, b
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM run),
busy AS (SELECT trace_id, span_id, sum(greatest(0, b - greatest(a, coalesce(before, a)))) AS covered
         FROM seen GROUP BY trace_id, span_id)
SELECT service, name, count(*) AS spans, CAST(sum(hi - lo) AS BIGINT) AS total_us,
       CAST(sum(hi - lo - coalesce(covered, 0)) AS BIGINT) AS self_us,
       sum(hi - lo - coalesce(covered, 0)) / nullif(sum(hi - lo), 0) AS self_share
FROM t LEFT JOIN busy USING (trace_id, span_id) GROUP BY service, name
"""
