"""The critical path of agent traces: the spans that the end result had to wait for.

Time is charged backwards from a trace's end.  A span hands it to the child
that ended last, takes it back where that child started, and so on.  Which
children those are depends on their siblings alone, so all spans choose them at
once; the choices are then followed up to the root by doubling distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.embedding import stage
from strata.plans.spans import spans
from strata.session import run_dir, ship_package, work_dir

PARENT = ["trace_id", "parent_span_id"]


def _not_overlapping(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each parent's children, latest end first, those that end before the one chosen last had started."""
    parent, free = None, 0
    for pdf in batches:
        chosen = []
        for trace, up, lo, hi, top in zip(pdf["trace_id"], pdf["parent_span_id"], pdf["lo"], pdf["hi"], pdf["top"]):
            if (trace, up) != parent:
                parent, free = (trace, up), top
            chosen.append(hi <= free)
            if chosen[-1]:
                free = lo
        yield pdf[chosen]


def awaited_children(s: DataFrame) -> DataFrame:
    """The spans that their parents wait for, as far as siblings decide it.

    Of children that end together one can be chosen at most, so the others go
    before the shuffle.  The rest of a parent's children pass through one task
    in order; it remembers a single time.
    """
    ship_package(s.sparkSession)
    children = s.filter((F.col("hi") > F.col("lo")) & (F.col("parent_span_id") != F.col("span_id")))
    longest = children.groupBy(*PARENT, "hi").agg(F.min(F.struct("lo", "span_id")).alias("c")).select(*PARENT, "c.*", "hi")
    parents = s.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("hi").alias("top"))
    inside = longest.join(parents, PARENT).filter(F.col("hi") <= F.col("top"))
    ordered = inside.repartition(*PARENT).sortWithinPartitions(*PARENT, F.desc("hi"))
    return ordered.mapInPandas(_not_overlapping, ordered.schema).drop("top")


def critical_spans(s: DataFrame) -> DataFrame:
    """The spans on each trace's critical path, with ``limit``: no time before it is theirs.

    ``s`` has trace_id, span_id, parent_span_id, lo and hi.  A span's limit is
    the latest start among itself and its ancestors, and it counts if all
    spans from it to the root end after the limit above them.  Each round
    joins a span with as many ancestors again.  Cycles never reach a root.
    """
    work_dir(s.sparkSession)
    root = s.filter("parent_span_id IS NULL").groupBy("trace_id").agg(F.min(F.struct("lo", "span_id", "hi")).alias("r"))
    roots = root.select("trace_id", F.lit(None).cast("string").alias("parent_span_id"), "r.lo", "r.span_id", "r.hi")
    # Of the stretch of spans from this one up to below "up": the latest start and the earliest end.
    state = awaited_children(s).unionByName(roots).select(
        "trace_id", "span_id", "parent_span_id", "hi", F.col("parent_span_id").alias("up"), F.col("lo").alias("limit"), F.col("hi").alias("ends"),
    ).checkpoint()
    at_root = -1
    while True:
        done, waiting = state.agg(F.count(F.when(F.col("up").isNull(), 1)), F.count("up")).first()
        if not waiting or done == at_root:
            return state.filter("up IS NULL").select("trace_id", "span_id", "parent_span_id", "hi", "limit")
        at_root = done
        above = state.select("trace_id", F.col("span_id").alias("up"), F.col("up").alias("_up"), F.col("limit").alias("_limit"), F.col("ends").alias("_ends"))
        moved = state.join(above, ["trace_id", "up"]).filter(F.col("ends") > F.col("_limit")).select(
            "trace_id", "span_id", "parent_span_id", "hi", F.col("_up").alias("up"),
            F.greatest("limit", "_limit").alias("limit"), F.least("ends", "_ends").alias("ends"))
        state = state.filter("up IS NULL").unionByName(moved).checkpoint()


def trace_critical_path(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per trace, the spans that its end result had to wait for, and for how many microseconds each.

    The times of a trace add up to its root's duration.
    """
    s = stage(spans(spark, lake_dir).select(
        "trace_id", "span_id", "parent_span_id", "service", "name",
        F.unix_micros("start_time").alias("lo"), F.unix_micros("end_time").alias("hi")), run_dir(spark, "critical-path"))
    path = critical_spans(s.drop("service", "name"))
    # A span's time is its own, but for what its awaited children take.
    time = F.col("hi") - F.col("limit")
    sides = F.array(F.struct(F.col("span_id").alias("span_id"), time.alias("us")), F.struct(F.col("parent_span_id").alias("span_id"), (-time).alias("us")))
    charged = path.select("trace_id", F.explode(sides).alias("s")).groupBy("trace_id", "s.span_id").agg(F.sum("s.us").alias("critical_us"))
    return charged.filter("span_id IS NOT NULL AND critical_us > 0").join(s, ["trace_id", "span_id"]).select(
        "trace_id", "span_id", "service", "name", "critical_us")
