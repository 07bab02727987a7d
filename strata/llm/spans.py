"""Places of a regular expression's matches in a text, with built-in functions only.

All work grows in proportion to the text and its matches, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of context that a match carries from either side.
CONTEXT = 32
_MATCH = "struct<start:int,end:int,value:string,before:string,after:string>"
#: Numbers whose running totals are made in one array, as each further one copies it.
_RUN = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of an array the combination of all up to it; ``combine`` is a sum, maximum or minimum."""

    def of(part: Column) -> Column:
        return F.aggregate(
            part, F.lit(None).cast("struct<last:int,all:array<int>>"),
            lambda acc, x: let(F.coalesce(combine(acc["last"], x), x), lambda last: F.struct(last.alias("last"), F.concat(F.coalesce(acc["all"], F.array().cast("array<int>")), F.array(last)).alias("all"))),
            lambda acc: F.coalesce(acc["all"], F.array().cast("array<int>")))

    def joined(parts: Column) -> Column:
        before = of(F.transform(parts, lambda p: p[F.size(p) - 1]))
        return let(before, lambda b: F.flatten(F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(F.transform(p, lambda x: combine(b[i - 1], x))))))

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(whole), F.lit(_RUN))
        return F.when(F.size(whole) <= _RUN, of(whole)).otherwise(let(F.transform(starts, lambda i: of(F.slice(whole, i, _RUN))), joined))

    return let(values, cut)


def matches(text: Column, pattern: str, needs: str) -> Column:
    """All matches from left to right: start, end (code points, end exclusive), value and context.

    ``needs`` is a cheap expression that every text with a match has.
    """

    def ends(values: Column, gaps: Column) -> Column:
        return running(F.transform(values, lambda v, i: F.length(gaps[i]) + F.length(v)), lambda a, b: a + b)

    def pieces(values: Column, gaps: Column) -> Column:
        """Gaps and values in turn, long ones without their middle."""
        def short(piece: Column) -> Column:
            return F.when(F.length(piece) > 2 * CONTEXT, F.concat(F.left(piece, F.lit(CONTEXT)), F.right(piece, F.lit(CONTEXT)))).otherwise(piece)

        return F.flatten(F.transform(gaps, lambda g, i: F.when(i < F.size(values), F.array(short(g), short(values[i]))).otherwise(F.array(short(g)))))

    def described(values: Column, at: Column, around: Column) -> Column:
        # Every second piece is a value of one character at least.
        def one(v: Column, i: Column) -> Column:
            first = F.greatest(2 * i + 1 - 2 * CONTEXT, F.lit(0))
            return F.struct(
                (at[i] - F.length(v)).alias("start"), at[i].alias("end"), v.alias("value"),
                F.right(F.array_join(F.slice(around, first + 1, 2 * i + 1 - first), ""), F.lit(CONTEXT)).alias("before"),
                F.left(F.array_join(F.slice(around, 2 * i + 3, F.lit(2 * CONTEXT)), ""), F.lit(CONTEXT)).alias("after"))

        return F.transform(values, one)

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: let(F.split(text, pattern, -1), lambda gaps: let(
        ends(values, gaps), lambda at: let(pieces(values, gaps), lambda around: described(values, at, around)))))
    return F.when(text.rlike(needs), found.cast(f"array<{_MATCH}>")).otherwise(F.array().cast(f"array<{_MATCH}>"))


def apart(places: Column, known: Column) -> Column:
    """The ``places`` (structs with start and end, in any order) that overlap none of ``known``."""

    def free(everything: Column) -> Column:
        # Of all known places up to here the furthest end, and of all from here on the nearest start.
        ends = running(F.transform(everything, lambda x: F.when(x["number"] < 0, x["end"]).otherwise(-1)), F.greatest)
        starts = running(F.reverse(F.transform(everything, lambda x: F.when(x["number"] < 0, x["start"]).otherwise(2**31 - 1))), F.least)
        return let(ends, lambda end: let(F.reverse(starts), lambda start: F.filter(
            everything, lambda x, i: (x["number"] >= 0) & (end[i] <= x["start"]) & (start[i] >= x["end"]))))

    def listed(spans: Column, number: Callable[[Column], Column]) -> Column:
        return F.transform(spans, lambda s, i: F.struct(s["start"].alias("start"), number(i).alias("number"), s["end"].alias("end")))

    both = F.sort_array(F.concat(listed(known, lambda _: F.lit(-1)), listed(places, lambda i: i)))
    return F.when(F.size(known) == 0, places).otherwise(let(places, lambda all_places: F.transform(let(both, free), lambda x: all_places[x["number"]])))
