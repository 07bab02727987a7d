"""Spelling variants: rare words grouped under the frequent word that they are one edit away from.

Two words one edit apart share their first or their second half, so each word is
compared with those that share a half only.  Such words lie next to each other
in a sorted list, which is scanned once for many words at a time: the rows of
the edit matrix that belong to a shared prefix are kept from one list entry to
the next, and entries below a prefix that is already more than one edit away
from a word are skipped for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.workers import prepare_workers
from strata.session import run_dir, work_dir

#: Letters of the shortest word looked at, occurrences of the rarest one, and how many times as frequent a word's form is at least.
LEAST_LETTERS, LEAST_COUNT, FACTOR = 6, 5, 5
#: Words compared with one list at a time; a longer list is scanned by a task for each such slice.
SLICE = 4096
_WORD = f"[A-Za-z\u00C0-\u00FF]{{{LEAST_LETTERS},}}"
_GROUP = ("side", "shorter", "half")


def _matrix(words: list[str], width: int) -> np.ndarray:
    """The code points of each word in a row, padded with zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def near_pairs(queries: list[str], entries: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """For each entry of a sorted list its number and the queries exactly one edit away; all queries are equally long.

    The band of the edit matrix holds three cells a row: one letter fewer, as
    many, and one letter more of the query than of the entry's prefix.
    """
    if not queries or not entries:
        return
    size = len(queries[0])
    # Column j holds letter j - 1 of each query; the outer columns match nothing.
    letters = np.zeros((size + 6, len(queries)), np.uint32)
    letters[2 : size + 2] = _matrix(queries, size).T
    everyone = np.arange(len(queries))
    start = np.array([[9], [0], [1]], np.int8).repeat(len(queries), axis=1)
    rows: list[tuple[np.ndarray, np.ndarray]] = [(everyone, start)]
    before = ""
    for number, entry in enumerate(entries):
        shared = next((k for k, (a, b) in enumerate(zip(before, entry, strict=False)) if a != b), min(len(before), len(entry)))
        del rows[shared + 1 :]
        before = entry
        while len(rows) <= len(entry) and len(rows[-1][0]):
            depth = len(rows)
            active, row = rows[-1]
            letter = ord(entry[depth - 1])
            # Cells stand for prefixes of depth - 1, depth and depth + 1 letters of the query.
            differs = letters[depth : depth + 3, active] != letter
            new = row + differs
            new[:2] = np.minimum(new[:2], row[1:] + 1)
            new[1] = np.minimum(new[1], new[0] + 1)
            new[2] = np.minimum(new[2], new[1] + 1)
            close = new.min(axis=0) <= 1
            rows.append((active[close], new[:, close]))
        if len(rows) == len(entry) + 1 and -1 <= size - len(entry) <= 1:
            active, row = rows[-1]
            found = active[row[1 + size - len(entry)] == 1]
            if len(found):
                yield number, found


def words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a row for each run of LEAST_LETTERS letters or more in place of the text: ``word``, A to Z in lower case.  Null texts have none."""
    found = docs.withColumn("word", F.explode(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))))
    lowered = found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return lowered if text == "word" else lowered.drop(text)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words exactly one inserted, deleted or replaced letter apart, in both orders: word, near, near_n.

    ``vocabulary`` has distinct words (``word``) and their counts (``n``).
    """
    prepare_workers(vocabulary.sparkSession)
    size = F.length("word")

    def halves(shorter):
        first = F.floor(shorter / 2).cast("int")
        back = F.reverse("word")
        return [F.struct(F.lit(0).alias("side"), shorter.alias("shorter"), F.substring("word", F.lit(1), first).alias("half"), F.col("word").alias("text")),
                F.struct(F.lit(1).alias("side"), shorter.alias("shorter"), F.substring(back, F.lit(1), shorter - first).alias("half"), back.alias("text"))]

    # A word takes part among words of its own length and among those one letter shorter.
    listed = vocabulary.select("n", F.inline(F.array(*halves(size), *halves(size - 1))))
    sizes = listed.groupBy(*_GROUP).agg(F.count("*").alias("members")).filter("members > 1")
    sliced = listed.join(sizes, list(_GROUP)).withColumn("slices", F.expr(f"(members - 1) div {SLICE} + 1"))
    sliced = sliced.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    asks = (F.length("text") == F.col("shorter")) & (F.pmod(F.xxhash64("text"), F.col("slices")) == F.col("slice"))
    dealt = sliced.select(*_GROUP, "slice", "text", "n", asks.alias("asks")).repartition(*_GROUP, "slice")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(pairs: list[tuple[str, str, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*pairs, strict=True), (pa.string(), pa.string(), pa.int64()), strict=True)], ["word", "near", "near_n"])

        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        found: list[tuple[str, str, int]] = []
        for (side, shorter, _, _), group in groupby(rows, itemgetter(0, 1, 2, 3)):
            own = list(group)
            entries, queries = [r[4] for r in own], [r for r in own if r[6]]
            for number, near in near_pairs([q[4] for q in queries], entries):
                entry, n = own[number][4:6]
                for q in near.tolist():
                    query, query_n = queries[q][4:6]
                    one, other = (query, entry) if side == 0 else (query[::-1], entry[::-1])
                    if side and one[: shorter // 2] == other[: shorter // 2]:
                        continue  # found by the first half
                    found.append((one, other, n))
                    if len(other) > shorter:
                        found.append((other, one, query_n))
                if len(found) > 10_000:
                    yield batch(found)
                    found = []
        if found:
            yield batch(found)

    return dealt.sortWithinPartitions(*_GROUP, "slice", "text").mapInArrow(compare, "word string, near string, near_n bigint")


def spelling_variants(found: DataFrame) -> DataFrame:
    """The frequent words among ``found`` (a row for each occurrence, in ``word``) with the form that each is a variant of.

    Columns: word, form (of the words one edit away the most frequent one, if it
    occurs FACTOR times as often; else null), root (the last form that forms lead
    to; the word itself without any), n, n_near (words one edit away) and form_n.
    Of equally frequent forms the first in code-point order counts.  Null and
    short words are left out; without words the result is empty.
    """
    spark = found.sparkSession
    work_dir(spark)
    folder = run_dir(spark, "vocabulary")
    counted = found.filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_COUNT)
    counted.write.parquet(folder)
    vocabulary = spark.read.parquet(folder)
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    related = vocabulary.join(best, "word", "left").withColumn("is_variant", -F.col("best.n") >= FACTOR * F.col("n"))
    related = related.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                             F.when(F.col("is_variant"), F.col("best.near")).alias("form"), F.when(F.col("is_variant"), -F.col("best.n")).alias("form_n")).checkpoint()
    leads = related.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow FACTOR-fold with each form, which bounds the way to the root; each join doubles the way covered.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, FACTOR))))):
        further = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        leads = leads.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return related.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
