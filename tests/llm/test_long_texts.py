"""Texts of a million alike characters, and texts with very many matches, through every operator that reads texts."""

import os
import re
import time

import pytest
from pyspark.sql import functions as F
from strata.llm import bpe, decontaminate, exact_dedup, licenses, personal_data, secrets, spans, spelling

#: One made-up repeated pattern for each class of characters that a pattern of this package repeats.
RUNS = ["\xa0 ", "ab-", "a", "A.", "1", "1 ", "1.", "1-", "+1", "(1) ", "a@", "@", "a@b.", "[at]", "=", '"', "' ", "token=", "token ", "a=b&", ";,", "\n", " ", "\t ", "é", "　 ", "_", "x1/"]


@pytest.mark.parametrize("size", [1_000_000])
def test_long_runs_pass_every_pattern(spark, size):
    texts = [(r * (size // len(r) + 1))[:size] + end for r in RUNS for end in ("", "1")]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string").repartition(8).cache()
    text = F.col("text")
    assert docs.select(F.size(F.regexp_extract_all(text, F.lit(bpe.WORD), F.lit(0))).alias("n")).filter("n > 0").count() == len(texts)
    assert secrets.findings(docs, ["password"]).select(F.sum("length")).first()[0] > 0
    weights = [1.0] * 9
    assert personal_data.with_personal_data(docs, weights).select(F.sum(F.size("known")), F.sum(F.size("likely"))).first()[0] >= 0
    assert docs.select(F.sum(licenses.licenses(text)["n_words"])).first()[0] > 0
    assert exact_dedup.exact_duplicates(docs).filter("kept").count() <= len(texts)
    assert spelling.words(docs).count() > 0
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    assert decontaminate.with_leaks(docs, benchmark).filter(F.size("leaks") > 0).count() == 0
    docs.unpersist()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary")
def test_long_runs_are_tokenized(spark):
    vocabulary = bpe.read_vocabulary()
    docs = spark.createDataFrame([(i, r * (200_000 // len(r))) for i, r in enumerate(RUNS)], "doc_id long, text string")
    out = bpe.encode(docs, vocabulary).withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
    assert out.filter("decoded = text").count() == len(RUNS)


def test_places_of_matches(spark):
    texts = ["", "12", "a1bb22\U0001f389ccc333", "7 " * 700, "x" * 90 + "1" * 90 + "y" * 90 + "2"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in docs.select("text", spans.matches(F.col("text"), "[0-9]+", "[0-9]").alias("found")).collect():
        expected = [(m.start(), m.end(), m[0], r.text[max(0, m.start() - 32) : m.start()], r.text[m.end() : m.end() + 32]) for m in re.finditer("[0-9]+", r.text)]
        assert [tuple(m) for m in r.found] == expected


def test_many_matches_take_proportional_time(spark):
    def seconds(n, text, found):
        docs = spark.createDataFrame([(1, text * n, None)], "doc_id long, text string, source string")
        begun = time.perf_counter()
        assert found(docs) >= n
        return time.perf_counter() - begun

    jobs = [
        ("10.20.30.40 ", lambda d: personal_data.with_personal_data(d, [1.0] * 9).select(F.size("known")).first()[0]),
        ("token=ab12cd34ef56 ", lambda d: secrets.findings(d, ["password"]).count()),
        ("SPDX-License-Identifier: MIT\n", lambda d: d.select(licenses.licenses(F.col("text"))["n_words"]).first()[0]),
    ]
    for text, found in jobs:
        seconds(100, text, found)
        few, many = seconds(25_000, text, found), seconds(100_000, text, found)
        print(text[:8], round(few, 1), round(many, 1))
        assert many < 8 * few + 5  # quadratic work would take 16 times as long
