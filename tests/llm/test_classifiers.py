"""Toxicity and quality on the documents whose labels weren't used, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from strata.llm import quality, toxicity
from tests.conftest import lake_dir


def labels(spark):
    return spark.read.parquet(f"{lake_dir('sf0.1')}/labels.parquet")


def test_quality_of_held_out_documents(spark):
    got = quality.quality_scores(spark, lake_dir("sf0.1")).join(labels(spark), "doc_id").filter("held_out").cache()
    for label in (0, 1):
        assert got.filter(F.col("quality") == label).agg(F.avg((F.col("predicted") == label).cast("int"))).first()[0] > 0.9


def test_severity_grades_follow_the_vocabulary():
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(500)]
    # Made-up insults stand for toxic language.
    insults = ["blorgface", "snizzlewit", "grumbotch"]

    def text(n):
        return " ".join(rng.sample(plain, 60) + rng.sample(insults, n))

    model = toxicity.fit_severity([text(1 + k % 3) for k in range(300)], [text(0) for _ in range(300)])
    signal = [sum(model.weights[i] for i, f in enumerate(model.features) if f in set(toxicity._distinct_features([text(n)])[0])) for n in range(4)]
    grades = model.severity(np.array(signal))
    assert list(grades) == sorted(grades)
    assert grades[0] < 0.5 <= grades[1]


@pytest.mark.parametrize("module", [quality, toxicity])
def test_odd_rows(spark, module):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "y " * 700_000, "c")], "doc_id long, text string, severity string")
    marks = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int")
    model = module.fit_on_labels(docs, marks)
    score = quality.quality(F.col("text"), model) if module is quality else toxicity.severity(F.col("text"), model)
    assert all(r[0] is not None for r in docs.select(score).collect())
    module.fit_on_labels(docs.limit(0), marks)


def test_copies_with_different_labels_give_one_model(spark):
    # Made-up texts; the same two labels on copies of a text in either order.
    texts = [f"word{k % 7} other{k} text" for k in range(40)]
    models = []
    for flip in (0, 1):
        docs = spark.createDataFrame([(2 * i + k, t) for i, t in enumerate(texts) for k in (0, 1)], "doc_id long, text string")
        marks = spark.createDataFrame([(2 * i + k, (k + flip) % 2 if i < 5 else i % 2) for i in range(40) for k in (0, 1)], "doc_id long, toxic int")
        models.append(toxicity.fit_on_labels(docs, marks))
    assert models[0].features.tolist() == models[1].features.tolist()


def test_an_empty_text_has_no_characters_of_any_kind():
    assert quality._statistics(b"", 0, 0)[: len(quality._KINDS)] == [0.0] * len(quality._KINDS)
