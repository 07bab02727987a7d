"""Rules that the large tables rarely exercise, each on a few rows made up for the test."""

import datetime as dt

import numpy as np

from strata.functions.text import simple_lower
from strata.operators.vectors_knn import _topk_rows, ivf_topk
from strata.sources.lake import Lake, append, replace_table

ATOM = "http://www.w3.org/2005/Atom"


def test_lower_case_of_single_characters(spark):
    row = spark.createDataFrame([("ΟΔΟΣ İX",)], "t string").select(simple_lower("t")).first()
    assert row[0] == "οδοσ ix"


def test_replaced_table_reads_as_its_newest_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for n in (1, 2, 3):
        replace_table(spark.range(n), lake.path("papers"))
        assert lake.table("papers").count() == n
    append(spark.range(2), lake.path("papers"))
    assert lake.table("papers").count() == 5


def test_ties_between_neighbours_are_ordered_by_id():
    ids = [f"p{i:02d}" for i in range(40)]
    same = np.tile([0.6, 0.8], (40, 1))
    got = _topk_rows(ids[:1], same[:1], ids, same, 5, True)
    assert list(got["nid"]) == ["p01", "p02", "p03", "p04", "p05"]


def test_no_vectors_have_no_neighbours(spark):
    assert ivf_topk(spark.createDataFrame([], "id string, dim int, v array<double>")).count() == 0
