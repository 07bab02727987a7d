import collections

import pandas as pd
import pytest
from tests import feed_oracle

LAKES = ["sf0.01", "odd", "sf0.1"]


def _ts(v):
    return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime() if pd.Timestamp(v).tzinfo else v


def _norm_kw(k):
    return " ".join(feed_oracle.strip(k).split()).lower() if k is not None else None


def test_search_url_encoding(spark):
    from pyspark.sql import functions as F
    from strata.functions.ids import search_url
    df = spark.createDataFrame([("LLM observability", None), ("a/b~c*d+e", 5), ("模型 ü", 1)], "k string, m int")
    got = [r.u for r in df.select(search_url("k", "m").alias("u")).collect()]
    from urllib.parse import quote
    base = "http://export.arxiv.org/api/query?search_query="
    assert got[0] == base + "all%3A%22LLM%20observability%22&max_results=3"
    assert got[1] == base + quote('all:"a/b~c*d+e"', safe="/~") + "&max_results=5"
    assert got[2] == base + quote('all:"模型 ü"', safe="/~") + "&max_results=1"
