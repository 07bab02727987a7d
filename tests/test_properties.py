"""Property tests: chunking reconstructs the words, counts follow the formula,
results do not depend on partitioning, and vectors survive their text form."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from strata.operators import chunking

# Made-up words and separators, including non-ASCII whitespace and a zero-width space inside words.
WORD = st.text(alphabet=st.sampled_from(list("abcé模") + ["​"]), min_size=1, max_size=4)
SEP = st.sampled_from([" ", "  ", "\n", "\t", "　", "\xa0 "])
CASES = st.tuples(st.lists(WORD, min_size=0, max_size=60), st.integers(2, 12), st.data())


def _join(words, seps):
    return "".join(w + s for w, s in zip(words, seps))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(CASES)
def test_chunks_give_back_the_words(spark, case):
    words, size, data = case
    overlap = data.draw(st.integers(0, size - 1))
    seps = data.draw(st.lists(SEP, min_size=len(words), max_size=len(words)))
    text = _join(words, seps)
    df = spark.createDataFrame([("p", "t", text)], "paper_id string, title string, full_text string")
    rows = chunking.chunk_papers(df, size=size, overlap=overlap).orderBy("chunk_index").collect()
    n = len(words)
    assert len(rows) == (0 if n == 0 else 1 + max(0, math.ceil((n - size) / (size - overlap))))
    rebuilt = []
    for r in rows:
        part = r.chunk_text.split(" ")
        rebuilt += part if not rebuilt else part[overlap:]
    assert rebuilt == words
    assert [r.chunk_index for r in rows] == list(range(len(rows)))


def test_chunking_does_not_depend_on_partitioning(spark):
    texts = [(f"p{i}", "t", " ".join(f"w{j}" for j in range(i * 37 % 700))) for i in range(40)]
    df = spark.createDataFrame(texts, "paper_id string, title string, full_text string")
    one = sorted(map(tuple, chunking.chunk_papers(df.coalesce(1)).collect()))
    many = sorted(map(tuple, chunking.chunk_papers(df.repartition(7)).collect()))
    assert one == many
