"""Spelling variants against a comparison of all words with each other, on made-up words."""

import random
from collections import Counter

import pytest
from strata.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("size", [4096, 3])
def test_as_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(spelling, "SLICE", size)
    rng = random.Random(size)
    base = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 8))) for _ in range(250)]
    words = [w for w in base for _ in range(rng.choice([1, 5, 6, 30, 160, 800]))]
    words += [w * 12 for w in ("x", "é") for _ in range(5)]
    text = " ".join(w.upper() if i % 3 else w for i, w in enumerate(words)).replace("É", "é")
    texts = [None, "", "12 _", text, "y" * 70_000, *["z" * 70_000] * 5, *["z" * 69_999 + "y"] * 5]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = [tuple(r) for r in spelling.spelling_variants(spelling.words(docs)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected([*words, *["z" * 70_000] * 5, *["z" * 69_999 + "y"] * 5])
    assert any(r[1] and r[1] != r[2] for r in got)  # some forms lead further
    assert spelling.spelling_variants(spelling.words(docs.limit(0))).count() == 0


def test_lists_are_scanned_for_all_lengths():
    rng = random.Random(1)
    entries = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(1, 9))) for _ in range(300)})
    for size in (1, 4, 6):
        queries = [e for e in entries if len(e) == size]
        found = {(q, entries[k]) for k, near in spelling.near_pairs(queries, entries) for q in (queries[i] for i in near)}
        assert found == {(q, e) for q in queries for e in entries if one_edit(q, e)}
