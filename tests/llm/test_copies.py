"""Exact and near copies, compared with brute force on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from strata.llm import exact_dedup
from strata.llm.simhash import near_duplicates

DOCS = "doc_id long, text string, kept string, keep_id int, _row int"
#: Made-up texts: white space variants, null, empty, blank, repeated rows and ids, and a very long one.
TEXTS = ["a  b\tc", "a b c", "a b c ", None, "", " ", "\n\t", "x", "x", "w " * 60_000, "w  " * 60_000, "É é", "a\xa0b"]


def rows(texts):
    out = [(i, t, "clash", 7, i) for i, t in enumerate(texts)]
    return [*out, out[0], out[7], (None, "x", None, None, None), (None, "only one without an id", None, None, None)]


@pytest.mark.parametrize("frequent", [False, True])
def test_exact_groups(spark, monkeypatch, frequent):
    if frequent:  # every text of two rows or more is counted apart
        monkeypatch.setattr(exact_dedup, "SAMPLE", 1.0)
        monkeypatch.setattr(exact_dedup, "LEAST", 2)
    given = rows(TEXTS)
    got = exact_dedup.exact_duplicates(spark.createDataFrame(given, DOCS))
    assert set(got.columns) == {"doc_id", "text", "_row", "keep_id", "group_size", "kept", "text_sha256"}
    groups = defaultdict(list)
    for r in given:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    found = got.collect()
    assert len(found) == len(given)
    for r in found:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")
        ids = [i for i in groups[text] if i is not None]
        assert (r.keep_id, r.group_size) == (min(ids, default=None), len(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in found if r.kept]
    assert sorted(kept) == sorted(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", words) if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_copies(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "One", "one", "two words", "É x y", "long " * 70_000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(400)]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    given = rows(texts)[:-2]
    prints = {r[0]: brute_fingerprint(r[1]) for r in given}
    component = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads until nothing changes
        for a in prints:
            component[a] = min(component[b] for b in prints if bin(prints[a] ^ prints[b]).count("1") <= 2)
    got = near_duplicates(spark.createDataFrame(given, DOCS)).collect()
    assert len(got) == len(given)
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == component
    assert len(set(component.values())) < len(prints) - 10  # the texts do have near copies


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert near_duplicates(empty).count() == 0
