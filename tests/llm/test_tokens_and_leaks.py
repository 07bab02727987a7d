"""Tokenization against the tokenizers library, and benchmark leaks planted in made-up texts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from strata.llm import bpe, decontaminate
from tokenizers import Tokenizer

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")
def test_ids_and_text_as_the_library_gives_them(spark):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", " ", "　", "\x85", "\x1c", "​", "a", "Bc", "<|endoftext|>", "'s", "12", "é", "\U0001f389", "!?", "\x00", "\r\n"]
    texts = [None, "", " ", "word " * 300_000, *("".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    got = bpe.encode(docs, vocabulary).withColumn("decoded", bpe.decode(F.col("ids"), vocabulary)).collect()
    library = Tokenizer.from_file(VOCABULARY)
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_planted_items_are_found(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(3000)]

    def draw(n):
        return [rng.choice(words) for _ in range(n)]

    items = [draw(rng.randint(8, 150)) for _ in range(60)]
    texts, planted = [None, "", "x " * 400_000], {}
    for k, item in enumerate(items):
        copy = list(item)
        for _ in range(len(item) // 12):  # one word in twelve differs
            copy[rng.randrange(len(copy))] = "other"
        planted[len(texts)] = k
        texts.append(" ".join(draw(40) + copy + draw(40)).upper())
    clean = len(texts)
    texts += [" ".join(draw(300)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*((k, " ".join(t)) for k, t in enumerate(items)), (900, None), (901, "too short"), (None, " ".join(items[0]))],
                                      "item_id long, text string")
    found = {r.doc_id: r.leaks for r in decontaminate.with_leaks(docs, benchmark).collect()}
    hits = [i for i, k in planted.items() if any(x.item_id == k and abs(x.first_word - 40) <= 3 for x in found[i])]
    assert len(hits) >= 0.95 * len(planted)
    assert all(not found[i] for i in [0, 1, 2, *range(clean, len(texts))])
    assert decontaminate.with_leaks(docs, benchmark.limit(0)).filter(F.size("leaks") > 0).count() == 0


def test_copies_with_all_edits_allowed_are_found():
    rng = random.Random(7)
    items = [[f"w{rng.randrange(3000)}" for _ in range(rng.randint(15, 59))] for _ in range(300)]
    index = decontaminate.index_items(list(range(len(items))), [" ".join(x) for x in items])
    hits = 0
    for k, item in enumerate(items):
        copy = list(item)
        for at in rng.sample(range(len(item)), len(item) // 5):
            copy[at] = f"other{at}"
        text = " ".join([*(f"before{i}" for i in range(30)), *copy, *(f"after{i}" for i in range(30))])
        words = next(decontaminate.hash_words([text.encode()])).hashes
        hits += any(n == k for n, *_ in decontaminate.find_items(index, words))
    print("found", hits, "of", len(items))
    assert hits >= 0.97 * len(items)


def test_short_items_are_found_unchanged(spark):
    docs = spark.createDataFrame([(0, "So: who wrote Hamlet? Who wrote"), (1, "Hamlet, who wrote it"), (2, "yes"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Who wrote Hamlet?"), (8, "Yes."), (9, "yes"), (10, "...")], "item_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.leaks] for r in decontaminate.with_leaks(docs, benchmark).collect()}
    assert found == {0: [(7, 1, 3, 0)], 1: [], 2: [(8, 0, 0, 0), (9, 0, 0, 0)], 3: []}


def test_closest_place_is_the_edit_distance():
    text = np.array([9, 1, 2, 3, 4, 9, 9])
    assert decontaminate.closest_place(np.array([1, 2, 3, 4]), text) == (0, 5)
    assert decontaminate.closest_place(np.array([1, 2, 7, 3, 4]), text) == (1, 5)
    assert decontaminate.closest_place(np.array([1, 3, 4]), text)[0] == 1


def test_leaks_do_not_depend_on_neighbours(spark, monkeypatch):
    item = [f"w{k}" for k in range(30)]
    # A made-up item cut between two documents, and whole ones after its beginning.
    texts = [" ".join(["start", *item[:3]]), " ".join([*item[3:], "end"]), " ".join(item[:3]), " ".join(item), " ".join(item[:20]), " ".join(item[20:]), "", " ".join(item[:26])]

    def found(rows, benchmark):
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        return {r.doc_id: sorted(map(tuple, r.leaks)) for r in decontaminate.with_leaks(docs, benchmark).collect()}

    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "yes"), (3, " ".join(reversed(item)))], "item_id long, text string")
    together = found(list(enumerate(texts)), benchmark)
    assert together == {k: v for i, t in enumerate(texts) for k, v in found([(i, t)], benchmark).items()}
    words = {f"w{k}": k for k in range(30)} | {"start": 98, "end": 99}
    for i, text in enumerate(texts):
        own = np.array([words[w] for w in text.split()], np.int64)
        edits = decontaminate.closest_place(np.arange(30), own)[0] if len(own) else 30
        assert [x[3] for x in together[i] if x[0] == 1] == ([edits] if edits <= 6 else [])
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", 1)  # one item a pass
    assert found(list(enumerate(texts)), benchmark) == together
