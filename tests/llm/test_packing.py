"""Packed sequences: whole documents, full sequences, and plans compared with the least number of sequences."""

import os
import random

import numpy as np
import pytest
from strata.llm import packing
from tokenizers import Tokenizer

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")
@pytest.mark.parametrize("broadcast", [True, False])
def test_every_document_is_packed_whole(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(packing, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    texts = [None, "", " ", "same text", "same text", "é\xa0 <|endoftext|>", "long " * 20_000, *("w " * rng.randint(1, 90) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None)], "doc_id long, text string, piece string, offset int")
    vocabulary = packing.read_vocabulary(VOCABULARY)
    rows = packing.pack(docs.repartition(5), vocabulary, capacity=64).collect()
    library = Tokenizer.from_file(VOCABULARY)
    for i, text in [*enumerate(texts), (None, "no id")]:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 64 for r in own[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.01 * -(-sum(r.length for r in rows) // 64) + 1
    assert packing.pack(docs.limit(0), vocabulary).count() == 0


def fewest(counts, capacity):
    """Sequences that a full search needs; for a handful of pieces only."""
    pieces = tuple(n for n in range(capacity, 0, -1) for _ in range(counts[n]))

    def fits(left, rooms):
        if not left:
            return True
        tried = set()
        for k, room in enumerate(rooms):
            if room >= left[0] and room not in tried:
                tried.add(room)
                if fits(left[1:], [*rooms[:k], room - left[0], *rooms[k + 1 :]]):
                    return True
        return False

    n = -(-sum(pieces) // capacity)
    while not fits(pieces, [capacity] * n):
        n += 1
    return n


def test_plans_of_few_pieces_are_close_to_the_best():
    rng = random.Random(2)
    extra = 0
    for _ in range(60):
        counts = np.bincount([rng.randint(1, 20) for _ in range(rng.randint(1, 11))], minlength=21)
        extra += packing.make_plan(counts, 20).sequences - fewest(counts, 20)
    assert 0 <= extra <= 3


@pytest.mark.parametrize(("least", "most"), [(1, 2048), (300, 1100), (600, 760), (683, 683), (2048, 2048)])
def test_plans_place_each_piece_once(least, most):
    counts = np.bincount(np.random.default_rng(3).integers(least, most + 1, 50_000), minlength=2049)
    plan = packing.make_plan(counts, 2048)
    length = np.repeat(np.arange(2049), counts)
    number = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = plan.find(length, number)
    order = np.lexsort((offset, sequence))
    sequence, offset, length = sequence[order], offset[order], length[order]
    first = np.concatenate([[True], sequence[1:] != sequence[:-1]])
    assert (offset[first] == 0).all()
    assert (offset[1:] == offset[:-1] + length[:-1])[~first[1:]].all()
    assert (offset + length).max() <= 2048
    assert len(np.unique(sequence)) == plan.sequences
    if least != most:
        assert plan.sequences <= 1.015 * counts @ np.arange(2049) / 2048
