"""Benchmark passages in training documents, found by embedding edit distance into Hamming distance.

A random walk over a text's words (the CGK embedding) repeats each word or moves
on, as a random bit of the word says.  Two texts a few edits apart fall back
into step, so their embeddings agree in most places.  Sampling a few places of
the embedding gives a locality-sensitive hash; several walks and samples make up
the recall.  Windows as long as the benchmark's items are hashed at every word of
a document, and each match is verified by its exact edit distance in words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import hash_words, texts_of
from strata.llm.workers import prepare_workers
from strata.session import run_dir

#: Edits allowed for each word of an item, so that a match is similar to 0.8 or more.
EDIT_SHARE = 0.2
#: Items with fewer words are only found without edits, as ordinary text often comes close to them.
LEAST_WORDS = 8
#: Longest window in words; longer items are looked for by several windows.
LONGEST = 64
#: Random walks, hashes taken from each, and places of the embedding that each hash samples.
WALKS, HASHES, PLACES = 4, 5, 4
#: Items that go to the executors at once; a larger benchmark takes several passes.
ITEMS_AT_ONCE = 20_000
_FILTER_BITS = 20
#: Stands for a word that no item has.
_BETWEEN = np.uint64(0x5BD1E995A3C59AC3)


class _Windows(NamedTuple):
    """Hashes of the item parts of one window length, sorted, with the item and the part's offset in it.

    ``least_known`` is how many words a window shares with its item at least, if all edits allowed fall into it.
    """

    size: int
    least_known: int
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    maybe: np.ndarray


class _Phrases(NamedTuple):
    """Hashes of the short items of one length, sorted, with their items."""

    size: int
    keys: np.ndarray
    item: np.ndarray


class ItemIndex(NamedTuple):
    ids: list[int]
    words: list[np.ndarray]
    known: np.ndarray
    windows: list[_Windows]
    phrases: list[_Phrases]


def _filter(keys: np.ndarray) -> np.ndarray:
    """A table that is true for the upper bits of every key."""
    table = np.zeros(1 << _FILTER_BITS, np.bool_)
    table[keys >> np.uint64(64 - _FILTER_BITS)] = True
    return table


def embed(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Sampled hashes of the CGK embeddings of the windows at ``starts``: a row for each walk and sample."""
    rng = np.random.default_rng(size)
    steps = size * 3 // 2
    out = []
    for _ in range(WALKS):
        bits = rng.integers(0, 2**63, steps).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        places = [set(rng.choice(steps, PLACES, replace=False).tolist()) for _ in range(HASHES)]
        salts = rng.integers(1, 2**63, HASHES).astype(np.uint64)
        hashes = [np.full(len(starts), s, np.uint64) for s in salts]
        at = starts.copy()
        for step in range(max(map(max, places)) + 1):
            word = words[at]
            for k, sampled in enumerate(places):
                if step in sampled:
                    hashes[k] = (hashes[k] ^ word) * np.uint64(0x9E3779B97F4A7C15)
                    hashes[k] ^= hashes[k] >> np.uint64(32)
            at += (word * bits[step] >> np.uint64(63)).astype(np.int64)
        out += [h * np.uint64(0xBF58476D1CE4E5B9) for h in hashes]
    return np.array(out)


def hash_phrases(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on."""
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes = (hashes ^ words[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def index_items(ids: list[int], texts: list[str | None]) -> ItemIndex | None:
    """The items' words and window hashes; None if no item has words."""
    words: list[np.ndarray] = []
    for docs in hash_words(texts_of(pa.array(texts, pa.string()))):
        words += np.split(docs.hashes, np.cumsum(docs.counts)[:-1])
    items = [(i, w) for i, w in zip(ids, words, strict=True) if len(w) and i is not None]
    if not items:
        return None
    parts: dict[int, list[tuple[int, int]]] = {}
    short: dict[int, list[int]] = {}
    for n, (_, w) in enumerate(items):
        if len(w) < LEAST_WORDS:
            short.setdefault(len(w), []).append(n)
            continue
        size = min(LONGEST, 1 << len(w).bit_length() - 1)
        parts.setdefault(size, []).extend((n, o) for o in sorted({*range(0, len(w) - size, size), len(w) - size}))
    windows = []
    for size, found in sorted(parts.items()):
        rows = [np.concatenate([items[n][1][o:], np.zeros(2 * size, np.uint64)])[: 2 * size] for n, o in found]
        keys = embed(np.concatenate(rows), np.arange(len(rows)) * 2 * size, size)
        item, offset = (np.tile(x, len(keys)) for x in np.array(found).T)
        order = np.argsort(keys.ravel(), kind="stable")
        least_known = size - int(EDIT_SHARE * max(len(items[n][1]) for n, _ in found))
        windows.append(_Windows(size, least_known, keys.ravel()[order], item[order], offset[order], _filter(keys.ravel())))
    phrases = []
    for size, numbers in sorted(short.items()):
        keys = np.concatenate([hash_phrases(items[n][1], size) for n in numbers])
        order = np.argsort(keys, kind="stable")
        phrases.append(_Phrases(size, keys[order], np.array(numbers)[order]))
    known = _filter(np.concatenate([np.zeros(0, np.uint64), *(w for _, w in items if len(w) >= LEAST_WORDS)]))
    return ItemIndex([i for i, _ in items], [w for _, w in items], known, windows, phrases)


def closest_place(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between the item and any stretch of the text, and where the first such stretch ends."""
    across = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item, 1):
        best = np.minimum(row + 1, np.concatenate([[k], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(best - across) + across
    end = int(row.argmin())
    return int(row[end]), end


def _verify(item: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int] | None:
    """(first word, last word, edits) of the item near ``start``, if it is there."""
    allowed = int(EDIT_SHARE * len(item))
    if 0 <= start and np.array_equal(words[start : start + len(item)], item):
        return start, start + len(item) - 1, 0
    lo = max(0, start - 2 * allowed)
    near = words[lo : max(0, start) + len(item) + 2 * allowed]
    if (item[:, None] == near).any(axis=1).sum() < len(item) - allowed:
        return None  # each missing word is an edit
    edits, end = closest_place(item, near)
    if edits > allowed or not end:
        return None
    _, length = closest_place(item[::-1], near[:end][::-1])
    return lo + end - length, lo + end - 1, edits


def find_items(index: ItemIndex, words: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(item number, first word, last word, edits) of every item found in a run of words."""
    known = np.concatenate([[0], np.cumsum(index.known[words >> np.uint64(64 - _FILTER_BITS)])])
    padded = np.concatenate([words, np.zeros(2 * LONGEST, np.uint64)])
    places: set[tuple[int, int]] = set()
    for size, least_known, keys, item, offset, maybe in index.windows:
        # A window without enough words of the items can't match any within the edits allowed.
        stop = np.minimum(np.arange(len(words)) + size, len(words))
        starts = np.flatnonzero(known[stop] - known[:-1] >= least_known)
        if not len(starts):
            continue
        hashes = embed(padded, starts, size)
        row, at = np.nonzero(maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        wanted = hashes[row, at]
        lo, hi = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
        for k in np.flatnonzero(hi > lo):
            places.update(zip(item[lo[k] : hi[k]].tolist(), (starts[at[k]] - offset[lo[k] : hi[k]]).tolist(), strict=True))
    found: list[tuple[int, int, int, int]] = []
    for n, start in sorted(places):
        if found and found[-1][0] == n and start <= found[-1][2]:
            continue  # inside the place found last
        if hit := _verify(index.words[n], words, start):
            found.append((n, *hit))
    for size, keys, item in index.phrases:
        hashes = hash_phrases(words, size)
        lo, hi = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, side="right")
        for at in np.flatnonzero(hi > lo).tolist():
            found += [(n, at, at + size - 1, 0) for n in item[lo[at] : hi[at]].tolist()]
    return sorted(set(found))


_LEAK = "array<struct<item_id:bigint,first_word:int,last_word:int,edits:int>>"


def leaks(text: Column, index: ItemIndex) -> Column:
    """Array column of the benchmark items in a text: item, first and last word (from 0) and word edits."""

    # More words than any match may add stand between texts, so that none reaches from one into the next.
    space = int(EDIT_SHARE * max(map(len, index.words))) + 1

    @F.arrow_udf(_LEAK)
    def found(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for docs in hash_words(texts_of(texts)):
            begins = np.cumsum(docs.counts + space) - docs.counts - space
            words = np.full(int((docs.counts + space).sum()), _BETWEEN, np.uint64)
            words[np.repeat(begins - np.cumsum(docs.counts) + docs.counts, docs.counts) + np.arange(len(docs.hashes))] = docs.hashes
            for n, first, last, edits in find_items(index, words):
                doc = int(np.searchsorted(begins, last, side="right")) - 1
                begin = int(begins[doc])
                if last < begin + docs.counts[doc]:
                    out[docs.first + doc].append({"item_id": index.ids[n], "first_word": max(0, first - begin), "last_word": last - begin, "edits": edits})
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("edits", pa.int32())]))
        return pa.array(out, kind)

    return found(text)


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items that each text holds, within the edits allowed.

    Items shorter than LEAST_WORDS words are found where they stand unchanged;
    those without words or without an id are left out.  Null and
    empty texts have no leaks; a benchmark without usable items gives empty
    arrays.  An input column named ``leaks`` is replaced.
    """
    prepare_workers(docs.sparkSession)
    items = benchmark.select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("text"))
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    out = docs.withColumn("leaks", F.array().cast(_LEAK))
    for k in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        if index := index_items([r["id"] for r in rows], [r["text"] for r in rows]):
            out = out.withColumn("leaks", F.concat("leaks", leaks(F.col(text), index)))
        if k < passes - 1:  # so that tasks hold the items of one pass at a time
            folder = run_dir(docs.sparkSession, "leaks")
            out.write.parquet(folder)
            out = docs.sparkSession.read.parquet(folder)
    return out


def benchmark_leaks(spark: SparkSession, lake: str) -> DataFrame:
    """Every benchmark item found in a document: one row for each place, with the edits between them."""
    docs = spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text")
    return with_leaks(docs, spark.read.parquet(f"{lake}/benchmark.parquet")).select("doc_id", F.inline("leaks"))
