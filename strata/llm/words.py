"""Word hashes of whole Arrow batches, computed in NumPy without a Python loop over words.

A word is a maximal run of ASCII letters and digits and of non-ASCII
characters, after Unicode lower-casing.  Its 64-bit hash is a polynomial over
its UTF-8 bytes, so that hashes of word beginnings come from the same sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; it bounds the memory of a task, whatever the length of a text.
BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.cumprod(np.full(BLOCK + 1, _BASE, np.uint64)) * np.uint64(pow(_BASE, -1, 1 << 64))
_INVERSES = np.cumprod(np.full(BLOCK + 1, pow(_BASE, -1, 1 << 64), np.uint64)) * np.uint64(_BASE)
_KEEP = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


class HashedDocs(NamedTuple):
    """Consecutive texts first, first + 1, ...: their word counts and the hashes of all their words."""

    first: int
    counts: np.ndarray
    hashes: np.ndarray
    prefixes: np.ndarray


def texts_of(column: pa.Array) -> list[bytes]:
    """Lower-cased UTF-8 texts; null counts as empty."""
    return pc.utf8_lower(column.fill_null("")).cast(pa.binary()).to_pylist()


def _mix(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def _hash_block(block: bytes, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word hashes, and a row of hashes for each prefix length (in bytes)."""
    data = np.frombuffer(block.translate(_KEEP), np.uint8)
    inside = np.empty(len(data) + 2, np.bool_)
    inside[0] = inside[-1] = False
    np.not_equal(data, 0x20, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _POWERS[: len(data)], out=sums[1:])
    base, inverse = sums[start], _INVERSES[start]
    begun = [_mix((sums[np.minimum(start + n, end)] - base) * inverse + np.uint64(n)) for n in prefixes]
    return start, _mix((sums[end] - base) * inverse), np.array(begun, np.uint64).reshape(len(prefixes), len(start))


def _cuts(text: bytes) -> Iterator[bytes]:
    """A long text in blocks that end between words where there is a space."""
    lo = 0
    while len(text) - lo > BLOCK:
        hi = text.rfind(b" ", lo + 1, lo + BLOCK)
        hi = hi if hi > 0 else lo + BLOCK
        yield text[lo:hi]
        lo = hi
    yield text[lo:]


def hash_words(texts: list[bytes], prefixes: tuple[int, ...] = ()) -> Iterator[HashedDocs]:
    """Hashes of every word of every text, a bounded number of texts at a time."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and size + len(texts[last]) + 1 <= BLOCK:
            size += len(texts[last]) + 1
            last += 1
        if last == first:  # longer than a block
            parts = [_hash_block(p, prefixes)[1:] for p in _cuts(texts[first])]
            hashes, begun = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts], axis=1)
            yield HashedDocs(first, np.array([len(hashes)]), hashes, begun)
            first += 1
            continue
        start, hashes, begun = _hash_block(b" ".join(texts[first:last]), prefixes)
        ends = np.cumsum([len(t) + 1 for t in texts[first:last]])
        counts = np.diff(np.searchsorted(start, ends), prepend=0)
        yield HashedDocs(first, counts, hashes, begun)
        first = last
