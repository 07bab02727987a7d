"""Near-duplicate documents by SimHash, linked through bit-sliced comparison.

A document's fingerprint has a bit set where over half of its shingles' hashes
have it set.  Fingerprints are compared within groups that agree outside a few
bytes, so that no group can outgrow the values of those bytes.  In a group the
fingerprints lie in blocks of 64, stored as vertical bit planes: one word holds
the same bit of 64 fingerprints.  Carry-save counters add up the differing bits
of 64 pairs at once, and a block is left as soon as all its pairs are too far
apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from strata.operators.graph import connected_components
from strata.llm.workers import prepare_workers
from strata.session import work_dir

SEED = 42
#: Shingles hashed at a time, so that a very long text needs no more memory than that.
_SLICE = 1 << 16
#: For each byte value, its eight bits as eight one-byte counters in a word.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def simhash(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for lo in range(0, n, _SLICE):
        part = words[lo : min(lo + _SLICE, n) + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.frombuffer(b"".join(map(xxh64_digest, grams, repeat(SEED))), np.uint8).reshape(-1, 8)
        # One-byte counters hold up to 255 votes; then they are added up in wider ones.
        sums = np.add.reduceat(_SPREAD[hashes], np.arange(0, len(hashes), 255), axis=0)
        votes += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column of a text column (null counts as empty)."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(x.as_py(), shingle) for x in texts], pa.int64())

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def close_pairs(group: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of one group whose fingerprints differ in at most ``radius`` bits.

    ``group`` numbers the groups and is sorted.  The bit planes of a block of 64
    fingerprints are compared with one fingerprint at a time, for all
    fingerprints at once.
    """
    n = len(prints)
    last = np.searchsorted(group, group, side="right")  # end of each row's group
    blocks = -(-n // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(blocks, 64, 8), axis=2, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view(np.uint64)[..., 0]
    full, width = np.uint64(2**64 - 1), radius.bit_length()
    at = np.flatnonzero(last - np.arange(n) > 1)
    block, left, right = at // 64, [], []
    while len(at):
        # Of the block's 64 places, those after this row and before the end of its group.
        lo = np.clip(at + 1 - block * 64, 0, 63).astype(np.uint64)
        hi = np.clip(64 - (last[at] - block * 64), 0, 63).astype(np.uint64)
        near = np.where(at + 1 >= (block + 1) * 64, np.uint64(0), (full << lo) & (full >> hi))
        row, here, fp = np.arange(len(at)), block, prints[at]
        # The counters start so high that they overflow with the first bit over the radius.
        start = (1 << width) - 1 - radius
        count = [np.full(len(at), full if start >> k & 1 else 0, np.uint64) for k in range(width)]
        for bit in range(64):
            carry = planes[bit, here] ^ (np.uint64(0) - (fp >> np.uint64(bit) & np.uint64(1)))
            for k in range(width):
                count[k], carry = count[k] ^ carry, count[k] & carry
            near = near & ~carry
            if bit % 8 == 7 and len(alive := np.flatnonzero(near)) < 0.7 * len(near):
                row, here, fp, near, count = row[alive], here[alive], fp[alive], near[alive], [c[alive] for c in count]
        i, j = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left.append(at[row[i]])
        right.append(here[i] * 64 + j)
        goes_on = last[at] > (block + 1) * 64
        at, block = at[goes_on], block[goes_on] + 1
    return np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])


def _links(radius: int):
    """Partition function: links between the ids of close fingerprints; rows come sorted by group."""

    def found(part: pa.Table) -> pa.RecordBatch:
        group = part["part"].to_numpy().astype(np.int64), part["shared"].to_numpy()
        new = np.ones(part.num_rows, np.bool_)
        new[1:] = (group[0][1:] != group[0][:-1]) | (group[1][1:] != group[1][:-1])
        ids = part["id"].to_numpy()
        a, b = close_pairs(np.cumsum(new), part["print"].to_numpy().view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(ids[a], pa.int64()), pa.array(ids[b], pa.int64())], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            rest.append(batch)
            if sum(b.num_rows for b in rest) < _SLICE:
                continue
            table = pa.Table.from_batches(rest).combine_chunks()
            # The last group may go on in the next batch.
            end = table.slice(table.num_rows - 1)
            same = pc.and_(pc.equal(table["part"], end["part"][0]), pc.equal(table["shared"], end["shared"][0]))
            cut = pc.index(same, True).as_py()
            if cut:
                yield found(table.slice(0, cut))
            rest = table.slice(cut).to_batches()
        if rest:
            yield found(pa.Table.from_batches(rest).combine_chunks())

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row (``key``, fingerprint bigint, component_id) per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    (up to 7) bits; component_id is the smallest id that links lead to, its own
    included.  Null, empty and blank texts have the fingerprint 0 and are linked
    like any others.  An empty table gives an empty result; rows with a null id
    get the component of their fingerprint, which is null if nothing else has it.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    work_dir(spark)
    prints = docs.select(F.col(key).alias("_id"), fingerprint(F.col(text), shingle).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("_id").alias("id"))
    # Two prints differ in `radius` bytes at most: with those left out, the others agree. A group so has
    # at most 256 ** radius members, however many documents there are.
    masks = [sum(0xFF << 8 * b for b in range(8) if b not in free) for free in combinations(range(8), radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    groups = distinct.filter("id IS NOT NULL").select(
        "id", "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("part", "shared"))
    links = groups.repartition("part", "shared").sortWithinPartitions("part", "shared").mapInArrow(_links(radius), "src bigint, dst bigint")
    components = connected_components(links)
    labels = distinct.join(components, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labels, "print").select(F.col("_id").alias(key), F.col("print").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, lake: str) -> DataFrame:
    """For every document its fingerprint in hexadecimal and the smallest document id near it."""
    found = near_duplicates(spark.read.parquet(f"{lake}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
