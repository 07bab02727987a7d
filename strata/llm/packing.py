"""Documents packed into training sequences of a fixed length, with as little padding as possible.

Packing needs only how many pieces have each length, so a plan for a corpus of
any size is made from one histogram.  Long pieces are rounded up within groups
of equally many pieces (linear grouping); a linear program then finds the best
configurations of these few sizes.  The pieces themselves take the places of the
rounded sizes, which leaves more room, and short pieces fill it by best fit.
Every piece finds its place by its length and its number among those of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.bpe import encode_texts, read_vocabulary, word_encoder
from strata.llm.workers import prepare_workers
from strata.session import run_dir

#: Groups of long pieces, and the shares of a sequence from which a piece may count as long.
GROUPS, LONG = 64, (1 / 2, 1 / 4, 1 / 8)
#: Most rows of the table of piece numbers that every task gets; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
_PIECES = "piece int, start bigint, length int, ids binary, part int, place bigint"


def best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fill a sequence with the greatest total value."""
    best = np.zeros(capacity + 1)
    taken: list[tuple[int, np.ndarray]] = []
    for k, size in enumerate(sizes.tolist()):
        for _ in range(capacity // size):
            more = best[: capacity + 1 - size] + values[k]
            better = more > best[size:] + 1e-12
            if not better.any():
                break
            best[size:] = np.where(better, more, best[size:])
            taken.append((k, better))
    chosen, room = np.zeros(len(sizes)), capacity
    for k, better in reversed(taken):
        size = int(sizes[k])
        if room >= size and better[room - size]:
            chosen[k] += 1
            room -= size
    return chosen


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of a few sizes and how often to use each, by column generation; rounding down leaves some pieces over."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * len(sizes)):
        values = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = best_configuration(sizes, values, capacity)
        if values @ column <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, wanted), np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    amounts = np.floor(np.linalg.solve(basis, wanted) + 1e-9).astype(np.int64)
    return [(basis[:, k].round().astype(int), int(n)) for k, n in enumerate(amounts) if n > 0]


class PackingPlan:
    """Where the pieces of each length go, as stretches of alike sequences.

    A stretch holds pieces number ``first_piece`` on of one length; ``copies``
    of them stand in each of its sequences, from ``offset`` on.
    """

    def __init__(self, counts: np.ndarray, capacity: int, long: float):
        """``counts[n]`` is the number of pieces of n tokens, from 0 to ``capacity``; above the share ``long`` of it they are grouped."""
        self.capacity, self.left, self.sequences = capacity, counts.astype(np.int64), 0
        self._placed = np.zeros(capacity + 1, np.int64)
        self._stretches: list[tuple[int, int, int, int, int]] = []
        self._open: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
        self._rooms: list[int] = []
        self._pack_long(int(capacity * long))
        for size in range(capacity, 0, -1):
            self._best_fit(size)
        table = np.array(sorted(self._stretches), np.int64).reshape(-1, 5)
        self.length, self.first_piece, self.first_sequence, self.copies, self.offset = table.T

    def _new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _put(self, size: int, first: int, count: int, copies: int, room: int) -> None:
        """``copies`` pieces into each of ``count`` sequences that have ``room`` left."""
        self._stretches.append((size, int(self._placed[size]), first, copies, self.capacity - room))
        self._placed[size] += count * copies
        self.left[size] -= count * copies

    def _keep_open(self, room: int, first: int, count: int) -> None:
        if room and count:
            if not self._open[room]:
                insort(self._rooms, room)
            self._open[room].append((first, count))

    def _pack_long(self, least: int) -> None:
        sizes = np.flatnonzero(self.left)[::-1]
        sizes = sizes[sizes > least]
        if not len(sizes):
            return
        reached = np.cumsum(self.left[sizes])
        group = (reached - 1) * GROUPS // reached[-1]
        members = [sizes[group == g].tolist() for g in np.unique(group)]
        wanted = np.array([self.left[m].sum() for m in members], float)
        for amounts, count in configurations(np.array([m[0] for m in members]), wanted, self.capacity):
            if amounts.sum() > 1:  # the last place goes to the piece that fits best
                amounts[np.flatnonzero(amounts)[-1]] -= 1
            runs = [(self._new(count), count, self.capacity)]
            for own, copies in zip(members, amounts.tolist(), strict=True):
                for _ in range(copies):
                    runs = [r for run in runs for r in self._substitute(own, *run)]
            for first, n, room in runs:
                self._keep_open(room, first, n)

    def _substitute(self, members: list[int], first: int, count: int, room: int) -> Iterator[tuple[int, int, int]]:
        """One piece of a group into each sequence, the longest pieces first."""
        for size in members:
            n = min(count, int(self.left[size]))
            if n:
                self._put(size, first, n, 1, room)
                yield first, n, room - size
                first, count = first + n, count - n
        if count:  # rounding errors only
            yield first, count, room

    def _best_fit(self, size: int) -> None:
        while left := int(self.left[size]):
            at = bisect_left(self._rooms, size)
            if at < len(self._rooms):
                room = self._rooms[at]
                first, count = self._open[room].pop()
                if not self._open[room]:
                    del self._rooms[at]
            else:
                room, count = self.capacity, -(-left // (self.capacity // size))
                first = self._new(count)
            copies = min(room // size, left)
            full = min(count, left // copies)
            self._put(size, first, full, copies, room)
            self._keep_open(room - copies * size, first, full)
            self._keep_open(room, first + full, count - full)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers (from 0 for each length)."""
        key = np.rec.fromarrays([self.length, self.first_piece])
        at = np.searchsorted(key, np.rec.fromarrays([length.astype(np.int64), number.astype(np.int64)], dtype=key.dtype), "right") - 1
        within = number - self.first_piece[at]
        return self.first_sequence[at] + within // self.copies[at], self.offset[at] + within % self.copies[at] * length


def make_plan(counts: np.ndarray, capacity: int) -> PackingPlan:
    """The plan with the fewest sequences, whichever pieces count as long for it."""
    return min((PackingPlan(counts, capacity, share) for share in LONG), key=lambda p: p.sequences)


def cut_pieces(ids: pa.Array, capacity: int, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each text's packed ids and ``end_id`` in pieces of ``capacity`` tokens, of which the first may be shorter.

    Returns the text's number, the piece's number, start and length, and the pieces' ids.
    """
    place = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1].astype(np.int64) // 4
    tokens = np.frombuffer(ids.buffers()[2] or b"", "<u4")[place[0] : place[-1]]
    tokens = np.insert(tokens, place[1:] - place[0], end_id)
    size = np.diff(place) + 1
    pieces = -(-size // capacity)
    text = np.repeat(np.arange(len(size)), pieces)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = size - (pieces - 1) * capacity
    length = np.where(piece == 0, first[text], capacity)
    start = np.where(piece == 0, 0, first[text] + (piece - 1) * capacity)
    ends = 4 * np.concatenate([[0], np.cumsum(length)])
    return text, piece, start, length, pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(tokens.tobytes())])


def pack(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token sequences of at most ``capacity``: a row for each piece of a document, with its sequence and its place there.

    Columns: ``key``, piece (from 0), start (the document's tokens before it),
    length, ids (little-endian unsigned 32-bit integers), sequence_id and offset;
    the pieces of a sequence follow each other without gaps.  ``end_id`` ends
    every document, so null and empty texts take one token.  Rows with equal or
    null keys are packed one by one; other columns are left out.  An empty table
    gives no pieces.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = docs.schema[key].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            own, piece, start, length, ids = cut_pieces(encode_texts(batch.column(1), encoder), capacity, end_id)
            order = np.argsort(length, kind="stable")
            count = np.bincount(length, minlength=capacity + 1)
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - np.repeat(np.cumsum(count) - count, count)
            place += seen[length]
            seen += count
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(own)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int32()), ids,
                 pa.array(np.full(len(own), part), pa.int32()), pa.array(place)], ["key", "piece", "start", "length", "ids", "part", "place"])

    folder = run_dir(spark, "pieces")
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts.mapInArrow(pieces, f"key {kind}, {_PIECES}").write.option("compression", "zstd").parquet(folder)
    staged = spark.read.parquet(folder)
    counted = staged.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = counted.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("parts")).collect()  # capacity rows at most
    counts = np.zeros(capacity + 1, np.int64)
    for r in histogram:
        counts[r["length"]] = r["n"]
    plan = spark.sparkContext.broadcast(make_plan(counts, capacity))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def places(length: pa.Array, number: pa.Array) -> pa.Array:
        sequence, offset = plan.value.find(length.to_numpy(), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    # A piece's number among all of its length: those of earlier parts come first.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    if sum(r["parts"] for r in histogram) <= BROADCAST_ROWS:
        numbered = F.broadcast(numbered)
    placed = staged.join(numbered, ["part", "length"]).withColumn("at", places("length", F.col("before") + F.col("place")))
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids", "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, lake: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens; a checksum stands for the ids."""
    packed = pack(spark.read.parquet(f"{lake}/documents.parquet"), read_vocabulary())
    return packed.select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
