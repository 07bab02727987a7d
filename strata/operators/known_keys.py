"""A Bloom filter kept as a table, for telling new keys from known ones without reading all known ones.

Each key sets a few bits of a large bitmap, which is stored in pieces of 32,768
bits.  A key with a bit missing is new for sure; one with all its bits set is
looked up exactly among the known keys.  New keys are far more common in a
stream, so most of a large table is never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.streaming.sinks import write_batch

#: Bits set for each key, and bits of the bitmap for each key expected: about one new key in 200 looks known.
HASHES, BITS_PER_KEY = 4, 12
_PIECE = 32_768
#: Keys that are looked up by a filter which reaches the files; more of them meet the known keys in a join.
LOOKED_UP = 1000


class KnownKeys:
    """The filter in ``path``; ``expected`` keys fill it as planned, further ones only cost more exact look-ups."""

    def __init__(self, spark: SparkSession, path: str, key: str, expected: int) -> None:
        self.spark, self.path, self.key = spark, path, key
        self.pieces = max(1, -(-expected * BITS_PER_KEY // _PIECE))

    def _bits(self, keys: DataFrame) -> DataFrame:
        """A row for each bit of each key: the key, piece and place (from 0)."""
        bit = F.pmod(F.xxhash64(self.key, "_hash"), F.lit(self.pieces * _PIECE))
        rows = keys.select(self.key, F.explode(F.sequence(F.lit(1), F.lit(HASHES))).alias("_hash"))
        return rows.select(self.key, F.floor(bit / _PIECE).alias("piece"), (bit % _PIECE).cast("int").alias("place"))

    def add(self, keys: DataFrame, batch_id: int) -> None:
        """Add keys; the same batch again replaces what it added before."""
        write_batch(self._bits(keys).groupBy("piece").agg(F.bitmap_construct_agg("place").alias("bits")), self.path, batch_id)

    def new(self, rows: DataFrame, batch_id: int, lookup: Callable[[], DataFrame]) -> DataFrame:
        """``rows`` whose key no batch before ``batch_id`` added; ``lookup`` gives the known keys for the exact check."""
        filled = self.spark.read.parquet(self.path).filter(F.col("batch_id") < batch_id).groupBy("piece").agg(F.bitmap_or_agg("bits").alias("bits"))
        keys = rows.select(self.key).filter(F.col(self.key).isNotNull()).distinct()
        maybe = self._bits(keys).join(filled, "piece").filter(_is_set("bits", "place"))
        maybe = maybe.groupBy(self.key).count().filter(F.col("count") == HASHES).select(self.key)
        some = [r[0] for r in maybe.limit(LOOKED_UP + 1).collect()]
        if not some:
            return rows
        known = lookup().select(self.key)
        known = known.filter(F.col(self.key).isin(some)) if len(some) <= LOOKED_UP else known.join(maybe, self.key, "left_semi")
        return rows.join(known.distinct(), self.key, "left_anti")


def _is_set(bits: str, place: str) -> Column:
    byte = F.conv(F.hex(F.expr(f"substring({bits}, {place} div 8 + 1, 1)")), 16, 10).cast("int")
    return F.getbit(byte, F.col(place) % 8) == 1
