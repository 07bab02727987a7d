"""Byte-pair encoding and decoding of a corpus through a table of distinct words.

Spark splits the texts into words and counts them, and each frequent word is
encoded once.  That table is bounded, so every task gets it and joins the ids
back in the order of the words, without a shuffle of texts.  The rare words left
over are encoded once for each stretch of text that a task works on.  Decoding
joins the ids with the vocabulary's pieces.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.workers import prepare_workers
from strata.session import work_dir

#: Most words that the broadcast table holds, and the most characters in one.
TABLE_WORDS, WORD_CHARS = 1 << 16, 48
#: Bytes that a task splits into words at a time.
_STRETCH = 1 << 21
_SPACE = r" \t\n\r"
#: Characters that some regular-expression engines take for white space.  Next to them a text isn't split.
_UNSURE = _SPACE + r"\x0B\x0C\x1C-\x1F\x85\xA0\u1680\u180E\u2000-\u200F\u2028-\u202F\u205F-\u2064\u3000\uFEFF"
#: A word with the white space before it.  No token of a byte-level vocabulary crosses from a word into the space after it.
#: The repeated group is possessive: Java walks any other one by recursion, which a long run would overflow.
WORD = rf"[{_SPACE}]*[^{_SPACE}]+(?:(?<=[{_UNSURE}])[{_SPACE}]+[^{_SPACE}]*)*+|[{_SPACE}]+"
_IS_SPACE, _IS_UNSURE = (np.isin(np.arange(256), list(x)) for x in (b" \t\n\r", b"\x0b\x0c\x1c\x1d\x1e\x1f"))
#: In UTF-8, characters that engines may split differently: controls, white space beyond ASCII, and all but common scripts and signs.
_ODD = rb"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]|\xC2[\x80-\xA0]|[\xC9-\xCD\xD4-\xE1\xE3-\xFF]|\xE2(?!\x80[\x90-\xA7]|\x82\xAC)"
#: The byte-level split of a text before its bytes are paired.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _tokenizer(vocabulary: str):
    """The tokenizer of a vocabulary file's contents, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow array of texts, and where each text begins and the last one ends."""
    _, places, content = texts.buffers()
    bounds = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    return np.frombuffer(content or b"", np.uint8), bounds


def _binary(ends: np.ndarray, data: bytes | pa.Buffer) -> pa.Array:
    """Consecutive stretches of ``data`` that end at ``ends``, after a first 0."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


class WordEncoder:
    """Ids of words as little-endian unsigned 32-bit integers.

    Ordinary words are encoded as one text, which is cut again by the lengths of
    its pieces.  Where a vocabulary numbers its pieces in the order of their
    merges, tiktoken does that several times faster, with the same ids.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = _tokenizer(vocabulary)
        known = pieces(vocabulary)
        self.sizes = np.array([len(p) for p in known])
        special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = re.compile(b"|".join([_ODD, *map(re.escape, special)]))
        file = json.loads(vocabulary)
        ids, merges, split = file["model"]["vocab"], file["model"]["merges"], file["pre_tokenizer"] or {}
        order = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
        self.fast = None
        if usual and not file["normalizer"] and order == list(range(256, len(ids))):
            import tiktoken

            ranks = dict(zip(known[: len(ids)], range(len(ids)), strict=True))
            self.fast = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: bytes, odd: bool = False) -> np.ndarray:
        if self.fast and not odd:
            return np.array(self.fast.encode_ordinary(text.decode()), np.uint32)
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)

    def encode(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word; words are as WORD splits them, none null or empty."""
        data, bounds = _parts(words)
        if not len(words):
            return words
        size = np.diff(bounds)
        content = data[bounds[0] : bounds[-1]].tobytes()
        odd = np.zeros(len(words), np.bool_)
        odd[np.searchsorted(bounds, [bounds[0] + m.start() for m in self.odd.finditer(content)], "right") - 1] = True
        # Only a word that begins with white space and doesn't end with it stands apart from its neighbours.
        alone = odd | ~_IS_SPACE[data[bounds[:-1]]] | _IS_SPACE[data[bounds[1:] - 1]]
        together = self._ids(data[bounds[0] : bounds[-1]][np.repeat(~alone, size)].tobytes())
        ends = np.searchsorted(np.cumsum(self.sizes[together]), np.cumsum(size[~alone])) + 1
        joined = _binary(4 * np.concatenate([[0], ends]), together.tobytes())
        single = pa.array([self._ids(w.as_py(), o).tobytes() for w, o in zip(words.filter(pa.array(alone)), odd[alone].tolist(), strict=True)], pa.binary())
        return pa.concat_arrays([joined, single]).take(pa.array(np.argsort(np.argsort(alone, kind="stable"))))


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """A worker's own encoder of a vocabulary, made once."""
    return WordEncoder(vocabulary)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Where white space follows a character that is surely none: the words of WORD, in UTF-8."""
    space = _IS_SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    last, middle, first = (data[np.maximum(at - k, 0)].astype(np.int32) for k in (1, 2, 3))
    code = np.where(first >> 4 == 0xE, (first & 15) << 12 | (middle & 63) << 6 | last & 63, 0)
    unsure = _IS_UNSURE[last] | (middle == 0xC2) & ((last == 0x85) | (last == 0xA0)) | (code == 0x1680) | (code == 0x180E) | (code == 0x3000) | (code == 0xFEFF)
    unsure |= (code >= 0x2000) & (code <= 0x200F) | (code >= 0x2028) & (code <= 0x202F) | (code >= 0x205F) & (code <= 0x2064)
    return at[~unsure]


def encode_texts(texts: pa.Array, encoder: WordEncoder, table: tuple[pa.Array, pa.Array] | None = None) -> pa.Array:
    """The packed ids of each text (none null).  Of a bounded stretch at a time, each distinct word is looked up in ``table`` or else encoded once."""
    data, bounds = _parts(texts)
    at, end, written = int(bounds[0]), int(bounds[-1]), 0
    packed: list[pa.Buffer] = []
    ends = np.zeros(len(bounds), np.int64)
    while at < end:
        stop, size = at, _STRETCH
        while stop == at:  # a word may be longer than a stretch
            edge = min(at + size, end)
            inner = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, edge, "right")]
            is_start = np.zeros(edge - at + 1, np.bool_)
            is_start[0] = is_start[_word_starts(data[at:edge])] = is_start[inner - at] = True
            starts = at + np.flatnonzero(is_start)
            stop, size = int(starts[-1]), 2 * size
        words = _binary(starts, texts.buffers()[2]).dictionary_encode()
        ids = words.dictionary
        if table:
            place = pc.index_in(ids, table[0])
            rare = place.is_null()
            order = np.where(rare, len(table[1]) + np.cumsum(rare) - 1, place.fill_null(0))
            ids = pa.concat_arrays([table[1], encoder.encode(ids.filter(rare))]).take(pa.array(order))
        else:
            ids = encoder.encode(ids)
        ids = ids.take(words.indices)
        content, place = ids.buffers()[2], _parts(ids)[1]
        here = slice(np.searchsorted(bounds, at, "right"), np.searchsorted(bounds, stop, "right"))
        ends[here] = written + place[np.searchsorted(starts, bounds[here])]
        packed.append(content[: int(place[-1])])
        written, at = written + int(place[-1]), stop
    return _binary(ends, b"".join(packed))


def pieces(vocabulary: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}
    tokenizer = _tokenizer(vocabulary)
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    return [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in tokens]


def word_table(docs: DataFrame, text: str, vocabulary: str) -> tuple[pa.Array, pa.Array]:
    """The ids of the most frequent words of a corpus, TABLE_WORDS at most, each encoded once."""
    spark = docs.sparkSession
    work_dir(spark)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    # A word seen once gains nothing from a table.
    counted = words.groupBy("word").count().filter("count > 1").filter(F.length("word") <= WORD_CHARS)
    counted = counted.withColumn("rank", F.floor(4 * F.log2("count"))).checkpoint()
    least, room = 0, TABLE_WORDS
    for rank, n in sorted(((r["rank"], r["count"]) for r in counted.groupBy("rank").count().collect()), reverse=True):
        room -= n
        if room < 0:
            least = rank + 1
            break
    chosen = pa.concat_arrays(counted.filter(F.col("rank") >= least).select(F.col("word").cast("binary")).toArrow()["word"].chunks or [pa.array([], pa.binary())])
    return chosen, word_encoder(vocabulary).encode(chosen)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a byte-level BPE file of the tokenizers
    library; special tokens written in a text get their own id, and none is
    added.  Null and empty texts have no ids.  An input column named as ``into``
    is replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast((word_table(docs, text, vocabulary), vocabulary))

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, content = shared.value
        for texts in batches:
            yield encode_texts(texts, word_encoder(content), table)

    return docs.withColumn(into, ids(F.coalesce(F.col(text), F.lit(""))))


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of packed token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    known = pieces(vocabulary)

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        piece = known.__getitem__
        return pa.array([b"".join(map(piece, np.frombuffer(x.as_py() or b"", "<u4").tolist())).decode("utf-8", "replace") for x in packed], pa.string())

    return texts(ids)


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content; by default the 50k byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, lake: str) -> DataFrame:
    """For every document its number of tokens and digests of its ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    docs = spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, vocabulary).select("doc_id", "ids").withColumn("decoded", decode(F.col("ids"), vocabulary))
    return encoded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
