"""Licence notices in documents: phrases and identifier tags by Aho-Corasick, expressions by shunting-yard.

One automaton finds all notice phrases in a text's words in a single pass.
Where a text has an identifier tag, the expression after it is parsed and
evaluated: ``or`` takes the freer side, ``and`` the stricter one, and ``with``
leaves the licence as it is.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.workers import prepare_workers

#: Phrases that alone name a licence, and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices: other names, and sentences that only one licence has.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: How freely a text under each licence may be used: 1 with notice only, 0 not at all.
FREEDOM = {
    "cc0": 1.0, "mit": 1.0, "bsd": 1.0, "apache": 1.0, "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5,
    "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.1, "reserved": 0.0,
}
_BINDING = {"or": 1, "and": 2, "with": 3}
#: What follows a tag, up to the end of the line or the next tag.
_EXPRESSION = re.compile(r"spdx-license-identifier:((?:(?!spdx-license-identifier:)[^\r\n])*)", re.IGNORECASE)
_TOKEN = re.compile(r"\s*([()]|\w(?:[\w.:+-]*[\w+])?)")
#: Identifiers have a digit or a capital inside, unlike most words of prose.
_IDENTIFIER = re.compile("[0-9]|.[A-Z]")
_FOLD = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


class Licensing(NamedTuple):
    labels: frozenset[str]
    freedom: float


def license_label(identifier: str) -> str:
    """The label of a licence identifier: its family where that is known, else itself in lower case."""
    name = identifier.lower().rstrip("+")
    return max((x for x in FREEDOM if name == x or name.startswith(x + "-")), key=len, default=name)


def evaluate(expression: str) -> Licensing | None:
    """Licences and freedom of an expression such as ``(MIT OR GPL-2.0-only) AND BSD-3-Clause``; None if malformed."""
    output: list[Licensing] = []
    waiting: list[str] = []

    def apply() -> bool:
        operator = waiting.pop()
        if operator == "(" or len(output) < 2:
            return False
        right, left = output.pop(), output.pop()
        if operator == "with":  # an exception only adds rights
            output.append(left)
        else:
            output.append(Licensing(left.labels | right.labels, (max if operator == "or" else min)(left.freedom, right.freedom)))
        return True

    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", expression):
        word = token.lower()
        if (word in _BINDING or word == ")") == operand_next:
            return None
        if word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                if not apply():
                    return None
            if not waiting:
                return None
            waiting.pop()
        elif word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                if not apply():
                    return None
            waiting.append(word)
            operand_next = True
        else:
            label = license_label(token)
            output.append(Licensing(frozenset([label]), FREEDOM.get(label, 0.0)))
            operand_next = False
    while waiting:
        if not apply():
            return None
    return output[0] if len(output) == 1 and not operand_next else None


def evaluate_beginning(text: str) -> Licensing | None:
    """``evaluate`` of the longest expression that a text begins with; brackets left open are closed.

    Prose may go on with "and" or "or", so where more words follow, these in
    small letters only join what looks like a licence.
    """
    text = text.lstrip(" \t*/#-<>\"'`")
    tokens: list[str] = []
    at = depth = 0
    certain = None
    while found := _TOKEN.match(text, at):
        token = found[1]
        word = token.lower()
        operand_next = not tokens or tokens[-1] == "(" or tokens[-1].lower() in _BINDING
        if (word in _BINDING or word == ")") == operand_next or (word == ")" and not depth):
            break
        joined = tokens and tokens[-1].lower() in _BINDING and not tokens[-1].isupper()
        if certain is None and joined and word != "(" and license_label(token) not in FREEDOM and not _IDENTIFIER.search(token):
            certain = len(tokens)
        depth += (word == "(") - (word == ")")
        tokens.append(token)
        at = found.end()
        if token not in "()" and text[at : at + 1].strip(" \t()"):
            break  # punctuation ends the expression
    if certain is not None and _TOKEN.match(text, at):
        tokens = tokens[:certain]
    while tokens and (tokens[-1] == "(" or tokens[-1].lower() in _BINDING):
        tokens.pop()
    return evaluate(" ".join(tokens) + ")" * (tokens.count("(") - tokens.count(")")))


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (NOTICES | MORE_NOTICES | {TAG: TAG}).items():
        found.add_word(f" {phrase} ", (phrase.count(" ") + 2, len(phrase) + 2, label, phrase in NOTICES))
    found.make_automaton()
    return found


def scan(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    """Word count, places of the NOTICES and all licences of one text."""
    words = text.translate(_FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} " if words else ""
    starts: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    freedom: list[float] = []
    at = before = 0
    tagged = False
    for end, (spaces, length, label, is_base) in automaton.iter(line):
        before, at = before + line.count(" ", at, end + 1), end + 1
        if is_base:
            starts.append(before - spaces)
            base.add(label)
        tagged |= label == TAG
        if label != TAG:
            labels.add(label)
            freedom.append(FREEDOM[label])
    if tagged:
        parsed = [evaluate_beginning(e) for e in _EXPRESSION.findall(text.decode("utf-8", "replace"))]
        labels.update(*(p.labels for p in parsed if p))
        freedom += [p.freedom for p in parsed if p]
    return {
        "n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": sorted(base), "labels": sorted(labels), "score": min(freedom, default=0.0),
    }


_LICENSES = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
             "base_labels:array<string>,labels:array<string>,score:double>")


def licenses(text: Column) -> Column:
    """The licence notices of a text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of NOTICES
    alone; ``labels`` has all licences found, and ``score`` how free the
    strictest of them is (0 without any).  Null counts as empty.
    """
    kind = pa.struct([(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")]
                     + [(n, pa.list_(pa.string())) for n in ("base_labels", "labels")] + [("score", pa.float64())])

    @F.arrow_udf(_LICENSES)
    def scanned(texts: pa.Array) -> pa.Array:
        automaton = _automaton()
        return pa.array([scan(x.as_py(), automaton) for x in texts], kind)

    return scanned(F.coalesce(text, F.lit("")).cast("binary"))


def license_notices(spark: SparkSession, lake: str) -> DataFrame:
    """Licence notices of every document, with labels joined by commas."""
    prepare_workers(spark)
    docs = spark.read.parquet(f"{lake}/documents.parquet")
    found = docs.select("doc_id", licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
