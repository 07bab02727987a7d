"""Leaked credentials in documents: a broad search, and a random forest that removes its false positives.

The forest looks at a candidate's length, how likely its characters follow each
other in the corpus's own words, how much of it is made of dictionary words, where the document comes from, and the words
beside it.  It learns from reviewed findings; without any, unmistakable
candidates label themselves.  Texts are only touched by built-in functions.
"""

from __future__ import annotations

from collections import Counter
from math import log

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import CONTEXT, let, matches
from strata.session import work_dir

_CHARACTER = "[A-Za-z0-9+/_=.@:-]"
#: Runs of 12 characters or more with a digit among them.
_CANDIDATE = rf"(?<!{_CHARACTER})(?=[A-Za-z+/_=.@:-]*+[0-9]){_CHARACTER}{{12,}}+"
#: Words that announce a credential, alone or by an assignment.
_NAMES = "(?i:password|passwd|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth)"
_CREDENTIAL = rf"{_NAMES}[\x22'\s:=]*$"
_ASSIGNED = rf"{_NAMES}[\x22'\s]*[:=][\x22'\s:=]*$"
#: An announced value: what the quotes hold, or else all up to a space, a quote, closing punctuation or the next name=value.
_NEXT_NAME = rf"{_NAMES}[\x22'\s]{{0,4}}[:=]"
_QUOTED = "|".join(rf"(?<=[\s:=]{q})(?:(?!{_NEXT_NAME})[^{q}\r\n])++(?={q})" for q in (r"\x22", "'"))
_UNQUOTED = rf"(?:(?!{_NEXT_NAME}|[&;,?][\w.-]{{1,40}}[:=]|[.,;)\]}}>]{{1,8}}+(?:[\s\x22']|\z))[^\s\x22'])++"
_ANNOUNCED = rf"(?<=[\x22'\s:=])(?![\x22'\s:=])(?<={_NAMES}[\x22'\s:=]{{1,20}})(?:{_QUOTED}|{_UNQUOTED})"
#: Key formats that their issuers give to nothing else, and forms that are no credentials.
_ISSUED = r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36,}$|^xox[abprs]-[A-Za-z0-9-]{10,}$|^sk_live_[A-Za-z0-9]{16,}$|^AIza[A-Za-z0-9_-]{35}$"
_HARMLESS = r"@[A-Za-z0-9-]+\.|^https?:|^[0-9.:/+-]+$|^(?:[A-Za-z]+[-_.]){2}"
_SAMPLES = r"(?i)(?:test|example|sample|fixture|mock|doc)"
#: Labelled findings that a forest is fitted on, and words in the dictionary.
MOST_FINDINGS, DICTIONARY = 20_000, 2_000
_FEATURES = ("length", "changes", "transitions", "coverage", "sample_path", "announced", "digit_share", "variety")


def dictionary(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent words of three letters or more of a corpus; one seen only once may be a secret itself."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text)), "[^a-z]+")).alias("word")).filter(F.length("word").between(3, 20))
    return [r["word"] for r in words.groupBy("word").count().filter("count > 1").orderBy(F.desc("count"), "word").limit(DICTIONARY).collect()]


#: Kinds of characters in a transition: the letters a to z from 1, digits, and all others as 0.
_DIGIT, _KINDS = 27, 28


def letter_transitions(words: list[str]) -> list[float]:
    """For each kind of character and each next one, the logarithm of how often it follows in ``words``."""
    kinds = [[0, *(ord(c) - 96 for c in word), 0] for word in words]
    seen = Counter(pair for word in kinds for pair in zip(word, word[1:]))
    total = Counter(kind for word in kinds for kind in word[:-1])
    return [log((seen[a, b] + 1) / (total[a] + _KINDS)) for a in range(_KINDS) for b in range(_KINDS)]


def _likeness(value: Column, table: Column) -> Column:
    """The mean of a value's transitions: high for text that reads like words, low for random characters."""
    code = F.transform(F.split(F.lower(value), ""), lambda c: let(F.ascii(c), lambda n: F.when(n.between(97, 122), n - 96).when(n.between(48, 57), _DIGIT).otherwise(0)))
    return let(code, lambda k: F.aggregate(
        F.transform(k, lambda x, i: F.when(i > 0, table[k[i - 1] * _KINDS + x]).otherwise(0.0)), F.lit(0.0), lambda a, x: a + x) / F.greatest(F.size(k) - 1, F.lit(1)))


def _candidates(text: Column) -> Column:
    """Long runs with a digit and all announced values, each place once, by place: start, end, value and context."""

    def after_name(m: Column) -> Column:
        """In name=value, the name is a neighbour of the value."""
        name = F.regexp_extract(m["value"], r"^([A-Za-z_.-]+[=:]+)(?=[^=:]{8})", 1)
        return let(name, lambda n: F.struct(
            (m["start"] + F.length(n)).alias("start"), m["end"].alias("end"), F.substring(m["value"], F.length(n) + 1, F.length(m["value"])).alias("value"),
            F.right(F.concat(m["before"], n), F.lit(CONTEXT)).alias("before"), m["after"].alias("after")))

    found = F.concat(F.transform(matches(text, _CANDIDATE, "[0-9]"), after_name), matches(text, _ANNOUNCED, _NAMES))
    return let(F.sort_array(found), lambda all_found: F.filter(
        all_found, lambda m, i: (i == 0) | (all_found[i - 1]["start"] != m["start"]) | (all_found[i - 1]["end"] != m["end"])))


def findings(docs: DataFrame, words: list[str], text: str = "text", key: str = "doc_id", path: str = "source") -> DataFrame:
    """Every candidate: id, start, end, value and its features.  Null texts have none; a null path is an ordinary one."""
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                        F.explode(_candidates(content)).alias("m")).select("doc_id", "path", "m.*")
    parts = F.split(F.lower("value"), "[^a-z]+")
    known = F.filter(parts, lambda w: w.isin(words)) if words else F.array().cast("array<string>")
    size = F.greatest(F.length("value"), F.lit(1))
    return found.withColumns({
        "length": F.length("value").cast("double"),
        "changes": F.regexp_count("value", F.lit("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])")) / size,
        "transitions": _likeness(F.col("value"), F.lit(letter_transitions(words))),
        "coverage": F.length(F.array_join(known, "")) / size,
        "sample_path": F.col("path").rlike(_SAMPLES).cast("double"),
        # Prose has words such as "token" too, so an assignment tells more.
        "announced": F.when(F.col("before").rlike(_ASSIGNED), 1.0).when(F.col("before").rlike(_CREDENTIAL), 0.5).otherwise(0.0),
        "digit_share": F.regexp_count("value", F.lit("[0-9]")) / size,
        "variety": F.size(F.array_distinct(F.split("value", ""))) / size,
    })


def self_labelled(found: DataFrame) -> DataFrame:
    """Findings that leave no doubt, with ``is_secret``: issued keys, announced random values and assigned literals, or addresses, numbers, names and prose."""
    value, announced = F.col("value"), F.col("announced")
    literal = (announced == 1) & F.col("before").rlike(r"[\x22']$")
    given = (announced > 0) & (F.col("coverage") < 0.3) & (F.col("length") >= 6) & ((F.col("digit_share") > 0.15) | literal)
    prose = (announced == 0.5) & value.rlike("^[A-Za-z]?[a-z]*$")
    label = F.when(value.rlike(_HARMLESS) | (F.col("coverage") > 0.6) | prose, False).when(value.rlike(_ISSUED) | given, True)
    return found.withColumn("is_secret", label).filter("is_secret IS NOT NULL")


def scan_secrets(docs: DataFrame, reviewed: DataFrame | None = None, text: str = "text", key: str = "doc_id", path: str = "source") -> DataFrame:
    """Every candidate (doc_id, start, end, value, features) with ``probability`` and ``secret`` (0.5 or more).

    ``reviewed`` has the columns that ``findings`` returns and ``is_secret``.  A
    forest needs findings of both kinds; with one kind only, all candidates get
    that kind's verdict, and without any they all count as secrets.
    """
    found = findings(docs, dictionary(docs, text), text, key, path)
    labelled = reviewed if reviewed is not None else self_labelled(found)
    # The same value in many copies is one finding.
    chosen = labelled.dropDuplicates(["value"]).orderBy(F.xxhash64("value"), "value").limit(MOST_FINDINGS)
    rows = chosen.select(*_FEATURES, F.col("is_secret").cast("double").alias("label")).checkpoint()
    kinds = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        verdict = kinds[0] if kinds else 1.0
        return found.withColumns({"probability": F.lit(verdict), "secret": F.lit(verdict == 1)})
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=24, maxDepth=6, seed=1).fit(assembler.transform(rows))
    scored = forest.transform(assembler.transform(found))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("probability")).withColumn("secret", F.col("probability") >= 0.5)


def leaked_secrets(spark: SparkSession, lake: str) -> DataFrame:
    """Every candidate in the documents with its verdict; a digest stands for the value, so that no report repeats a secret."""
    work_dir(spark)
    found = scan_secrets(spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text", "source"))
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "probability", "secret")
