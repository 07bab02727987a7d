"""Personal data in documents by weak supervision.

Well-formed e-mail addresses, IP addresses, card and phone numbers are always
found.  Looser candidates get votes from several labelers: their form, a list of
known names and their context.  Expectation-maximisation estimates how reliable
each labeler is from how they agree over the whole corpus, and the labels it
gives train the classifier that decides.  Texts are only touched by built-in
functions.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import apart, matches

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
_NAME = "[A-Za-z0-9._%+-]"
#: The start of a run of such characters, or the end of the match before: a match can't begin elsewhere.
_EMAIL = rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: Candidates: anything like a phone number, and addresses written out or spaced apart.
_NUMBER = r"(?:(?<![0-9A-Za-z+(.-])|\G)[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])"
_ADDRESS = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]{1,63}+"
            r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}+){1,5}+")
#: Words that say what stands next to them, and dialling codes and address endings in common use.
_CONTACT = r"(?i)(?:phone|tel|call|mobile|fax|whatsapp|sms|e-?mail|mail|contact|write|telefon|anruf|teléfono|llam|téléphone|appel)[^\p{L}]{0,6}(?:\p{L}{1,4}[^\p{L}]{1,3})?$"
_OTHER = r"(?i)(?:version|isbn|issn|doi|id|no|nr|page|price|total|order|invoice|serial|build)[^\p{L}]{0,4}$|[$€£]\s?$"
_CODES = r"^[+(]?(?:\+?1|\+?44|\+?49|\+?33|\+?34|\+?39|0)[^0-9]*[0-9]"
_ENDINGS = r"(?i)(?:com|org|net|edu|gov|io|de|fr|es|it|uk|eu)$"
_SPAN = "array<struct<kind:string,start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a card number is right."""
    digits = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def known_spans(text: Column) -> Column:
    """All well-formed personal data, by kind and then by place."""

    def size(m: Column) -> Column:
        return F.length(_digits(m["value"]))

    found = {
        "email": matches(text, _EMAIL, "@"),
        "ip": F.filter(matches(text, _IP, r"[0-9]\.[0-9]"), lambda m: m["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(matches(text, _CARD, "[0-9]"), lambda m: F.when(size(m).between(13, 19), _luhn(m["value"])).otherwise(False)),
        "phone": F.filter(matches(text, _PHONE, r"\+[0-9]"), lambda m: size(m).between(9, 15)),
    }

    def placed(kind: str) -> Column:
        return F.transform(found[kind], lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"]))

    return F.concat(*map(placed, KINDS)).cast(_SPAN)


def candidates(text: Column) -> Column:
    """Looser matches, as structs of kind and match."""

    def loose(kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m.alias("match")))

    return F.concat(loose("phone", matches(text, _NUMBER, "[0-9]")), loose("email", matches(text, _ADDRESS, r"@|[\[(]at[\])]")))


def votes(c: Column) -> list[Column]:
    """What each labeler says of a candidate: 1 personal, -1 not, 0 nothing."""
    value, before, number = c["match"]["value"], c["match"]["before"], c["kind"] == "phone"
    size = F.length(_digits(value))
    form = F.when(number, F.when(size.between(9, 15) & value.rlike(r"^\+|[\x20().-]"), 1).when(size > 15, -1)).when(value.contains("@"), 1)
    listed = F.when(F.when(number, value.rlike(_CODES)).otherwise(value.rlike(_ENDINGS)), 1).when(~number, -1)
    context = F.when(before.rlike(_CONTACT), 1).when(before.rlike(_OTHER), -1)
    dull = F.when(value.rlike(r"([0-9])\1{5}|^[0-9]+(?:\.[0-9]+)+$|^(?:19|20)[0-9]{2}[.-]"), -1)
    return [F.coalesce(v, F.lit(0)) for v in (form, listed, context, dull)]


def signs(c: Column) -> list[Column]:
    """Features of a candidate for the classifier, all with few values."""
    value, before = c["match"]["value"], c["match"]["before"]

    def yes(sign: Column) -> Column:
        return sign.cast("double")

    return [yes(c["kind"] == "email"), F.least(F.length(_digits(value)), F.lit(20)) / 20.0, F.least(F.regexp_count(value, F.lit(r"[\x20().-]")), F.lit(6)) / 6.0,
            yes(value.startswith("+")), yes(value.contains("@")), yes(before.rlike(_CONTACT)), yes(before.rlike(_OTHER)), yes(value.rlike(r"([0-9])\1{5}"))]


def labeler_beliefs(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes is personal data, by expectation-maximisation over the patterns' counts.

    It starts from the majority; a labeler's reliability is how often it gives
    each vote for personal data and for other candidates.
    """
    belief = {p: 1 / (1 + math.exp(-2 * sum(p))) for p in patterns}
    for _ in range(rounds):
        total = [1 + sum(n * (belief[p] if c else 1 - belief[p]) for p, n in patterns.items()) for c in (0, 1)]
        rate = {}
        for j in range(len(next(iter(patterns), ()))):
            for vote in (-1, 0, 1):
                for c in (0, 1):
                    said = sum(n * (belief[p] if c else 1 - belief[p]) for p, n in patterns.items() if p[j] == vote)
                    rate[j, vote, c] = (said + 1 / 3) / total[c]
        for p in patterns:
            odds = math.log(total[1] / total[0]) + sum(math.log(rate[j, v, 1] / rate[j, v, 0]) for j, v in enumerate(p))
            belief[p] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return belief


def fit_span_classifier(docs: DataFrame, text: str = "text") -> list[float] | None:
    """Weights of the features and the constant, learned from all candidates of a corpus; None if all are of one class."""
    found = docs.select(F.explode(candidates(F.coalesce(F.col(text), F.lit("")))).alias("c"))
    rows = found.select(F.array(*votes(F.col("c"))).alias("votes"), F.array(*signs(F.col("c"))).alias("signs"))
    # Votes and features have few values, so their counts stand for all candidates.
    counts = rows.groupBy("votes", "signs").count().collect()
    patterns: dict[tuple[int, ...], int] = {}
    for r in counts:
        patterns[tuple(r["votes"])] = patterns.get(tuple(r["votes"]), 0) + r["count"]
    belief = labeler_beliefs(patterns)
    examples = [(*r["signs"], label, r["count"] * abs(1 - label - belief[tuple(r["votes"])])) for r in counts for label in (0.0, 1.0)]
    if min((sum(e[-1] for e in examples if e[-2] == label) for label in (0.0, 1.0)), default=0) < 1:
        return None
    names = [f"x{k}" for k in range(len(examples[0]) - 2)]
    table = docs.sparkSession.createDataFrame(examples, [*names, "label", "weight"])
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(VectorAssembler(inputCols=names, outputCol="features").transform(table))
    return [*map(float, model.coefficients), float(model.intercept)]


def with_personal_data(docs: DataFrame, weights: list[float] | None, text: str = "text") -> DataFrame:
    """``docs`` with ``known`` (well-formed personal data) and ``likely`` (what the classifier adds), arrays of (kind, start, end).

    Null and empty texts have none.  A candidate that overlaps a known span adds
    nothing.  Input columns of these names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("known", known_spans(content))
    if weights is None:
        return out.withColumn("likely", F.array().cast(_SPAN))

    def personal(c: Column) -> Column:
        score = F.lit(weights[-1])
        for weight, sign in zip(weights, signs(c), strict=False):
            score = score + F.lit(weight) * sign
        return score >= 0

    likely = F.transform(F.filter(candidates(content), personal), lambda c: F.struct(c["kind"].alias("kind"), c["match"]["start"].alias("start"), c["match"]["end"].alias("end")))
    return out.withColumn("likely", apart(likely, F.col("known")).cast(_SPAN))


def personal_data_spans(spark: SparkSession, lake: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the well-formed spans, and all spans."""
    docs = spark.read.parquet(f"{lake}/documents.parquet").select("doc_id", "text")
    found = with_personal_data(docs, fit_span_classifier(docs)).select("doc_id", "known", "likely")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str, spans: Column) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    ordered = F.concat(*[F.array_sort(of(k, F.concat("known", "likely"))) for k in KINDS])
    counts = [F.size(of(k, F.col("known"))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(ordered).alias("spans"))
