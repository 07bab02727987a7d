"""From raw documents to a tokenized training corpus.

Each stage works on what the one before it kept and is written before the next
one reads it, so that a lost executor repeats part of one stage only.  Toxic
documents go first, then exact and near copies, then documents that hold
benchmark items; the rest is tokenized.

A null text counts as an empty one, and of all empty texts one document stays.
Of rows with one id and equal texts one stays; a document without an id stays
unless its text is toxic, leaked or a copy.  An empty table gives an empty
corpus.  Further columns pass unchanged, whatever their names, up to the last stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, exact_dedup, simhash, toxicity
from strata.session import run_dir


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps; it sees ids and texts, so that no column is mistaken for one of its own."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))
    return judge(packed).select(*[F.col(f"_others.`{c}`") if c in others else c for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language, by a model fitted on the labelled ones."""
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _kept(docs, lambda d: toxicity.with_severity(d, model).filter(~F.col("toxic")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _kept(docs, lambda d: exact_dedup.exact_duplicates(d).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; documents without an id stay."""
    dropped = simhash.near_duplicates(docs.select("doc_id", "text")).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; an item of a few words may stand in any text and drops none."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")

    def long(leak: Column) -> Column:
        return (leak["edits"] > 0) | (leak["last_word"] - leak["first_word"] + 1 >= decontaminate.LEAST_WORDS)

    return _kept(docs, lambda d: decontaminate.with_leaks(d, benchmark).filter(~F.exists("leaks", long)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    vocabulary = bpe.read_vocabulary()
    encoded = bpe.encode(docs, vocabulary).withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
    return encoded.select("doc_id", "lang", "source", F.expr("length(ids) div 4").alias("n_tokens"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the session's shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
