"""Text similarity over papers: terms, shingles and an exact set-similarity join.

The similarity join finds every pair of shingle sets with Jaccard >= t without
comparing all pairs.  It uses prefix filtering (Vernica, Carey and Li,
"Efficient Parallel Set-Similarity Joins Using MapReduce", SIGMOD 2010):
order tokens globally from rarest to most common; two sets with J >= t share
a token among the first |A| - ceil(t*|A|) + 1 tokens of each.  Candidate
pairs come from papers sharing a prefix token - rare tokens, so the groups
are small - and every candidate is verified with its exact intersection.
Papers with identical shingle sets are first collapsed to one representative,
so a large group of copies never produces candidate pairs among itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import simple_lower, words
from strata.session import work_dir

SHINGLE = 5


def lower_words(text: Column | str) -> Column:
    return words(simple_lower(text))


def terms(text: Column | str) -> Column:
    """Lower-cased words with leading/trailing non-letter, non-digit characters removed."""
    trimmed = F.transform(lower_words(text), lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return F.filter(trimmed, lambda w: w != "")


def shingle_sets(papers: DataFrame, text: str = "full_text", k: int = SHINGLE) -> DataFrame:
    """One row per paper: ``tokens``, the sorted distinct 64-bit hashes of its k-word shingles, and their ``size``.

    Papers with fewer than ``k`` words have no shingles and no row.
    """
    w = papers.select("paper_id", lower_words(text).alias("_w")).filter(F.size("_w") >= k)
    # Hash the k words of each window as k separate values: no shingle strings are built.
    hashes = F.transform(F.sequence(F.lit(0), F.size("_w") - k), lambda i: F.xxhash64(*[F.col("_w")[i + j] for j in range(k)]))
    return w.select("paper_id", F.sort_array(F.array_distinct(hashes)).alias("tokens")).withColumn("size", F.size("tokens"))


def _shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that is never broadcast: Spark's size estimates miss what arrays and exploded rows hold."""
    return df.hint("merge")


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Every pair (a, b), a < b, of sets with Jaccard >= ``threshold``, with the exact value.

    ``sets`` is (paper_id, tokens, size).  Sets must be distinct (one
    representative per identical set); see ``collapse_identical``.  Prefixes and
    candidates are written to the checkpoint folder, so that each is computed
    once and the driver only ever plans a few joins at a time.
    """
    work_dir(sets.sparkSession)
    tokens = sets.select("paper_id", "size", F.explode("tokens").alias("token"))
    # A token of a single set makes no pair; such tokens come first in the order and are only counted.
    freq = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") > 1)
    own = Window.partitionBy("paper_id")
    shared = tokens.join(_shuffled(freq), "token").select(
        "token", "paper_id", "size",
        (F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("freq", "token"))).alias("at"))
    # A little less than the product, which may come out just above a whole number.
    prefix = shared.filter(F.col("at") <= F.col("size") - F.ceil(F.col("size") * F.lit(threshold) - F.lit(1e-6)) + 1).checkpoint()
    a, b = (prefix.select("token", *[F.col(c).alias(f"{c}_{x}") for c in ("paper_id", "size", "at")]) for x in "ab")

    def jaccard(common: Column) -> Column:
        return common / (F.col("size_a") + F.col("size_b") - common)

    # Common tokens up to the last one found are all in both prefixes; at most the rest of the smaller remainder follows.
    most = F.count(F.lit(1)) + F.least(F.col("size_a") - F.max("at_a"), F.col("size_b") - F.max("at_b"))
    cand = a.join(_shuffled(b), "token").filter(
        (F.col("paper_id_a") < F.col("paper_id_b"))
        & (F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= F.lit(threshold))
    ).groupBy("paper_id_a", "paper_id_b", "size_a", "size_b").agg(most.alias("most")).filter(
        jaccard(F.col("most")) >= threshold).select("paper_id_a", "paper_id_b", "size_a", "size_b").checkpoint()
    ta, tb = (sets.select(F.col("paper_id").alias(f"paper_id_{x}"), F.col("tokens").alias(f"tokens_{x}")) for x in "ab")
    both = cand.join(_shuffled(ta), "paper_id_a").join(_shuffled(tb), "paper_id_b")
    return both.select(F.col("paper_id_a").alias("paper_a"), F.col("paper_id_b").alias("paper_b"),
                       jaccard(F.size(F.array_intersect("tokens_a", "tokens_b"))).alias("jaccard")).filter(F.col("jaccard") >= threshold)


def collapse_identical(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one representative per identical set, paper_id -> representative map).

    The representative is the smallest paper_id with that set.
    """
    work_dir(sets.sparkSession)
    sig = sets.select("paper_id", F.sha2(F.array_join(F.transform("tokens", F.hex), ","), 256).alias("set_sig")).checkpoint()
    rep = sig.groupBy("set_sig").agg(F.min("paper_id").alias("rep"))
    members = sig.join(_shuffled(rep), "set_sig").select("paper_id", "rep").checkpoint()
    own = members.filter(F.col("paper_id") == F.col("rep")).select("paper_id")
    return sets.join(_shuffled(own), "paper_id", "left_semi"), members
