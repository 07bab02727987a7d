"""Similarity reports: characteristic terms, near-duplicate papers, chunk neighbours and topics.

Text similarity works on current papers; vector similarity on stored chunk
vectors (one current row per chunk, parsed, non-zero).  Each report keeps
the heavy work in partitioned joins and tiles; only bounded state (centroids,
a calibration sample's answers, single numbers) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import vectors as V
from strata.operators import textsim
from strata.operators.current import latest_chunks, latest_papers
from strata.operators.graph import connected_components
from strata.operators.vectors_knn import ivf_topk, spherical_kmeans, tiled_topk
from strata.plans.sql_common import CURRENT_PAPERS_CTE, WORDS_RE_SQL
from strata.session import work_dir
from strata.sources.lake import Lake

SEP = "\u0001"
COPY_PARTS = 16


def _current(spark: SparkSession, lake_dir: str) -> DataFrame:
    return latest_papers(Lake(spark, lake_dir).table("papers"))


def paper_terms(papers: DataFrame) -> DataFrame:
    """(paper_id, term, tf) of current papers."""
    t = papers.select("paper_id", F.explode(textsim.terms("full_text")).alias("term"))
    return t.groupBy("paper_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_top_terms(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms of each current paper with the highest tf * ln(N / df)."""
    tf = paper_terms(_current(spark, lake_dir)).persist()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n = tf.select("paper_id").distinct().count()
    scored = tf.join(df, "term").withColumn("score", F.col("tf") * F.log(F.lit(float(n)) / F.col("df")))
    w = Window.partitionBy("paper_id").orderBy(F.col("score").desc(), "term")
    top = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("paper_id", F.col("rank").cast("int"), "term", F.col("tf").cast("bigint"),
                      F.col("df").cast("bigint"), "score")


TERMS_CTE = f"""{CURRENT_PAPERS_CTE},
terms AS (
  SELECT paper_id, unnest(list_filter(list_transform(regexp_extract_all(coalesce(full_text, ''), '{WORDS_RE_SQL}'),
           lambda w: regexp_replace(lower(w), '^[^\\pL\\pN]+|[^\\pL\\pN]+$', '', 'g')), lambda w: w <> '')) AS term
  FROM current_papers),
tf AS (SELECT paper_id, term, count(*) AS tf FROM terms GROUP BY paper_id, term)
"""

TFIDF_TOP_TERMS_SQL = f"""
WITH {TERMS_CTE},
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT paper_id) AS n FROM tf),
s AS (SELECT paper_id, term, tf, df, tf * ln(n / df) AS score FROM tf JOIN df USING (term), n),
r AS (SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY score DESC, term) AS rank FROM s)
SELECT paper_id, CAST(rank AS INTEGER) AS rank, term, tf, df, score FROM r WHERE rank <= 10
"""


def vocabulary_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Corpus vocabulary of the current papers: documents, occurrences and smallest paper id per term."""
    tf = paper_terms(_current(spark, lake_dir))
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("documents"), F.sum("tf").cast("bigint").alias("occurrences"),
                                   F.min("paper_id").alias("first_paper"))


VOCABULARY_STATS_SQL = f"""
WITH {TERMS_CTE}
SELECT term, count(*) AS documents, CAST(sum(tf) AS BIGINT) AS occurrences, min(paper_id) AS first_paper FROM tf GROUP BY term
"""


def _similar_pairs(spark: SparkSession, lake_dir: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    """(pairs of representatives with J >= threshold, paper -> representative), both materialized."""
    work_dir(spark)
    # Read several times below; the lineage is one scan and one aggregation, so a cache suffices.
    sets = textsim.shingle_sets(_current(spark, lake_dir)).persist()
    reps, members = textsim.collapse_identical(sets)
    pairs = textsim.similar_sets(reps, threshold).checkpoint()
    sets.unpersist()
    return pairs, members


def near_duplicate_papers(spark: SparkSession, lake_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current papers whose 5-word shingle sets have Jaccard >= ``threshold``.

    The reported jaccard is exact.  Papers with identical sets pair with J = 1.
    """
    pairs, members = _similar_pairs(spark, lake_dir, threshold)
    # A representative pairs with itself for the copies of its own text, each pair of which counts once.
    copied = members.filter(F.col("paper_id") != F.col("rep")).select(
        F.col("rep").alias("paper_a"), F.col("rep").alias("paper_b"), F.lit(1.0).alias("jaccard")).distinct()
    # The copies of one text meet in COPY_PARTS groups, so that no task makes all their pairs.
    ma = members.select(F.col("rep").alias("paper_a"), F.col("paper_id").alias("a"),
                        F.pmod(F.xxhash64("paper_id"), F.lit(COPY_PARTS)).alias("part"))
    mb = members.select(F.col("rep").alias("paper_b"), F.col("paper_id").alias("b"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(COPY_PARTS - 1).cast("bigint"))).alias("part"))
    both = pairs.unionByName(copied).join(ma.hint("merge"), "paper_a").join(mb.hint("merge"), ["paper_b", "part"]).filter(
        (F.col("paper_a") != F.col("paper_b")) | (F.col("a") < F.col("b")))
    return both.select(F.least("a", "b").alias("paper_a"), F.greatest("a", "b").alias("paper_b"), "jaccard")


def duplicate_paper_clusters(spark: SparkSession, lake_dir: str, threshold: float = 0.8) -> DataFrame:
    """Clusters of current papers linked by Jaccard >= ``threshold`` (or equal text), transitively."""
    pairs, members = _similar_pairs(spark, lake_dir, threshold)
    edges = pairs.select(F.col("paper_a").alias("src"), F.col("paper_b").alias("dst")).unionByName(
        members.filter(F.col("paper_id") != F.col("rep")).select(F.col("paper_id").alias("src"), F.col("rep").alias("dst")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").filter(F.col("cluster_size") >= 2).select(
        F.col("node").alias("paper_id"), F.col("component").alias("cluster_id"), "cluster_size")


def stored_unit_vectors(spark: SparkSession, lake_dir: str, dim: int | None = None) -> DataFrame:
    """Current chunk vectors that parse, scaled to unit length: id, paper_id, chunk_index, dim, v."""
    cur = latest_chunks(Lake(spark, lake_dir).table("chunks"))
    v = cur.select("paper_id", "chunk_index", "chunk_id", V.parse_vector("vector_string").alias("e"))
    v = v.filter(F.col("e").isNotNull() & (V.norm("e") > 0)).select(
        F.concat_ws(SEP, "paper_id", F.col("chunk_index").cast("string")).alias("id"), "paper_id", "chunk_index",
        "chunk_id", F.size("e").cast("int").alias("dim"), V.unit("e").alias("v"))
    return v if dim is None else v.filter(F.col("dim") == dim)


def _split_id(c: str, prefix: str) -> list:
    parts = F.split(F.col(c), SEP, 2)
    return [parts[0].alias(f"{prefix}paper_id"), parts[1].cast("int").alias(f"{prefix}chunk_index")]


def ann_chunk_neighbors(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """Approximately the ``k`` nearest stored chunk vectors of every stored vector (same dim)."""
    vecs = stored_unit_vectors(spark, lake_dir).select("id", "dim", "v").checkpoint()
    nn = ivf_topk(vecs, k=k)
    return nn.select(*_split_id("qid", ""), F.col("rank").cast("int"), *_split_id("nid", "nb_"), "score")


def chunk_topic_clusters(spark: SparkSession, lake_dir: str, k: int = 8, dim: int = 64) -> DataFrame:
    """Spherical k-means of the stored ``dim``-dimensional chunk vectors into ``k`` topics."""
    vecs = stored_unit_vectors(spark, lake_dir, dim).select("id", "v").checkpoint()
    assigned, _ = spherical_kmeans(vecs, k)
    return assigned.select(*_split_id("id", ""), F.col("cluster").cast("int"), F.col("similarity").cast("double"))


def paper_neighbors(spark: SparkSession, lake_dir: str, dim: int = 64, k: int = 5) -> DataFrame:
    """For each paper, the ``k`` papers with the most similar mean chunk vector (exact)."""
    cur = latest_chunks(Lake(spark, lake_dir).table("chunks"))
    v = cur.select("paper_id", V.parse_vector("vector_string").alias("e")).filter(
        F.col("e").isNotNull() & (V.norm("e") > 0) & (F.size("e") == dim))
    comp = v.select("paper_id", F.posexplode("e").alias("j", "x")).groupBy("paper_id", "j").agg(F.avg("x").alias("m"))
    cent = comp.groupBy("paper_id").agg(F.array_sort(F.collect_list(F.struct("j", "m"))).alias("_c")).select(
        "paper_id", F.transform("_c", lambda s: s["m"]).alias("c"))
    unit = cent.filter(V.norm("c") > 0).select(F.col("paper_id").alias("id"), F.lit(dim).alias("dim"),
                                               V.unit("c").alias("v")).checkpoint()
    nn = tiled_topk(unit, unit, k)
    return nn.select(F.col("qid").alias("paper_id"), F.col("rank").cast("int"), F.col("nid").alias("neighbor"), "score")


# Every pair of current papers with Jaccard >= 0.8 over lower-cased 5-word shingles, by brute force.
NEAR_DUPLICATE_PAPERS_SQL = f"""
WITH {CURRENT_PAPERS_CTE},
w AS (SELECT paper_id, list_transform(regexp_extract_all(coalesce(full_text, ''), '{WORDS_RE_SQL}'),
                                      lambda x: lower(x)) AS w FROM current_papers),
s AS (SELECT paper_id, list_distinct(list_transform(range(0, len(w) - 4),
                                                    lambda i: array_to_string(w[i + 1:i + 5], ' '))) AS sh
      FROM w WHERE len(w) >= 5),
p AS (SELECT a.paper_id AS paper_a, b.paper_id AS paper_b, len(list_intersect(a.sh, b.sh)) AS i,
             len(a.sh) AS na, len(b.sh) AS nb
      FROM s a JOIN s b ON a.paper_id < b.paper_id)
SELECT paper_a, paper_b, i / (na + nb - i) AS jaccard FROM p WHERE i / (na + nb - i) >= 0.8
"""
