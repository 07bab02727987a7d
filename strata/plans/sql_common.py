"""Shared pieces of the DuckDB reference SQL that tests compare queries with.

They state, in plain SQL over the lake's tables, what a query returns.  WS is
the same whitespace class as ``strata.functions.text.WS``; RE2 understands it.
"""

from strata.functions.text import WS

WORDS_RE_SQL = f"[^{WS}]+"
STRIP_RE_SQL = f"^[{WS}]+|[{WS}]+$"

# Current paper rows: latest processed_timestamp, then greatest full_text,
# title and abstract, nulls lowest.
CURRENT_PAPERS_CTE = """
current_papers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY paper_id
      ORDER BY processed_timestamp DESC NULLS LAST, full_text DESC NULLS LAST,
               title DESC NULLS LAST, abstract DESC NULLS LAST) AS rn
    FROM papers) WHERE rn = 1)
"""

# Words of every current paper.
PAPER_WORDS_CTE = (
    CURRENT_PAPERS_CTE
    + f""",
paper_words AS (
  SELECT paper_id, title,
         regexp_extract_all(coalesce(full_text, ''), '{WORDS_RE_SQL}') AS w
  FROM current_papers)
"""
)

# 200/40 windows of the current papers with their stable ids.
PAPER_CHUNKS_CTE = (
    PAPER_WORDS_CTE
    + """,
starts AS (
  SELECT paper_id, title, w, unnest(range(0, greatest(len(w) - 40, 1), 160)) AS s
  FROM paper_words WHERE len(w) > 0),
expected_chunks AS (
  SELECT paper_id, title, CAST(s // 160 AS INTEGER) AS chunk_index,
         array_to_string(w[s + 1:s + 200], ' ') AS chunk_text,
         CAST(len(w[s + 1:s + 200]) AS INTEGER) AS n_words
  FROM starts)
"""
)

# One current row per (paper_id, chunk_index) of the chunk table.
CURRENT_CHUNKS_CTE = """
current_chunks AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY paper_id, chunk_index) AS copies,
           row_number() OVER (
             PARTITION BY paper_id, chunk_index
             ORDER BY created_at DESC NULLS LAST, chunk_id DESC NULLS LAST,
                      vector_string DESC NULLS LAST, title DESC NULLS LAST,
                      chunk_text DESC NULLS LAST) AS rn
    FROM chunks) WHERE rn = 1)
"""

# Stored vectors: current chunks whose vector_string parses field by field
# into finite doubles.
STORED_VECTORS_CTE = (
    CURRENT_CHUNKS_CTE
    + """,
vec_fields AS (
  SELECT paper_id, chunk_index, chunk_id, string_split(vector_string, ',') AS f
  FROM current_chunks WHERE vector_string IS NOT NULL AND vector_string <> ''),
stored_vectors AS (
  SELECT paper_id, chunk_index, chunk_id,
         list_transform(f, lambda x: TRY_CAST(x AS DOUBLE)) AS v, len(f) AS dim
  FROM vec_fields
  WHERE list_bool_and(list_transform(f, lambda x:
          regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(x AS DOUBLE)))))
"""
)
