"""Identifier, key and URL expressions of the lake, as built-in columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import strip_ws

# Fixed texts of the lake's layout and of the remote services it talks to.
RAW_PREFIX = "bronze/arxiv_papers/ingestion_date="
SEARCH_URL = "http://export.arxiv.org/api/query?search_query="
PDF_URL = "https://arxiv.org/pdf/"
DEFAULT_MAX_RESULTS = 3
PLACEHOLDER_TITLE = "Dynamic Processed Paper"
INGESTED = "INGESTED"
FAILED_PREFIX = "FAILED: "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paper_id_of(entry_id: Column | str) -> Column:
    """Text after the last '/abs/', minus a trailing 'v' plus digits."""
    tail = F.substring_index(strip_ws(entry_id), "/abs/", -1)
    return F.regexp_replace(tail, F.lit(r"v[0-9]+$"), F.lit(""))


def version_of(entry_id: Column | str) -> Column:
    """The digits of a trailing 'v<digits>' version as int, null if none."""
    tail = F.substring_index(strip_ws(entry_id), "/abs/", -1)
    v = F.regexp_extract(tail, r"v([0-9]+)$", 1)
    return F.when(v != "", v.try_cast("int"))


def pdf_url(paper_id: Column | str) -> Column:
    return F.concat(F.lit(PDF_URL), _col(paper_id), F.lit(".pdf"))


def storage_key(paper_id: Column | str, day: Column | str) -> Column:
    """Raw object key: bronze/arxiv_papers/ingestion_date=<yyyy-MM-dd>/<id>.pdf."""
    return F.concat(
        F.lit(RAW_PREFIX), F.date_format(_col(day), "yyyy-MM-dd"), F.lit("/"), _col(paper_id), F.lit(".pdf")
    )


def search_query(keyword: Column | str) -> Column:
    """all:"<keyword>" percent-encoded byte by byte.

    Letters, digits and ``_ . - ~ /`` stay; every other UTF-8 byte becomes
    ``%XX``.  ``url_encode`` is form encoding, so its differences are undone.
    """
    q = F.url_encode(F.concat(F.lit('all:"'), _col(keyword), F.lit('"')))
    for a, b in (("+", "%20"), ("%2F", "/"), ("%7E", "~"), ("*", "%2A")):
        q = F.replace(q, F.lit(a), F.lit(b))
    return q


def search_url(keyword: Column | str, max_results: Column | str) -> Column:
    n = F.coalesce(_col(max_results), F.lit(DEFAULT_MAX_RESULTS))
    return F.concat(F.lit(SEARCH_URL), search_query(keyword), F.lit("&max_results="), n.cast("string"))


def chunk_id(paper_id: Column | str, index: Column | str, text: Column | str) -> Column:
    """Stable chunk id: 'chk_' plus 32 hex digits of SHA-256 of id|index|text."""
    key = F.concat_ws("|", _col(paper_id), _col(index).cast("string"), _col(text))
    return F.concat(F.lit("chk_"), F.substring(F.sha2(key, 256), 1, 32))


def event_id(ts: Column | str, *parts: Column | str) -> Column:
    """'evt_<epoch seconds>_' plus a hash of ``parts``, distinct per event."""
    h = F.substring(F.sha2(F.concat_ws("|", *[_col(p).cast("string") for p in parts]), 256), 1, 16)
    return F.concat(F.lit("evt_"), F.unix_seconds(_col(ts)).cast("string"), F.lit("_"), h)
