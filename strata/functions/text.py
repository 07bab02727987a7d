"""Text column functions with Python's notion of whitespace.

The landing, extraction and chunking steps split and strip text the way
Python's ``str.split()`` and ``str.strip()`` do.  Java's ``\\s`` and Spark's
``trim`` cover far fewer characters, so the whitespace class is written out.
All functions here are built-in column expressions and stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace code points of Python's str.split()/str.strip(), as a regex
# character class body (valid in Java regex and in RE2):
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.  U+200B is not whitespace.
WS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
WORD_RE = f"[^{WS}]+"
WS_RUN_RE = f"[{WS}]+"
# The same code points as characters, for trimming.
WS_CHARS = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove whitespace from both ends, like ``str.strip()``.

    ``trim`` with an explicit character set only looks at the ends, so it
    costs nothing for the middle of a long text.
    """
    return F.trim(_col(c), F.lit(WS_CHARS))


def words(c: Column | str) -> Column:
    """Split on runs of whitespace, like ``str.split()``; null counts as empty."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD_RE), 0)


def squeeze_ws(c: Column | str) -> Column:
    """Strip the ends and turn every inner whitespace run into one space."""
    return F.regexp_replace(strip_ws(c), F.lit(WS_RUN_RE), F.lit(" "))


def simple_lower(c: Column | str) -> Column:
    """Lower case, each character by itself.

    ``lower`` alone looks at a capital sigma's neighbours and turns a dotted
    capital I into two characters.
    """
    return F.lower(F.translate(_col(c), "\u03a3\u0130", "\u03c3i"))


def normalize_keyword(c: Column | str) -> Column:
    """Search keyword key: squeezed whitespace and lower case."""
    return simple_lower(squeeze_ws(c))


def abstract_of(text: Column | str, limit: int = 200) -> Column:
    """First ``limit`` code points plus '...' when longer, else the empty string."""
    t = _col(text)
    return F.when(
        F.char_length(t) > limit, F.concat(F.substring(t, 1, limit), F.lit("..."))
    ).otherwise(F.lit(""))


def clean_title(c: Column | str) -> Column:
    """Strip the ends, then turn each newline into one space; inner runs stay."""
    return F.replace(strip_ws(c), F.lit("\n"), F.lit(" "))


def cut_cell(c: Column | str, width: int = 25) -> Column:
    """Preview cell: longer than ``width`` becomes its first width-3 chars and '...'."""
    t = _col(c)
    return F.when(
        F.char_length(t) > width, F.concat(F.substring(t, 1, width - 3), F.lit("..."))
    ).otherwise(t)
