"""Tokenizers and shingles as built-in Spark expressions (no Python UDFs).

Token rules:

* Line tokens: one trailing carriage return is removed, then the line is split at every single
  space (U+0020).  Adjacent, leading and trailing spaces yield empty tokens and an empty line
  yields one empty token.  Tabs do not split; case, punctuation and Unicode are kept.
* Document tokens: one trailing line terminator (CRLF, LF or CR) is removed, then the text is
  split at every space, CRLF, LF and CR, a CRLF counting as one separator.

Shingles are the distinct runs of ``k`` consecutive Unicode code points.  They are extracted
with one regular-expression scan (a look-ahead capture per code point), which is linear in the
text length; a ``substring`` per position would be quadratic on long documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablestats.functions.names import col

# Stop words of the text exercises, matched whole and case-sensitively.
DEFAULT_STOP_WORDS = ("the", "that", "The", "a", "is", "these")


def strip_trailing_cr(line) -> Column:
    """Remove one carriage return at the very end of the string."""
    return F.regexp_replace(col(line), "\\r\\z", "")


def line_token_array(line) -> Column:
    """Array of tokens of a line: split at single spaces after dropping one trailing CR."""
    return F.split(strip_trailing_cr(line), " ", -1)


def strip_trailing_terminator(text) -> Column:
    """Remove one trailing CRLF, LF or CR."""
    return F.regexp_replace(col(text), "(?:\\r\\n|\\n|\\r)\\z", "")


def document_token_array(text) -> Column:
    """Array of tokens of a document: split at spaces and line breaks (CRLF is one break)."""
    return F.split(strip_trailing_terminator(text), "\\r\\n|[ \\r\\n]", -1)


def shingle_array(text, k: int) -> Column:
    """Distinct runs of ``k`` code points of ``text``; ``[]`` when shorter, NULL when NULL.

    The trailing ``.`` makes every match consume exactly one code point, so a match never
    restarts inside a surrogate pair.
    """
    if k < 1:
        raise ValueError("shingle length must be positive")
    pattern = "(?s)(?=(.{%d}))." % k
    return F.array_distinct(F.regexp_extract_all(col(text), F.lit(pattern), 1))


def shingle_runs(text, k: int) -> Column:
    """All runs of ``k`` code points of ``text``, repeats included (no de-duplication pass).

    For set operations that de-duplicate anyway, such as ``array_intersect`` and
    ``array_union``.
    """
    if k < 1:
        raise ValueError("shingle length must be positive")
    return F.regexp_extract_all(col(text), F.lit("(?s)(?=(.{%d}))." % k), 1)
