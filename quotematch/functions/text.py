"""Text rules as JVM-side column expressions.

Python's ``str.strip``/``splitlines`` and pg_trgm's trigram similarity, written
with built-in Spark functions so that they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: Unicode white space plus the ASCII
# file, group, record and unit separators.
_WS = r"[\s\x1c-\x1f]"

# Line boundaries of Python's str.splitlines(): \r\n, \n, \r, \v, \f, the
# separators \x1c-\x1e, NEL, LINE SEPARATOR and PARAGRAPH SEPARATOR.
LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """``str.strip()``: remove surrounding white space of every Unicode kind."""
    return F.regexp_replace(_col(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def py_lstrip(c) -> Column:
    return F.regexp_replace(_col(c), rf"(?U)^{_WS}+", "")


def py_rstrip(c) -> Column:
    return F.regexp_replace(_col(c), rf"(?U){_WS}+$", "")


def split_lines(c) -> Column:
    """``str.splitlines()`` of a string column, as an array of lines.

    A trailing line break ends the last line rather than starting an empty one.
    """
    s = _col(c)
    body = F.regexp_replace(s, rf"(?:{LINE_BREAK})$", "")
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK))


def trigrams(c) -> Column:
    """pg_trgm's trigram set of a string.

    Lower-case, split into runs of Unicode letters and digits, pad each run with
    two spaces before and one after, and take the distinct 3-character substrings.
    NULL in, NULL out; a string without letters or digits gives an empty array.
    """
    s = _col(c)
    words = F.regexp_extract_all(F.lower(s), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.flatten(
        F.transform(
            padded,
            lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
        )
    )
    return F.when(s.isNull(), F.lit(None).cast("array<string>")).otherwise(F.array_distinct(grams))


def trigram_similarity_of_sets(a, b) -> Column:
    """Shared / union of two trigram sets; 0 when either is empty, NULL if either is NULL."""
    a, b = _col(a), _col(b)
    return similarity_of_counts(F.size(a), F.size(b), F.size(F.array_intersect(a, b)), a.isNull() | b.isNull())


def similarity_of_counts(a: Column, b: Column, shared: Column, unknown: Column) -> Column:
    """Similarity of two sets from their sizes and the number of shared members; NULL where ``unknown``."""
    return (
        F.when(unknown, F.lit(None).cast("double"))
        .when((a == 0) | (b == 0), F.lit(0.0))
        .otherwise(shared.cast("double") / (a + b - shared).cast("double"))
    )


def trigram_similarity(a, b) -> Column:
    """pg_trgm ``similarity(a, b)`` of two string columns."""
    return trigram_similarity_of_sets(trigrams(a), trigrams(b))


def null_to_empty(c) -> Column:
    return F.coalesce(_col(c), F.lit(""))
