"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The honorific in a passenger name: the first run of ASCII letters that is
# directly followed by a full stop ("Doe, Mr. Al" gives "Mr").
TITLE_PATTERN = r"([A-Za-z]+)\."


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def known(c: str | Column) -> Column:
    """True where a numeric value is present: neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_missing(c: str | Column, floating: bool) -> Column:
    """True where a value is missing; for floating columns NaN is missing too."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def clean_lower(c: str | Column) -> Column:
    """Trimmed and lower-cased text (' Male' gives 'male')."""
    return F.lower(F.trim(_col(c)))


def clean_upper(c: str | Column) -> Column:
    """Trimmed and upper-cased text ('s ' gives 'S')."""
    return F.upper(F.trim(_col(c)))


def truncate_int(c: str | Column) -> Column:
    """Integer part toward zero; NULL and NaN give NULL."""
    return nan_to_null(c).cast("int")


def portable_hash(text: str, key: str | Column) -> Column:
    """Repeatable pseudo-random integer in [0, 2^32) for a text and a key.

    The value is the first eight hex digits of md5(text || ':' || key), which
    any engine with md5 can reproduce, so randomised fills stay testable.
    """
    digest = F.md5(F.concat(F.lit(f"{text}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def right_closed_code(c: str | Column, edges: Sequence[float]) -> Column:
    """Ordinal code from sorted thresholds, right-closed and open at both ends.

    A value equal to an edge belongs to the lower bin: with edges e0 < e1 the
    codes are 0 for x <= e0, 1 for e0 < x <= e1 and 2 for x > e1. A missing
    value (NULL or NaN) gets NULL; there is deliberately no ``otherwise`` so it
    can never fall into the top bin.
    """
    x = nan_to_null(c)
    expr = None
    for i, e in enumerate(edges):
        cond = x <= F.lit(float(e))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    top = x > F.lit(float(edges[-1]))
    return expr.when(top, F.lit(len(edges)))


def title_token(c: str | Column) -> Column:
    """Raw title of a name; empty string when there is none, NULL for NULL."""
    return F.regexp_extract(_col(c), TITLE_PATTERN, 1)
