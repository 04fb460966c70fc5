"""Parsing and rendering of integer pair lines such as ``(4,5)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# '(' a ',' b ')' with optionally signed decimal integers, after spaces are removed.
PAIR_PATTERN = r"^\(([+-]?[0-9]+),([+-]?[0-9]+)\)\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _int32_or_null(digits: Column) -> Column:
    # try_cast gives null for more than 19 digits; the range test rejects the rest.
    wide = digits.try_cast("bigint")
    return F.when(wide.between(INT32_MIN, INT32_MAX), wide.cast("int"))


def parse_pairs(df: DataFrame, line: str = "line", a: str = "a", b: str = "b", ok: str = "ok") -> DataFrame:
    """Add ``a`` and ``b`` (int) and ``ok`` (boolean): a line is accepted when, with all spaces
    removed, it reads ``(a,b)`` with both numbers in the 32-bit signed range.  Rejected lines get
    null numbers and ``ok = false``; a null line is rejected."""
    compact = F.regexp_replace(F.col(line), " ", "")
    matched = F.coalesce(compact.rlike(PAIR_PATTERN), F.lit(False))
    first = _int32_or_null(F.regexp_extract(compact, PAIR_PATTERN, 1))
    second = _int32_or_null(F.regexp_extract(compact, PAIR_PATTERN, 2))
    accepted = matched & first.isNotNull() & second.isNotNull()
    return df.withColumns(
        {
            a: F.when(accepted, first),
            b: F.when(accepted, second),
            ok: accepted,
        }
    )


def render_pair(a: Column | str, b: Column | str) -> Column:
    """``(a,b)``."""
    return F.concat(F.lit("("), F.col(a) if isinstance(a, str) else a, F.lit(","),
                    F.col(b) if isinstance(b, str) else b, F.lit(")"))


def render_nested(pair: Column, n: Column | str) -> Column:
    """``((a,b),n)``: a rendered pair and a count, as the iteration jobs print them."""
    return F.concat(F.lit("("), pair, F.lit(","), F.col(n) if isinstance(n, str) else n, F.lit(")"))
