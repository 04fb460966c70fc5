"""Tokenizers and text helpers.

Two tokenizers are offered because jobs need both:

* ``word_tokens``: lower-case the text, then keep maximal runs of ASCII letters, digits and
  underscore.  Anything else separates, so ``Café`` gives ``caf`` and ``who's`` gives ``who`` and
  ``s``; CJK and emoji vanish.
* ``whitespace_tokens``: split at every single white-space character, keeping case, punctuation and
  inner or leading empty strings but dropping trailing ones (the classic ``String.split`` rule).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word: a maximal run of ASCII lower-case letters, digits and underscore (upper-case letters
# are gone after lower-casing); every other character separates words.
WORD = r"[a-z0-9_]+"

# The six white-space characters of ``\s``: space, tab, line feed, vertical tab, form feed,
# carriage return.
WHITESPACE_CHAR = r"[ \t\n\x0B\f\r]"


def word_tokens(text: Column | str) -> Column:
    """Array of the word tokens of a text, in order (no empty tokens; null for a null text).

    Matching the words directly is the same as splitting at runs of separators and dropping
    empty pieces, and about three times faster on long texts."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def explode_words(df: DataFrame, text: str, word: str = "word", keep: list[str] | None = None) -> DataFrame:
    """One row per word token of ``df[text]``; null texts give no row."""
    keep = keep or []
    return df.select(*keep, F.explode(word_tokens(text)).alias(word))


def whitespace_tokens(text: Column | str) -> Column:
    """Array of tokens split at each white-space character, trailing empty tokens dropped.

    ``'a  b '`` gives ``['a', '', 'b']``, ``' a'`` gives ``['', 'a']``, ``''`` gives ``['']`` and
    a line of only white space gives ``[]``.
    """
    text = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(text, WHITESPACE_CHAR + r"+\z", "")
    return F.when(
        (stripped == "") & (text != ""), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, WHITESPACE_CHAR))


def explode_whitespace_tokens(df: DataFrame, text: str, word: str = "word", keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return df.select(*keep, F.explode(whitespace_tokens(text)).alias(word))


def concat_text(*parts: Column | str, sep: str | None = None) -> Column:
    """Join texts, with a separator (nulls skipped) or without one (any null gives null)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(sep, *cols) if sep is not None else F.concat(*cols)


def prefixed(text: Column | str, prefix: str) -> Column:
    """``prefix`` followed by the text; a null text stays null."""
    return F.concat(F.lit(prefix), F.col(text) if isinstance(text, str) else text)


def repeat_expand(df: DataFrame, n: str, index: str = "unit_no", marker: str = "marker",
                  letter: str = "a", keep: list[str] | None = None) -> DataFrame:
    """Each row with ``n >= 1`` becomes n rows numbered 1..n, each with ``letter`` repeated that
    many times; rows with n null, zero or negative give nothing.

    The guard matters: ``sequence(1, 0)`` would count down to ``[1, 0]``.
    """
    keep = keep or []
    units = F.when(F.col(n) >= 1, F.sequence(F.lit(1), F.col(n)))
    return (
        df.select(*keep, F.explode(units).alias(index))
        .withColumn(marker, F.repeat(F.lit(letter), F.col(index)))
    )
