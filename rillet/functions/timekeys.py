"""Time keys and window keys that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_DAY = 86_400_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a UTC ``timestamp``."""
    return F.unix_micros(col_of(ts))


def tick_number(ts: Column | str, micros: int) -> Column:
    """Number of the tick of ``micros`` microseconds that holds a ``timestamp``, counted from the epoch.
    Whole ticks are divided, so no time near a border is rounded into the next tick."""
    at = epoch_micros(ts)
    return ((at - F.pmod(at, F.lit(micros))) / F.lit(micros)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a ``timestamp``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_second_key(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a ``timestamp`` in UTC: a one-second text key."""
    second = F.pmod(F.floor(epoch_micros(ts) / F.lit(1_000_000)), F.lit(86_400))
    return F.concat_ws(" ", utc_day(ts).cast("string"), F.format_string(
        "%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60))


def window_start_ms(ts_ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding an epoch-ms time."""
    t = col_of(ts_ms)
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def sliding_starts_ms(ts_ms: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window (size, slide) that holds an epoch-ms time.

    Windows start at every multiple of ``slide_ms`` and are half-open, so a time lies in
    ``ceil(size / slide)`` windows when the size is a multiple of the slide."""
    t = col_of(ts_ms)
    last = t - F.pmod(t, F.lit(slide_ms))
    n = -(-size_ms // slide_ms)
    starts = F.sequence(last - F.lit((n - 1) * slide_ms), last, F.lit(slide_ms))
    return F.filter(starts, lambda s: s + F.lit(size_ms) > t)


def bucket_key(n: Column | str, buckets: int = 10, prefix: str = "key-") -> Column:
    """``key-`` followed by n modulo ``buckets``, the remainder taking the sign of n (``-13`` gives
    ``key--3``), as a truncating ``%`` does."""
    c = col_of(n)
    return F.concat(F.lit(prefix), (c % F.lit(buckets)).cast("string"))
