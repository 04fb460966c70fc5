"""Equality joins, windowed joins and interval joins over keyed, timed elements.

Elements are rows with a key, a value and an event time in epoch milliseconds.  Every windowed
join here is an *equi-join on (key, window)*: the window start is computed as a column on each
side, so Spark plans an ordinary shuffle (or broadcast) hash/sort-merge join, a hot key is split
across its windows, and AQE can split what is still skewed.  ``tumbling_join`` (inner),
``sliding_join`` and ``time_window_join`` also accept streaming DataFrames: a stream-stream inner
join on (key, window) keeps both sides in the state store for as long as the query runs (see
``rillet.plans.elements.late_element_join`` for the watermarked form that evicts closed
windows).  The outer, last-wins, co-group, session and interval forms are batch operators.

Rows with a null key never match and are dropped first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.timekeys import sliding_starts_ms, window_start_ms
from rillet.operators.scans import bucketed_sessions

# Fill values for a side that has no element: the text 'null' and the time -1.
ABSENT_VALUE = "null"
ABSENT_TS = -1


@dataclass(frozen=True)
class Side:
    """Column names of one join input: key, value, event time (epoch ms) and arrival order."""

    key: str = "key"
    value: str = "value"
    ts: str = "ts_ms"
    seq: str = "seq"


def equi_join(left: DataFrame, right: DataFrame, on: Column | Sequence[str], how: str = "inner") -> DataFrame:
    """A plain equality join; Catalyst picks broadcast or shuffle at run time."""
    return left.join(right, on, how)


def _elements(df: DataFrame, side: Side, prefix: str, extra: Sequence[Column] = ()) -> DataFrame:
    return df.filter(F.col(side.key).isNotNull()).select(
        F.col(side.key).alias("key"),
        F.col(side.value).alias(f"{prefix}_value"),
        F.col(side.ts).alias(f"{prefix}_ts"),
        *extra,
    )


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select("key", "left_value", "right_value", "left_ts", "right_ts")


def tumbling_join(left: DataFrame, right: DataFrame, size_ms: int, how: str = "inner",
                  left_side: Side = Side(), right_side: Side = Side(),
                  stamp: str | None = None) -> DataFrame:
    """Pairs of same-key elements in the same tumbling, epoch-aligned window.

    ``how='inner'`` gives every pair.  ``how='left'`` adds each left element whose key has no
    right element in its window, with the right side filled by ``'null'`` and ``-1``; a real null
    left value stays null, because absence is read from a presence flag.  With ``stamp`` set,
    each row also carries ``window end - 1 ms`` as its result time.
    """
    l = _elements(left, left_side, "left").withColumn("_w", window_start_ms("left_ts", size_ms))
    r = (_elements(right, right_side, "right")
         .withColumn("_w", window_start_ms("right_ts", size_ms))
         .withColumn("_present", F.lit(True)))
    joined = l.join(r, ["key", "_w"], how)
    if how == "left":
        absent = F.col("_present").isNull()
        joined = joined.withColumns({
            "right_value": F.when(absent, F.lit(ABSENT_VALUE)).otherwise(F.col("right_value")),
            "right_ts": F.when(absent, F.lit(ABSENT_TS).cast("bigint")).otherwise(F.col("right_ts")),
        })
    out = _pairs(joined) if stamp is None else joined.select(
        "key", "left_value", "right_value", "left_ts", "right_ts",
        (F.col("_w") + F.lit(size_ms - 1)).alias(stamp))
    return out


def _tagged_union(left: DataFrame, right: DataFrame, left_side: Side, right_side: Side,
                  window: Callable[[Column], Column]) -> DataFrame:
    def one(df: DataFrame, s: Side, tag: str) -> DataFrame:
        return df.filter(F.col(s.key).isNotNull()).select(
            F.col(s.key).alias("key"), F.lit(tag).alias("_side"),
            F.col(s.value).alias("_value"), F.col(s.ts).alias("_ts"),
            F.col(s.seq).alias("_seq"), window(F.col(s.ts)).alias("_w"))
    return one(left, left_side, "L").unionByName(one(right, right_side, "R"))


def tumbling_last_join(left: DataFrame, right: DataFrame, size_ms: int,
                       left_side: Side = Side(), right_side: Side = Side()) -> DataFrame:
    """One row per key and tumbling window with the *last* element of each side (greatest
    arrival number), or ``'null'`` / ``-1`` for a side with none.

    The sides are tagged and unioned, and one grouped aggregate with a conditional ``max_by`` per
    side picks the survivors: partial in every task, so a hot key costs one row per task and
    window, and no pair is ever formed.
    """
    u = _tagged_union(left, right, left_side, right_side, lambda t: window_start_ms(t, size_ms))

    def last(tag: str) -> Column:
        mine = F.col("_side") == tag
        return F.max_by(F.when(mine, F.struct(F.col("_value").alias("v"), F.col("_ts").alias("t"))),
                        F.when(mine, F.col("_seq")))

    g = u.groupBy("key", "_w").agg(last("L").alias("_l"), last("R").alias("_r"))

    def value(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(ABSENT_VALUE)).otherwise(F.col(c).getField("v"))

    def ts(c: str) -> Column:
        return F.coalesce(F.col(c).getField("t"), F.lit(ABSENT_TS).cast("bigint"))

    return g.select("key", value("_l").alias("left_value"), value("_r").alias("right_value"),
                    ts("_l").alias("left_ts"), ts("_r").alias("right_ts"))


def window_cogroup(left: DataFrame, right: DataFrame, size_ms: int,
                   left_side: Side = Side(), right_side: Side = Side()) -> DataFrame:
    """Per key and tumbling window, both sides' values together: ``left_values`` and
    ``right_values`` sorted ascending (nulls first, duplicates kept; an empty side gives ``[]``).

    Values are wrapped in a struct before ``collect_list`` so that null values are kept."""
    u = _tagged_union(left, right, left_side, right_side, lambda t: window_start_ms(t, size_ms))

    def values(tag: str) -> Column:
        wrapped = F.collect_list(F.when(F.col("_side") == tag, F.struct(F.col("_value").alias("v"))))
        return F.transform(F.sort_array(wrapped, asc=True), lambda s: s.getField("v"))

    return u.groupBy("key", F.col("_w").alias("window_start_ms")).agg(
        values("L").alias("left_values"), values("R").alias("right_values"))


def cogroup_apply(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Hand both sides of every key to a pandas function; either side may be empty.  Each
    group is held by one task, so keys (with their window) should bound the group size."""
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema)


def sliding_join(left: DataFrame, right: DataFrame, size_ms: int, slide_ms: int,
                 left_side: Side = Side(), right_side: Side = Side()) -> DataFrame:
    """Same-key pairs per sliding window; a pair that shares k windows appears k times."""
    l = _elements(left, left_side, "left").withColumn(
        "_w", F.explode(sliding_starts_ms("left_ts", size_ms, slide_ms)))
    r = _elements(right, right_side, "right").withColumn(
        "_w", F.explode(sliding_starts_ms("right_ts", size_ms, slide_ms)))
    return _pairs(l.join(r, ["key", "_w"], "inner"))


def session_join(left: DataFrame, right: DataFrame, gap_ms: int,
                 left_side: Side = Side(), right_side: Side = Side(),
                 bucket_ms: int | None = 3_600_000) -> DataFrame:
    """Same-key pairs inside event-time sessions formed over *both* inputs.

    Per key, the elements of both sides ordered by time start a new session where the gap to the
    previous one exceeds ``gap_ms``; sessions holding one side only give nothing.  Session ids come
    from ``bucketed_sessions`` (hot keys stay parallel; ``bucket_ms=None`` for range buckets),
    then the sides meet in an equi-join on (key, session)."""
    u = _tagged_union(left, right, left_side, right_side, lambda t: F.lit(0))
    # Rows with equal times always share a session, so the tie-break only fixes the scan order.
    s = bucketed_sessions(u, ["key"], "_ts", ["_side", "_seq"], gap_ms, bucket_ms, "_sid")
    l = s.filter(F.col("_side") == "L").select("key", "_sid", F.col("_value").alias("left_value"),
                                               F.col("_ts").alias("left_ts"))
    r = s.filter(F.col("_side") == "R").select("key", "_sid", F.col("_value").alias("right_value"),
                                               F.col("_ts").alias("right_ts"))
    return _pairs(l.join(r, ["key", "_sid"], "inner"))


def interval_join(left: DataFrame, right: DataFrame, lower_ms: int, upper_ms: int,
                  lower_inclusive: bool = True, upper_inclusive: bool = True,
                  left_side: Side = Side(), right_side: Side = Side(),
                  bucket_ms: int | None = None) -> DataFrame:
    """Pairs with equal key and ``l.ts + lower <= r.ts <= l.ts + upper`` (each bound may be
    exclusive); ``result_ts`` is the later of the two times.

    A key-only join would compare every left and right element of a key; instead right elements
    fall in one time bucket each and a left element lists the few buckets its range touches, so
    the join is on (key, bucket) and only nearby elements are compared.  Each pair is found once,
    through the right element's only bucket.
    """
    if lower_ms > upper_ms:
        raise ValueError("lower bound must not exceed upper bound")
    width = bucket_ms or max(upper_ms - lower_ms, 1)
    l = _elements(left, left_side, "left")
    l = l.withColumn("_b", F.explode(F.sequence(
        F.floor((F.col("left_ts") + F.lit(lower_ms)) / F.lit(width)),
        F.floor((F.col("left_ts") + F.lit(upper_ms)) / F.lit(width)))))
    r = _elements(right, right_side, "right").withColumn("_b", F.floor(F.col("right_ts") / F.lit(width)))
    lo = F.col("left_ts") + F.lit(lower_ms)
    hi = F.col("left_ts") + F.lit(upper_ms)
    cond_lo = (F.col("right_ts") >= lo) if lower_inclusive else (F.col("right_ts") > lo)
    cond_hi = (F.col("right_ts") <= hi) if upper_inclusive else (F.col("right_ts") < hi)
    joined = l.join(r, ["key", "_b"], "inner").filter(cond_lo & cond_hi)
    return joined.select("key", "left_value", "right_value", "left_ts", "right_ts",
                         F.greatest("left_ts", "right_ts").alias("result_ts"))


def time_window_join(left: DataFrame, right: DataFrame, key: str, left_time: Column,
                     right_time: Column, size: str, left_cols: Sequence[Column],
                     right_cols: Sequence[Column]) -> DataFrame:
    """Same-key pairs of rows whose timestamps fall in the same tumbling window (``F.window``
    durations such as ``'100 milliseconds'`` or ``'1 day'``).  Works on streams too."""
    l = left.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.window(left_time, size).getField("start").alias("_w"), *left_cols)
    r = right.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.window(right_time, size).getField("start").alias("_w"), *right_cols)
    return l.join(r, ["_k", "_w"], "inner").withColumnRenamed("_k", key).drop("_w")
