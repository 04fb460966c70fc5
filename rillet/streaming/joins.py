"""Windowed joins of two live streams, each row emitted once its window is final.

The functions give the columns and rows of their batch forms in ``rillet.operators.joins``.  Both
sides carry an event-time watermark of ``delay``: an element may come that much after later ones, a
window's result leaves when the slower side's watermark has passed its end, and its state is dropped
then.  Elements that come after that are dropped too.  The last windows of a stream stay open until
later elements arrive on both sides, so a stream that pauses holds them back.

Run the results in append mode.  Rows with a null key never match and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.joins import ABSENT_TS, ABSENT_VALUE, Side
from rillet.streaming.time import DEFAULT_DELAY


def _timed(df: DataFrame, side: Side, prefix: str, delay: str) -> DataFrame:
    return (df.filter(F.col(side.key).isNotNull())
            .select(F.col(side.key).alias(f"{prefix}_key"), F.col(side.value).alias(f"{prefix}_value"),
                    F.col(side.ts).alias(f"{prefix}_ts"), F.timestamp_millis(side.ts).alias(f"{prefix}_time"))
            .withWatermark(f"{prefix}_time", delay))


def tumbling_left_join(left: DataFrame, right: DataFrame, size_ms: int, delay: str = DEFAULT_DELAY,
                       left_side: Side = Side(), right_side: Side = Side()) -> DataFrame:
    """Pairs of same-key elements in one tumbling window, as they meet, and each left element without
    a match once its window is over, with ``'null'`` and ``-1`` on the right."""
    size = f"{size_ms} milliseconds"
    l = _timed(left, left_side, "left", delay).withColumn("left_window", F.window("left_time", size))
    r = _timed(right, right_side, "right", delay).withColumn("right_window", F.window("right_time", size))
    joined = l.join(r, (F.col("left_key") == F.col("right_key")) & (F.col("left_window") == F.col("right_window")), "left")
    absent = F.col("right_key").isNull()
    return joined.select(
        F.col("left_key").alias("key"), "left_value",
        F.when(absent, ABSENT_VALUE).otherwise(F.col("right_value")).alias("right_value"), "left_ts",
        F.when(absent, F.lit(ABSENT_TS).cast("bigint")).otherwise(F.col("right_ts")).alias("right_ts"))


def interval_join(left: DataFrame, right: DataFrame, lower_ms: int, upper_ms: int, delay: str = DEFAULT_DELAY,
                  left_side: Side = Side(), right_side: Side = Side()) -> DataFrame:
    """Pairs with equal key and ``l.ts + lower <= r.ts <= l.ts + upper``.  The time range is part of the
    join condition, so Spark drops an element from its state as soon as no partner can follow."""
    if lower_ms > upper_ms:
        raise ValueError("lower bound must not exceed upper bound")
    l, r = _timed(left, left_side, "left", delay), _timed(right, right_side, "right", delay)
    joined = l.join(r, F.expr(
        f"left_key = right_key AND right_time >= left_time + INTERVAL '{lower_ms / 1000:.3f}' SECOND "
        f"AND right_time <= left_time + INTERVAL '{upper_ms / 1000:.3f}' SECOND"))
    return joined.select(F.col("left_key").alias("key"), "left_value", "right_value", "left_ts", "right_ts",
                         F.greatest("left_ts", "right_ts").alias("result_ts"))


def _both(left: DataFrame, right: DataFrame, left_side: Side, right_side: Side, delay: str) -> DataFrame:
    """The elements of both sides as one stream; each side has its own watermark, and the slower counts."""
    def one(df: DataFrame, s: Side, is_left: bool) -> DataFrame:
        return df.filter(F.col(s.key).isNotNull()).select(
            F.col(s.key).alias("key"), F.lit(is_left).alias("_left"), F.timestamp_millis(s.ts).alias("_time"),
            F.col(s.seq).alias("_seq"), F.struct(F.col(s.value).alias("v"), F.col(s.ts).alias("t")).alias("_element")
        ).withWatermark("_time", delay)
    return one(left, left_side, True).unionByName(one(right, right_side, False))


def tumbling_last_join(left: DataFrame, right: DataFrame, size_ms: int, delay: str = DEFAULT_DELAY,
                       left_side: Side = Side(), right_side: Side = Side()) -> DataFrame:
    """One row per key and tumbling window, once final, with the last element of each side (greatest
    arrival number), or ``'null'`` and ``-1`` for a side with none.  The state holds two elements for
    each open window and key."""
    def last(mine: Column) -> Column:
        return F.max_by(F.when(mine, F.col("_element")), F.when(mine, F.col("_seq")))

    g = (_both(left, right, left_side, right_side, delay)
         .groupBy("key", F.window("_time", f"{size_ms} milliseconds").alias("_window"))
         .agg(last(F.col("_left")).alias("_l"), last(~F.col("_left")).alias("_r")))

    def value(c: str) -> Column:
        return F.when(F.col(c).isNull(), ABSENT_VALUE).otherwise(F.col(c)["v"])

    def ts(c: str) -> Column:
        return F.coalesce(F.col(c)["t"], F.lit(ABSENT_TS).cast("bigint"))

    return g.select("key", value("_l").alias("left_value"), value("_r").alias("right_value"),
                    ts("_l").alias("left_ts"), ts("_r").alias("right_ts"))


def _gathered(mine: Column) -> Column:
    return F.collect_list(F.when(mine, F.col("_element")))


def window_cogroup(left: DataFrame, right: DataFrame, size_ms: int, delay: str = DEFAULT_DELAY,
                   left_side: Side = Side(), right_side: Side = Side()) -> DataFrame:
    """Both sides' values of each key and tumbling window, once it is over: sorted ascending, nulls
    first, ``[]`` for a side without elements."""
    def values(mine: Column) -> Column:
        return F.sort_array(F.transform(_gathered(mine), lambda e: e["v"]))

    return (_both(left, right, left_side, right_side, delay)
            .groupBy("key", F.window("_time", f"{size_ms} milliseconds").alias("_window"))
            .agg(values(F.col("_left")).alias("left_values"), values(~F.col("_left")).alias("right_values"))
            .select("key", F.unix_millis("_window.start").alias("window_start_ms"), "left_values", "right_values"))


def session_join(left: DataFrame, right: DataFrame, gap_ms: int, delay: str = DEFAULT_DELAY,
                 left_side: Side = Side(), right_side: Side = Side()) -> DataFrame:
    """Same-key pairs inside sessions formed over both streams: elements at most ``gap_ms`` apart share
    one, and an element between two open sessions joins them.  A session's pairs leave when it is over;
    one task holds a key's open session, so its size is what the gap bounds."""
    return (_both(left, right, left_side, right_side, delay)
            # Spark also merges sessions that only touch, so elements exactly the gap apart share one.
            .groupBy("key", F.session_window("_time", f"{gap_ms} milliseconds").alias("_session"))
            .agg(_gathered(F.col("_left")).alias("_l"), _gathered(~F.col("_left")).alias("_r"))
            .select("key", F.explode("_l").alias("_l"), "_r").select("key", "_l", F.explode("_r").alias("_r"))
            .select("key", F.col("_l.v").alias("left_value"), F.col("_r.v").alias("right_value"),
                    F.col("_l.t").alias("left_ts"), F.col("_r.t").alias("right_ts")))
