"""Ordered scans over keyed rows that stay parallel when one key is hot.

A window function partitioned by key alone sends every row of a key to one task, so a key that
holds a third of the data would hold a third of the work.  These helpers split each key's rows
into ordered buckets (by time), do the scan inside every (key, bucket) in parallel, and carry
what crosses a bucket border through a small per-bucket summary that is scanned per key.  The
summary has one row per non-empty (key, bucket), so it stays small whatever the row count.

The bucket column must never decrease along the scan order (a time bucket of the first order
column does that).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import ensure_lineage_dir


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def bucketed_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                 value: str, prev: str = "prev_value", has_prev: str = "has_prev") -> DataFrame:
    """Add the previous row's ``value`` (per key, along ``order``) and whether there is one."""
    inner = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    rows = df.withColumns({
        "_rn": F.row_number().over(inner),
        "_lag": F.lag(F.struct(F.col(value).alias("v"))).over(inner),
    })
    ordering = F.struct(*_cols(order))
    summary = df.groupBy(*keys, bucket).agg(F.max_by(F.struct(F.col(value).alias("v")), ordering).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(F.col(bucket))
    summary = summary.select(*keys, bucket, F.lag("_last").over(across).alias("_prev_bucket_last"))
    out = rows.join(summary, [*keys, bucket], "left")
    carried = F.when(F.col("_rn") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_lag"))
    return (out.withColumns({prev: carried.getField("v"), has_prev: carried.isNotNull()})
            .drop("_rn", "_lag", "_prev_bucket_last"))


def bucketed_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                         value: Column, name: str) -> DataFrame:
    """Add the running total of ``value`` per key along ``order`` (this row included)."""
    inner = Window.partitionBy(*keys, bucket).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_local", F.sum(value).over(inner))
    summary = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy(F.col(bucket)).rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.select(*keys, bucket,
                             F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    return (rows.join(summary, [*keys, bucket], "left")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_local", "_offset"))


def bucketed_sessions(df: DataFrame, keys: Sequence[str], time: str, tiebreak: Sequence[str],
                      gap: int, bucket_size: int | str | None, session: str = "session_id") -> DataFrame:
    """Number the sessions of each key: rows ordered by ``time`` start a new session where the
    time since the previous row exceeds ``gap`` (rows exactly ``gap`` apart share one).

    Sessions are first found inside time buckets of ``bucket_size``; a bucket's first session
    joins the previous non-empty bucket's last one when the two are at most ``gap`` apart.  With
    ``n(b)`` local sessions and ``c(b)`` = 1 for a joined first session, bucket b's sessions are
    numbered from ``sum(n(b') for b' < b) - sum(c(b'') for b'' <= b)``.  This holds for any
    buckets that cut each key's time-ordered rows into consecutive runs, so with
    ``bucket_size=None`` range buckets are used instead of time buckets.  A column name in its place
    takes the buckets from that column; rows already partitioned by keys and bucket are not shuffled again.
    """
    if bucket_size is None:
        rows = range_buckets(df, keys, [time, *tiebreak])
    elif isinstance(bucket_size, str):
        rows = df.withColumn("_bucket", F.col(bucket_size))
    else:
        rows = df.withColumn("_bucket", F.floor(F.col(time) / F.lit(bucket_size)))
    order = [F.col(time), *_cols(tiebreak)]
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    gap_before = F.col(time) - F.lag(F.col(time)).over(inner)
    rows = rows.withColumn("_new", F.when(gap_before > gap, 1).otherwise(0))
    rows = rows.withColumn("_local", F.sum("_new").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    summary = rows.groupBy(*keys, "_bucket").agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), (F.max("_local") + 1).alias("_n"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    joined_prev = F.when(F.col("_first") - F.lag("_last").over(across) <= gap, 1).otherwise(0)
    summary = summary.withColumn("_c", joined_prev)
    upto = across.rowsBetween(Window.unboundedPreceding, 0)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, "_bucket",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.sum("_c").over(upto)).alias("_offset"))
    return (rows.join(summary, [*keys, "_bucket"], "left")
            .withColumn(session, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_new", "_local", "_offset"))


def range_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  partitions: int | None = None, name: str = "_bucket") -> DataFrame:
    """Add a bucket column from range partitioning on (keys, order): within a key the buckets
    follow the order, and a key with many rows spans many buckets even when its rows share one
    instant.

    Range bounds come from a sample, which can differ between two evaluations of an input whose
    row order is not fixed, so the assignment is checkpointed once (into the shared checkpoint
    folder) and every later use reads the same buckets.  Costs a range shuffle and a write."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ensure_lineage_dir(df.sparkSession)
    bucketed = df.repartitionByRange(n, *_cols(keys), *_cols(order)).withColumn(name, F.spark_partition_id())
    return bucketed.checkpoint(eager=True)


def bucketed_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                    value: Column, name: str) -> DataFrame:
    """Add the latest non-null ``value`` per key along ``order``, this row included: the walk behind an
    as-of join, once both sides are in one table and only one of them has the value.

    A row takes it from its own bucket, or else from the last earlier bucket that has one."""
    inner = Window.partitionBy(*keys, bucket).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    rows = df.withColumn("_value", value)
    summary = rows.groupBy(*keys, bucket).agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*_cols(order)))).alias("_newest"))
    before = Window.partitionBy(*keys).orderBy(F.col(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, bucket, F.last("_newest", ignorenulls=True).over(before).alias("_carried"))
    return (rows.withColumn("_local", F.last("_value", ignorenulls=True).over(inner))
            .join(summary, [*keys, bucket], "left")
            .withColumn(name, F.coalesce("_local", "_carried")).drop("_value", "_local", "_carried"))
