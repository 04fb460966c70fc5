"""Grouped and global reductions.

Built-in aggregates are always preferred: Spark splits them into a map-side partial step and a
final step, so a hot key is first reduced inside every task and only one partial row per task
crosses the shuffle.  User functions that are associative and commutative get the same two-step
shape explicitly (``group_reduce``, ``global_apply``); whole-group Python functions
(``group_apply``) are offered, but they hold a group in one task and are kept for bounded groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per key (map-side partial sums, then a final sum)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def group_reduce(df: DataFrame, keys: Sequence[str], partial: Mapping[str, Column],
                 merge: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Pairwise reduction per group, for an associative and commutative combiner.

    ``partial`` maps each output field to its per-row value, ``merge`` maps it to the aggregate
    that combines many such values (``F.sum``, ``F.max`` ...).  Spark runs the combiner inside each
    task before the shuffle and again after it, which is correct exactly because the combiner is
    associative and commutative; no order of records is assumed.
    """
    rows = df.select(*keys, *[expr.alias(name) for name, expr in partial.items()])
    return rows.groupBy(*keys).agg(*[merge[name](F.col(name)).alias(name) for name in partial])


def group_apply(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """A whole group in, any number of rows out (pandas).  The group is held by one task."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def sorted_group_apply(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                       schema: str, partitions: int | None = None) -> DataFrame:
    """Hand each partition's groups to ``fn`` in key, then ``order`` order, as a stream of
    batches.  Rows of a key are co-located and sorted, so ``fn`` can walk a group without holding
    it in memory; a batch may end inside a group, so ``fn`` must carry its state across batches.
    A key's rows are walked by one task, so this suits walks that cannot be split; splittable
    ones (previous value, running totals, sessions) are in ``rillet.operators.scans``."""
    key_cols = [F.col(k) for k in keys]
    parts = df.repartition(partitions, *key_cols) if partitions else df.repartition(*key_cols)
    return parts.sortWithinPartitions(*key_cols, *order).mapInPandas(fn, schema)


def drop_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    """Per group in ``order``, keep a row if it is the first or its ``value`` differs from the
    previous row's (null-safe).  A window function: Spark sorts each key's rows once, in one
    task per key; for keys that may be hot, ``rillet.operators.scans.bucketed_lag`` does the
    same walk split into time buckets."""
    w = Window.partitionBy(*keys).orderBy(*order)
    marked = df.withColumns({"_prev": F.lag(F.col(value)).over(w), "_rn": F.row_number().over(w)})
    keep = (F.col("_rn") == 1) | ~F.col("_prev").eqNullSafe(F.col(value))
    return marked.filter(keep).drop("_prev", "_rn")


def combinable_reduce(df: DataFrame, keys: Sequence[str], value: Column, final: Callable[..., Column],
                      name: str) -> DataFrame:
    """Partial sums per key in each task, a final sum after the shuffle, then a final step that
    may change the type (``final(key cols..., total)``)."""
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    return totals.select(final(*[F.col(k) for k in keys], F.col("_total")).alias(name))


def group_combine(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                  schema: str) -> DataFrame:
    """Combine rows within each partition, with no shuffle; results are partial per partition."""
    return df.mapInPandas(fn, schema)


def multi_agg(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Several aggregates in one pass per group; only keys and aggregates are returned."""
    return df.groupBy(*keys).agg(*[a.alias(n) for n, a in aggs.items()])


def chained_agg(df: DataFrame, first_keys: Sequence[str], first: Mapping[str, Column],
                second_keys: Sequence[str], second: Mapping[str, Column]) -> DataFrame:
    """An aggregate of a grouped aggregate."""
    return multi_agg(multi_agg(df, first_keys, first), second_keys, second)


def extreme_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str],
               largest: bool = False) -> DataFrame:
    """Per group, the whole row that is least (or greatest) on ``order`` fields, compared left to
    right; ties on all of them resolve on nothing further, so callers list enough fields to make
    the choice unique.  ``min_by``/``max_by`` over a struct reduce map-side, so a hot group
    never reaches one task whole."""
    row = F.struct(*[F.col(f) for f in fields])
    rank = F.struct(*[F.col(f) for f in order])
    pick = F.max_by(row, rank) if largest else F.min_by(row, rank)
    # Rows whose order fields are all null never win; a keyless pick over no rows gives none.
    out = df.groupBy(*keys).agg(pick.alias("_row")).filter(F.col("_row").isNotNull())
    return out.select(*keys, *[F.col("_row").getField(f).alias(f) for f in fields if f not in keys])


def distinct_rows(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Distinct on all fields, or one row per distinct value of ``fields``."""
    return df.distinct() if not fields else df.dropDuplicates(list(fields))


def global_agg(df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    """Keyless aggregates: partial per task, then one final row."""
    return df.agg(*[a.alias(n) for n, a in aggs.items()])


def global_combine(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: str) -> DataFrame:
    """Keyless partial combine: ``fn`` reduces each partition to partial rows, no shuffle."""
    return df.mapInPandas(fn, schema)


def global_apply(df: DataFrame,
                 combine: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                 partial_schema: str,
                 finish: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """One function over all rows, made parallel: ``combine`` reduces every partition to a few
    partial rows, and only those partials meet in one final ``finish`` call.  The final task
    sees one small frame per input partition, never the rows themselves."""
    partials = df.mapInPandas(combine, partial_schema)
    return partials.groupBy(F.lit(0).alias("_all")).applyInPandas(
        lambda pdf: finish(pdf.drop(columns=["_all"], errors="ignore")), schema)


def hit_ratio_expr(predicate: Column, scale: float = 1.0) -> Column:
    """Aggregate expression: ``scale`` times the share of rows meeting ``predicate`` (null when
    there are no rows)."""
    return F.try_divide(F.count_if(predicate) * F.lit(float(scale)), F.count(F.lit(1)))


def hit_ratio(df: DataFrame, predicate: Column, scale: float = 1.0, name: str = "ratio") -> DataFrame:
    """``scale`` times the share of rows meeting ``predicate`` (one row)."""
    return df.agg(hit_ratio_expr(predicate, scale).alias(name))
