"""Row-level operators: map, flat map, per-partition functions, filters, projections, unpivot,
route tags, rebalancing, SQL views and unions.

Most of these are one DataFrame call; they exist so that jobs read as the dataflow they are, and
so the few that need care (per-partition Python, route tags) have one tested home.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def map_rows(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Exactly one output row per input row, built from column expressions."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()])


def flat_map(df: DataFrame, array_expr: Column, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Zero or more output rows per input row: one per element of ``array_expr``."""
    return df.select(*keep, F.explode(array_expr).alias(name))


def map_partition(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                  schema: str) -> DataFrame:
    """Run ``fn`` once over each whole partition (as Arrow batches turned into pandas frames);
    it may return any number of rows."""
    return df.mapInPandas(fn, schema)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where the predicate is true (null counts as false)."""
    return df.filter(predicate)


def project(df: DataFrame, *fields: int | str, names: Sequence[str] | None = None) -> DataFrame:
    """Pick and reorder fields by position or name, optionally renaming them."""
    cols = [df.columns[f] if isinstance(f, int) else f for f in fields]
    out = df.select(*cols)
    return out.toDF(*names) if names else out


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "name",
            value: str = "value") -> DataFrame:
    """Turn the ``values`` fields into (name, value) rows, keeping ``ids``."""
    return df.unpivot(list(ids), list(values), name, value)


def nested_project(df: DataFrame, struct_col: str, fields: Mapping[str, str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Lift fields of a struct column to top-level columns, e.g. ``{'id': '@id'}``."""
    s = F.col(struct_col)
    return df.select(*keep, *[s.getField(src).alias(dst) for dst, src in fields.items()])


def split_tags(df: DataFrame, routes: Mapping[str, Column], tags: str = "routes") -> DataFrame:
    """Tag every row with the names of the routes whose predicate it meets (a row may take
    several or none)."""
    arr = F.array(*[F.when(pred, F.lit(name)) for name, pred in routes.items()])
    return df.withColumn(tags, F.filter(arr, lambda t: t.isNotNull()))


def select_route(df: DataFrame, name: str, tags: str = "routes") -> DataFrame:
    """The rows tagged with route ``name``."""
    return df.filter(F.array_contains(F.col(tags), name))


def rebalance(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly over ``partitions`` (round robin; by default the cluster's default
    parallelism) ahead of costly per-row work."""
    return df.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism)


def sql_view(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Name a table or stream so that SQL text can query it."""
    df.createOrReplaceTempView(name)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name that keeps duplicates; works for batch and streaming inputs."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
