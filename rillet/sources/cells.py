"""A wide-column cell table kept as an append-only log of versioned cells.

A cell is (row key, family, qualifier) with a value and a version; the newest version wins, as
in wide-column stores.  Writers append each micro-batch's cells (already reduced to one per
cell) under the batch id, replacing that batch's folder on a replay, so writes are idempotent
upserts; readers resolve each cell to its newest version with a map-side ``max_by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]


def ensure_cell_table(spark: SparkSession, path: str, families: Sequence[str]) -> None:
    """Create the table with its column families unless it already exists."""
    spark.createDataFrame([(f,) for f in families], "family string") \
        .coalesce(1).write.mode("ignore").json(f"{path}/_families")


def to_cells(df: DataFrame, row_key: Column, family: str, qualifier: str, value: Column,
             version: Column) -> DataFrame:
    return df.select(row_key.alias("row_key"), F.lit(family).alias("family"),
                     F.lit(qualifier).alias("qualifier"), value.alias("value"),
                     version.alias("version"))


def newest_cells(cells: DataFrame) -> DataFrame:
    """One row per cell with the value of its greatest version."""
    return cells.groupBy(*CELL_KEY).agg(F.max_by("value", "version").alias("value"),
                                        F.max("version").alias("version"))


def cell_writer(path: str):
    """``foreachBatch`` writer: reduce the batch to one version per cell and store it under the
    batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        newest_cells(batch).write.mode("overwrite").parquet(f"{path}/cells/batch={batch_id}")
    return write


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    cells = spark.read.parquet(f"{path}/cells").drop("batch")
    return newest_cells(cells).select(*CELL_KEY, "value")
