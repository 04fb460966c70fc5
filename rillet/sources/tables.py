"""Named Parquet tables below a base folder, read as batch or as stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of ``<base_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the same table, a single file or a folder of part files: the file source
    takes each file once, also those added later, with the schema declared from the batch table."""
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Written as a pattern, the path may name a file; a plain path must be a folder.
    return reader.parquet(table_path(base_dir, name)[:-1] + "[t]")
