"""Relational tables over JDBC: typed reads split by key ranges, idempotent appends and
update-by-key that never inserts.

Connection settings always come from the caller.  Column types come from the declared schema
(``customSchema`` on reads, the DataFrame's own types on writes), never from the database's
guess.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def jdbc_scan(spark: SparkSession, url: str, query: str, schema: T.StructType,
              partition_column: str, lower: int, upper: int, partitions: int,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of a SQL query, read in ``partitions`` parallel ranges of ``partition_column``
    (each task reads one ``lower..upper`` stride; rows outside the bounds land in the first and
    last ranges, so none is lost) and typed by ``schema``."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) AS q")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", str(partitions))
              .option("customSchema", _ddl(schema)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in schema.fields])


def jdbc_insert(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append rows in parallel batches.  A retried task re-sends its rows, so the target table
    should carry a primary key on the row key (a repeated insert then fails instead of
    duplicating); ``jdbc_update`` with a staging table is the idempotent alternative."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_update(spark: SparkSession, changes: DataFrame, url: str, table: str, key: str,
                staging: str, properties: Mapping[str, str] | None = None) -> None:
    """Update rows of ``table`` by ``key`` from ``changes`` (one row per key), never inserting.

    The changes are written in parallel to a staging table (overwritten, so a retry is
    harmless), then one set-based ``UPDATE ... WHERE EXISTS`` runs inside the database."""
    writer = (changes.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", staging))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
    cols = [c for c in changes.columns if c != key]
    sets = ", ".join(f"{c} = (SELECT s.{c} FROM {staging} s WHERE s.{key} = {table}.{key})" for c in cols)
    statement = (f"UPDATE {table} SET {sets} "
                 f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{key} = {table}.{key})")
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().executeUpdate(statement)
    finally:
        conn.close()
