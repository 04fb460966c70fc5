"""Account table jobs: read with a declared schema, append, and apply changes by key.

The relational logic is plain DataFrame work; where the table lives is a parameter.  With a
JDBC URL the jobs use ``rillet.sources.jdbc``; without one the table is a Parquet folder (one
folder per table version), which needs no database process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.scans import bucketed_running_sum
from rillet.session import scratch_path
from rillet.sources.tables import read_table

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("password", T.IntegerType()),
])

ACCOUNT_QUERY = "SELECT id, name, password FROM {table}"

# Content of an account table filled from account_rows.
ACCOUNT_INSERT_SQL = "SELECT id, name, password FROM account_rows"



def read_accounts(spark: SparkSession, path: str, view: str = "accounts") -> DataFrame:
    """All rows of the account table, typed by the declared schema and read through SQL.  The
    table is stored as id ranges (see ``insert_accounts``), so the scan's tasks each read one
    range of ids, and an id filter skips the other ranges by their min/max statistics."""
    spark.read.schema(ACCOUNT_SCHEMA).parquet(path).createOrReplaceTempView(view)
    return spark.sql(ACCOUNT_QUERY.format(table=view))


def insert_accounts(rows: DataFrame, path: str, ranges: int | None = None) -> None:
    """Append rows in parallel, one file per range of ids (sorted within it).  The file commit
    protocol publishes each task's output only once, so a retried task never leaves duplicate
    rows."""
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in ACCOUNT_SCHEMA.fields])
    n = ranges or rows.sparkSession.sparkContext.defaultParallelism
    typed.repartitionByRange(n, "id").sortWithinPartitions("id").write.mode("append").parquet(path)


def last_changes(updates: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the values of its last change by (updated_at, upd_seq)."""
    last = F.max_by(F.struct("name", "password"), F.struct("updated_at", "upd_seq"))
    return updates.groupBy(key).agg(last.alias("_c")).select(
        key, F.col("_c.name").alias("name"), F.col("_c.password").alias("password"))


def apply_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Accounts after applying the changes in order: each existing id takes the values of its
    last change (even empty or null ones); changes to absent ids are ignored, nothing is
    inserted.  A left join from the accounts keeps exactly their key set."""
    changes = last_changes(updates).withColumn("_changed", F.lit(True))
    joined = current.alias("a").join(changes.alias("c"), "id", "left")
    changed = F.col("_changed").isNotNull()
    return joined.select(
        "id",
        F.when(changed, F.col("c.name")).otherwise(F.col("a.name")).alias("name"),
        F.when(changed, F.col("c.password")).otherwise(F.col("a.password")).alias("password"))


def update_accounts(spark: SparkSession, table: str, version: int, updates: DataFrame) -> str:
    """Write the next version of the table and return its folder."""
    current = spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{table}/v={version}")
    nxt = f"{table}/v={version + 1}"
    insert_accounts(apply_updates(current, updates), nxt)
    return nxt


def account_insert_job(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Insert every account row into an empty table and return the table's content."""
    path = table or scratch_path(spark, "account_insert")
    insert_accounts(read_table(spark, base_dir, "account_rows"), path)
    return read_accounts(spark, path, view="accounts_inserted")


ACCOUNT_HISTORY_SQL = """
WITH v AS (
  SELECT id, 0 AS version, name, password, NULL::TIMESTAMPTZ AS valid_from FROM account_rows
  UNION ALL
  SELECT u.id, row_number() OVER (PARTITION BY u.id ORDER BY u.updated_at, u.upd_seq), u.name, u.password, u.updated_at
  FROM account_updates u SEMI JOIN account_rows a ON a.id = u.id)
SELECT id, CAST(version AS INTEGER) AS version, name, password, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to
FROM v
"""


def account_history(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version that each account has had, with the time from which and up to which it was valid.

    Version 0 is the account as first stored; each change makes the next version, in order of
    ``updated_at`` and ``upd_seq``, even if it changes nothing.  Changes to accounts that don't exist are
    ignored.  Versions are numbered a day at a time, so an account that a machine keeps changing is
    shared between tasks; a version ends when the one numbered after it begins."""
    known = updates.join(accounts.select("id").distinct(), "id", "left_semi").withColumn("day", F.to_date("updated_at"))
    numbered = bucketed_running_sum(known, ["id"], ["updated_at", "upd_seq"], "day", F.lit(1), "version")
    changed = numbered.select("id", F.col("version").cast("int"), "name", "password", F.col("updated_at").alias("valid_from"))
    first = accounts.select("id", F.lit(0).alias("version"), "name", "password", F.lit(None).cast("timestamp").alias("valid_from"))
    ends = changed.select("id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return first.unionByName(changed).join(ends, ["id", "version"], "left").select(
        "id", "version", "name", "password", "valid_from", "valid_to")


def account_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_history(read_table(spark, base_dir, "account_rows"), read_table(spark, base_dir, "account_updates"))
