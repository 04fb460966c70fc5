"""Running streaming queries to a sink, exactly once, and reading the result.

Three ways to land a stream, all restartable from their checkpoint folder:

* ``run_to_files``: the file sink.  Its commit log makes output exactly-once: a restarted
  query neither loses nor repeats a row, and readers only see committed files.
* ``run_idempotent``: ``foreachBatch`` to a user writer, called with the batch id.  The
  default writer overwrites the folder of that batch id, so a replayed batch replaces its own
  output instead of adding to it.
* ``run_partial_aggregate``: a stateless exact aggregate.  Each micro-batch is reduced on its
  own (map-side partial aggregation included) and its partial rows are written under its batch
  id; readers finish the aggregate over all partials.  Late rows always count and no state store
  grows with the number of keys or windows.

``trigger`` is ``{'availableNow': True}`` (process what is there, then stop) by default; pass
``{'processingTime': '1 second'}`` for a continuously running query.

A stateful query fixes its number of state partitions when it first starts.  The runners start
queries with ``state_partitions`` partitions, by default one per core of the cluster (the
default parallelism), instead of the session's batch shuffle setting; the session setting is
left unchanged.  Choose it by the state expected over the query's life: it can't grow later.

``on_disk=True`` keeps a query's state in RocksDB instead of the executors' heap, for state that
grows with the number of keys.  Like the partitions, this is settled when the query first starts.
To bound what one micro-batch holds, limit the files that its source takes at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, trigger: Mapping | None, spark: SparkSession,
           state_partitions: int | None = None, on_disk: bool = False) -> StreamingQuery:
    wanted = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism)}
    if on_disk:
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        # The query copies the session's settings when it is created, so they hold for the query's
        # life while the session gets its own values back at once.
        for key, value in wanted.items():
            spark.conf.set(key, value)
        return writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def wait(query: StreamingQuery, trigger: Mapping | None = None) -> None:
    """Block until an ``availableNow`` query has drained its input (no-op for other triggers)."""
    if (trigger or AVAILABLE_NOW).get("availableNow"):
        query.awaitTermination()


def run_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 output_mode: str = "append", trigger: Mapping | None = None,
                 partition_by: Sequence[str] = (), state_partitions: int | None = None,
                 on_disk: bool = False) -> StreamingQuery:
    writer = (stream.writeStream.format(fmt).outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    q = _start(writer, trigger, stream.sparkSession, state_partitions, on_disk)
    wait(q, trigger)
    return q


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def last_batch(spark: SparkSession, path: str) -> int:
    """The greatest batch id below a folder that ``batch_folder_writer`` fills; -1 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not path_exists(spark, path):
        return -1
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return max((int(f.getPath().getName()[6:]) for f in found if f.getPath().getName().startswith("batch=")), default=-1)


def land(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
         trigger: Mapping | None = None, **options) -> DataFrame:
    """``run_to_files``, then read what the sink holds with the stream's own schema (so an
    input without rows gives an empty table rather than an error)."""
    run_to_files(stream, path, checkpoint, fmt=fmt, trigger=trigger, **options)
    spark = stream.sparkSession
    if not path_exists(spark, path):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).format(fmt).load(path)


def batch_folder_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that replaces ``<path>/batch=<id>`` on every call."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")
    return write


def run_idempotent(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
                   trigger: Mapping | None = None, output_mode: str = "append",
                   state_partitions: int | None = None, on_disk: bool = False) -> StreamingQuery:
    q = _start(stream.writeStream.outputMode(output_mode).foreachBatch(writer)
               .option("checkpointLocation", checkpoint), trigger, stream.sparkSession, state_partitions, on_disk)
    wait(q, trigger)
    return q


def read_batch_folders(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Everything written by ``batch_folder_writer`` (without the batch column); empty with
    ``schema`` when no batch has been written."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.drop("batch") if "batch" in df.columns else df


def run_routes(stream: DataFrame, route: str, routes: Sequence[str], path: str, checkpoint: str,
               trigger: Mapping | None = None, **options) -> StreamingQuery:
    """Write each row to the table of its route, ``<path>/<route>``, in one pass over the stream.  A
    replayed micro-batch replaces its own part of every table.  Rows of no listed route go nowhere."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name in routes:
                batch_folder_writer(f"{path}/{name}")(batch.filter(F.col(route) == name), batch_id)
        finally:
            batch.unpersist()

    return run_idempotent(stream, write, checkpoint, trigger, **options)


def run_partial_aggregate(stream: DataFrame, keys: Sequence[str | Column], partials: Mapping[str, Column],
                          path: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Write per-batch partial aggregates; ``finish_partial_aggregate`` completes them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*keys).agg(*[a.alias(n) for n, a in partials.items()])
         .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))
    q = run_idempotent(stream, write, checkpoint, trigger)
    spark = stream.sparkSession
    if (trigger or AVAILABLE_NOW).get("availableNow") and not path_exists(spark, path):
        # No batch has run (no input yet): leave an empty first batch, which batch 0 replaces
        # if it ever runs, so readers see an empty aggregate.
        shape = stream.groupBy(*keys).agg(*[a.alias(n) for n, a in partials.items()]).schema
        spark.createDataFrame([], shape).write.mode("overwrite").parquet(f"{path}/batch=0")
    return q


def finish_partial_aggregate(spark: SparkSession, path: str, keys: Sequence[str],
                             merge: Mapping[str, Column], schema=None,
                             snapshot: str | None = None, additive: bool = False) -> DataFrame:
    """Merge the partial rows of all batches: ``merge`` maps each output to an aggregate over the
    partial column of the same name (``F.sum('count')`` for counts and sums).

    With ``snapshot`` (written by ``compact_partial_aggregate``), only the batches after the
    snapshot are read besides it; the filter on the ``batch`` folder column prunes the older
    folders, so the cost of a read stays bounded on a long-running stream.

    ``additive`` says that merging a group's only partial row gives that row, as it does for sums of counts.
    After a single batch, such as a first run over a backlog, every group has one row, and the rows are
    returned as they are, without a shuffle."""
    parts = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    if snapshot is not None:
        snap = spark.read.parquet(snapshot)
        through = snap.select(F.max("through_batch")).first()[0]
        if through is not None:
            parts = parts.filter(F.col("batch") > F.lit(through)).drop("batch").unionByName(
                snap.drop("through_batch"))
    elif additive and last_batch(spark, path) <= 0:
        return parts.select(*keys, *merge)
    parts = parts.drop("batch") if "batch" in parts.columns else parts
    return parts.groupBy(*keys).agg(*[m.alias(n) for n, m in merge.items()])


def compact_partial_aggregate(spark: SparkSession, path: str, keys: Sequence[str],
                              merge: Mapping[str, Column], snapshot: str,
                              previous: str | None = None) -> None:
    """Write the merged partials of every batch written so far (plus a previous snapshot) to the
    new folder ``snapshot``, with the last batch it covers.  ``merge`` must give partials again
    (sums of counts and sums do), so the snapshot can be merged with later batches."""
    parts = spark.read.parquet(path)
    through = parts.select(F.max("batch")).first()[0]
    merged = finish_partial_aggregate(spark, path, keys, merge, snapshot=previous)
    merged.withColumn("through_batch", F.lit(through).cast("long")).write.parquet(snapshot)
