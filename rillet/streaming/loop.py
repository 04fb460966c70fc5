"""A feedback loop over a stream: rows that are not done yet go round again with the next micro-batch.

A streaming plan has no cycles.  So every micro-batch steps its new rows together with those that the
one before left unfinished, writes what is done, and keeps the rest in a table for the next.  All of it
is written under the batch id, so a replayed micro-batch starts from the same rows and replaces its own
output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.iterate import cut_lineage, loop_round
from rillet.streaming.runner import AVAILABLE_NOW, last_batch, path_exists, read_batch_folders, run_idempotent


def run_feedback(stream: DataFrame, updates: Mapping[str, Column], exits: Column, max_rounds: int, work: str,
                 trigger: Mapping | None = None, steps: str = "steps", rounds: int = 20) -> DataFrame:
    """Step every row of a stream until it meets ``exits``; see ``feedback_iterate`` for the arguments.

    A micro-batch takes up to ``rounds`` steps with each row.  Returns all rows that are done so far, in
    this run or earlier ones with the same ``work`` folder.  With a trigger that ends, rows still in the
    loop when the stream is drained are stepped to their end before this returns; they stay in the table
    of unfinished rows too, so a later run neither loses nor repeats them."""
    spark = stream.sparkSession
    shape = stream.withColumn(steps, F.lit(0)).schema
    left = (F.col(steps) >= F.lit(1)) & exits
    one_round = loop_round(shape.names, updates, left, steps)
    over = left | (F.col(steps) >= max_rounds)

    def unfinished(batch_id: int) -> DataFrame:
        path = f"{work}/unfinished/batch={batch_id}"
        return spark.read.schema(shape).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], shape)

    def go(rows: DataFrame) -> DataFrame:
        for _ in range(min(rounds, max_rounds)):
            rows = rows.select(*(F.when(F.col(steps) < max_rounds, new).otherwise(F.col(c)).alias(c)
                                 for c, new in zip(shape.names, one_round)))
        return rows

    def done(rows: DataFrame) -> DataFrame:
        return rows.filter(over).withColumn(steps, F.when(left, F.col(steps)))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = go(batch.withColumn(steps, F.lit(0)).unionByName(unfinished(batch_id - 1))).persist()
        try:
            done(rows).write.mode("overwrite").parquet(f"{work}/done/batch={batch_id}")
            rows.filter(~over).write.mode("overwrite").parquet(f"{work}/unfinished/batch={batch_id}")
        finally:
            rows.unpersist()

    run_idempotent(stream, write, f"{work}/checkpoint", trigger)
    finished = read_batch_folders(spark, f"{work}/done", shape)
    if (trigger or AVAILABLE_NOW).get("availableNow"):
        waiting = unfinished(last_batch(spark, f"{work}/unfinished"))
        while not waiting.isEmpty():
            waiting = cut_lineage(go(waiting))
            finished, waiting = finished.unionByName(done(waiting)), waiting.filter(~over)
    return finished
