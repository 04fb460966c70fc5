"""Message-queue input and output.

``read_queue`` and ``write_queue`` use Spark's Kafka source and sink (the connector package must
be on the classpath).  ``queue_records`` turns the connector's binary key and value into text
with the column names used throughout the library, so the same jobs run over a live topic or
over records already landed in a table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.streaming.dedup import drop_redeliveries

RECORD_IDENTITY = ["topic", "kafka_partition", "msg_offset"]


def queue_records(raw: DataFrame) -> DataFrame:
    """Kafka connector rows to (topic, kafka_partition, msg_offset, msg_key, value, ts,
    ingest_ts) with key and value as strings."""
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"), F.current_timestamp().alias("ingest_ts"))


def read_queue(spark: SparkSession, servers: str, topics: str | Sequence[str],
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Stream of records from the topics, values as strings; offsets are tracked by the
    query's checkpoint, so a restart resumes exactly after the last committed batch."""
    topics = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return queue_records(reader.load())


def write_queue(records: DataFrame, servers: str, topic: str, checkpoint: str,
                trigger: Mapping | None = None, key: str = "msg_key", value: str = "value"):
    """Stream ``key``/``value`` text columns to a topic."""
    out = records.select(F.col(key).alias("key"), F.col(value).alias("value"))
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def distinct_records(records: DataFrame, within: str | None = None, time: str = "ingest_ts") -> DataFrame:
    """One row per record identity (topic, partition, offset): redelivered records are dropped.
    On a stream the identities seen are kept in the state store; ``within`` bounds how long
    (see ``rillet.streaming.dedup``)."""
    return drop_redeliveries(records, RECORD_IDENTITY, time, within)
