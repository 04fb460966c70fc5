"""Jobs over message-queue records: landing, relaying, word counts and cell upserts.

The records are read as a stream (a live topic through ``rillet.sources.queue``, or records
already landed in the ``topic_messages`` table).  A record is identified by (topic, partition,
offset); the queue may deliver one twice, and every job here counts it once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import explode_words, prefixed
from rillet.functions.timekeys import utc_second_key
from rillet.session import scratch_path
from rillet.sources.cells import cell_writer, ensure_cell_table, read_cells, to_cells
from rillet.sources.queue import RECORD_IDENTITY, distinct_records
from rillet.sources.tables import stream_table
from rillet.streaming.runner import (finish_partial_aggregate, land, last_batch, read_batch_folders, run_idempotent,
                                     run_partial_aggregate, run_routes)

DEFAULT_PREFIX = "PREFIX:"


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, base_dir, "topic_messages")


TOPIC_INGEST_SQL = "SELECT DISTINCT * FROM topic_messages"


def topic_ingest_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                     trigger: dict | None = None) -> DataFrame:
    """Land the stream in a folder exactly once: redeliveries are dropped by identity and the
    file sink's commit log makes restarts neither lose nor repeat a record.  Use
    ``{'processingTime': '1 second'}`` as trigger to checkpoint every second."""
    work = work_dir or scratch_path(spark, "topic_ingest")
    return land(distinct_records(_records(spark, base_dir)), f"{work}/table",
                f"{work}/checkpoint", trigger=trigger)


PREFIX_RELAY_SQL = """
SELECT DISTINCT topic, kafka_partition, msg_offset, 'PREFIX:' || value AS value FROM topic_messages
"""


def relay(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Records with ``prefix`` put before the value (a null value stays null); keys are kept."""
    return distinct_records(records).select(*RECORD_IDENTITY, "msg_key",
                                            prefixed("value", prefix).alias("value"))


def prefix_relay_job(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX,
                     work_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Relay to an output topic folder (``rillet.sources.queue.write_queue`` for a live topic,
    checkpointing every 5 s)."""
    work = work_dir or scratch_path(spark, "prefix_relay")
    relayed = land(relay(_records(spark, base_dir), prefix), f"{work}/topic", f"{work}/checkpoint",
                   trigger=trigger)
    return relayed.select(*RECORD_IDENTITY, "value")


TOPIC_WORD_COUNT_SQL = """
WITH r AS (SELECT DISTINCT topic, kafka_partition, msg_offset, value, ingest_ts FROM topic_messages),
w AS (SELECT topic, to_timestamp(floor(epoch_us(ingest_ts) / 60000000) * 60) AS window_start,
             UNNEST(regexp_split_to_array(lower(value), '[^a-z0-9_]+')) AS word FROM r WHERE value IS NOT NULL)
SELECT topic, window_start, word, COUNT(*) AS count FROM w WHERE word <> '' GROUP BY 1, 2, 3
"""


def topic_word_count_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Word counts per topic and 1-minute window of append time.  Redeliveries are dropped by
    identity in the stream; each micro-batch adds partial counts, so late records count."""
    work = work_dir or scratch_path(spark, "topic_word_count")
    recs = distinct_records(_records(spark, base_dir).select(*RECORD_IDENTITY, "value", "ingest_ts"))
    words = explode_words(recs, "value", keep=["topic", "ingest_ts"])
    run_partial_aggregate(
        words, ["topic", F.window("ingest_ts", "1 minute").getField("start").alias("window_start"), "word"],
        {"count": F.count(F.lit(1))}, f"{work}/partials", f"{work}/checkpoint", trigger)
    return finish_partial_aggregate(spark, f"{work}/partials", ["topic", "window_start", "word"],
                                    {"count": F.sum("count").cast("bigint")})


MESSAGE_ROUTES_SQL = """
WITH r AS (SELECT DISTINCT topic, kafka_partition, msg_offset, value FROM topic_messages),
j AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM r),
e AS (SELECT *, COALESCE(j->>'$.op' = 'edit' AND json_type(j, '$.op') = 'VARCHAR'
                         AND json_type(j, '$.page') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.delta') IN ('BIGINT', 'UBIGINT')
                         AND TRY_CAST(j->>'$.page' AS BIGINT) IS NOT NULL AND TRY_CAST(j->>'$.delta' AS BIGINT) IS NOT NULL,
                         FALSE) AS ok FROM j)
SELECT topic, kafka_partition, msg_offset,
       CASE WHEN value IS NULL THEN 'deleted' WHEN ok THEN 'edit'
            WHEN regexp_matches(value, '^[ \t\r\n]*\\{') THEN 'rejected' ELSE 'text' END AS route,
       CASE WHEN ok THEN TRY_CAST(j->>'$.page' AS BIGINT) END AS page,
       CASE WHEN ok THEN TRY_CAST(j->>'$.delta' AS BIGINT) END AS delta
FROM e
"""

MESSAGE_ROUTES = ("edit", "text", "deleted", "rejected")


def route_messages(records: DataFrame) -> DataFrame:
    """Give each record its ``route`` by its value, and typed ``page`` and ``delta`` to edits.

    A null value is ``deleted``.  An ``edit`` is one JSON object with ``op`` "edit" and whole 64-bit
    numbers ``page`` and ``delta``.  Anything else that begins like an object is ``rejected``, and the
    rest is ``text``."""
    # Spark's parser stops at the end of the first value.  In a list that goes on with a number made from
    # the text, whatever follows the object breaks the list or takes the number's place.
    mark = F.xxhash64("value")
    parsed = F.try_parse_json(F.concat(F.lit("["), "value", F.lit(","), mark.cast("string"), F.lit("]")))

    def part(path: str, kind: str) -> Column:
        return F.try_variant_get("_json", path, kind)

    def whole(name: str) -> Column:
        return F.schema_of_variant(part(f"$[0].{name}", "variant")) == "BIGINT"

    text = F.schema_of_variant(part("$[0].op", "variant")) == "STRING"
    edit = F.coalesce((part("$[1]", "long") == mark) & text & (part("$[0].op", "string") == "edit")
                      & whole("page") & whole("delta"), F.lit(False))
    route = (F.when(F.col("value").isNull(), "deleted").when(edit, "edit")
             .when(F.col("value").rlike(r"^[ \t\r\n]*\{"), "rejected").otherwise("text"))
    return (records.withColumn("_json", parsed).withColumn("route", route)
            .withColumns({name: F.when(F.col("route") == "edit", part(f"$[0].{name}", "long")) for name in ("page", "delta")})
            .drop("_json"))


def message_routes_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       trigger: dict | None = None, files_at_once: int = 64) -> DataFrame:
    """Split the records by payload, each route into its own table below ``<work>/routes``, in one pass
    over the stream.  All tables keep the original value, so rejected records can be looked into and sent
    again.  Returns one row per record of all routes."""
    work = work_dir or scratch_path(spark, "message_routes")
    stream = distinct_records(stream_table(spark, base_dir, "topic_messages", files_at_once)
                              .select(*RECORD_IDENTITY, "value", "ingest_ts"))
    routed = route_messages(stream)
    run_routes(routed, "route", MESSAGE_ROUTES, f"{work}/routes", f"{work}/checkpoint", trigger, on_disk=True)
    tables = [read_batch_folders(spark, f"{work}/routes/{name}", routed.schema) for name in MESSAGE_ROUTES]
    return reduce(DataFrame.unionByName, tables).select(*RECORD_IDENTITY, "route", "page", "delta")


MESSAGE_CELLS_SQL = """
SELECT strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS row_key, 'info' AS family,
       'test' AS qualifier,
       arg_max(value, (ingest_ts, topic, kafka_partition, msg_offset)) AS value
FROM topic_messages WHERE value IS NOT NULL GROUP BY 1
"""


def message_cells_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Each message becomes the cell (second it was appended, 'info', 'test'); a later message
    (greater append time, then topic, partition, offset) overwrites an earlier one.  Redelivered
    records carry the same version, so they need no de-duplication.  Use
    ``{'processingTime': '1 second'}`` to checkpoint every second."""
    work = work_dir or scratch_path(spark, "message_cells")
    ensure_cell_table(spark, work, ["info"])
    recs = _records(spark, base_dir).filter(F.col("value").isNotNull())
    cells = to_cells(recs, utc_second_key("ingest_ts"), "info", "test", F.col("value"),
                     F.struct("ingest_ts", "topic", "kafka_partition", "msg_offset"))
    run_idempotent(cells, cell_writer(work), f"{work}/checkpoint", trigger)
    return read_cells(spark, work)


TOPIC_LATEST_VALUES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY topic, msg_key ORDER BY ingest_ts DESC, kafka_partition DESC, msg_offset DESC) AS n
           FROM topic_messages WHERE msg_key IS NOT NULL)
SELECT topic, msg_key, value, ingest_ts AS updated_at FROM r WHERE n = 1 AND value IS NOT NULL
"""


def topic_latest_values_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            trigger: dict | None = None, files_at_once: int = 64) -> DataFrame:
    """The current value of every message key, as a compacted topic would hold it; a null value deletes
    its key.

    Each micro-batch adds the latest record of every key it touches, deletions too, and the greatest
    position wins when the table is read, so old records read again change nothing.  The merged table of
    current values is written to ``<work>/current``, a new version for each run."""
    work = work_dir or scratch_path(spark, "topic_latest_values")
    records = stream_table(spark, base_dir, "topic_messages", files_at_once).filter(F.col("msg_key").isNotNull())
    keys, latest = ["topic", "msg_key"], F.struct("ingest_ts", "kafka_partition", "msg_offset", "value")
    run_partial_aggregate(records, keys, {"latest": F.max(latest)}, f"{work}/changes", f"{work}/checkpoint", trigger)
    merged = finish_partial_aggregate(spark, f"{work}/changes", keys, {"latest": F.max("latest")})
    current = merged.filter(F.col("latest.value").isNotNull()).select(
        *keys, F.col("latest.value").alias("value"), F.col("latest.ingest_ts").alias("updated_at"))
    version = f"{work}/current/version={last_batch(spark, f'{work}/changes')}"
    current.write.mode("overwrite").parquet(version)
    return spark.read.schema(current.schema).parquet(version)
