"""Order feed jobs: global statistics, unit expansion, arrival-time windows, stream unions in
SQL and DataFrame form, running totals, concurrent enrichment and an idempotent sink.

The feed delivers some orders twice (identical rows, same ``order_id``); jobs about orders
count each once, jobs about deliveries (arrival counts, sinks) count every row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import repeat_expand
from rillet.functions.timekeys import epoch_micros
from rillet.operators.aggregates import global_agg
from rillet.operators.enrich import async_lookup
from rillet.operators.transforms import rebalance, union_all
from rillet.session import scratch_path
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.runner import (batch_folder_writer, finish_partial_aggregate, land,
                                     read_batch_folders, run_idempotent, run_partial_aggregate)
from rillet.streaming.state import arrival_totals, run_running_totals, running_totals
from rillet.streaming.time import arrival_time

# Time buckets for the running totals: a buyer's orders are summed by as many tasks as the
# buyer has non-empty minutes.
MINUTE_US = 60_000_000

GLOBAL_ORDER_STATS_SQL = """
WITH o AS (SELECT DISTINCT order_id, amount FROM order_events)
SELECT CAST(SUM(amount) AS BIGINT) AS total_amount, MIN(amount) AS min_amount, MAX(amount) AS max_amount FROM o
"""


def global_order_stats(orders: DataFrame) -> DataFrame:
    # Rows with the same order_id are identical copies: distinct rows are distinct orders.
    d = orders.select("order_id", "amount").distinct()
    return global_agg(d, {"total_amount": F.sum(F.col("amount").cast("bigint")),
                          "min_amount": F.min("amount"), "max_amount": F.max("amount")})


def global_order_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_order_stats(read_table(spark, base_dir, "order_events"))


QUANTITY_EXPAND_SQL = """
SELECT order_id, CAST(u AS INTEGER) AS unit_no, repeat('a', CAST(u AS INTEGER)) AS marker
FROM order_events, range(1, amount + 1) AS t(u) WHERE amount >= 1
"""


def quantity_expand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = read_table(spark, base_dir, "order_events")
    return repeat_expand(orders, "amount", "unit_no", "marker", "a", keep=["order_id"])


FEED_ARRIVAL_COUNTS_SQL = """
SELECT feed, to_timestamp(floor(epoch_us(ingest_ts) / 60000000) * 60) AS window_start,
       COUNT(*) AS orders, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS quantity
FROM order_events GROUP BY 1, 2
"""


def feed_arrival_counts_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Streamed and stamped with arrival time: every delivery counts in the 1-minute window
    of its arrival, via per-batch partial counts."""
    work = work_dir or scratch_path(spark, "feed_arrival_counts")
    feed = arrival_time(stream_table(spark, base_dir, "order_events"), "ingest_ts")
    run_partial_aggregate(
        feed, ["feed", F.window("arrival_time", "1 minute").getField("start").alias("window_start")],
        {"orders": F.count(F.lit(1)), "quantity": F.sum(F.col("amount").cast("bigint"))},
        f"{work}/partials", f"{work}/checkpoint", trigger)
    return finish_partial_aggregate(spark, f"{work}/partials", ["feed", "window_start"], {
        "orders": F.sum("orders").cast("bigint"),
        "quantity": F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint")})


def feeds(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = ["user_id", "product", "amount"]
    return (orders.filter(F.col("feed") == "A").select(*cols),
            orders.filter(F.col("feed") == "B").select(*cols))


# Feed A with amount above 2, plus feed B with amount below 2, over two views.
STREAM_SQL_UNION = "SELECT * FROM A WHERE amount > 2 UNION ALL SELECT * FROM B WHERE amount < 2"

STREAM_SQL_UNION_SQL = """
SELECT user_id, product, amount FROM order_events WHERE feed = 'A' AND amount > 2
UNION ALL SELECT user_id, product, amount FROM order_events WHERE feed = 'B' AND amount < 2
"""


def stream_sql_union_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Both feeds registered as named streaming views and queried with one SQL statement whose
    result is appended to a sink as it arrives."""
    work = work_dir or scratch_path(spark, "stream_sql_union")
    a, b = feeds(stream_table(spark, base_dir, "order_events"))
    # Names of this run, so that no view of the session is replaced; the statement knows them as A and B.
    views = {feed: f"feed_{feed}_{uuid.uuid4().hex}" for feed in ("a", "b")}
    a.createTempView(views["a"])
    b.createTempView(views["b"])
    named = "WITH A AS (TABLE {a}), B AS (TABLE {b}) ".format(**views)
    return land(spark.sql(named + STREAM_SQL_UNION), f"{work}/out", f"{work}/checkpoint", trigger=trigger)


STREAM_TABLE_UNION_SQL = """
SELECT user_id, product, amount FROM order_events WHERE feed IN ('A', 'B') AND amount > 2
"""


def stream_table_union(orders: DataFrame) -> DataFrame:
    a, b = feeds(orders)
    return union_all(a, b).filter(F.col("amount") > 2)


def stream_table_union_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table_union(read_table(spark, base_dir, "order_events"))


RUNNING_ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, ts, amount FROM order_events)
SELECT order_id, user_id, ts,
       CAST(SUM(COALESCE(amount, 0)) OVER (PARTITION BY user_id ORDER BY ts, order_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
FROM o
"""


def _minute(ts: str):
    return F.floor(epoch_micros(ts) / F.lit(MINUTE_US))


def running_order_totals(orders: DataFrame) -> DataFrame:
    """Batch form: per buyer, the running quantity in (ts, order_id) order."""
    d = orders.select("order_id", "user_id", "ts", "amount").distinct()
    out = running_totals(d, ["user_id"], ["ts", "order_id"],
                         F.coalesce(F.col("amount").cast("bigint"), F.lit(0).cast("bigint")),
                         "running_amount", _minute("ts"))
    return out.select("order_id", "user_id", "ts", "running_amount")


def stream_order_totals(feed: DataFrame, work: str, trigger: dict | None = None) -> DataFrame:
    """Stream form: the totals over all orders that ``feed`` has brought so far.  Started again with
    the same ``work`` folder, it goes on where it stopped."""
    orders = feed.select("order_id", "user_id", "ts", "amount").dropDuplicates(["order_id"])
    totals = run_running_totals(orders, ["user_id"], ["ts", "order_id"],
                                F.coalesce(F.col("amount").cast("bigint"), F.lit(0).cast("bigint")),
                                "running_amount", _minute("ts"), f"{work}/rows", f"{work}/checkpoint", trigger)
    return totals.select("order_id", "user_id", "ts", "running_amount")


def running_order_totals_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             trigger: dict | None = None) -> DataFrame:
    return stream_order_totals(stream_table(spark, base_dir, "order_events"),
                               work_dir or scratch_path(spark, "running_order_totals"), trigger)


ARRIVAL_ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, ingest_ts, amount FROM order_events)
SELECT order_id, user_id, ingest_ts,
       CAST(SUM(COALESCE(amount, 0)) OVER (PARTITION BY user_id ORDER BY ingest_ts, order_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
FROM o
"""


def arrival_order_totals(feed: DataFrame, work: str, trigger: dict | None = None) -> DataFrame:
    """What each buyer has ordered in all, given out with every order as it arrives: a live counter that
    reads nothing twice.  Repeated deliveries don't count again.  Started again with the same ``work``
    folder, it goes on from the stored totals."""
    orders = feed.select("order_id", "user_id", "ingest_ts", "amount").dropDuplicates(["order_id"])
    totals = arrival_totals(orders, "user_id", ["ingest_ts", "order_id"], "amount", "running_amount")
    return land(totals, f"{work}/out", f"{work}/checkpoint", trigger=trigger, on_disk=True).drop("amount")


def arrival_order_totals_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             trigger: dict | None = None) -> DataFrame:
    return arrival_order_totals(stream_table(spark, base_dir, "order_events"),
                                work_dir or scratch_path(spark, "arrival_order_totals"), trigger)


def order_bucket_lookup(order_id: int) -> list[str]:
    """Stand-in for a remote lookup: ``key-`` and the id modulo 10, remainder signed as the id."""
    r = abs(int(order_id)) % 10
    return [f"key-{-r if order_id < 0 else r}"]


ENRICH_AND_COUNT_SQL = """
SELECT 'key-' || CAST(order_id % 10 AS VARCHAR) AS key,
       row_number() OVER (PARTITION BY order_id % 10) AS count
FROM order_events
"""


def enrich_and_count_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         trigger: dict | None = None, buckets: int = 64) -> DataFrame:
    """Each incoming id is looked up concurrently (20 in flight per task, 10 s timeout), then a
    running count per looked-up key rises by one per id.  There are only ten keys, so the count
    is numbered in ``buckets`` hash buckets per key and carried across them."""
    work = work_dir or scratch_path(spark, "enrich_and_count")
    ids = rebalance(stream_table(spark, base_dir, "order_events").select("order_id"),
                    spark.sparkContext.defaultParallelism)
    looked = async_lookup(ids, order_bucket_lookup, "order_id", "key", "string", ["order_id"],
                          capacity=20, timeout=10.0, ordered=False)
    looked = looked.withColumn("_b", F.pmod(F.xxhash64("order_id"), F.lit(buckets)))
    return run_running_totals(looked, ["key"], ["_b", "order_id"], F.lit(1).cast("bigint"), "count",
                              F.col("_b"), f"{work}/rows", f"{work}/checkpoint", trigger).select("key", "count")


IDEMPOTENT_BATCH_SINK_SQL = "SELECT * FROM order_events"


def idempotent_batch_sink_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              trigger: dict | None = None) -> DataFrame:
    """Every micro-batch goes to a user-defined writer keyed by its batch id; the writer replaces
    that batch's folder, so a replayed batch is written once."""
    work = work_dir or scratch_path(spark, "idempotent_batch_sink")
    feed = stream_table(spark, base_dir, "order_events")
    run_idempotent(feed, batch_folder_writer(f"{work}/sink"), f"{work}/checkpoint", trigger)
    return read_batch_folders(spark, f"{work}/sink", feed.schema)
