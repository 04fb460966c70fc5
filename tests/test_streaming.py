"""Streams equal their batch forms, restarts neither lose nor repeat rows, and late rows are
dropped only once their window has closed."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from rillet.plans import orders, words
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.runner import (batch_folder_writer, read_batch_folders, run_idempotent,
                                     run_to_files)
from tests.helpers import as_multiset, shuffled_rows


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_running_totals_stream_equals_batch(spark, data_root):
    base = f"{data_root}/odd"
    streamed = orders.running_order_totals_job(spark, base, work_dir=fresh())
    batch = orders.running_order_totals(read_table(spark, base, "order_events"))
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_running_totals_law(spark, data_root):
    out = orders.running_order_totals(read_table(spark, f"{data_root}/sf0.001", "order_events"))
    last = out.groupBy("user_id").agg(F.max("running_amount").alias("m"))
    d = read_table(spark, f"{data_root}/sf0.001", "order_events").dropDuplicates(["order_id"])
    sums = d.groupBy("user_id").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("s"))
    # Amounts can be negative, so compare each user's final row rather than the maximum.
    final = out.withColumn("r", F.row_number().over(
        __import__("pyspark.sql").sql.Window.partitionBy("user_id").orderBy(F.desc("ts"), F.desc("order_id"))))
    final = final.filter("r = 1").select("user_id", "running_amount")
    assert as_multiset(final.collect()) == as_multiset(sums.collect())
    assert last.count() == sums.count()


def test_idempotent_sink_replay_writes_once(spark, data_root):
    base = f"{data_root}/sf0.001"
    work = fresh()
    feed = stream_table(spark, base, "order_events")
    writer = batch_folder_writer(f"{work}/sink")
    run_idempotent(feed, writer, f"{work}/checkpoint")
    # A replayed batch rewrites its own folder.
    writer(read_table(spark, base, "order_events"), 0)
    run_idempotent(stream_table(spark, base, "order_events"), writer, f"{work}/checkpoint")
    assert read_batch_folders(spark, f"{work}/sink").count() == read_table(spark, base, "order_events").count()


def test_file_sink_restart_adds_only_new_files(spark, data_root):
    work = fresh()
    src = f"{work}/in"
    table = read_table(spark, f"{data_root}/sf0.001", "left_elements")
    table.limit(100).write.parquet(f"{src}/0")
    schema = table.schema

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{src}/*")
        run_to_files(stream, f"{work}/out", f"{work}/cp")

    run()
    run()
    table.write.parquet(f"{src}/1")
    run()
    assert spark.read.parquet(f"{work}/out").count() == 100 + table.count()


def test_edit_messages_parse_back_to_rows(spark, data_root):
    from rillet.plans.edits import EDIT_COLUMNS, edits_to_topic_job

    base = f"{data_root}/odd"
    edits = read_table(spark, base, "edit_events")
    topic = edits_to_topic_job(spark, base, work_dir=fresh())
    schema = edits.select(*EDIT_COLUMNS).schema
    parsed = topic.select(F.from_json("value", schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r")) \
        .select("r.*")
    assert as_multiset(parsed.collect()) == as_multiset(edits.select(*EDIT_COLUMNS).distinct().collect())
    keys = {r["edit_id"]: r["msg_key"] for r in topic.collect()}
    assert keys == {r["edit_id"]: r["user"] for r in edits.collect()}


def test_bounded_redelivery_window(spark):
    from rillet.streaming.dedup import drop_redeliveries

    work = fresh()
    schema = "id long, t timestamp"
    # Made-up deliveries: id 1 is redelivered within the bound and again long after it.
    batches = [[(1, "2026-03-02 00:00:00"), (2, "2026-03-02 00:00:01")],
               [(1, "2026-03-02 00:00:30"), (3, "2026-03-02 05:00:00")],
               [(4, "2026-03-02 05:00:01")],
               [(1, "2026-03-02 05:00:02")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "id long, t string").withColumn("t", F.to_timestamp("t")) \
            .coalesce(1).write.parquet(f"{work}/in/{i:04d}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/in/*")
    run_to_files(drop_redeliveries(stream, ["id"], "t", "1 hour"), f"{work}/out", f"{work}/cp")
    ids = sorted(r["id"] for r in spark.read.parquet(f"{work}/out").collect())
    assert ids == [1, 1, 2, 3, 4]
    exact = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/in/*")
    run_to_files(drop_redeliveries(exact, ["id"]), f"{work}/out2", f"{work}/cp2")
    assert sorted(r["id"] for r in spark.read.parquet(f"{work}/out2").collect()) == [1, 2, 3, 4]


def test_streamed_word_jobs_equal_batch_and_survive_restart(spark, data_root):
    base = f"{data_root}/odd"
    lines = read_table(spark, base, "text_lines")
    work = fresh()
    first = words.tumbling_word_count_job(spark, base, work_dir=work)
    want = as_multiset(words.tumbling_word_count(lines).collect())
    assert as_multiset(first.collect()) == want
    again = words.tumbling_word_count_job(spark, base, work_dir=work)
    assert as_multiset(again.collect()) == want
    tokens = words.token_stream_job(spark, base, work_dir=fresh())
    assert as_multiset(tokens.collect()) == as_multiset(words.token_stream(lines).collect())


def test_tumbling_word_counts_are_merged_only_after_a_second_batch(spark):
    def at(second):
        return dt.datetime(2026, 3, 2, 0, 0, second)

    work = fresh()
    schema = "line string, ts timestamp"
    lines = [("Tea tea", at(1)), ("tea", at(6)), (None, at(1)), ("", at(2)), ("no time", None)]
    spark.createDataFrame(lines, schema).write.parquet(f"{work}/text_lines.parquet")
    first = words.tumbling_word_count_job(spark, work, work_dir=f"{work}/job")
    assert sorted(map(tuple, first.collect())) == [(at(0), at(5), "tea", 2), (at(5), at(10), "tea", 1)]
    assert shuffled_rows(first) == []
    spark.createDataFrame([("late tea", at(4))], schema).write.mode("append").parquet(f"{work}/text_lines.parquet")
    second = words.tumbling_word_count_job(spark, work, work_dir=f"{work}/job")
    assert sorted(map(tuple, second.collect())) == [
        (at(0), at(5), "late", 1), (at(0), at(5), "tea", 3), (at(5), at(10), "tea", 1)]


def test_partial_aggregate_snapshot(spark):
    from rillet.streaming.runner import (compact_partial_aggregate, finish_partial_aggregate,
                                         run_partial_aggregate)

    work = fresh()
    schema = "k string, v long"
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("b", 4), ("c", 5)]]

    def add(i):
        spark.createDataFrame(batches[i], schema).coalesce(1).write.parquet(f"{work}/in/{i}")
        stream = spark.readStream.schema(schema).parquet(f"{work}/in/*")
        run_partial_aggregate(stream, ["k"], {"s": F.sum("v")}, f"{work}/p", f"{work}/cp")

    add(0)
    add(1)
    compact_partial_aggregate(spark, f"{work}/p", ["k"], {"s": F.sum("s")}, f"{work}/snap1")
    add(2)
    merge = {"s": F.sum("s")}
    with_snapshot = finish_partial_aggregate(spark, f"{work}/p", ["k"], merge, snapshot=f"{work}/snap1")
    plain = finish_partial_aggregate(spark, f"{work}/p", ["k"], merge)
    want = [("a", 4), ("b", 6), ("c", 5)]
    assert sorted(tuple(r) for r in with_snapshot.collect()) == want
    assert sorted(tuple(r) for r in plain.collect()) == want
    compact_partial_aggregate(spark, f"{work}/p", ["k"], merge, f"{work}/snap2", previous=f"{work}/snap1")
    again = finish_partial_aggregate(spark, f"{work}/p", ["k"], merge, snapshot=f"{work}/snap2")
    assert sorted(tuple(r) for r in again.collect()) == want


def test_stream_running_totals_with_range_buckets(spark, data_root):
    from rillet.streaming.state import run_running_totals

    base = f"{data_root}/odd"
    work = fresh()
    feed = stream_table(spark, base, "order_events").select("order_id", "user_id", "ts", "amount") \
        .dropDuplicates(["order_id"])
    amount = F.coalesce(F.col("amount").cast("bigint"), F.lit(0).cast("bigint"))
    got = run_running_totals(feed, ["user_id"], ["ts", "order_id"], amount, "running_amount", None,
                             f"{work}/rows", f"{work}/checkpoint").select("order_id", "user_id", "ts", "running_amount")
    want = orders.running_order_totals(read_table(spark, base, "order_events"))
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_streams_read_tables_of_several_files(spark, data_root):
    base = fresh()
    table = read_table(spark, f"{data_root}/odd", "order_events")
    table.repartition(3).write.parquet(f"{base}/order_events.parquet")
    want = orders.running_order_totals(table)
    assert as_multiset(orders.running_order_totals_job(spark, base).collect()) == as_multiset(want.collect())


def test_running_totals_include_orders_that_come_late(spark):
    work = fresh()
    schema = "order_id long, user_id long, ts timestamp, amount int"
    for order in (1, 3, 2):  # the middle order is delivered last, and the job stops after each
        (spark.createDataFrame([(order, 7, None, 5)], schema)
         .withColumn("ts", F.timestamp_seconds(F.col("order_id"))).write.mode("append").parquet(f"{work}/feed"))
        totals = orders.stream_order_totals(spark.readStream.schema(schema).parquet(f"{work}/feed"), f"{work}/job")
    assert {r["order_id"]: r["running_amount"] for r in totals.collect()} == {1: 5, 2: 10, 3: 15}
