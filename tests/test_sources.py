"""Readers and writers round-trip exactly: text, delimited, documents, cells and tables."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T
from rillet.plans.words import word_count, word_count_files
from rillet.sources.cells import cell_writer, ensure_cell_table, read_cells, to_cells
from rillet.sources.tables import read_table
from tests.helpers import as_multiset


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_text_files_word_count(spark, data_root):
    lines = read_table(spark, f"{data_root}/odd", "text_lines")
    work = fresh()
    lines.select(F.col("line").alias("value")).write.option("lineSep", "\n").text(f"{work}/in")
    counts = word_count_files(spark, f"{work}/in", f"{work}/out")
    assert as_multiset(counts.collect()) == as_multiset(word_count(lines).collect())
    written = spark.read.text(f"{work}/out").select(F.split("value", " ").alias("p"))
    parsed = written.select(F.col("p")[0].alias("word"), F.col("p")[1].cast("long").alias("count"))
    assert as_multiset(parsed.collect()) == as_multiset(counts.collect())


def test_cells_newest_version_wins(spark):
    work = fresh() + "/cells"
    ensure_cell_table(spark, work, ["info"])
    ensure_cell_table(spark, work, ["info"])
    rows = spark.createDataFrame([("r1", "old", 1), ("r1", "new", 2), ("r2", "x", 5)], "k string, v string, ver int")
    write = cell_writer(work)
    cells = to_cells(rows, F.col("k"), "info", "test", F.col("v"), F.col("ver"))
    write(cells.filter("ver = 2"), 0)
    write(cells.filter("ver != 2"), 1)
    write(cells.filter("ver != 2"), 1)
    got = sorted((r["row_key"], r["value"]) for r in read_cells(spark, work).collect())
    assert got == [("r1", "new"), ("r2", "x")]


def test_queue_records_from_connector_rows(spark):
    import datetime as dt

    from rillet.plans.topics import relay
    from rillet.sources.queue import queue_records

    # Rows shaped like the Kafka connector's output; the payloads are made up for the test.
    raw = spark.createDataFrame(
        [(b"tenant-1", "café ok".encode(), "edits-raw", 0, 5, dt.datetime(2026, 3, 2)),
         (None, None, "edits-raw", 0, 6, dt.datetime(2026, 3, 2)),
         (b"k", b"", "orders-in", 1, 0, dt.datetime(2026, 3, 2))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    records = queue_records(raw)
    assert records.columns == ["topic", "kafka_partition", "msg_offset", "msg_key", "value", "ts", "ingest_ts"]
    got = sorted((r["msg_offset"], r["msg_key"], r["value"]) for r in records.collect())
    assert got == [(0, "k", ""), (5, "tenant-1", "café ok"), (6, None, None)]
    relayed = sorted((r["msg_offset"], r["value"]) for r in relay(records.union(records)).collect())
    assert relayed == [(0, "PREFIX:"), (5, "PREFIX:café ok"), (6, None)]


def test_jdbc_reads_declare_types_from_the_schema():
    from rillet.plans.accounts import ACCOUNT_SCHEMA
    from rillet.sources.jdbc import _ddl

    assert _ddl(ACCOUNT_SCHEMA) == "id BIGINT, name STRING, password INT"
