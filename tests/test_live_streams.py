"""Joins, totals, loops and routes on live streams equal their batch forms, over several micro-batches
and across a restart.  All elements are made up."""

import datetime as dt
import glob
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from rillet.operators import joins as batch
from rillet.plans import orders, pairs, topics
from rillet.streaming import joins as live
from rillet.streaming.runner import land, run_to_files
from tests.helpers import as_multiset

ELEMENTS = "seq long, key string, value string, ts_ms long"
END = 10_000_000


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def stage(spark, rows, schema, path, files, begin=0):
    """Write rows as files that a stream takes in order."""
    for k in range(files):
        part = rows[k * len(rows) // files:(k + 1) * len(rows) // files]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{path}/{begin + k:04d}")


def stream_of(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{path}/*")


@pytest.fixture(scope="module")
def sides(spark):
    """Two element streams in order of time up to small delays, each closed by a much later element."""
    draw, out = random.Random(11), []
    for side in "lr":
        rows = [(k, draw.choice(["a", "b", "c", "only " + side, None]), draw.choice(["1", "2", None]),
                 10_000 + 400 * k + draw.randrange(-800, 800) + 9_000 * (k // 40)) for k in range(120)]
        path = fresh()
        stage(spark, rows, ELEMENTS, f"{path}/in", 3)
        stage(spark, [(999, "end", "x", END)], ELEMENTS, f"{path}/in", 1, 3)
        out.append((spark.createDataFrame(rows, ELEMENTS), f"{path}/in"))
    return out


def test_sessions_join_through_an_element_between_them(spark):
    work = fresh()
    rows = [[(0, "k", "a", 0)], [(1, "k", "b", 8_000)], [(2, "k", "bridge", 4_000)], [(3, "k", "late", END)], [(4, "end", "x", 2 * END)]]
    for k, part in enumerate(rows):
        stage(spark, part, ELEMENTS, f"{work}/in", 1, k)
    stage(spark, [(0, "k", "r", 9_000), (1, "k", "exactly", 14_000), (2, "k", "over", 19_001), (9, "end", "x", 2 * END)],
          ELEMENTS, f"{work}/right", 1)
    found = land(live.session_join(stream_of(spark, f"{work}/in", ELEMENTS), stream_of(spark, f"{work}/right", ELEMENTS), 5_000,
                                   delay="10 seconds"), f"{work}/out", f"{work}/checkpoint").collect()
    assert {(r["left_value"], r["right_value"]) for r in found if r["key"] == "k"} == {
        (a, b) for a in ("a", "b", "bridge") for b in ("r", "exactly")}


def test_interval_join_forgets_old_elements(spark):
    work = fresh()
    for side in ("l", "r"):
        stage(spark, [(k, "k", "v", 5_000 * k) for k in range(160)], ELEMENTS, f"{work}/{side}", 8)
    joined = live.interval_join(*(stream_of(spark, f"{work}/{side}", ELEMENTS) for side in ("l", "r")), -3_000, 5_000)
    query = run_to_files(joined, f"{work}/out", f"{work}/checkpoint")
    held = [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress if p["numInputRows"]]
    assert len(held) == 8 and max(held[2:]) <= 2 * held[0]


def test_arrival_totals_go_on_after_a_restart(spark):
    work = fresh()
    schema = "order_id long, user_id long, ingest_ts timestamp_ntz, amount int"
    draw = random.Random(4)
    rows = [(k, draw.choice([1, 1, 1, 2, 3, None]), None, draw.choice([None, -1, 0, 5, 2_000_000_000])) for k in range(90)]
    rows = [(k, u, dt.datetime(2026, 3, 2, 0, 0, k // 2), a) for k, u, _, a in rows]
    want, totals = {}, {}
    for k, user, _, amount in rows:
        want[k] = totals[user] = totals.get(user, 0) + (amount or 0)
    for begin in (0, 1, 2):  # a file a run; each file also brings the last row of the one before again
        stage(spark, rows[max(0, 30 * begin - 1):30 * begin + 30], schema, f"{work}/in", 1, begin)
        got = orders.arrival_order_totals(stream_of(spark, f"{work}/in", schema), f"{work}/job").collect()
        assert {r["order_id"]: r["running_amount"] for r in got} == {k: want[k] for k in range(30 * begin + 30)}
        assert len(got) == 30 * begin + 30


def test_feedback_loop_on_a_stream(spark):
    work = fresh()
    schema = "line_id long, a int, b int"
    rows = [(k, (k * 7) % 40 - 3, (k * 5) % 30 - 2) for k in range(60)] + [(60, 0, 0), (61, 0, 1), (62, -1, 0)]
    want = as_multiset(pairs.fibonacci_steps(spark.createDataFrame(rows, schema), 5_000_000, 45).collect())
    for begin in (0, 1):
        stage(spark, rows[32 * begin:32 * begin + 32], schema, f"{work}/in", 2, 2 * begin)
        got = pairs.stream_fibonacci_steps(stream_of(spark, f"{work}/in", schema), f"{work}/job", 5_000_000, 45)
    assert as_multiset(got.collect()) == want


def test_routes_of_odd_messages(spark):
    edit = '{"op":"edit","page":1,"delta":-2}'
    rows = {
        None: "deleted", "": "text", "  ": "text", "hello": "text", "[1]": "text", '"{"': "text", edit: "edit",
        f" \n{edit}\t": "edit", '{"more":{"op":1},"delta":-2,"page":1,"op":"ed\\u0069t"}': "edit", f"{edit} x": "rejected",
        f"{edit}{{}}": "rejected", f"{edit},{edit}": "rejected", f"{edit}] x": "rejected", '{"op":"edit","page":1.0,"delta":2}': "rejected",
        '{"op":"edit","page":1e3,"delta":2}': "rejected", '{"op":"edit","page":"1","delta":2}': "rejected",
        '{"op":"edit","page":9223372036854775808,"delta":2}': "rejected", '{"op":"Edit","page":1,"delta":2}': "rejected",
        '{"op":"edit","page":1}': "rejected", '{"op":"edit",': "rejected", "{'op':'edit'}": "rejected", '\r\t {"op":': "rejected"}
    found = topics.route_messages(spark.createDataFrame([(k,) for k in rows], "value string")).collect()
    assert {r["value"]: r["route"] for r in found} == rows
    assert {(r["page"], r["delta"]) for r in found if r["route"] == "edit"} == {(1, -2)}
    assert {(r["page"], r["delta"]) for r in found if r["route"] != "edit"} == {(None, None)}


def test_each_route_has_its_table_and_a_restart_repeats_nothing(spark, data_root):
    work = fresh()
    base = f"{data_root}/odd"
    first = as_multiset(topics.message_routes_job(spark, base, work).collect())
    assert as_multiset(topics.message_routes_job(spark, base, work).collect()) == first
    rejected = spark.read.parquet(f"{work}/routes/rejected")
    assert rejected.filter("value is null or not startswith(trim(value), '{')").count() == 0
