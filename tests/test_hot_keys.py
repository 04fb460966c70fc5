"""Operators that walk or pair rows per key give the brute-force answer when one key holds a
third of all rows spread over many time buckets, with ties, repeats and null values."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from rillet.operators.joins import interval_join, session_join
from rillet.operators.scans import bucketed_latest, bucketed_sessions
from rillet.plans.orders import running_order_totals


def elements(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        key = "hot" if seq % 3 == 0 else (None if seq % 97 == 0 else f"k{rnd.randint(0, 40)}")
        ts = rnd.randint(0, 400_000) // 250 * 250  # coarse times give ties
        value = None if rnd.random() < 0.05 else rnd.choice(["a", "b", "b", " b", "B"])
        rows.append((seq, key, value, ts, ts + rnd.randint(0, 9_000)))
    return rows


SCHEMA = "seq long, key string, value string, ts_ms long, arrival_ms long"


def brute_sessions(rows, gap):
    by_key = defaultdict(list)
    for r in rows:
        if r["key"] is not None:
            by_key[r["key"]].append(r)
    out = {}
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r["ts_ms"], r["side"], r["seq"]))
        sid, prev = 0, None
        for r in rs:
            if prev is not None and r["ts_ms"] - prev > gap:
                sid += 1
            out[(r["side"], r["seq"])] = (k, sid)
            prev = r["ts_ms"]
    return out


def test_session_join_hot_key(spark):
    left_rows, right_rows = elements(900, 1), elements(450, 2)
    left, right = spark.createDataFrame(left_rows, SCHEMA), spark.createDataFrame(right_rows, SCHEMA)
    got = sorted(
        (r["key"], r["left_value"] or "", r["right_value"] or "", r["left_ts"], r["right_ts"])
        for r in session_join(left, right, 5_000, bucket_ms=7_000).collect())
    tagged = [dict(seq=s, key=k, value=v, ts_ms=t, side="L") for s, k, v, t, _ in left_rows] + \
             [dict(seq=s, key=k, value=v, ts_ms=t, side="R") for s, k, v, t, _ in right_rows]
    sess = brute_sessions(tagged, 5_000)
    groups = defaultdict(lambda: ([], []))
    for r in tagged:
        if r["key"] is not None:
            groups[sess[(r["side"], r["seq"])]][0 if r["side"] == "L" else 1].append(r)
    want = sorted((k, l["value"] or "", r["value"] or "", l["ts_ms"], r["ts_ms"])
                  for (k, _), (ls, rs) in groups.items() for l in ls for r in rs)
    assert got == want


def test_bucketed_sessions_hot_key_any_bucket_size(spark):
    rows = elements(600, 3)
    df = spark.createDataFrame(rows, SCHEMA).filter(F.col("key").isNotNull())
    for bucket in (1_000, 9_999, 1_000_000):
        s = bucketed_sessions(df, ["key"], "ts_ms", ["seq"], 3_000, bucket, "sid").collect()
        tagged = [dict(seq=r["seq"], key=r["key"], ts_ms=r["ts_ms"], side="L") for r in s]
        want = brute_sessions(tagged, 3_000)
        assert {("L", r["seq"]): (r["key"], r["sid"]) for r in s} == want


def test_interval_join_hot_key(spark):
    left_rows, right_rows = elements(600, 4), elements(300, 5)
    left, right = spark.createDataFrame(left_rows, SCHEMA), spark.createDataFrame(right_rows, SCHEMA)
    got = sorted((r["key"], r["left_ts"], r["right_ts"], r["result_ts"])
                 for r in interval_join(left, right, -3_000, 5_000).collect())
    want = sorted((lk, lt, rt, max(lt, rt)) for _, lk, _, lt, _ in left_rows for _, rk, _, rt, _ in right_rows
                  if lk is not None and lk == rk and lt - 3_000 <= rt <= lt + 5_000)
    assert got == want


def test_running_totals_hot_buyer(spark):
    rnd = random.Random(7)
    rows = []
    for oid in range(1, 700):
        user = 1 if oid % 3 == 0 else rnd.randint(2, 30)
        amount = None if oid % 50 == 0 else rnd.randint(-1, 9)
        ts = f"2026-03-0{rnd.randint(2, 8)} {rnd.randint(0, 23):02d}:00:00"
        rows.append((oid, "A", user, "p", amount, ts, ts))
        if oid % 40 == 0:
            rows.append((oid, "A", user, "p", amount, ts, ts))  # a repeated delivery
    df = spark.createDataFrame(rows, "order_id long, feed string, user_id long, product string, amount int, "
                                     "ts string, ingest_ts string").withColumn("ts", F.to_timestamp("ts"))
    got = {r["order_id"]: r["running_amount"] for r in running_order_totals(df).collect()}
    unique = {r[0]: r for r in rows}
    want, totals = {}, defaultdict(int)
    for oid, _, user, _, amount, ts, _ in sorted(unique.values(), key=lambda r: (r[5], r[0])):
        totals[user] += amount or 0
        want[oid] = totals[user]
    assert got == want


def test_running_totals_range_buckets_split_a_burst(spark):
    from rillet.operators.scans import range_buckets
    from rillet.streaming.state import running_totals

    # A third of the rows belong to one key at one instant; the rest spread over other keys.
    rows = [(1, i, 7, i % 5) for i in range(300)] + [(k % 40 + 2, 1000 + k, k, 1) for k in range(600)]
    df = spark.createDataFrame(rows, "user long, id long, ts long, v long")
    bucketed = range_buckets(df, ["user"], ["ts", "id"], 8)
    assert bucketed.filter("user = 1").select("_bucket").distinct().count() > 1
    got = {r["id"]: r["run"] for r in running_totals(df, ["user"], ["ts", "id"], F.col("v"), "run").collect()}
    totals, want = defaultdict(int), {}
    for user, i, ts, v in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        totals[user] += v
        want[i] = totals[user]
    assert got == want


def test_session_join_range_buckets_with_a_burst(spark):
    left_rows = elements(500, 11) + [(20_000 + i, "hot", str(i), 5_000, 0) for i in range(150)]
    right_rows = elements(250, 12) + [(30_000 + i, "hot", "r", 5_000, 0) for i in range(3)]
    left, right = spark.createDataFrame(left_rows, SCHEMA), spark.createDataFrame(right_rows, SCHEMA)
    by_range = session_join(left, right, 5_000, bucket_ms=None).collect()
    by_time = session_join(left, right, 5_000, bucket_ms=7_000).collect()
    key = lambda r: (r["key"], r["left_value"] or "", r["right_value"] or "", r["left_ts"], r["right_ts"])
    assert sorted(map(key, by_range)) == sorted(map(key, by_time))


def test_latest_value_of_a_hot_key(spark):
    rows = [r for r in elements(900, 7) if r[1] is not None]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("bucket", F.floor(F.col("ts_ms") / 7_000))
    got = {r["seq"]: r["latest"] for r in bucketed_latest(
        df, ["key"], ["ts_ms", "seq"], "bucket", F.when(F.col("seq") % 5 == 0, F.col("value")), "latest").collect()}
    want, latest = {}, {}
    for seq, key, value, *_ in sorted(rows, key=lambda r: (r[3], r[0])):
        if seq % 5 == 0 and value is not None:
            latest[key] = value
        want[seq] = latest.get(key)
    assert got == want
