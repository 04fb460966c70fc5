"""Grouping, per-partition, lookup and relational operators on small rows, checked against
brute force."""

import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rillet.operators.aggregates import (combinable_reduce, drop_repeats, extreme_by, global_apply,
                                         group_combine, group_reduce, hit_ratio, sorted_group_apply)
from rillet.operators.enrich import async_lookup
from rillet.operators.scans import bucketed_lag, bucketed_running_sum, bucketed_sessions
from rillet.operators.transforms import select_route, split_tags, union_all, unpivot
from rillet.plans.accounts import apply_updates
from rillet.plans.orders import stream_table_union
from rillet.plans.words import partial_word_combine, word_count

ORDERS_A = [(1, "beer", 3), (1, "diaper", 4), (3, "rubber", 2)]
ORDERS_B = [(2, "pen", 3), (2, "rubber", 3), (4, "beer", 1)]


def test_stream_sql_and_table_unions_differ(spark):
    rows = [(u, "A", p, a) for u, p, a in ORDERS_A] + [(u, "B", p, a) for u, p, a in ORDERS_B]
    df = spark.createDataFrame(rows, "user_id long, feed string, product string, amount int")
    table = sorted(tuple(r) for r in stream_table_union(df).collect())
    assert table == [(1, "beer", 3), (1, "diaper", 4), (2, "pen", 3), (2, "rubber", 3)]
    df.filter("feed = 'A'").createOrReplaceTempView("A")
    df.filter("feed = 'B'").createOrReplaceTempView("B")
    from rillet.plans.orders import STREAM_SQL_UNION
    sql = sorted(tuple(r) for r in spark.sql(STREAM_SQL_UNION).select("user_id", "product", "amount").collect())
    assert sql == [(1, "beer", 3), (1, "diaper", 4), (4, "beer", 1)]


def test_point_pipeline_sums_components(spark):
    pts = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0), (5.0, 6.0)], "x double, y double")
    sums = pts.filter(F.col("x") > 1).agg(F.sum("x").alias("x"), F.sum("y").alias("y"))
    got = sorted(tuple(r) for r in unpivot(sums, [], ["x", "y"], "name", "total").collect())
    assert got == [("x", 8.0), ("y", 10.0)]


def test_group_reduce_and_combinable(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v long")
    got = {r["k"]: (r["n"], r["s"]) for r in group_reduce(
        df, ["k"], {"n": F.lit(1), "s": F.col("v")}, {"n": F.sum, "s": F.sum}).collect()}
    assert got == {"a": (2, 3), "b": (1, 5)}
    texts = combinable_reduce(df, ["k"], F.col("v"),
                              lambda k, t: F.concat(k, F.lit("-"), t.cast("string")), "r")
    assert sorted(r["r"] for r in texts.collect()) == ["a-3", "b-5"]


def test_extreme_by_breaks_ties_on_later_fields(spark):
    df = spark.createDataFrame([("u", 1, 5, 9), ("u", 1, 3, 7), ("u", 1, 3, 2), ("v", 0, 0, 0)],
                               "k string, a int, b int, c int")
    low = {r["k"]: (r["a"], r["b"], r["c"]) for r in extreme_by(df, ["k"], ["a", "b", "c"], ["a", "b", "c"]).collect()}
    assert low == {"u": (1, 3, 2), "v": (0, 0, 0)}
    high = extreme_by(df, [], ["a", "b", "c"], ["k", "a", "b", "c"], largest=True).collect()
    assert [tuple(r) for r in high] == [("u", 1, 5, 9)]


def test_partial_combine_sums_to_full_count(spark):
    lines = spark.createDataFrame([("a b a",), ("b c",), ("A",)] * 10, "line string").repartition(3)
    partial = partial_word_combine(lines).groupBy("word").agg(F.sum("count").alias("count"))
    assert sorted(map(tuple, partial.collect())) == sorted(map(tuple, word_count(lines).collect()))


def test_global_apply_merges_partials(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("v", F.col("id") % 13)

    def combine(it):
        for pdf in it:
            yield pd.DataFrame({"s": [int(pdf["v"].sum())], "n": [len(pdf)]})

    def finish(pdf):
        return pd.DataFrame({"s": [int(pdf["s"].sum())], "n": [int(pdf["n"].sum())]})

    out = global_apply(df, combine, "s long, n long", finish, "s long, n long").first()
    assert (out["s"], out["n"]) == (sum(i % 13 for i in range(1000)), 1000)
    parts = group_combine(df, combine, "s long, n long").collect()
    assert sum(r["n"] for r in parts) == 1000


def test_sorted_group_apply_and_drop_repeats(spark):
    rows = [("k", 1, "x"), ("k", 2, "x"), ("k", 3, "y"), ("k", 4, None), ("k", 5, None), ("j", 1, "x")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    kept = sorted((r["k"], r["t"]) for r in drop_repeats(df, ["k"], [F.col("t")], "v").collect())
    assert kept == [("j", 1), ("k", 1), ("k", 3), ("k", 4)]

    def firsts(it):
        last = None
        for pdf in it:
            out = []
            for k, t in zip(pdf["k"], pdf["t"]):
                if k != last:
                    out.append((k, t))
                last = k
            yield pd.DataFrame(out, columns=["k", "t"])

    got = sorted(map(tuple, sorted_group_apply(df, ["k"], [F.col("t")], firsts, "k string, t int").collect()))
    assert got == [("j", 1), ("k", 1)]


def test_bucketed_scans_match_plain_window(spark):
    rows = [("h", t, t % 3 if t % 7 else None) for t in range(0, 200, 3)] + [("c", 5, 1), ("c", 500, 1)]
    df = spark.createDataFrame(rows, "k string, t long, v long").withColumn("b", F.floor(F.col("t") / 17))
    lag = {(r["k"], r["t"]): (r["has_prev"], r["prev_value"]) for r in bucketed_lag(df, ["k"], ["t"], "b", "v").collect()}
    by_key = {}
    for k, t, v in sorted(rows):
        by_key.setdefault(k, []).append((t, v))
    for k, seq in by_key.items():
        for i, (t, _) in enumerate(seq):
            assert lag[(k, t)] == ((True, seq[i - 1][1]) if i else (False, None))
    run = {(r["k"], r["t"]): r["run"] for r in bucketed_running_sum(
        df, ["k"], ["t"], "b", F.coalesce("v", F.lit(0)), "run").collect()}
    for k, seq in by_key.items():
        total = 0
        for t, v in seq:
            total += v or 0
            assert run[(k, t)] == total
    sess = bucketed_sessions(df, ["k"], "t", [], 3, 10, "sid").collect()
    assert len({r["sid"] for r in sess if r["k"] == "h"}) == 1
    assert len({r["sid"] for r in sess if r["k"] == "c"}) == 2


def test_split_and_select_routes(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "n int")
    tagged = split_tags(df, {"even": F.col("n") % 2 == 0, "big": F.col("n") > 2})
    assert sorted(r["n"] for r in select_route(tagged, "even").collect()) == [2, 4]
    assert sorted(r["n"] for r in select_route(tagged, "big").collect()) == [3, 4]
    assert union_all(df, df).count() == 8


def test_hit_ratio(spark):
    df = spark.range(100)
    assert hit_ratio(df, F.col("id") < 25, 4.0, "r").first()["r"] == 1.0


def test_account_updates_never_insert(spark):
    current = spark.createDataFrame([(1, "a", 20), (2, "b", 22)], "id long, name string, password int")
    # Made-up account changes: one to an absent id, two to id 2 in the same second.
    updates = spark.createDataFrame(
        [(1, 2, "x", 1, "2026-03-02 00:00:01"), (2, 2, "", 25, "2026-03-02 00:00:01"),
         (3, 9, "new", 1, "2026-03-02 00:00:00")],
        "upd_seq long, id long, name string, password int, updated_at string",
    ).withColumn("updated_at", F.to_timestamp("updated_at"))
    got = sorted(tuple(r) for r in apply_updates(current, updates).collect())
    assert got == [(1, "a", 20), (2, "", 25)]


def _slow_double(v):
    time.sleep(0.01)
    return [int(v) * 2]


def test_async_lookup_order_and_capacity(spark):
    df = spark.range(0, 200, 1, 2)
    ordered = async_lookup(df, _slow_double, "id", "d", "long", capacity=20, ordered=True).collect()
    assert [r["id"] for r in ordered] == list(range(200))
    assert all(r["d"] == 2 * r["id"] for r in ordered)
    loose = async_lookup(df, _slow_double, "id", "d", "long", capacity=5, ordered=False).collect()
    assert sorted(r["id"] for r in loose) == list(range(200))


def _none_for_odd(v):
    return [] if int(v) % 2 else [str(v)]


def _fails(v):
    raise ValueError("lookup failed")


def _hangs(v):
    time.sleep(5)
    return [1]


def test_async_lookup_none_error_timeout(spark):
    df = spark.range(10)
    assert async_lookup(df, _none_for_odd, "id", "s").count() == 5
    with pytest.raises(Exception):
        async_lookup(df, _fails, "id", "s").collect()
    with pytest.raises(Exception):
        async_lookup(spark.range(1), _hangs, "id", "s", timeout=0.5).collect()


def test_lookups_keep_large_numbers_and_time_each_call(spark):
    import time

    import pytest

    from rillet.operators.enrich import async_lookup

    rows = spark.createDataFrame([(9007199254740993, 1), (None, 2)], "big long, n long")
    for ordered in (True, False):
        out = async_lookup(rows, lambda n: [str(n)], "n", "found", ordered=ordered).collect()
        assert {(r["big"], r["found"]) for r in out} == {(9007199254740993, "1"), (None, "2")}
        with pytest.raises(Exception, match="lookup exceeded"):
            async_lookup(rows, lambda n: time.sleep(0.8) or ["x"], "n", "found", timeout=0.4, ordered=ordered).collect()
