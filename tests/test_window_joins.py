"""Windowed, session and interval joins on three small element streams with known results.
Times are offsets from 1,000,000,000,000 ms."""

import pytest

from rillet.operators.joins import (interval_join, session_join, sliding_join, tumbling_join,
                                    tumbling_last_join, window_cogroup)

BASE = 1_000_000_000_000
A = [("a", "1", 50000), ("a", "2", 54000), ("a", "3", 79900), ("a", "4", 115000),
     ("b", "5", 100000), ("b", "6", 108000)]
B = [("a", "hangzhou", 59000), ("b", "beijing", 105000)]
C = [("a", "beijing", 58000), ("c", "beijing", 55000), ("d", "beijing", 106000)]


def stream(spark, rows):
    return spark.createDataFrame([(i, k, v, BASE + t) for i, (k, v, t) in enumerate(rows)],
                                 "seq long, key string, value string, ts_ms long")


def triples(rows):
    return sorted((r["key"], r["left_value"], r["right_value"]) for r in rows)


def test_tumbling_inner(spark):
    out = tumbling_join(stream(spark, A), stream(spark, B), 10_000).collect()
    got = sorted((r["key"], r["left_value"], r["right_value"], r["left_ts"] - BASE, r["right_ts"] - BASE) for r in out)
    assert got == [("a", "1", "hangzhou", 50000, 59000), ("a", "2", "hangzhou", 54000, 59000),
                   ("b", "5", "beijing", 100000, 105000), ("b", "6", "beijing", 108000, 105000)]


def test_tumbling_left_uses_sentinels(spark):
    out = tumbling_join(stream(spark, A), stream(spark, B), 10_000, "left").collect()
    absent = sorted((r["left_value"], r["right_value"], r["right_ts"]) for r in out if r["right_ts"] == -1)
    assert absent == [("3", "null", -1), ("4", "null", -1)]
    assert len(out) == 6


def test_tumbling_left_keeps_real_null_value(spark):
    left = spark.createDataFrame([(0, "k", None, BASE)], "seq long, key string, value string, ts_ms long")
    right = spark.createDataFrame([(0, "x", "v", BASE)], "seq long, key string, value string, ts_ms long")
    row = tumbling_join(left, right, 10_000, "left").first()
    assert row["left_value"] is None and row["right_value"] == "null"


def test_full_join_last_wins(spark):
    got = triples(tumbling_last_join(stream(spark, B), stream(spark, C), 10_000).collect())
    assert got == [("a", "hangzhou", "beijing"), ("b", "beijing", "null"), ("c", "null", "beijing"),
                   ("d", "null", "beijing")]
    got = triples(tumbling_last_join(stream(spark, A), stream(spark, C), 10_000).collect())
    assert got == [("a", "2", "beijing"), ("a", "3", "null"), ("a", "4", "null"), ("b", "6", "null"),
                   ("c", "null", "beijing"), ("d", "null", "beijing")]


def test_sliding_join_repeats_per_shared_window(spark):
    got = triples(sliding_join(stream(spark, A), stream(spark, B), 10_000, 5_000).collect())
    assert got == [("a", "1", "hangzhou"), ("a", "2", "hangzhou"), ("b", "5", "beijing"),
                   ("b", "6", "beijing"), ("b", "6", "beijing")]


@pytest.mark.parametrize("bucket_ms", [1_000, 3_600_000])
def test_session_join_merges_at_exactly_one_gap(spark, bucket_ms):
    got = triples(session_join(stream(spark, A), stream(spark, B), 5_000, bucket_ms=bucket_ms).collect())
    assert got == [("a", "1", "hangzhou"), ("a", "2", "hangzhou"), ("b", "5", "beijing"),
                   ("b", "6", "beijing")]


def test_interval_join_bounds(spark):
    out = interval_join(stream(spark, A), stream(spark, B), -3_000, 5_000).collect()
    assert triples(out) == [("a", "2", "hangzhou"), ("b", "5", "beijing"), ("b", "6", "beijing")]
    assert all(r["result_ts"] == max(r["left_ts"], r["right_ts"]) for r in out)
    exclusive = interval_join(stream(spark, A), stream(spark, B), -3_000, 5_000,
                              lower_inclusive=False, upper_inclusive=False).collect()
    assert exclusive == []


def test_window_cogroup_sorts_and_keeps_nulls(spark):
    left = spark.createDataFrame([(0, "k", "b", BASE), (1, "k", None, BASE), (2, "k", "a", BASE),
                                  (3, "k", "a", BASE)], "seq long, key string, value string, ts_ms long")
    right = spark.createDataFrame([(0, "z", "q", BASE)], "seq long, key string, value string, ts_ms long")
    rows = {r["key"]: r for r in window_cogroup(left, right, 10_000).collect()}
    assert rows["k"]["left_values"] == [None, "a", "a", "b"] and rows["k"]["right_values"] == []
    assert rows["z"]["left_values"] == [] and rows["z"]["right_values"] == ["q"]


def test_null_keys_never_join(spark):
    left = spark.createDataFrame([(0, None, "x", BASE)], "seq long, key string, value string, ts_ms long")
    assert tumbling_join(left, left, 10_000).count() == 0
    assert tumbling_last_join(left, left, 10_000).count() == 0
