"""Row operators, the per-trigger running total and the pandas co-group on small rows."""

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from rillet.operators.joins import cogroup_apply
from rillet.operators.transforms import (filter_rows, flat_map, map_partition, map_rows,
                                         nested_project, project, rebalance,
                                         sql_view)
from rillet.streaming.runner import batch_folder_writer, read_batch_folders, run_idempotent
from rillet.streaming.state import running_totals_per_trigger


def test_row_operators(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None)], "n int, s string")
    assert [r["m"] for r in map_rows(df, {"m": F.col("n") * 10}).collect()] == [10, 20, 30]
    words = flat_map(df, F.split("s", " "), "w", keep=["n"]).collect()
    assert [(r["n"], r["w"]) for r in words] == [(1, "a"), (1, "b"), (2, "")]
    assert [r["n"] for r in filter_rows(df, F.col("s") != "").collect()] == [1]
    assert project(df, 1, 0, names=["x", "y"]).columns == ["x", "y"]
    assert rebalance(df, 3).rdd.getNumPartitions() == 3


def test_nested_project_and_views(spark):
    df = spark.sql("SELECT 'x' AS _id, named_struct('@id', 'u1', '@type', 'Article') AS jsonld")
    row = nested_project(df, "jsonld", {"id": "@id", "type": "@type"}, keep=["_id"]).first()
    assert tuple(row) == ("x", "u1", "Article")
    sql_view(spark, "fixture_docs", df)
    assert spark.sql("SELECT count(*) AS n FROM fixture_docs").first()["n"] == 1


def test_map_partition_sees_whole_partitions(spark):
    df = spark.range(0, 100, 1, 4)

    def count(it):
        n = sum(len(pdf) for pdf in it)
        yield pd.DataFrame({"n": [n]})

    out = map_partition(df, count, "n long").collect()
    assert sorted(r["n"] for r in out) == [25, 25, 25, 25]


def test_cogroup_apply_hands_both_sides(spark):
    left = spark.createDataFrame([("k", 1), ("k", 2), ("l", 5)], "key string, v int")
    right = spark.createDataFrame([("k", 10), ("m", 7)], "key string, v int")

    def both(lp, rp):
        key = lp["key"].iloc[0] if len(lp) else rp["key"].iloc[0]
        return pd.DataFrame({"key": [key], "n_left": [len(lp)], "n_right": [len(rp)]})

    got = sorted(tuple(r) for r in cogroup_apply(left, right, ["key"], both,
                                                 "key string, n_left long, n_right long").collect())
    assert got == [("k", 2, 1), ("l", 1, 0), ("m", 0, 1)]


def test_running_totals_per_trigger(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate([[("a", 1), ("b", 2)], [("a", 3)]]):
        spark.createDataFrame(rows, "k string, v long").coalesce(1).write.parquet(f"{work}/in/{i}")
    stream = spark.readStream.schema("k string, v long").option("maxFilesPerTrigger", 1).parquet(f"{work}/in/*")
    run_idempotent(running_totals_per_trigger(stream, ["k"], F.col("v"), "total"),
                   batch_folder_writer(f"{work}/out"), f"{work}/cp", output_mode="update")
    updates = spark.read.parquet(f"{work}/out")
    got = sorted((r["batch"], r["k"], r["total"]) for r in updates.collect())
    assert got == [(0, "a", 1), (0, "b", 2), (1, "a", 4)]
    assert read_batch_folders(spark, f"{work}/out").columns == ["k", "total"]
