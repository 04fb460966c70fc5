"""Windowed aggregates, folds, event time and arrival time on small rows with known answers."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.operators.iterate import bulk_iterate
from rillet.plans.words import WORD_TOTALS_SQL, sliding_word_count, tumbling_word_count
from tests.helpers import as_multiset

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_word_counts_per_window(spark):
    lines = spark.createDataFrame([("to be or", at(0)), ("not to be", at(6)), ("a  b ", at(6.5))],
                                  "line string, ts timestamp")
    got = {(r["window_start"], r["word"]): r["count"] for r in tumbling_word_count(lines).collect()}
    assert got[(at(0), "to")] == 1 and got[(at(5), "to")] == 1 and got[(at(5), "be")] == 1
    sliding = sliding_word_count(lines).collect()
    empties = [r for r in sliding if r["word"] == ""]
    assert len(empties) == 5 and all(r["count"] == 1 for r in empties)


@pytest.mark.parametrize("size, slide", [(5, 1), (5, 2), (2, 2), (1, 3)])
def test_sliding_word_counts_by_brute_force(spark, size, slide):
    draw = random.Random(size * slide)
    lines = [(" ".join(draw.choices(["a", "A", "b,", ""], k=4)) + "x", at(draw.randrange(-20_000, 20_000, 250) / 1000)) for _ in range(60)]
    lines += [("before 1970", dt.datetime(1969, 12, 31, 23, 59, 58, 500_000)), ("no time", None), (None, at(1))]
    want = Counter()
    for line, time in lines:
        if line and time:
            last = int((time - dt.datetime(1970, 1, 1)).total_seconds() // slide) * slide
            for start in range(last, last - size - slide, -slide):
                begin = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start)
                if begin <= time < begin + dt.timedelta(seconds=size):
                    want.update((begin, begin + dt.timedelta(seconds=size), word) for word in line.split(" "))
    df = spark.createDataFrame(lines, "line string, ts timestamp")
    got = sliding_word_count(df, size=f"{size} seconds", slide=f"{slide} seconds").collect()
    assert sorted(map(tuple, got)) == sorted((*key, n) for key, n in want.items())


def test_sliding_word_counts_shuffle_a_word_twice_at_most(spark, tmp_path):
    spark.createDataFrame([(f"word{k}", at(k)) for k in range(200)], "line string, ts timestamp").write.parquet(f"{tmp_path}/lines")
    counted = sliding_word_count(spark.read.parquet(f"{tmp_path}/lines"))
    counted.collect()
    todo, written = [counted._jdf.queryExecution().executedPlan()], []
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            written.append(node.metrics().apply("shuffleRecordsWritten").value())
        inner = "executedPlan" if kind == "AdaptiveSparkPlanExec" else "plan" if kind.endswith("QueryStageExec") else None
        todo += [getattr(node, inner)()] if inner else [node.children().apply(k) for k in range(node.children().size())]
    assert len(written) == 1 and 200 <= written[0] <= 400


def test_sliding_word_counts_over_long_times(spark):
    draw = random.Random(7)
    lines = [(" ".join(draw.choices("abcdefgh", k=2)), at(draw.randrange(0, 2_000_000) / 1000)) for _ in range(1500)]
    lines += [("hot hot", at(700))] * 300 + [("late", dt.datetime(2300, 1, 1, 0, 0, second, 999_999)) for second in range(20)]
    df = spark.createDataFrame(lines, "line string, ts timestamp")
    want = df.select("ts", F.explode(F.split("line", " ")).alias("word")).groupBy(F.window("ts", "5 seconds", "1 second"), "word").count()
    assert as_multiset(sliding_word_count(df).collect()) == as_multiset(want.select("window.start", "window.end", "word", "count").collect())


def test_sliding_word_counts_hold_no_words_before_the_shuffle(spark):
    df = spark.createDataFrame([("a b", at(0))], "line string, ts timestamp")
    plan = sliding_word_count(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_word_totals_sql_text(spark):
    spark.createDataFrame([("hello", 1), ("hello", 1), ("ciao", 1)], "word string, frequency long") \
        .createOrReplaceTempView("fixture_words")
    got = {r["word"]: r["frequency"] for r in spark.sql(WORD_TOTALS_SQL.format(view="fixture_words")).collect()}
    assert got == {"hello": 2, "ciao": 1}


def test_bulk_iterate_stops_when_termination_is_empty(spark):
    df = spark.createDataFrame([(0,)], "n long")
    out = bulk_iterate(df, lambda d, i: d.select((F.col("n") + 1).alias("n")), 1_000,
                       terminate=lambda d: d.filter(F.col("n") < 20), checkpoint_every=5)
    assert out.first()["n"] == 20
