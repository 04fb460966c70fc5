"""Feedback and bulk iteration against known step counts and a brute-force loop."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rillet.operators.iterate import bulk_iterate, feedback_iterate
from rillet.plans.edits import collaboration_core, drop_weak_links, editor_page_core_job
from rillet.plans.pairs import fibonacci_steps

GOLDEN_AT_100 = {
    2: [(24, 41), (29, 38)],
    3: [(1, 40), (7, 33), (14, 36), (17, 39), (23, 36)],
    4: [(11, 15), (15, 23), (17, 15), (28, 13)],
    5: [(3, 16), (7, 9), (20, 2), (21, 5)],
    6: [(10, 6), (11, 5)],
    10: [(1, 1)],
}


def brute_steps(a, b, bound, max_steps):
    x, y, n = a, b, 0
    while n < max_steps:
        x, y, n = y, x + y, n + 1
        if x >= bound or y >= bound:
            return n
    return None


def test_fibonacci_golden(spark):
    pairs = [(a, b) for group in GOLDEN_AT_100.values() for a, b in group]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "line_id long, a int, b int")
    got = {(r["a"], r["b"]): r["steps"] for r in fibonacci_steps(df).collect()}
    want = {p: n for n, group in GOLDEN_AT_100.items() for p in group}
    assert got == want


def test_fibonacci_matches_brute_force_with_odd_pairs(spark):
    pairs = [(0, 0), (1, 1), (-5, 3), (99, 0), (100, 1), (-2147483648, -2147483648),
             (2147483647, 2147483647), (0, 99), (-1, 1)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "line_id long, a int, b int")
    got = {(r["a"], r["b"]): r["steps"] for r in fibonacci_steps(df).collect()}
    assert got == {p: brute_steps(*p, 100, 100) for p in pairs}
    small = fibonacci_steps(df, bound=10, max_steps=100).collect()
    assert {(r["a"], r["b"]): r["steps"] for r in small}[(1, 1)] == 5


def test_feedback_iterate_every_row_steps_once(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "n long")
    out = feedback_iterate(df, {"n": F.col("n") + 1}, F.col("n") >= 5, 20, rounds_per_block=3).collect()
    got = sorted((r["n"], r["steps"]) for r in out)
    assert got == sorted((max(i + 1, 5), max(1, 5 - i)) for i in range(10))


def test_bulk_iterate_rounds(spark):
    df = spark.createDataFrame([(0,)], "n long")
    out = bulk_iterate(df, lambda d, i: d.select((F.col("n") + i).alias("n")), 30, checkpoint_every=7)
    assert out.first()["n"] == sum(range(30))


def test_bulk_iterate_stops_after_the_round_that_ends_it(spark):
    df = spark.createDataFrame([(0,)], "n int")
    out = bulk_iterate(df, lambda d, i: d.select((F.col("n") + 1).alias("n")), 12,
                       terminate=lambda d: d.where("n < 5"), checkpoint_every=7)
    assert out.first()["n"] == 5


def brute_core(pairs, least):
    while True:
        users = Counter(u for u, _ in pairs)
        titles = Counter(t for _, t in pairs)
        kept = {(u, t) for u, t in pairs if users[u] >= least and titles[t] >= least}
        if kept == pairs:
            return {(u, t, users[u], titles[t]) for u, t in pairs}
        pairs = kept


def test_collaboration_core_matches_brute_force(spark):
    draw = random.Random(3)
    rows = [(f"u{int(draw.triangular(0, 40, 0))}", f"t{int(draw.triangular(0, 40, 0))}") for _ in range(260)]
    # A chain, in which every round drops only the ends.
    rows += [pair for k in range(6) for pair in ((f"c{k}", f"d{k}"), (f"c{k}", f"d{k + 1}"))]
    rows += [rows[0], (None, "t1"), ("u1", None)]
    edits = spark.createDataFrame(rows, "user string, title string")
    for least in (2, 4):
        got = [tuple(r) for r in collaboration_core(edits, least).collect()]
        want = brute_core({r for r in rows if None not in r}, least)
        assert len(got) == len(want) > 0 and set(got) == want
    assert collaboration_core(edits.limit(0)).isEmpty()


def test_core_tells_pages_apart_by_channel_and_title(spark, data_root):
    draw = random.Random(5)
    rows = [(f"u{int(draw.triangular(0, 25, 0))}", f"c{draw.randrange(2)}", f"t{int(draw.triangular(0, 20, 0))}") for _ in range(400)]
    edits = spark.createDataFrame(rows, "user string, channel string, title string")
    want = {(u, *page) for u, page, _, _ in brute_core({(u, (c, t)) for u, c, t in rows}, 4)}
    got = [tuple(r) for r in drop_weak_links(edits, ["user"], ["channel", "title"], 4).select("user", "channel", "title").collect()]
    assert len(got) == len(want) > 0 and set(got) == want
    given = spark.read.parquet(f"{data_root}/odd/edit_events.parquet").select("user", "channel", "title").collect()
    want = {(u, *page) for u, page, _, _ in brute_core({(r["user"], (r["channel"], r["title"])) for r in given}, 5)}
    assert {tuple(r) for r in editor_page_core_job(spark, f"{data_root}/odd").collect()} == want
