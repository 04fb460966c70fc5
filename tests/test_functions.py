"""Tokenizers, pair parsing, window keys and other column functions on small hand-made rows."""

from rillet.functions.pairs import parse_pairs, render_nested, render_pair
from rillet.functions.text import explode_words, repeat_expand, whitespace_tokens
from rillet.functions.timekeys import bucket_key, sliding_starts_ms, utc_second_key, window_start_ms
from rillet.plans.words import word_count

SHORT_LINES = ["Who's there?", "I think I hear them. Stand, ho! Who's there?"]


def test_word_tokens_short_lines(spark):
    df = spark.createDataFrame([(x,) for x in SHORT_LINES], "line string")
    got = {r["word"]: r["count"] for r in word_count(df).collect()}
    assert got == {"who": 2, "s": 2, "there": 2, "i": 2, "think": 1, "hear": 1, "them": 1,
                   "stand": 1, "ho": 1}


def test_word_tokens_unicode_and_blanks(spark):
    rows = [("Café CAFÉ",), ("",), ("   ",), (None,), ("東京 🙂 x_1",), ("a--b",)]
    df = spark.createDataFrame(rows, "line string")
    words = sorted(r["word"] for r in explode_words(df, "line").collect())
    assert words == ["a", "b", "caf", "caf", "x_1"]


def test_whitespace_tokens_edges(spark):
    rows = [("a  b ",), (" a",), ("",), ("  ",), ("a\tb\x0bc\rd\fe",), ("Hi, there!",)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(whitespace_tokens("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a", "b", "c", "d", "e"], ["Hi,", "there!"]]


def test_parse_pairs_accepts_and_rejects(spark):
    rows = [(1, "(4,5)"), (2, " (4, 5) "), (3, "(+7,-8)"), (4, "(007,1)"), (5, "(3;4)"),
            (6, "(1,2,3)"), (7, "(x,1)"), (8, ""), (9, "(2147483647,-2147483648)"),
            (10, "(2147483648,1)"), (11, "(99999999999999999999999,1)"), (12, "(1,\t2)")]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r["line_id"]: (r["a"], r["b"], r["ok"]) for r in parse_pairs(df).collect()}
    assert got[1] == (4, 5, True)
    assert got[2] == (4, 5, True)
    assert got[3] == (7, -8, True)
    assert got[4] == (7, 1, True)
    assert got[9] == (2147483647, -2147483648, True)
    for rejected in (5, 6, 7, 8, 10, 11, 12):
        assert got[rejected] == (None, None, False)


def test_render_nested(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, n int")
    assert df.select(render_nested(render_pair("a", "b"), "n")).first()[0] == "((1,2),3)"


def test_bucket_key_keeps_dividend_sign(spark):
    df = spark.createDataFrame([(13,), (-13,), (0,), (10,)], "n long")
    assert [r[0] for r in df.select(bucket_key("n")).collect()] == ["key-3", "key--3", "key-0", "key-0"]


def test_repeat_expand_guards_non_positive(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 0), (5, -1), (6, None)], "id long, n int")
    got = sorted((r["id"], r["unit_no"], r["marker"]) for r in repeat_expand(df, "n", keep=["id"]).collect())
    assert got == [(1, 1, "a"), (2, 1, "a"), (2, 2, "aa"), (3, 1, "a"), (3, 2, "aa"), (3, 3, "aaa")]


def test_window_starts(spark):
    df = spark.createDataFrame([(1_000_000_054_000,), (1_000_000_059_999,), (0,), (-1,)], "t long")
    got = [r[0] for r in df.select(window_start_ms("t", 10_000)).collect()]
    assert got == [1_000_000_050_000, 1_000_000_050_000, 0, -10_000]
    slid = [r[0] for r in df.select(sliding_starts_ms("t", 10_000, 5_000)).collect()]
    assert slid[0] == [1_000_000_045_000, 1_000_000_050_000]
    assert slid[2] == [-5_000, 0]


def test_utc_second_key_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2026-03-02 00:02:09.937087 UTC' AS ts")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(utc_second_key("ts")).first()[0] == "2026-03-02 00:02:09"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_word_count_plan_stays_in_jvm(spark):
    df = spark.createDataFrame([(x,) for x in SHORT_LINES], "line string")
    plan = word_count(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_patterns_end_at_the_end_of_the_text(spark):
    from rillet.functions.pairs import parse_pairs
    from rillet.functions.text import whitespace_tokens

    ends = ["", "\r", "\n", "\u2028"]
    lines = spark.createDataFrame([("(4,5)" + end,) for end in ends], "line string")
    assert [r["ok"] for r in parse_pairs(lines).collect()] == [True, False, False, False]
    text = spark.createDataFrame([("a \u2028",)], "t string")
    assert text.select(whitespace_tokens("t").alias("w")).first()["w"] == ["a", "\u2028"]


def test_utc_second_keys_differ_where_local_time_repeats(spark):
    from pyspark.sql import functions as F

    from rillet.functions.timekeys import utc_second_key

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = spark.createDataFrame([(1793511000,), (1793514600,)], "s long")
        keys = [r["k"] for r in seconds.select(utc_second_key(F.timestamp_seconds("s")).alias("k")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert keys == ["2026-11-01 05:30:00", "2026-11-01 06:30:00"]
