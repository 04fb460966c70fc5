"""Jobs whose output is not fixed row by row still obey laws: partial results add up to the
whole, and per-partition summaries cover every row."""

from pyspark.sql import functions as F

from rillet.plans import edits, words
from rillet.sources.tables import read_table
from tests.helpers import as_multiset


def test_partition_summary_covers_every_line(spark, data_root):
    base = f"{data_root}/odd"
    lines = read_table(spark, base, "text_lines")
    summary = words.partition_summary_job(spark, base).collect()
    assert sum(r["lines"] for r in summary) == lines.count()
    assert sum(r["chars"] for r in summary) == lines.select(F.sum(F.length("line"))).first()[0]
    assert len({r["partition"] for r in summary}) == len(summary)


def test_partial_word_combine_adds_up(spark, data_root):
    base = f"{data_root}/odd"
    partial = words.partial_word_combine_job(spark, base)
    merged = partial.groupBy("word").agg(F.sum("count").alias("count"))
    assert as_multiset(merged.collect()) == as_multiset(words.batch_word_count_job(spark, base).collect())
    assert partial.groupBy("partition", "word").count().filter("count > 1").count() == 0


def test_global_combine_and_apply_agree_with_totals(spark, data_root):
    base = f"{data_root}/odd"
    feed = read_table(spark, base, "edit_events")
    want = feed.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_bot").alias("bots"),
                    F.sum("byte_diff").alias("bytes"), F.max("byte_diff").alias("largest")).first()
    parts = edits.global_combine_job(spark, base).collect()
    assert sum(r["rows"] for r in parts) == want["rows"]
    assert sum(r["bot_rows"] for r in parts) == want["bots"]
    assert sum(r["bytes"] for r in parts) == want["bytes"]
    assert max(r["largest"] for r in parts if r["largest"] is not None) == want["largest"]
    whole = edits.global_apply_job(spark, base).first()
    assert (whole["rows"], whole["bot_rows"], whole["bytes"], whole["largest"]) == \
        (want["rows"], want["bots"], want["bytes"], want["largest"])
