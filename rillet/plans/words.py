"""Word counts over text: batch, SQL, per-partition, combinable, streamed and windowed.

Counting is always ``explode`` of tokens followed by a grouped count, which Spark runs as a
map-side partial count and a final count: a very common word costs one row per task in the
shuffle, never one row per occurrence.  Only sliding windows count after the shuffle
(``sliding_word_count`` says why).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import explode_whitespace_tokens, explode_words
from rillet.functions.timekeys import tick_number
from rillet.session import scratch_path
from rillet.sources.files import text_scan, text_sink
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.runner import finish_partial_aggregate, land, run_partial_aggregate

# Word totals from a registered table of (word, frequency) rows, as SQL text; ``{view}`` is the
# name the table was registered under.
WORD_TOTALS_SQL = "SELECT word, SUM(frequency) AS frequency FROM {view} GROUP BY word"

# Word counts over a table text_lines(line), tokenized the same way, for checking.
WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count
FROM (SELECT UNNEST(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

# Word totals over text_lines, named as the SQL job names them.
WORD_TOTALS_CHECK_SQL = """
SELECT word, COUNT(*) AS frequency
FROM (SELECT UNNEST(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

DOCUMENT_WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count
FROM (SELECT UNNEST(regexp_split_to_array(lower(text), '[^a-z0-9_]+')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
"""

COMBINABLE_WORD_SUM_SQL = """
SELECT word || '-' || CAST(COUNT(*) AS VARCHAR) AS result
FROM (SELECT UNNEST(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""


def word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """``word``, ``count`` over every line of ``lines[text]``."""
    texts = lines.select(text)
    return explode_words(texts, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def render_word_counts(counts: DataFrame) -> DataFrame:
    """``word count`` text lines."""
    return counts.select(F.concat_ws(" ", "word", F.col("count").cast("string")).alias("value"))


def word_count_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Word counts over plain text files (one row per line).  With ``out``, they are written there as
    ``word count`` lines, and what is returned is read from these."""
    counts = word_count(text_scan(spark, path), "line")
    if not out:
        return counts
    text_sink(render_word_counts(counts), out)
    written = F.split("line", " ")
    return text_scan(spark, out).select(written[0].alias("word"), written[1].cast("long").alias("count"))


def batch_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(read_table(spark, base_dir, "text_lines"), "line")


def word_count_sql(spark: SparkSession, lines: DataFrame, text: str = "line",
                   view: str = "word_frequencies") -> DataFrame:
    """Register (word, frequency = 1) rows as a view and total them with SQL text."""
    explode_words(lines, text).select("word", F.lit(1).cast("bigint").alias("frequency")) \
        .createOrReplaceTempView(view)
    return spark.sql(WORD_TOTALS_SQL.format(view=view))


def word_count_sql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_sql(spark, read_table(spark, base_dir, "text_lines"))


def document_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(read_table(spark, base_dir, "documents"), "text")


def combinable_word_sum(lines: DataFrame, text: str = "line") -> DataFrame:
    """``word-count`` texts: partial counts per task, a final sum, then the text step."""
    return word_count(lines, text).select(
        F.concat(F.col("word"), F.lit("-"), F.col("count").cast("string")).alias("result"))


def combinable_word_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return combinable_word_sum(read_table(spark, base_dir, "text_lines"))


def _count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    totals: dict[str, int] = {}
    for pdf in batches:
        for word, n in pdf["word"].value_counts().items():
            totals[word] = totals.get(word, 0) + int(n)
    part = TaskContext.get().partitionId()
    yield pd.DataFrame({"partition": [part] * len(totals), "word": list(totals),
                        "count": list(totals.values())})


def partial_word_combine(lines: DataFrame, text: str = "line") -> DataFrame:
    """Word counts combined inside each partition only (no shuffle): one row per partition and
    word.  Summing ``count`` per word over partitions gives the full word count."""
    return explode_words(lines, text).mapInPandas(
        _count_partition, "partition int, word string, count long")


def partial_word_combine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return partial_word_combine(read_table(spark, base_dir, "text_lines"))


def _summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    lines = chars = 0
    first = last = None
    for pdf in batches:
        lines += len(pdf)
        chars += int(pdf["line"].str.len().sum())
        if len(pdf):
            lo, hi = int(pdf["line_id"].min()), int(pdf["line_id"].max())
            first = lo if first is None else min(first, lo)
            last = hi if last is None else max(last, hi)
    yield pd.DataFrame({"partition": [TaskContext.get().partitionId()], "lines": [lines],
                        "chars": [chars], "first_line_id": [first], "last_line_id": [last]})


def partition_summary(lines: DataFrame) -> DataFrame:
    """One function over each whole partition: its line count, character count and line-id
    range (one row per partition)."""
    return lines.select("line_id", "line").mapInPandas(
        _summarize_partition,
        "partition int, lines long, chars long, first_line_id long, last_line_id long")


def partition_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return partition_summary(read_table(spark, base_dir, "text_lines"))


def token_stream(lines: DataFrame, text: str = "line") -> DataFrame:
    """One ``(word, 1)`` record per token, no aggregation; batch or stream."""
    return explode_words(lines, text).select("word", F.lit(1).alias("one"))


def render_token(records: DataFrame) -> DataFrame:
    """``(word,1)`` text lines."""
    return records.select(F.concat(F.lit("("), F.col("word"), F.lit(","),
                                   F.col("one").cast("string"), F.lit(")")).alias("value"))


def token_stream_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                     trigger: dict | None = None) -> DataFrame:
    """Stream the lines, write each token record as a ``(word,1)`` text line (exactly once, via
    the file sink's commit log), and read the records back from the written lines."""
    work = work_dir or scratch_path(spark, "token_stream")
    lines = stream_table(spark, base_dir, "text_lines")
    written = land(render_token(token_stream(lines)), f"{work}/out", f"{work}/checkpoint",
                   fmt="text", trigger=trigger)
    return written.select(F.regexp_extract("value", r"^\((.*),1\)$", 1).alias("word"),
                          F.lit(1).alias("one"))


def tumbling_word_count(lines: DataFrame, time: str = "ts", size: str = "5 seconds",
                        text: str = "line") -> DataFrame:
    """Counts per tumbling window and word (batch form)."""
    words = explode_words(lines.select(time, text), text, keep=[time])
    return (words.groupBy(F.window(time, size).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def tumbling_word_count_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Streamed: every micro-batch adds its partial counts per (window, word), and the result
    sums them, so every line counts however late it arrives.  A window's start stands for it, since its end
    would only make every shuffled row longer."""
    work = work_dir or scratch_path(spark, "tumbling_word_count")
    words = explode_words(stream_table(spark, base_dir, "text_lines"), "line", keep=["ts"])
    run_partial_aggregate(
        words, [F.window("ts", "5 seconds").getField("start").alias("window_start"), "word"],
        {"count": F.count(F.lit(1))}, f"{work}/counts", f"{work}/counts_checkpoint", trigger)
    done = finish_partial_aggregate(spark, f"{work}/counts", ["window_start", "word"], {"count": F.sum("count")}, additive=True)
    return done.select("window_start", (F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"),
                       "word", F.col("count").cast("bigint").alias("count"))


def sliding_word_count(lines: DataFrame, time: str = "ts", size: str = "5 seconds",
                       slide: str = "1 second", text: str = "line") -> DataFrame:
    """Case-sensitive white-space words per sliding window; each line lies in size/slide
    windows.

    Words are shuffled as they are, since few repeat within one window, and counting them before would hold nearly
    all of them in memory.  They meet by word and stretch of time, so a very common word is still spread
    over many tasks.  There they are counted by tick, the longest time that divides size and slide, and walked
    in order: each window is given out at its first tick that has the word, with the sum from there to its end."""
    length, step = (pd.Timedelta(t) // pd.Timedelta(1, "us") for t in (size, slide))
    tick = math.gcd(length, step)
    length, step = length // tick, step // tick
    windows = -(-length // step)
    stretch = 100 * windows * step
    ticks = lines.select(tick_number(time, tick).alias("tick"), text)
    # The last windows of a stretch reach into the next one, so its first ticks belong to both.
    since = F.pmod("tick", F.lit(stretch))
    places = F.when(since < length - step, F.array(since, since + stretch)).otherwise(F.array(since))
    words = (explode_whitespace_tokens(ticks, text, keep=["tick"]).select("tick", "word", F.explode(places).alias("since"))
             .select((F.col("tick") - F.col("since")).alias("stretch"), "word", "since"))
    counts = words.repartition("stretch", "word").groupBy("stretch", "word", "since").agg(F.count(F.lit(1)).alias("count"))
    walk = Window.partitionBy("stretch", "word").orderBy("since")
    sums = F.array("count", *[F.sum("count").over(walk.rangeBetween(0, k)) for k in range(1, length)])
    walked = counts.select("stretch", "word", "since", F.lag("since", 1, -1).over(walk).alias("before"), sums.alias("sums"))
    last = F.col("since") - F.pmod("since", F.lit(step))
    starts = [last - k * step for k in range(windows)]
    found = F.array(*[F.struct(start.alias("start"), F.get("sums", start + length - 1 - F.col("since")).alias("count"))
                      for start in starts])
    first = F.filter(found, lambda w: (w["start"] > F.col("before")) & (w["start"] < stretch) & w["count"].isNotNull())
    begin = (F.col("stretch") + F.col("start")) * tick
    return (walked.select("stretch", "word", F.inline(first))
            .select(F.timestamp_micros(begin).alias("window_start"), F.timestamp_micros(begin + length * tick).alias("window_end"),
                    "word", "count"))


def sliding_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sliding_word_count(read_table(spark, base_dir, "text_lines"))


FILE_KEYWORDS_SQL = """
WITH w AS (SELECT file, UNNEST(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines),
c AS (SELECT file, word, COUNT(*) AS count FROM w WHERE word <> '' GROUP BY ALL),
f AS (SELECT word, COUNT(*) AS files FROM c GROUP BY word),
n AS (SELECT COUNT(DISTINCT file) AS files FROM text_lines),
s AS (SELECT c.file, c.word, c.count, round(c.count * ln(n.files / f.files), 6) AS score
      FROM c JOIN f ON f.word = c.word, n WHERE f.files < n.files),
r AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS rank FROM s)
SELECT file, CAST(rank AS INTEGER) AS rank, word, count, score FROM r WHERE rank <= 10
"""


def file_keywords(lines: DataFrame, most: int = 10) -> DataFrame:
    """The words that tell each file apart from the others, best first: those that it has often and few
    other files have at all (tf-idf).  Words that every file has tell nothing and are left out.

    Counting comes first, so all later steps see a word once for each file.  Each task keeps only the best
    ``most`` words of a file before they are ranked together."""
    counts = explode_words(lines, "line", keep=["file"]).groupBy("file", "word").agg(F.count(F.lit(1)).alias("count"))
    holders = (counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
               .withColumn("files", lines.agg(F.count_distinct("file")).scalar()).where("holders < files"))
    scored = counts.join(holders, "word").withColumn(
        "score", F.round(F.col("count") * F.ln(F.col("files") / F.col("holders")), 6))
    rank = F.row_number().over(Window.partitionBy("file").orderBy(F.desc("score"), "word"))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= most)
            .select("file", "rank", "word", "count", "score"))


def file_keywords_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_keywords(read_table(spark, base_dir, "text_lines"))
