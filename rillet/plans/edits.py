"""Wiki edit feed analytics.

The feed delivers some edits twice (identical rows with the same ``edit_id``).  Every job that
counts or sums edits first keeps one row per ``edit_id``: a shuffle on the edit id, which is
unique and so spreads evenly, carrying only the columns the job needs; the per-channel or
per-user aggregate after it reduces map-side, so the bot account that makes a tenth of all
edits, or a channel that holds most of them, is never held whole by one task.

Jobs that pick a single record per group (``largest_edit``, ``user_smallest_edit``) need no
de-duplication: copies are identical, so picking by (value, time, id) gives the same record.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.timekeys import epoch_micros, utc_day
from rillet.operators.aggregates import (chained_agg, distinct_rows, extreme_by, global_agg,
                                         global_apply, global_combine, group_reduce, hit_ratio_expr,
                                         multi_agg)
from rillet.operators.iterate import bulk_iterate
from rillet.operators.scans import bucketed_sessions
from rillet.operators.transforms import split_tags
from rillet.session import scratch_path
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.dedup import drop_redeliveries
from rillet.streaming.runner import finish_partial_aggregate, land, run_partial_aggregate

EDIT_COLUMNS = ["edit_id", "ts", "recv_ts", "channel", "title", "diff_url", "user", "byte_diff",
                "summary", "is_minor", "is_new", "is_unpatrolled", "is_bot", "is_special", "is_talk"]

# Delay beyond which an edit counts as late: 5.1 s, in microseconds.
LATE_AFTER_US = 5_100_000


def distinct_edits(edits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per edit_id, keeping only ``columns`` (plus edit_id).

    Rows with the same edit_id are identical copies, so distinct rows over the kept columns are
    one row per edit.  Grouping on all kept columns needs no aggregate buffer, so Spark uses a
    hash aggregate (no sort) on both sides of the shuffle."""
    cols = ["edit_id", *[c for c in columns if c != "edit_id"]]
    return edits.select(*cols).distinct()


def _edits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "edit_events")


BOT_EDIT_SHARE_SQL = """
WITH e AS (SELECT DISTINCT edit_id, is_bot FROM edit_events)
SELECT COUNT(*) AS edits, COUNT(*) FILTER (WHERE is_bot) AS bot_edits,
       CAST(COUNT(*) FILTER (WHERE is_bot) AS DOUBLE) / NULLIF(COUNT(*), 0) AS bot_share
FROM e
"""


def bot_edit_share(edits: DataFrame) -> DataFrame:
    """Distinct edits, those by bots, and their share (null for a feed without edits)."""
    d = distinct_edits(edits, ["is_bot"])
    return global_agg(d, {
        "edits": F.count(F.lit(1)),
        "bot_edits": F.count_if(F.col("is_bot")),
        "bot_share": hit_ratio_expr(F.col("is_bot"), 1.0),
    })


def bot_edit_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bot_edit_share(_edits(spark, base_dir))


CHANNEL_EDIT_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, channel, byte_diff FROM edit_events)
SELECT channel, COUNT(*) AS edits, CAST(SUM(byte_diff) AS BIGINT) AS bytes FROM e GROUP BY channel
"""


def channel_edit_totals(edits: DataFrame) -> DataFrame:
    """Pairwise combination per channel: each edit becomes (1, byte_diff) and records combine by
    adding both fields, an associative and commutative merge."""
    d = distinct_edits(edits, ["channel", "byte_diff"])
    return group_reduce(d, ["channel"],
                        {"edits": F.lit(1).cast("bigint"), "bytes": F.col("byte_diff").cast("bigint")},
                        {"edits": F.sum, "bytes": F.sum})


def channel_edit_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_edit_totals(_edits(spark, base_dir))


CHANNEL_MULTI_AGG_SQL = """
WITH e AS (SELECT DISTINCT edit_id, channel, byte_diff, ts FROM edit_events)
SELECT channel, CAST(SUM(byte_diff) AS BIGINT) AS total_bytes, MIN(ts) AS first_ts,
       MAX(byte_diff) AS max_byte_diff
FROM e GROUP BY channel
"""


def channel_multi_agg(edits: DataFrame) -> DataFrame:
    d = distinct_edits(edits, ["channel", "byte_diff", "ts"])
    return multi_agg(d, ["channel"], {
        "total_bytes": F.sum(F.col("byte_diff").cast("bigint")),
        "first_ts": F.min("ts"),
        "max_byte_diff": F.max("byte_diff"),
    })


def channel_multi_agg_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_multi_agg(_edits(spark, base_dir))


CHAINED_AGG_SQL = """
WITH e AS (SELECT DISTINCT edit_id, channel, "user", byte_diff FROM edit_events),
u AS (SELECT channel, "user", CAST(SUM(byte_diff) AS BIGINT) AS user_bytes FROM e GROUP BY channel, "user")
SELECT channel, MAX(user_bytes) AS max_user_bytes, COUNT(*) AS users FROM u GROUP BY channel
"""


def chained_agg_edits(edits: DataFrame) -> DataFrame:
    d = distinct_edits(edits, ["channel", "user", "byte_diff"])
    return chained_agg(
        d, ["channel", "user"], {"user_bytes": F.sum(F.col("byte_diff").cast("bigint"))},
        ["channel"], {"max_user_bytes": F.max("user_bytes"), "users": F.count(F.lit(1))})


def chained_agg_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return chained_agg_edits(_edits(spark, base_dir))


USER_SMALLEST_EDIT_SQL = """
SELECT "user", arg_min(edit_id, (byte_diff, ts, edit_id)) AS edit_id,
       arg_min(byte_diff, (byte_diff, ts, edit_id)) AS byte_diff,
       arg_min(ts, (byte_diff, ts, edit_id)) AS ts,
       arg_min(title, (byte_diff, ts, edit_id)) AS title
FROM edit_events GROUP BY "user"
"""


def user_smallest_edit(edits: DataFrame) -> DataFrame:
    return extreme_by(edits, ["user"], ["byte_diff", "ts", "edit_id"],
                      ["edit_id", "byte_diff", "ts", "title"])


def user_smallest_edit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_smallest_edit(_edits(spark, base_dir))


DISTINCT_USER_TITLES_SQL = 'SELECT DISTINCT "user", title FROM edit_events'


def distinct_user_titles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_rows(_edits(spark, base_dir).select("user", "title"))


LARGEST_EDIT_SQL = """
SELECT edit_id, "user", byte_diff, ts, title FROM edit_events
ORDER BY byte_diff DESC, ts DESC, edit_id DESC LIMIT 1
"""


def largest_edit(edits: DataFrame) -> DataFrame:
    """The single greatest record: a keyless ``max_by`` (partial per task, one final row), not a
    sort of the whole table."""
    return extreme_by(edits, [], ["byte_diff", "ts", "edit_id"],
                      ["edit_id", "user", "byte_diff", "ts", "title"], largest=True)


def largest_edit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_edit(_edits(spark, base_dir))


LATE_EDIT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, channel, ts, recv_ts FROM edit_events)
SELECT channel, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS edits,
       COUNT(*) FILTER (WHERE epoch_us(recv_ts) - epoch_us(ts) > 5100000) AS late_edits,
       CAST(floor(MAX(epoch_us(recv_ts) - epoch_us(ts)) / 1000) AS BIGINT) AS max_delay_ms
FROM e GROUP BY 1, 2
"""


def late_edit_counts(edits: DataFrame) -> DataFrame:
    """Per channel and UTC day: edits, edits received more than 5.1 s after their event time,
    and the greatest delay in whole milliseconds (rounded down)."""
    d = distinct_edits(edits, ["channel", "ts", "recv_ts"])
    delay = epoch_micros("recv_ts") - epoch_micros("ts")
    g = d.groupBy("channel", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(delay > F.lit(LATE_AFTER_US)).alias("late_edits"),
        F.max(delay).alias("_max_us"))
    return g.select("channel", "day", "edits", "late_edits",
                    F.floor(F.col("_max_us") / F.lit(1000)).cast("bigint").alias("max_delay_ms"))


def late_edit_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_edit_counts(_edits(spark, base_dir))


EDIT_DEDUP_SQL = "SELECT DISTINCT * FROM edit_events"


def edit_dedup(edits: DataFrame, path: str) -> DataFrame:
    """Write one row per edit_id with every column, and return the written table."""
    distinct_edits(edits, EDIT_COLUMNS).write.parquet(path)
    return edits.sparkSession.read.parquet(path)


def edit_dedup_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    return edit_dedup(_edits(spark, base_dir), out or scratch_path(spark, "edit_dedup"))


def edit_messages(edits: DataFrame) -> DataFrame:
    """Message records for a queue: key = user, value = the edit as JSON text (timestamps in
    ISO-8601 UTC with microseconds, nulls written as JSON null, Unicode kept)."""
    value = F.to_json(F.struct(*[F.col(c) for c in EDIT_COLUMNS]), {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    })
    return edits.select("edit_id", F.col("user").alias("msg_key"), value.alias("value"))


def edits_to_topic_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       trigger: dict | None = None, redelivery_within: str | None = None) -> DataFrame:
    """Stream the feed, drop repeated deliveries (the state store remembers published ids, so a
    restart neither loses nor repeats an edit), and append the messages to the output topic
    folder; returns what the topic holds.  ``redelivery_within`` bounds the remembered ids by
    receive time."""
    work = work_dir or scratch_path(spark, "edits_to_topic")
    feed = drop_redeliveries(stream_table(spark, base_dir, "edit_events"), ["edit_id"], "recv_ts",
                             redelivery_within)
    return land(edit_messages(feed), f"{work}/topic", f"{work}/checkpoint", trigger=trigger)


USER_EDIT_BYTES_SQL = """
WITH e AS (SELECT DISTINCT edit_id, "user", byte_diff, ts FROM edit_events)
SELECT "user", to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end,
       CAST(SUM(byte_diff) AS BIGINT) AS bytes
FROM e GROUP BY 1, 2, 3
"""


def user_edit_bytes_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        trigger: dict | None = None, redelivery_within: str | None = None) -> DataFrame:
    """Per user and 5 s window, bytes folded from 0.  Streamed and keyed by user: repeated
    deliveries are dropped with the state store, and each micro-batch folds its rows into partial
    sums that the result adds up, so late edits count too."""
    work = work_dir or scratch_path(spark, "user_edit_bytes")
    feed = drop_redeliveries(
        stream_table(spark, base_dir, "edit_events").select("edit_id", "user", "byte_diff", "ts", "recv_ts"),
        ["edit_id"], "recv_ts", redelivery_within)
    run_partial_aggregate(
        feed, ["user", F.window("ts", "5 seconds").alias("w")],
        {"bytes": F.sum(F.col("byte_diff").cast("bigint"))}, f"{work}/partials",
        f"{work}/checkpoint", trigger)
    done = finish_partial_aggregate(spark, f"{work}/partials", ["user", "w"],
                                    {"bytes": F.lit(0).cast("bigint") + F.sum("bytes")})
    return done.select("user", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "bytes")


CHANNEL_SLIDING_BYTES_SQL = """
WITH e AS (SELECT DISTINCT edit_id, channel, byte_diff, ts FROM edit_events),
w AS (SELECT channel, byte_diff, floor(epoch_us(ts) / 1000000) - k AS s
      FROM e, range(0, 5) AS r(k))
SELECT channel, to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end,
       COUNT(*) AS edits, CAST(SUM(byte_diff) AS BIGINT) AS bytes
FROM w GROUP BY 1, 2, 3
"""


def channel_sliding_bytes(edits: DataFrame) -> DataFrame:
    d = distinct_edits(edits, ["channel", "byte_diff", "ts"])
    g = d.groupBy("channel", F.window("ts", "5 seconds", "1 second").alias("w")).agg(
        F.count(F.lit(1)).alias("edits"), F.sum(F.col("byte_diff").cast("bigint")).alias("bytes"))
    return g.select("channel", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "edits", "bytes")


def channel_sliding_bytes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_sliding_bytes(_edits(spark, base_dir))


def _combine_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    rows = bots = bytes_ = 0
    largest = None
    for pdf in batches:
        rows += len(pdf)
        bots += int(pdf["is_bot"].sum())
        bytes_ += int(pdf["byte_diff"].astype("int64").sum())
        if len(pdf):
            m = int(pdf["byte_diff"].max())
            largest = m if largest is None else max(largest, m)
    yield pd.DataFrame({"partition": [TaskContext.get().partitionId()], "rows": [rows],
                        "bot_rows": [bots], "bytes": [bytes_], "largest": [largest]})


GLOBAL_COMBINE_SCHEMA = "partition int, rows long, bot_rows long, bytes long, largest int"


def global_combine_edits(edits: DataFrame) -> DataFrame:
    """Keyless partial combine inside each partition, with no shuffle: per partition the row
    count, bot rows, net bytes and largest change.  The rows are partial results; summing them
    (and taking the max of ``largest``) gives the totals over the feed."""
    return global_combine(edits.select("is_bot", "byte_diff"), _combine_partition,
                          GLOBAL_COMBINE_SCHEMA)


def global_combine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_combine_edits(_edits(spark, base_dir))


def _finish_totals(partials: pd.DataFrame) -> pd.DataFrame:
    rows = int(partials["rows"].sum())
    largest = partials["largest"].dropna()
    return pd.DataFrame({
        "rows": [rows],
        "bot_rows": [int(partials["bot_rows"].sum())],
        "bytes": [int(partials["bytes"].sum())],
        "largest": [int(largest.max()) if len(largest) else None],
        "partials": [len(partials)],
    })


def global_apply_edits(edits: DataFrame) -> DataFrame:
    """One function over all edit rows: per-partition partial totals are combined across the
    cluster first, and only those partials meet in the final call (one row: rows, bot rows, net
    bytes, largest change, and how many partials were merged)."""
    return global_apply(edits.select("is_bot", "byte_diff"), _combine_partition,
                        GLOBAL_COMBINE_SCHEMA, _finish_totals,
                        "rows long, bot_rows long, bytes long, largest int, partials long")


def global_apply_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_apply_edits(_edits(spark, base_dir))


EDIT_ROUTES_SQL = """
WITH e AS (SELECT DISTINCT edit_id, byte_diff, is_bot, is_minor, is_new, is_talk FROM edit_events)
SELECT route, COUNT(*) AS edits, CAST(SUM(byte_diff) AS BIGINT) AS bytes
FROM (SELECT 'bot' AS route, byte_diff FROM e WHERE is_bot
      UNION ALL SELECT 'minor', byte_diff FROM e WHERE is_minor
      UNION ALL SELECT 'new_page', byte_diff FROM e WHERE is_new
      UNION ALL SELECT 'talk', byte_diff FROM e WHERE is_talk
      UNION ALL SELECT 'removal', byte_diff FROM e WHERE byte_diff < 0)
GROUP BY route
"""


def edit_routes(edits: DataFrame) -> DataFrame:
    """Edits and net bytes of each review route.  An edit takes every route whose rule it meets,
    or none; all routes are counted in one pass over the feed."""
    d = distinct_edits(edits, ["byte_diff", "is_bot", "is_minor", "is_new", "is_talk"])
    tagged = split_tags(d, {"bot": F.col("is_bot"), "minor": F.col("is_minor"), "new_page": F.col("is_new"),
                            "talk": F.col("is_talk"), "removal": F.col("byte_diff") < 0})
    return (tagged.select("byte_diff", F.explode("routes").alias("route")).groupBy("route")
            .agg(F.count(F.lit(1)).alias("edits"), F.sum(F.col("byte_diff").cast("bigint")).alias("bytes")))


def edit_routes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return edit_routes(_edits(spark, base_dir))


def drop_weak_links(links: DataFrame, user: list[str], page: list[str], least: int) -> DataFrame:
    """The largest part of a table of links in which every user has at least ``least`` pages and every page
    at least ``least`` users, with these counts as ``pages`` and ``users``.

    Dropping a user may leave a page with too few, and the other way round, so both are dropped in rounds
    until all that remain have enough."""
    enough = (F.col("pages") >= least) & (F.col("users") >= least)

    def drop_weak(pairs: DataFrame, _: int) -> DataFrame:
        kept = pairs.where(enough).select(*user, *page)
        return (kept.join(kept.groupBy(*user).agg(F.count(F.lit(1)).alias("pages")), user)
                .join(kept.groupBy(*page).agg(F.count(F.lit(1)).alias("users")), page))

    pairs = links.select(*user, *page).dropna().distinct().withColumns({"pages": F.lit(least), "users": F.lit(least)})
    return bulk_iterate(pairs, drop_weak, sys.maxsize, terminate=lambda left: left.where(~enough))


def collaboration_core(edits: DataFrame, least: int = 3) -> DataFrame:
    """The densely edited part of the wiki: users who edited at least ``least`` titles, and titles
    edited by at least ``least`` users, counting only users and titles that stay themselves.  Returns each
    remaining (``user``, ``title``) pair with ``titles`` of the user and ``users`` of the title.  Edits
    without a user or title don't count."""
    core = drop_weak_links(edits, ["user"], ["title"], least)
    return core.select("user", "title", F.col("pages").alias("titles"), "users")


def collaboration_core_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return collaboration_core(_edits(spark, base_dir))


def editor_page_core_job(spark: SparkSession, base_dir: str, least: int = 5) -> DataFrame:
    """The same for pages as they are told apart on the wiki, by channel and title: the editors and pages to
    look at for topics with a real community."""
    return drop_weak_links(_edits(spark, base_dir), ["user"], ["channel", "title"], least).select("user", "channel", "title")


EDITOR_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, "user", ts, channel, title, byte_diff FROM edit_events),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts, edit_id) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS opens FROM e),
s AS (SELECT *, SUM(opens) OVER (PARTITION BY "user" ORDER BY ts, edit_id ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT "user", MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS edits,
       COUNT(DISTINCT (channel, title)) AS pages, CAST(SUM(byte_diff) AS BIGINT) AS bytes
FROM s GROUP BY "user", session
"""


def editor_sessions(edits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How editors work: their edits cut into sessions wherever more than the gap lies between two, with
    the span, edits, pages and net bytes of each.  Sessions are numbered in time buckets, so a bot that never
    pauses is still worked on by many tasks.

    Edits are shuffled once, by user and hour.  Copies of an edit meet there too, and both the numbering inside
    an hour and the summary of hours start from that same shuffle.  Edits without a user or a time belong to no
    session; a user's are reported together."""
    minute = 60_000_000
    hour = F.floor(epoch_micros("ts") / F.lit(60 * minute))
    by_hour = edits.withColumn("hour", hour).repartition("user", "hour")
    d = distinct_edits(by_hour, ["user", "hour", "ts", "channel", "title", "byte_diff"]).withColumn("at", epoch_micros("ts"))
    # Numbering joins on user and hour.  With nulls taken out first, both sides of that join read the same rows,
    # and Spark shuffles them only once.
    known = F.col("user").isNotNull() & F.col("ts").isNotNull()
    numbered = bucketed_sessions(d.where(known), ["user"], "at", ["edit_id"], gap_minutes * minute, "hour", "session")
    numbered = numbered.unionByName(d.where(~known).withColumn("session", F.lit(None).cast("bigint")))
    return numbered.groupBy("user", "session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("edits"),
        F.count_distinct(F.struct("channel", "title")).alias("pages"),
        F.sum(F.col("byte_diff").cast("bigint")).alias("bytes")).drop("session")


def editor_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return editor_sessions(_edits(spark, base_dir))


DAILY_TOP_PAGES_SQL = """
WITH e AS (SELECT DISTINCT edit_id, channel, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, title, "user" FROM edit_events),
c AS (SELECT channel, day, title, COUNT(*) AS edits, COUNT(DISTINCT "user") AS editors FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY channel, day ORDER BY edits DESC, title) AS rank FROM c)
SELECT channel, day, CAST(rank AS INTEGER) AS rank, title, edits, editors FROM r WHERE rank <= 10
"""


def daily_top_pages(edits: DataFrame, most: int = 10) -> DataFrame:
    """The most edited titles of each channel and UTC day, ranked by edits and then by title.  Spark keeps
    only ``most`` titles of a channel and day in each task before it ranks them together."""
    d = distinct_edits(edits, ["channel", "ts", "title", "user"])
    counts = d.groupBy("channel", utc_day("ts").alias("day"), "title").agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("user").alias("editors"))
    rank = F.row_number().over(Window.partitionBy("channel", "day").orderBy(F.desc("edits"), "title"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= most)
            .select("channel", "day", "rank", "title", "edits", "editors"))


def daily_top_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_top_pages(_edits(spark, base_dir))


EDIT_SPIKES_SQL = """
WITH e AS (SELECT DISTINCT edit_id, channel, time_bucket(INTERVAL 1 HOUR, ts) AS hour FROM edit_events),
c AS (SELECT channel, hour, COUNT(*) AS edits FROM e GROUP BY ALL),
h AS (SELECT channel, UNNEST(generate_series(MIN(hour), MAX(hour), INTERVAL 1 HOUR)) AS hour FROM c GROUP BY channel),
d AS (SELECT h.channel, h.hour, COALESCE(c.edits, 0) AS edits,
             row_number() OVER (PARTITION BY h.channel ORDER BY h.hour) AS place
      FROM h LEFT JOIN c ON c.channel = h.channel AND c.hour = h.hour),
u AS (SELECT *, CASE WHEN place > 24 THEN AVG(edits) OVER (
                PARTITION BY channel ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS usual FROM d)
SELECT channel, hour, edits, usual, COALESCE(edits > 3 * usual, false) AS spike FROM u
"""


def edit_spikes(edits: DataFrame, hours: int = 24, times: float = 3) -> DataFrame:
    """Edits of every channel and hour, beside the usual number: the mean of the ``hours`` before.  An hour
    with more than ``times`` as many is a spike.  Hours without edits count as 0; where a channel has no full
    span of hours behind it yet, the usual number is null and nothing is a spike.

    Only hourly counts are filled up and walked, so their number follows time, not edits."""
    hour = 3_600_000_000
    d = distinct_edits(edits, ["channel", "ts"]).select("channel", F.floor(epoch_micros("ts") / hour).alias("at"))
    counts = d.groupBy("channel", "at").agg(F.count(F.lit(1)).alias("edits"))
    span = counts.groupBy("channel").agg(F.explode(F.sequence(F.min("at"), F.max("at"))).alias("at"))
    by_hour = Window.partitionBy("channel").orderBy("at")
    before = by_hour.rowsBetween(-hours, -1)
    filled = span.join(counts, ["channel", "at"], "left").select("channel", "at", F.coalesce("edits", F.lit(0)).alias("edits"))
    usual = F.when(F.count("edits").over(before) == hours, F.avg("edits").over(before))
    return filled.withColumn("usual", usual).select(
        "channel", F.timestamp_micros(F.col("at") * hour).alias("hour"), "edits", "usual",
        F.coalesce(F.col("edits") > F.col("usual") * times, F.lit(False)).alias("spike"))


def edit_spikes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return edit_spikes(_edits(spark, base_dir))
