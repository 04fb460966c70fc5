"""Two kinds of events per key: joined within shared time windows, credited to each other, followed as steps
of a funnel, or kept as current profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.joins import time_window_join
from rillet.operators.scans import bucketed_latest
from rillet.session import scratch_path
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.runner import finish_partial_aggregate, land, run_partial_aggregate

#: Where times are walked backwards, they count from this day.
EPOCH = dt.date(1970, 1, 1)

CLICK_PURCHASE_JOIN_SQL = """
SELECT c.user_id, c.event_id AS click_id, p.event_id AS purchase_id, c.ts AS click_ts, p.ts AS purchase_ts
FROM events c JOIN events p
  ON c.user_id = p.user_id AND CAST(c.ts AS DATE) = CAST(p.ts AS DATE)
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""


def click_purchase_join(events: DataFrame) -> DataFrame:
    """Each user's clicks paired with their purchases of the same UTC day (an equi-join on
    (user, day); rows without user or time are ignored)."""
    base = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    clicks = base.filter(F.col("event_type") == "click").select(
        "user_id", F.to_date("ts").alias("_day"), F.col("event_id").alias("click_id"),
        F.col("ts").alias("click_ts"))
    buys = base.filter(F.col("event_type") == "purchase").select(
        "user_id", F.to_date("ts").alias("_day"), F.col("event_id").alias("purchase_id"),
        F.col("ts").alias("purchase_ts"))
    return clicks.join(buys, ["user_id", "_day"], "inner").select(
        "user_id", "click_id", "purchase_id", "click_ts", "purchase_ts")


def click_purchase_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_purchase_join(read_table(spark, base_dir, "events"))


PURCHASE_ATTRIBUTION_SQL = """
WITH p AS (SELECT row_number() OVER () AS n, * FROM events WHERE event_type = 'purchase'),
credited AS (
  SELECT p.n, c.event_id, c.ts, row_number() OVER (PARTITION BY p.n ORDER BY c.ts DESC, c.event_id DESC) AS place
  FROM p JOIN events c ON c.event_type = 'click' AND c.user_id = p.user_id AND c.ts <= p.ts)
SELECT p.user_id, p.event_id AS purchase_id, p.ts AS purchase_ts, c.event_id AS click_id, c.ts AS click_ts
FROM p LEFT JOIN credited c ON c.n = p.n AND c.place = 1
"""


def purchase_attribution(events: DataFrame) -> DataFrame:
    """Which click gets the credit for a purchase: the latest one of the same user that is not after it,
    among equal times the one with the greatest id.  Each purchase row gives one row; without such a click,
    a user or a time, its click is null.

    Clicks and purchases are walked together in the order of time, once, a day of a user at a time.  So a
    user's clicks are not paired with all purchases, and a busy user is shared between tasks."""
    steps = events.where(F.col("event_type").isin("click", "purchase")).select("user_id", "event_id", "ts", "event_type")
    placed = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    is_purchase = F.col("event_type") == "purchase"
    walk = steps.where(placed).withColumns({"day": F.to_date("ts"), "buys": is_purchase})
    click = F.when(~F.col("buys"), F.struct("event_id", "ts"))
    credited = bucketed_latest(walk, ["user_id"], ["ts", "buys", "event_id"], "day", click, "click").where("buys")
    bought = [F.col("user_id"), F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchase_ts")]
    unplaced = steps.where(is_purchase & ~placed).select(
        *bought, F.lit(None).cast("long").alias("click_id"), F.lit(None).cast(events.schema["ts"].dataType).alias("click_ts"))
    return credited.select(*bought, F.col("click.event_id").alias("click_id"), F.col("click.ts").alias("click_ts")).union(unplaced)


def purchase_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_attribution(read_table(spark, base_dir, "events"))


CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, ts, CAST(ts AS DATE) AS day FROM e WHERE event_type = 'view'),
c AS (SELECT v.user_id, v.ts AS view_ts, v.day, MIN(c.ts) AS click_ts FROM v JOIN e c ON c.event_type = 'click'
      AND c.user_id = v.user_id AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 7 DAY GROUP BY ALL),
b AS (SELECT DISTINCT c.user_id, c.day FROM c JOIN e p ON p.event_type = 'purchase'
      AND p.user_id = c.user_id AND p.ts > c.click_ts AND p.ts <= c.view_ts + INTERVAL 7 DAY)
SELECT day, (SELECT COUNT(DISTINCT user_id) FROM v WHERE v.day = d.day) AS viewers,
       (SELECT COUNT(DISTINCT user_id) FROM c WHERE c.day = d.day) AS clickers,
       (SELECT COUNT(*) FROM b WHERE b.day = d.day) AS buyers
FROM (SELECT DISTINCT day FROM v) d
"""


def conversion_funnel(events: DataFrame, days: int = 7) -> DataFrame:
    """How many of a day's viewers went on to click, and then to purchase, each step later than the one before
    and at most ``days`` after the view.  Rows without a user or a time don't count.

    Two walks back in time give each click the next purchase after it, and each view the next click after it.
    An earlier click never has a later next purchase, so the next click alone decides."""
    steps = (events.where(F.col("event_type").isin("view", "click", "purchase")).dropna(subset=["user_id", "ts"])
             .select("user_id", (F.col("ts") - F.lit(EPOCH)).alias("at"), F.to_date("ts").alias("day"),
                     F.col("event_type").alias("step")).distinct())

    def next_after(rows: DataFrame, step: str, found: Column, name: str) -> DataFrame:
        """Add what the user's next row of a kind holds; at equal times it comes last, so it isn't seen."""
        back = rows.withColumns({"back": -F.col("at"), "sought": F.col("step") == step})
        back = back.withColumn("bucket", -F.unix_date("day"))
        return bucketed_latest(back, ["user_id"], ["back", "sought"], "bucket", F.when(F.col("sought"), found), name)

    bought = next_after(steps, "purchase", F.col("at"), "purchase_at").select(*steps.columns, "purchase_at")
    seen = next_after(bought, "click", F.struct("at", "purchase_at"), "click").where("step = 'view'")
    end = F.col("at") + F.make_dt_interval(F.lit(days))
    viewers = seen.groupBy("day", "user_id").agg(
        F.max(F.coalesce(F.col("click.at") <= end, F.lit(False))).alias("clicked"),
        F.max(F.coalesce(F.col("click.purchase_at") <= end, F.lit(False))).alias("bought"))
    return viewers.groupBy("day").agg(F.count(F.lit(1)).alias("viewers"), F.count_if("clicked").alias("clickers"),
                                      F.count_if("bought").alias("buyers"))


def conversion_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion_funnel(read_table(spark, base_dir, "events"))


GRADE_SALARY_JOIN_SQL = """
SELECT g.name, g.grade, s.salary FROM grade_events g JOIN salary_events s
  ON g.name = s.name AND floor(epoch_us(g.ingest_ts) / 100000) = floor(epoch_us(s.ingest_ts) / 100000)
"""


def grade_salary_join(grades: DataFrame, salaries: DataFrame, size: str = "100 milliseconds") -> DataFrame:
    """Grades and salaries of the same name whose arrival times share a tumbling window."""
    return time_window_join(grades, salaries, "name", F.col("ingest_ts"), F.col("ingest_ts"), size,
                            [F.col("grade")], [F.col("salary")]).select("name", "grade", "salary")


def grade_salary_join_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Both sides read as streams stamped with their arrival time; pairs appended exactly once."""
    work = work_dir or scratch_path(spark, "grade_salary_join")
    grades = stream_table(spark, base_dir, "grade_events")
    salaries = stream_table(spark, base_dir, "salary_events")
    return land(grade_salary_join(grades, salaries), f"{work}/out", f"{work}/checkpoint", trigger=trigger)


STAFF_PROFILES_SQL = """
WITH g AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ingest_ts DESC, seq DESC) AS n FROM grade_events),
s AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ingest_ts DESC, seq DESC) AS n FROM salary_events)
SELECT COALESCE(g.name, s.name) AS name, g.grade, g.ingest_ts AS grade_at, s.salary, s.ingest_ts AS salary_at
FROM (SELECT * FROM g WHERE n = 1) g FULL JOIN (SELECT * FROM s WHERE n = 1) s ON g.name = s.name
"""


def staff_profiles_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       trigger: dict | None = None, files_at_once: int = 64) -> DataFrame:
    """Each person's current grade and salary, kept from two streams that come in their own time.

    Both streams add the latest row of each name they bring to a table of changes, and the profile takes the
    greatest of each side.  So it does not depend on the order of delivery or on restarts, and a side that
    has not come yet is null."""
    work = work_dir or scratch_path(spark, "staff_profiles")
    sides = []
    for kind in ("grade", "salary"):
        rows = stream_table(spark, base_dir, f"{kind}_events", files_at_once)
        run_partial_aggregate(rows, ["name"], {"latest": F.max(F.struct("ingest_ts", "seq", kind))},
                              f"{work}/{kind}", f"{work}/{kind}-checkpoint", trigger)
        latest = finish_partial_aggregate(spark, f"{work}/{kind}", ["name"], {"latest": F.max("latest")})
        sides.append(latest.select("name", F.col(f"latest.{kind}").alias(kind), F.col("latest.ingest_ts").alias(f"{kind}_at")))
    return sides[0].join(sides[1], "name", "full")
