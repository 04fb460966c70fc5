"""Jobs over a text file of integer pairs: parsing with a quarantine, point totals, and a
Fibonacci-style feedback loop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.pairs import parse_pairs, render_nested, render_pair
from rillet.operators.aggregates import global_agg
from rillet.operators.iterate import feedback_iterate
from rillet.operators.transforms import unpivot
from rillet.session import scratch_path
from rillet.sources.tables import read_table
from rillet.streaming.loop import run_feedback

# Pair lines accepted when, spaces removed, they read (a,b) with 32-bit integers.
PARSE_PAIRS_SQL_BODY = """
WITH c AS (SELECT line_id, replace(line, ' ', '') AS s FROM pair_lines),
m AS (SELECT line_id, regexp_matches(s, '^\\(([+-]?[0-9]+),([+-]?[0-9]+)\\)$') AS ok,
             TRY_CAST(regexp_extract(s, '^\\(([+-]?[0-9]+),([+-]?[0-9]+)\\)$', 1) AS HUGEINT) AS a,
             TRY_CAST(regexp_extract(s, '^\\(([+-]?[0-9]+),([+-]?[0-9]+)\\)$', 2) AS HUGEINT) AS b FROM c),
p AS (SELECT line_id, COALESCE(ok AND a BETWEEN -2147483648 AND 2147483647
                                  AND b BETWEEN -2147483648 AND 2147483647, false) AS ok, a, b FROM m)
"""

PAIR_PARSE_QUARANTINE_SQL = PARSE_PAIRS_SQL_BODY + """
SELECT line_id, CASE WHEN ok THEN CAST(a AS INTEGER) END AS a, CASE WHEN ok THEN CAST(b AS INTEGER) END AS b, ok FROM p
"""

POINT_TOTALS_SQL = PARSE_PAIRS_SQL_BODY + """
SELECT 'x' AS name, CAST(COALESCE(SUM(a) FILTER (WHERE ok AND a > 1), 0) AS BIGINT) AS total FROM p
UNION ALL
SELECT 'y', CAST(COALESCE(SUM(b) FILTER (WHERE ok AND a > 1), 0) AS BIGINT) FROM p
"""


def pair_parse_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Parse every line; accepted pairs go to ``<path>/ok=true`` and rejected lines, with their
    line_id and text, to the quarantine ``<path>/ok=false`` in one partitioned write.  Returns
    line_id, a, b, ok over both."""
    parsed = parse_pairs(lines, "line", "a", "b", "ok")
    parsed.select("line_id", "line", "a", "b", "ok").write.partitionBy("ok").parquet(path)
    stored = lines.sparkSession.read.schema("line_id long, line string, a int, b int, ok boolean")
    return stored.parquet(path).select("line_id", "a", "b", "ok")


def pair_parse_quarantine_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    return pair_parse_quarantine(read_table(spark, base_dir, "pair_lines"),
                                 out or scratch_path(spark, "pair_parse_quarantine"))


def point_totals(lines: DataFrame) -> DataFrame:
    """Points with x > 1, both components summed exactly in 64 bits, as (name, total) rows."""
    points = parse_pairs(lines).filter(F.col("ok") & (F.col("a") > 1))
    sums = global_agg(points, {
        "x": F.coalesce(F.sum(F.col("a").cast("bigint")), F.lit(0).cast("bigint")),
        "y": F.coalesce(F.sum(F.col("b").cast("bigint")), F.lit(0).cast("bigint")),
    })
    return unpivot(sums, [], ["x", "y"], "name", "total")


def point_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return point_totals(read_table(spark, base_dir, "pair_lines"))


FIBONACCI_BOUND = 100
FIBONACCI_MAX_STEPS = 100


def fibonacci_steps(pairs: DataFrame, bound: int = FIBONACCI_BOUND,
                    max_steps: int = FIBONACCI_MAX_STEPS) -> DataFrame:
    """For each pair (a, b): step (x, y) -> (y, x + y) at least once and go on while both are
    below ``bound``; ``steps`` is the number taken, or null when still below after
    ``max_steps``.  Arithmetic is exact (38-digit decimals never wrap)."""
    out = feedback_iterate(*_fibonacci(pairs, bound), max_steps, "steps")
    return out.select("line_id", "a", "b", F.col("steps").cast("int").alias("steps"))


def _fibonacci(pairs: DataFrame, bound: int) -> tuple[DataFrame, dict[str, Column], Column]:
    """The rows that go round, their step, and when they leave."""
    start = pairs.select("line_id", "a", "b", F.col("a").cast("decimal(38,0)").alias("x"),
                         F.col("b").cast("decimal(38,0)").alias("y"))
    step = {"x": F.col("y"), "y": F.col("x") + F.col("y")}
    return start, step, (F.col("x") >= F.lit(bound)) | (F.col("y") >= F.lit(bound))


def stream_fibonacci_steps(pairs: DataFrame, work: str, bound: int = FIBONACCI_BOUND,
                           max_steps: int = FIBONACCI_MAX_STEPS, trigger: dict | None = None) -> DataFrame:
    """``fibonacci_steps`` over a stream of pairs; started again with the same ``work`` folder, it goes on
    with the pairs that were still in the loop."""
    out = run_feedback(*_fibonacci(pairs, bound), max_steps, work, trigger, "steps")
    return out.select("line_id", "a", "b", F.col("steps").cast("int").alias("steps"))


def fibonacci_steps_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Parse the lines (rejects go to a quarantine with their line_id), run the loop, and
    write the result lines ``((a,b),steps)``."""
    work = out or scratch_path(spark, "fibonacci_steps")
    parsed = pair_parse_quarantine(read_table(spark, base_dir, "pair_lines"), f"{work}/parsed")
    result = fibonacci_steps(parsed.filter("ok"))
    result.write.parquet(f"{work}/steps")
    written = spark.read.parquet(f"{work}/steps")
    written.select(render_nested(render_pair("a", "b"),
                                 F.coalesce(F.col("steps").cast("string"), F.lit("null"))).alias("value")) \
        .write.text(f"{work}/lines")
    return written
