"""Iteration: a DataFrame step applied in rounds.

Spark plans have no cycles, so a loop is a sequence of plans.  Every few rounds the working set
is checkpointed into the shared checkpoint folder, which cuts the lineage (plans stay small, and
a lost executor costs at most the rounds since the last checkpoint instead of the whole loop).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import ensure_lineage_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint into the shared folder."""
    ensure_lineage_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bulk_iterate(df: DataFrame, step: Callable[[DataFrame, int], DataFrame], rounds: int,
                 terminate: Callable[[DataFrame], DataFrame] | None = None,
                 checkpoint_every: int = 50) -> DataFrame:
    """Apply ``step(df, round_no)`` for ``rounds`` rounds, each feeding the next.

    With ``terminate``, the loop stops after the first round that leaves ``terminate(current)``
    empty; each round is then checkpointed, so that the test doesn't repeat earlier ones.
    """
    current = df
    for i in range(rounds):
        current = step(current, i)
        if terminate is not None or (i + 1) % checkpoint_every == 0 and i + 1 < rounds:
            current = cut_lineage(current)
        if terminate is not None and terminate(current).isEmpty():
            break
    return current


def loop_round(columns: Sequence[str], updates: Mapping[str, Column], left: Column, steps: str) -> list[Column]:
    """The projection of one round: rows that have not ``left`` are stepped, the others stay as they are.
    It refers to columns by name, so one list of expressions serves every round."""
    return [(F.when(left, F.col(c)).otherwise(updates[c] if c in updates else F.col(c) + F.lit(1)).alias(c)
             if c in updates or c == steps else F.col(c)) for c in columns]


def feedback_iterate(df: DataFrame, updates: Mapping[str, Column], exits: Column,
                     max_rounds: int, steps: str = "steps", rounds_per_block: int = 20) -> DataFrame:
    """Step every row, then route it: rows meeting ``exits`` leave with the number of steps they
    took, the others are fed back.  Every row is stepped at least once; rows still in the loop
    after ``max_rounds`` leave with a null step count.

    ``updates`` maps columns to their next value (evaluated on the current values).  Inside a
    block of ``rounds_per_block`` rounds a row that has left is carried unchanged (one projection
    per round, not a separate plan per route); at the end of every block the set is
    checkpointed, the rows that left are kept as output and only the rows still in the loop
    enter the next block, so the work shrinks as rows leave and the loop stops once none is
    left.
    """
    active = df.withColumn(steps, F.lit(0))
    left = (F.col(steps) >= F.lit(1)) & exits
    one_round = loop_round(active.columns, updates, left, steps)
    finished: list[DataFrame] = []
    done_rounds = 0
    while done_rounds < max_rounds and active is not None:
        block = min(rounds_per_block, max_rounds - done_rounds)
        cur = active
        for _ in range(block):
            cur = cur.select(*one_round)
        done_rounds += block
        cur = cut_lineage(cur)
        finished.append(cur.filter(left))
        active = cur.filter(~left)
        if active.isEmpty():
            active = None
    if active is not None:
        finished.append(active.withColumn(steps, F.lit(None).cast("int")))
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out
