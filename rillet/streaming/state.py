"""Running totals that hold across micro-batches and restarts, one for every row.

``running_totals`` is the batch form: per key, along an order, the total so far, computed with
bucketed scans so a hot key stays parallel.

``run_running_totals`` is the streaming form.  A row may arrive after rows that follow it in the
order, and their totals then change.  So the stream only lands its rows, exactly once, and the totals
are worked out over all landed rows when they are read.

``arrival_totals`` gives each row its total as it arrives, from a total per key in the state store.
Nothing is read again, but the order is that of arrival.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from rillet.operators.scans import bucketed_running_sum, range_buckets
from rillet.streaming.runner import land


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                   name: str, bucket: Column | None = None) -> DataFrame:
    """Add ``name`` = total of ``value`` per key over this and all earlier rows along ``order``.
    ``bucket`` must not decrease along ``order`` (e.g. the minute of the first order column);
    without one, buckets come from range partitioning on (keys, order), which also splits a key
    whose rows share one instant."""
    rows = df.withColumn("_bucket", bucket) if bucket is not None else range_buckets(df, keys, order)
    return bucketed_running_sum(rows, keys, order, "_bucket", value, name).drop("_bucket")


def run_running_totals(stream: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                       name: str, bucket: Column | None, out: str, checkpoint: str,
                       trigger: Mapping | None = None) -> DataFrame:
    """Land the stream in ``out`` and return ``running_totals`` over all rows landed so far, in this
    run or earlier ones with the same ``checkpoint``."""
    return running_totals(land(stream, out, checkpoint, trigger=trigger), keys, order, value, name, bucket)


def running_totals_per_trigger(stream: DataFrame, keys: Sequence[str], value: Column,
                               name: str) -> DataFrame:
    """Per-trigger form: the total per key so far, emitted once per micro-batch for every key
    that changed (run it in ``update`` output mode).  The per-key total is kept in the state
    store and merged map-side, so a hot key costs one partial row per task."""
    return stream.groupBy(*keys).agg(F.sum(value).alias(name))


def arrival_totals(stream: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Each row with ``name``, the total of the whole-number column ``value`` over all rows of its ``key``
    that arrived before it and its own; a null counts as 0.  Rows of one micro-batch are taken in
    ``order``, so one key's rows of a micro-batch must fit in a task.  Run it in append mode."""
    def add(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(parts).sort_values(list(order))
        totals = rows[value].fillna(0).astype("int64").cumsum() + (state.get[0] if state.exists else 0)
        state.update((int(totals.iloc[-1]),))
        yield rows.assign(**{name: totals})

    shape = StructType([*stream.schema.fields]).add(name, "long")
    return stream.groupBy(key).applyInPandasWithState(add, shape, "total long", "append", GroupStateTimeout.NoTimeout)
