"""Concurrent lookups per row, inside the tasks that hold the rows.

A lookup is a Python callable from one input value to a list of results: one result, none (the
row is dropped) or an exception (the task fails, and Spark retries it).  Each task keeps at most
``capacity`` lookups in flight on a thread pool and fails when one takes longer than ``timeout``
seconds.  Because a retried task repeats its lookups, the lookup must be idempotent.

``ordered=True`` emits results in input order within each partition; ``ordered=False`` emits
them as they complete.  Either way the set of output rows does not depend on concurrency.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class LookupTimeout(RuntimeError):
    """A lookup took longer than its timeout; the task fails."""


class _Call:
    """One lookup in flight; its time runs from its own start on a thread."""

    def __init__(self, pool: cf.Executor, lookup: Callable, value: object, row: int, timeout: float) -> None:
        self.row, self.timeout, self.start = row, timeout, None
        self.future = pool.submit(self._run, lookup, value)

    def _run(self, lookup: Callable, value: object) -> tuple[object, float]:
        self.start = time.monotonic()
        return lookup(value), time.monotonic() - self.start

    def left(self) -> float:
        """Seconds until the call is overdue."""
        return self.timeout - (time.monotonic() - self.start if self.start else 0)

    def results(self) -> Iterator[tuple[int, object]]:
        while not self.future.done() and self.left() > 0:
            cf.wait([self.future], timeout=self.left())
        if not self.future.done():
            raise LookupTimeout(f"lookup exceeded {self.timeout} s")
        found, took = self.future.result()
        if took > self.timeout:
            raise LookupTimeout(f"lookup exceeded {self.timeout} s")
        return ((self.row, one) for one in found or ())


def _lookup_rows(batches: Iterator[pa.RecordBatch], lookup: Callable, column: str, keep: Sequence[str],
                 schema: pa.Schema, capacity: int, timeout: float, ordered: bool,
                 threads: int) -> Iterator[pa.RecordBatch]:
    pool = cf.ThreadPoolExecutor(max_workers=max(threads, capacity))
    try:
        for batch in batches:
            found: list[tuple[int, object]] = []
            calls: deque[_Call] = deque()

            def collect() -> None:
                """Take the oldest call, or whichever are done first."""
                if ordered:
                    found.extend(calls.popleft().results())
                    return
                cf.wait([c.future for c in calls], max(0, min(c.left() for c in calls)), cf.FIRST_COMPLETED)
                for call in [c for c in calls if c.future.done() or c.left() <= 0]:
                    calls.remove(call)
                    found.extend(call.results())

            for row, value in enumerate(batch.column(batch.schema.get_field_index(column)).to_pylist()):
                while len(calls) >= capacity:
                    collect()
                calls.append(_Call(pool, lookup, value, row, timeout))
            while calls:
                collect()
            rows = pa.array([row for row, _ in found], pa.int64())
            kept = [batch.column(batch.schema.get_field_index(k)).take(rows) for k in keep]
            yield pa.record_batch([*kept, pa.array([one for _, one in found], schema.types[-1])], schema.names)
    finally:
        pool.shutdown(wait=False, cancel_futures=True)


def async_lookup(df: DataFrame, lookup: Callable, column: str, out: str, out_type: str = "string",
                 keep: Sequence[str] | None = None, capacity: int = 20, timeout: float = 10.0,
                 ordered: bool = True, threads: int = 30) -> DataFrame:
    """Add ``out`` = each result of ``lookup(row[column])``, run concurrently per task."""
    keep = list(keep) if keep is not None else list(df.columns)
    schema = StructType([df.schema[k] for k in keep]).add(out, out_type)
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _lookup_rows(
        batches, lookup, column, keep, arrow, capacity, timeout, ordered, threads), schema)
