"""A parallel streaming source of consecutive integers that resumes from its saved offset.

The offset is the next integer to emit.  Each micro-batch covers a range of integers split into
one contiguous slice per reader; the query's checkpoint stores the offsets of every batch, so a
restarted query continues right after the last committed one, losing and repeating nothing.
"""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import LongType, StructField, StructType


class _Slice(InputPartition):
    def __init__(self, start: int, end: int):
        self.start = start
        self.end = end


class CounterReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.total = int(options.get("total", 100_000))
        self.readers = max(1, int(options.get("readers", 1)))

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        # Everything up to ``total`` is available; a restarted query starts from its last
        # committed offset, so only the integers after it are read.
        return {"next": self.total}

    def partitions(self, start: dict, end: dict):
        lo, hi = int(start["next"]), int(end["next"])
        n = hi - lo
        if n <= 0:
            return []
        k = self.readers
        bounds = [lo + (n * i) // k for i in range(k + 1)]
        return [_Slice(bounds[i], bounds[i + 1]) for i in range(k) if bounds[i] < bounds[i + 1]]

    def read(self, partition: _Slice):
        # Arrow batches: the integers of a slice are produced as whole vectors.
        import numpy as np
        import pyarrow as pa

        step = 1 << 16
        for lo in range(partition.start, partition.end, step):
            hi = min(lo + step, partition.end)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(lo, hi, dtype=np.int64))], names=["id"])

    def commit(self, end: dict) -> None:
        pass


class CounterSource(DataSource):
    """``spark.readStream.format('counter')``: options ``total`` and ``readers``."""

    @classmethod
    def name(cls) -> str:
        return "counter"

    def schema(self) -> StructType:
        return StructType([StructField("id", LongType(), False)])

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return CounterReader(self.options)
