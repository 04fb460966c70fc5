"""Dropping repeated deliveries from a stream.

Without a bound, every record id seen is remembered in the state store, which is exact for any
delay between deliveries but grows with the number of ids.  With ``within`` (for example
``'1 day'``), an id is remembered only until the event-time watermark passes it by that much,
which bounds the state when the source promises how late a redelivery can come.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_redeliveries(stream: DataFrame, ids: Sequence[str], time: str | None = None,
                      within: str | None = None) -> DataFrame:
    if within:
        if not time:
            raise ValueError("a bounded de-duplication needs an event-time column")
        return stream.withWatermark(time, within).dropDuplicatesWithinWatermark(list(ids))
    return stream.dropDuplicates(list(ids))
