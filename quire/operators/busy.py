"""Time buckets for the keys that have too many rows for one task.

Sweeps over a key's rows in time order run in one task per key. That suits nearly all
keys; a key with more than ``BUSY_ROWS`` rows is cut into time buckets instead, each of
which then needs a seed row with what the earlier ones hold. Only busy keys pay
for seeds, so the rest is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUSY_ROWS = 100_000
BUSY = "_busy"


@dataclass(frozen=True)
class BusyKeys:
    """The busy keys of a frame; ``listed`` holds them as ``_busy_{key}``, or is None if all are busy."""

    keys: tuple[str, ...]
    listed: DataFrame | None

    def _same(self) -> Column:
        return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_busy_{k}")) for k in self.keys])

    def mark(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a column ``BUSY`` that is true for busy keys and NULL for others."""
        if self.listed is None:
            return rows.withColumn(BUSY, F.lit(True))
        marks = self.listed.withColumn(BUSY, F.lit(True))
        return rows.join(F.broadcast(marks), self._same(), "left").drop(*self.listed.columns)

    def only(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` of busy keys."""
        return rows if self.listed is None else rows.join(F.broadcast(self.listed), self._same(), "left_semi")


def find_busy(rows: DataFrame, keys: Sequence[str], busy_rows: int = BUSY_ROWS) -> BusyKeys | None:
    """The keys with more than ``busy_rows`` rows, or None if there is no such key. NULL keys form
    one group; without ``keys``, or if ``busy_rows`` is 0, all rows are busy.

    The keys are counted at once: there are fewer busy ones than rows / ``busy_rows``, and
    mostly none, which spares the caller all work on buckets.
    """
    if not keys or not busy_rows:
        return BusyKeys(tuple(keys), None)
    own = [f"_busy_{k}" for k in keys]
    counts = rows.groupBy(*[F.col(k).alias(o) for k, o in zip(keys, own)]).agg(F.count(F.lit(1)).alias("_n"))
    found = counts.where(F.col("_n") > busy_rows).select(*own)
    listed = found.collect()
    return BusyKeys(tuple(keys), rows.sparkSession.createDataFrame(listed, found.schema)) if listed else None


def mark_busy(rows: DataFrame, keys: Sequence[str], busy_rows: int = BUSY_ROWS) -> DataFrame | None:
    """``rows`` with their busy keys marked, or None if there is no such key."""
    busy = find_busy(rows, keys, busy_rows)
    return None if busy is None else busy.mark(rows)
