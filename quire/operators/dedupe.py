"""Keep one row per key by an explicit total order.

``min(struct(sort keys..., other columns...))`` per key is an ordinary
aggregate, so Spark combines it map-side before the shuffle and a key with
many copies never gathers its rows in one place. Every sort key is preceded
by its NULL flag, which puts NULLs last; strings compare in binary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row that is smallest by ``order``
    (ascending, NULLs last), then by the remaining columns. Exact copies
    collapse. Columns keep their order and values."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for i, c in enumerate(order + rest):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    picked = {c: F.col(f"_best._v{i}") for i, c in enumerate(order + rest)}
    return best.select(*[F.col(c) if c in keys else picked[c].alias(c) for c in df.columns])
