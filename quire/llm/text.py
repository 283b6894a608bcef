"""Words of a text, read the same way by every operator that compares texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, in order; a NULL text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def word_hashes(text: Column) -> Column:
    """The words of a text as 64-bit hashes, for numeric work in Python tasks."""
    return F.transform(words(text), lambda w: F.xxhash64(w))
