"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming the first slot of its order that is
still free, until the table is full, so all own the same number of slots within
one. A document's id is hashed to a slot, which names its shard. When a shard
is added or removed, few documents of the other shards move.

Defined results: documents with a NULL id are placed by their text, so they
spread like any others; equal ids go to the same shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import read_table

TABLE_SIZE = 65537
SHARDS = 256


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for each of ``size`` slots."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ from each other")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime not below the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % size for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    free = size
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % size
            owner[place[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
                  size: int = TABLE_SIZE) -> DataFrame:
    """``(id, shard)`` for every document, by a broadcast lookup without a shuffle."""
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))], "slot long, shard string")
    key = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col))).otherwise(F.xxhash64(F.col(id_col)))
    return (docs.select(F.col(id_col).alias("id"), F.pmod(key, F.lit(size)).alias("slot"))
            .join(F.broadcast(table), "slot").select(F.col("id").alias(id_col), "shard"))


def assign_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of ``SHARDS`` shards."""
    return assign_shards(read_table(spark, data_dir, "documents"), [f"shard-{k:04d}" for k in range(SHARDS)])
