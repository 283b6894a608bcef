"""Embedding vectors, read the same way by every operator that compares or transforms them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``(id, vector, others…)`` for the rows that can take part in vector work.

    Left out are NULL and empty vectors, vectors with a NULL or non-finite entry, and
    vectors whose length differs from that of most rows (the longer one on a tie).
    """
    finite = F.forall(vector_col, lambda x: (x > float("-inf")) & (x < float("inf")))
    rows = (table.where((F.size(vector_col) > 0) & F.coalesce(finite, F.lit(False)))
            .select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), *others))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1 if len(vectors) else 0)


def of_each_id(rows: DataFrame) -> DataFrame:
    """One row per ``id``, the smallest by its other columns; rows without an id are left out."""
    others = [c for c in rows.columns if c != "id"]
    return (rows.where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct(*others)).alias("row"))
            .select("id", *[F.col("row")[c].alias(c) for c in others]))


def search_in_tiles(rows: DataFrame, queries: DataFrame, key: str, search, schema: str,
                    rows_per_tile: int = 4096, queries_per_tile: int = 1024, few_keys: bool = False) -> DataFrame:
    """Compare every query with every row of the same ``key``, tile by tile.

    ``search(rows, queries)`` gets two Arrow tables of about the stated sizes at most and
    returns one of ``schema``. A key with many rows or queries becomes many tiles, so no
    task depends on how full a key is. Both sides have an ``id`` that spreads them.

    With ``few_keys`` (some thousand at most) their tile counts are sent to all tasks. A query repeated for
    many keys packs so well that a join by shuffle would sort all of its copies in one task.
    """
    def parts(side: DataFrame, size: int, name: str) -> DataFrame:
        return side.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    # Tiles hold few bytes but much work, so they are not merged into fewer tasks by size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = parts(rows, rows_per_tile, "row_parts").join(parts(queries, queries_per_tile, "query_parts"), key)
    if few_keys:
        grid = F.broadcast(grid)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        tiles = (side.join(grid, key).withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
                 .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))))
        # Renewed columns keep the two sides apart where both come from one table.
        tiles = tiles.select(*[F.col(c).alias(c) for c in (*side.columns, "row_part", "query_part")])
        return tiles.repartition(tasks, key, "row_part", "query_part").groupBy(key, "row_part", "query_part")

    return (dealt(rows, "row_part", "query_part").cogroup(dealt(queries, "query_part", "row_part"))
            .applyInArrow(search, schema))


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation, the same for equal arguments."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def first_of_each(group: np.ndarray, count: int) -> np.ndarray:
    """Which entries are among the first ``count`` of their run of equal ``group`` values."""
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, np.int64)
    return np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group)))) < count
