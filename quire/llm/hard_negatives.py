"""Hard negatives: for an anchor and each of its positives, the rows of other labels that are
almost as similar to the anchor as the positive is.

Similarity is the inner product of whole-number vectors, so results are exact. Most rows
are ruled out by a short code. A vector is written as a sum of ``LEVELS`` sign vectors, each in a random rotation of
its own: the signs of what the earlier ones left over, times their stored alignment with it. The products of an anchor with the sign vectors are counted in
bits. The part that is left over is orthogonal to the last sign vector, so
Cauchy-Schwarz bounds what it can add, and every similarity lies in a known interval.
Only rows whose interval can still matter are scored in whole numbers.

An anchor's positives are its ``positives`` most similar other rows of the same label; its
negatives have a similarity within ``window`` (in hundredths) of the positive's. Higher
similarities come first and equal ones by the smaller id, so ties are settled. Rows without a usable
vector (see ``usable_vectors``), a label or an id take no part. A row that is stored twice
counts as two rows, but is one anchor; rows with an anchor's own id are never its
positives. An anchor without positives or negatives has no rows, nor has an empty table.
Other columns are not read. Similarities must fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.vectors import first_of_each, matrix, of_each_id, rotation, search_in_tiles, usable_vectors
from quire.session import stored
from quire.sources.tables import read_table

LEVELS = 6
FIRST_CHECK = 3  # sign vectors to count before intervals are narrow enough to rule rows out
PLANES = 8  # bits for each entry of an anchor
ROUNDING = 1e-9  # of the product of both lengths, added to every interval


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    octets = np.packbits(bits, axis=-1, bitorder="little")
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -octets.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(octets, padding)).view(np.uint64)


def ones(words: np.ndarray) -> np.ndarray:
    """The number of set bits in each row of words."""
    counts = np.bitwise_count(words)
    return counts[:, 0].astype(np.int32) if words.shape[1] == 1 else counts.sum(1, dtype=np.int32)


def rotations(size: int) -> list[np.ndarray]:
    return [rotation(size, level) for level in range(LEVELS)]


def codes(vectors: np.ndarray, turns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(signs, weights)``: for each vector ``LEVELS`` packed sign vectors, their weights, and
    as the last weight the length of what they leave over."""
    left = vectors.astype(np.float64)
    signs, weights = [], []
    for turn in turns:
        turned = left @ turn
        positive = turned >= 0
        weight = np.abs(turned).mean(1)
        signs.append(packed(positive))
        weights.append(weight)
        left = left - np.where(positive, weight[:, None], -weight[:, None]) @ turn.T
    return np.stack(signs, 1), np.column_stack((*weights, np.linalg.norm(left, axis=1)))


class Anchor:
    """An anchor's vector in bit planes, one set for each rotation, to be multiplied with sign vectors."""

    def __init__(self, vector: np.ndarray, turns: list[np.ndarray]):
        turned = np.stack([vector @ turn for turn in turns])
        self.size, self.length = len(vector), float(np.linalg.norm(vector))
        self.low = turned.min(1)
        self.step = np.maximum((turned.max(1) - self.low) / (2**PLANES - 1), 1e-300)
        steps = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = packed((steps[:, None] >> np.arange(PLANES)[:, None]) & 1 == 1)
        self.totals = steps.sum(1)
        self.errors = np.linalg.norm(turned - self.low[:, None] - steps * self.step[:, None], axis=1)

    def times(self, level: int, signs: np.ndarray) -> np.ndarray:
        """The products with sign vectors, each off by ``errors[level] * sqrt(size)`` at most."""
        weighted = np.zeros(len(signs), np.int32)
        for k, plane in enumerate(self.planes[level]):
            weighted += ones(signs & plane) << k
        return self.low[level] * (2 * ones(signs) - self.size) + self.step[level] * (2 * weighted - self.totals[level])

    def intervals(self, signs: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """From level ``FIRST_CHECK`` on, the similarities counted so far and by how much they can be off.

        Send which rows to go on with, or None for all of them.
        """
        root = np.sqrt(self.size)
        counted, rounded = np.zeros(len(weights)), np.zeros(len(weights))
        # Every sign vector is orthogonal to what it leaves over, so squared lengths add up.
        left = np.sqrt(np.cumsum(np.column_stack((weights[:, -1:], weights[:, -2::-1] * root)) ** 2, axis=1))[:, ::-1]
        rounded += ROUNDING * self.length * left[:, 0]
        for level in range(LEVELS):
            product = self.times(level, signs[:, level])
            counted = counted + weights[:, level] * product
            rounded = rounded + weights[:, level] * (self.errors[level] * root)
            if level + 1 < FIRST_CHECK:
                continue
            # For the same reason the rest meets only the part of the anchor across this sign vector.
            along = np.maximum(np.abs(product) / root - self.errors[level], 0)
            across = np.sqrt(np.maximum(self.length**2 - along**2, 0))
            kept = yield counted, left[:, level + 1] * across + rounded
            if kept is not None:
                signs, weights, left, counted, rounded = (x[kept] for x in (signs, weights, left, counted, rounded))


def candidates(anchor: Anchor, signs: np.ndarray, weights: np.ndarray, allowed: np.ndarray,
               windows: list[tuple[float, float]], wanted: int) -> np.ndarray:
    """Numbers of the allowed rows that can be among the ``wanted`` most similar ones
    whose similarity lies in one of the ``windows``."""
    rows = np.flatnonzero(allowed)
    bounds = anchor.intervals(signs[rows], weights[rows])
    counted, off = next(bounds)
    while True:
        low, high = counted - off, counted + off
        kept = np.zeros(len(rows), bool)
        for least, most in windows:
            inside = (high >= least) & (low <= most)
            certain = low[(low >= least) & (high <= most)]
            if len(certain) >= wanted:
                inside &= high >= np.partition(certain, -wanted)[-wanted]
            kept |= inside
        few = 2 * np.count_nonzero(kept) < len(rows)  # otherwise copying costs more than it saves
        try:
            counted, off = bounds.send(kept if few else None)
        except StopIteration:
            return rows[kept]
        if few:
            rows = rows[kept]


def _table(columns: dict[str, tuple[list, pa.DataType]]) -> pa.Table:
    return pa.table({name: pa.array(np.concatenate(parts) if parts else [], kind) for name, (parts, kind) in columns.items()})


class Tile:
    """Rows of a search tile: ids, labels, whole-number vectors and their codes."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.vectors = matrix(rows["vector"])
        words = np.frombuffer(b"".join(rows["signs"].to_pylist()), np.uint64)
        self.signs = words.reshape(len(rows), LEVELS, -1)
        self.weights = matrix(rows["weights"])
        self.turns = rotations(self.vectors.shape[1])


def hard_negatives(table: DataFrame, is_anchor: Column, label: Column | str = "label", scale: int = 256, positives: int = 5,
                   negatives: int = 10, window: tuple[int, int] = (30, 90), id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the
    rows where ``is_anchor`` holds. Entries become whole numbers ``floor(scale * entry)``."""
    label = F.col(label) if isinstance(label, str) else label
    usable = usable_vectors(table, id_col, vector_col, label.alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    whole = F.transform("vector", lambda c: F.floor(c.cast("double") * scale))
    usable = usable.where("id IS NOT NULL AND label IS NOT NULL").select(
        F.col("id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), "is_anchor")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = matrix(batch.column(2))
                signs, weights = codes(vectors, rotations(vectors.shape[1]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([s.tobytes() for s in signs], pa.binary()), pa.array(list(weights))],
                                                 names=["id", "label", "vector", "is_anchor", "signs", "weights"])

    row = "id long, label long, vector array<long>"
    index = stored(usable.mapInArrow(encode, f"{row}, is_anchor boolean, signs binary, weights array<double>"), "vector_codes")
    anchors = of_each_id(index.where("is_anchor").select("id", "label", "vector"))

    def most_similar(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"anchor_id": ([], pa.int64()), "positive_id": ([], pa.int64()), "positive_score": ([], pa.int64())}
        if len(rows) and len(queries):
            tile = Tile(rows)
            for anchor_id, vector in zip(queries["id"].to_pylist(), matrix(queries["vector"])):
                near = candidates(Anchor(vector, tile.turns), tile.signs, tile.weights, tile.ids != anchor_id, [(-np.inf, np.inf)], positives)
                scores = tile.vectors[near] @ vector
                order = np.lexsort((tile.ids[near], -scores))[:positives]
                for name, part in zip(found, (np.full(len(order), anchor_id), tile.ids[near][order], scores[order])):
                    found[name][0].append(part)
        return _table(found)

    pairs = search_in_tiles(index.drop("is_anchor"), anchors, "label", most_similar, "anchor_id long, positive_id long, positive_score long")
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    pairs = pairs.withColumn("place", best).where(F.col("place") <= positives)
    asked = (pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("found"))
             .join(anchors, "id").select("id", "label", "vector", F.col("found.place").alias("places"), F.col("found.positive_id").alias("positive_ids"),
                                         F.col("found.positive_score").alias("positive_scores"), F.lit(0).alias("everywhere")))

    def almost_as_similar(rows: pa.Table, queries: pa.Table) -> pa.Table:
        names = ("anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score")
        found = {name: ([], pa.int64()) for name in names}
        if len(rows) and len(queries):
            tile = Tile(rows)
            for q, vector in zip(queries.drop(["vector"]).to_pylist(), matrix(queries["vector"])):
                # The windows as seen by the intervals are a little wider than the exact ones below.
                windows = [(window[0] * s / 100 - 1, window[1] * s / 100 + 1) for s in q["positive_scores"]]
                near = candidates(Anchor(vector, tile.turns), tile.signs, tile.weights, tile.labels != q["label"], windows, negatives)
                scores, ids = tile.vectors[near] @ vector, tile.ids[near]
                order = np.lexsort((ids, -scores))
                scores, ids = scores[order], ids[order]
                for place, positive, score in zip(q["places"], q["positive_ids"], q["positive_scores"]):
                    fits = np.flatnonzero((window[0] * score <= 100 * scores) & (100 * scores <= window[1] * score))[:negatives]
                    same = [np.full(len(fits), x) for x in (q["id"], place, positive, score)]
                    for name, part in zip(names, (*same, ids[fits], scores[fits])):
                        found[name][0].append(part)
        return _table(found)

    mined = search_in_tiles(index.drop("is_anchor").withColumn("everywhere", F.lit(0)), asked, "everywhere", almost_as_similar,
                            "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return (mined.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def hard_negatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh row counts under the next label, which puts mislabelled rows among the positives.
    """
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, shifted)
