"""Approximate nearest neighbours by an adaptive scan of dimensions.

Every row joins the list of its nearest centre. A query probes the lists whose centres
are nearest to it. Inside a list the vectors are rotated at random and read in blocks of
columns: after each block a hypothesis test asks whether the full distance can still
be within the query's limit, given the part seen so far, and drops the row if not.
What is left is measured exactly on the original vectors.

Centres are fitted on a sample of at most ``SAMPLE_PER_LIST`` rows a list, but every row is
indexed. The same sample gives each query its limit: the distance within which it
already knows enough neighbours. The number of lists to probe is measured: it is the
smallest that finds ``recall`` of the true neighbours of up to ``CALIBRATION_QUERIES``
queries, which are compared with all rows. A query that finds too few rows in its lists is
compared with all rows as well.

Rows without a usable vector (see ``usable_vectors``), with a zero vector or without an id
take no part. Equal vectors are separate neighbours, ordered by id. A query is never its
own neighbour. Tables with fewer rows than wanted neighbours give all of them; an
empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.vectors import first_of_each, matrix, of_each_id, rotation, search_in_tiles, usable_vectors
from quire.session import stored
from quire.sources.tables import read_table

MOST_LISTS = 4096
SAMPLE_PER_LIST = 16
CALIBRATION_QUERIES = 128
COLUMN_BLOCK = 16
CONFIDENCE = 2.1  # standard deviations by which a partial distance must exceed the limit
PAIRS_AT_ONCE = 1 << 18
VALUES_AT_ONCE = 1 << 20  # vector entries in one batch of probes


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum((left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T, 0)


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    step = max(1, PAIRS_AT_ONCE // len(centres))
    return np.concatenate([squared_distances(rows[a: a + step], centres).argmin(1) for a in range(0, len(rows), step)])


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """k-means centres of a sample; a centre that loses all its rows stays where it was."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:count]].copy()
    for _ in range(rounds):
        of = nearest_centre(sample, centres)
        sizes = np.bincount(of, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, of, sample)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def scan(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, limits: np.ndarray,
         wanted: int, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, row, distance)`` numbers of the nearest rows found for each query.

    ``limits`` are squared distances beyond which a row is of no interest.
    """
    size = rows.shape[1]
    turned_rows, turned_queries = rows @ turn, queries @ turn
    found = []
    step = max(1, PAIRS_AT_ONCE // len(rows))
    for start in range(0, len(queries), step):
        part = slice(start, start + step)
        seen = min(COLUMN_BLOCK, size)
        partial = squared_distances(turned_queries[part, :seen], turned_rows[:, :seen])
        q, r = np.nonzero((ids != query_ids[part, None]) & _may_be_near(partial, seen, size, limits[part, None]))
        partial, q = partial[q, r], q + start
        while seen < size:
            block = slice(seen, seen + COLUMN_BLOCK)
            partial = partial + ((turned_queries[q, block] - turned_rows[r, block]) ** 2).sum(1)
            seen = min(seen + COLUMN_BLOCK, size)
            kept = _may_be_near(partial, seen, size, limits[q])
            q, r, partial = q[kept], r[kept], partial[kept]
        exact = np.sqrt(((queries[q] - rows[r]) ** 2).sum(1))
        order = np.lexsort((ids[r], exact, q))
        order = order[first_of_each(q[order], wanted)]
        found.append((q[order], r[order], exact[order]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _may_be_near(partial: np.ndarray, seen: int, size: int, limits: np.ndarray) -> np.ndarray:
    """False where the part of a distance seen so far speaks against the limit.

    Of a randomly rotated difference, ``seen`` of ``size`` columns hold about that share of
    the squared length, with a relative spread of ``1 / sqrt(seen)``. The full length is
    compared with a margin for rounding only.
    """
    margin = 1 + 1e-9 if seen == size else (1 + CONFIDENCE / math.sqrt(seen)) ** 2 * seen / size
    return partial <= limits * margin


def probed_lists(queries: pa.RecordBatch, centres: np.ndarray, sample: np.ndarray, probes: int,
                 wanted: int) -> Iterator[pa.RecordBatch]:
    """``(id, vector, limit, list)``: each query once for each of the ``probes`` lists nearest to it.

    A query's vector is repeated for every list, so the rows come in batches of about ``VALUES_AT_ONCE`` entries.
    """
    step = max(1, VALUES_AT_ONCE // (probes * centres.shape[1]))
    for start in range(0, len(queries), step):
        part = queries.slice(start, step)
        own = matrix(part.column(1))
        near = np.argsort(squared_distances(own, centres), axis=1, kind="stable")[:, :probes]
        limits = np.full(len(own), np.inf)
        if len(sample) > wanted:  # the sample may hold the query itself, so one more row must be within the limit
            limits = np.concatenate([np.partition(squared_distances(own[a: a + 64], sample), wanted, axis=1)[:, wanted]
                                     for a in range(0, len(own), 64)]) * (1 + 1e-9) + 1e-12
        again = pa.array(np.repeat(np.arange(len(own)), near.shape[1]))
        yield pa.RecordBatch.from_arrays([*[c.take(again) for c in part.columns], pa.array(limits).take(again),
                                          pa.array(near.ravel(), pa.int32())], names=["id", "vector", "limit", "list"])


def nearest_neighbours(table: DataFrame, is_query: Column, wanted: int = 10, recall: float = 0.98,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the nearest rows found for each row where ``is_query``
    holds, ``score`` being the Euclidean distance in double precision."""
    usable = usable_vectors(table, id_col, vector_col, is_query.alias("is_query"))
    usable = usable.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
    kind = usable.schema["id"].dataType.simpleString()
    rows = stored(usable.select("id", F.col("vector").cast("array<double>").alias("vector"), "is_query"), "vectors")
    n = rows.count()
    if not n:
        return table.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    lists = min(MOST_LISTS, math.ceil(math.sqrt(n)))
    sample = _sample(rows, n, SAMPLE_PER_LIST * lists)
    centres = fit_centres(sample, lists)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                of = nearest_centre(matrix(batch.column(1)), centres)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(of, pa.int32())], names=["id", "vector", "is_query", "list"])

    index = stored(rows.mapInArrow(place, f"id {kind}, vector array<double>, is_query boolean, list int"), "vector_lists")
    queries = of_each_id(index.where("is_query").select("id", "vector"))
    probes = _probes_for(index, queries, centres, wanted, recall, kind)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from probed_lists(batch, centres, sample, probes, wanted)

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return pa.table({"query_id": rows["id"][:0], "id": rows["id"][:0], "score": pa.array([], pa.float64())})
        ids, query_ids = rows["id"].combine_chunks(), queries["id"].combine_chunks()
        vectors = matrix(rows["vector"])
        q, r, score = scan(vectors, ids.to_numpy(zero_copy_only=False), matrix(queries["vector"]),
                           query_ids.to_numpy(zero_copy_only=False), queries["limit"].to_numpy(), wanted, rotation(vectors.shape[1], 0))
        return pa.table({"query_id": query_ids.take(pa.array(q)), "id": ids.take(pa.array(r)), "score": score})

    def best(probed: DataFrame) -> DataFrame:
        found = search_in_tiles(index.select("id", "vector", "list"), probed, "list", search, f"query_id {kind}, id {kind}, score double",
                                few_keys=True)
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
        return stored(found.withColumn("rank", rank).where(F.col("rank") <= wanted), "neighbours")

    # There are few queries but many lists for each, so they are dealt over all tasks first.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = best(queries.repartition(tasks, "id").mapInArrow(probe, f"id {kind}, vector array<double>, limit double, list int"))
    complete = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= min(wanted, n - 1))
    short = stored(queries.join(complete, "id", "left_anti"), "short_queries")
    if not short.isEmpty():  # too few rows in the probed lists: compare these queries with all rows
        everywhere = short.select("*", F.lit(float("inf")).alias("limit"), F.explode(F.sequence(F.lit(0), F.lit(lists - 1))).alias("list"))
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(best(everywhere))
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _sample(rows: DataFrame, n: int, size: int) -> np.ndarray:
    """About ``size`` vectors, and never more than twice as many, chosen by a hash of the id."""
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < math.ceil((1 << 20) * min(1.0, size / n)))
    return np.array([r["vector"] for r in chosen.select("vector").limit(2 * size).collect()] or
                    [r["vector"] for r in rows.select("vector").limit(size).collect()])


def _probes_for(index: DataFrame, queries: DataFrame, centres: np.ndarray, wanted: int, recall: float, kind: str) -> int:
    """How many lists to probe so that ``recall`` of the true neighbours are found."""
    tried = queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).collect()
    if not tried:
        return 1
    vectors, ids = np.array([r["vector"] for r in tried]), np.array([r["id"] for r in tried])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own = batch.column(0).to_numpy(zero_copy_only=False)
            distances = squared_distances(vectors, matrix(batch.column(1)))
            distances[ids[:, None] == own] = np.inf
            near = np.argsort(distances, axis=1)[:, :wanted]
            tried_number = np.repeat(np.arange(len(ids)), near.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(tried_number, pa.int32()), pa.array(distances[tried_number, near.ravel()]),
                 batch.column(2).take(pa.array(near.ravel()))], names=["query", "distance", "list"])

    order = Window.partitionBy("query").orderBy("distance", "list")
    true = (index.select("id", "vector", "list").mapInArrow(compare, "query int, distance double, list int")
            .where("distance < double('infinity')").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).collect())
    if not true:
        return 1
    place = np.argsort(np.argsort(squared_distances(vectors, centres), axis=1, kind="stable"), axis=1)
    needed = np.sort([place[r["query"], r["list"]] + 1 for r in true])
    return int(needed[min(len(needed) - 1, math.ceil(recall * len(needed)) - 1)])


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
