"""N-gram Jaccard join: near-duplicate texts by MinHash banding.

Texts are compared as sets of five-word shingles; two texts are linked when the
sets' Jaccard similarity is at least 0.8. A shorter text is one shingle.

1. Texts with equal words form a class, so copies are compared once.
2. Each class gets MinHash values, grouped into bands. Rows per band and number of
   bands are the cheapest that find a pair at the threshold with ``RECALL``.
3. Classes meet where a band's hash is equal. In each such bucket the member that
   shares most buckets with others leads, and every member is checked
   against its leader on the full shingle sets. Large groups of near copies are
   linked this way without listing their pairs.
4. Where a bucket still holds members of different groups, those outside its
   largest group are checked against members of other groups: in small buckets
   against all, in crowded ones against those that share one of the rarest
   shingles early enough to be similar at all (prefix filtering, which is exact). No
   pair of a common bucket that would join two groups is left out.

The group of a document is the connected component of its links. Similar texts are
always in one group, so links are counted there: groups are cut into blocks, and
each two blocks are compared as a whole, which gives every text's number of similar
texts without listing the pairs. Copies take no part in this.

Defined results: NULL and wordless texts are alone in their group; repeated rows
fall into one class; documents with NULL ids take part and read back as NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.components import connected_components
from quire.llm.text import word_hashes, words
from quire.session import stored
from quire.sources.tables import read_table

WORDS_PER_SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
CROWDED = 64  # members of a bucket beyond which pairs are found through rare shingles
BLOCK = 1024  # texts of a group that are compared with others at once
COLUMNS = 2048  # shingles that are compared at once
UNRELATED = 0.4  # pairs up to this similarity should rarely meet


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """``(bands, rows)``: reach ``recall`` at the threshold with the least work.

    Work is the number of hashes plus the expected meetings of unrelated pairs,
    weighted as two hundred such pairs per text.
    """
    options = []
    for rows in range(3, 13):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))
        options.append((bands * rows + 200 * bands * UNRELATED**rows, bands, rows))
    return min(options)[1:]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (multiply and shift)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of all texts in a row and where each text's begin."""
    hashes = np.concatenate((hashes.view(np.uint64), np.zeros(WORDS_PER_SHINGLE - 1, np.uint64)))
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, np.maximum(lengths - WORDS_PER_SHINGLE + 1, 1), 0)
    starts = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    left = np.repeat(bounds[1:], counts) - starts
    out = np.zeros(len(starts), np.uint64)
    for k in range(WORDS_PER_SHINGLE):
        out = mixed(out + np.where(k < left, hashes[starts + k], np.uint64(k)))
    return out, np.concatenate(([0], np.cumsum(counts)))


def band_hashes(hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band; equal for texts whose MinHash values in it are."""
    values, edges = shingles(hashes, bounds)
    filled = np.flatnonzero(np.diff(edges))
    out = np.zeros((len(bounds) - 1, bands), np.uint64)
    if not len(filled):
        return out.view(np.int64)
    values = (values >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(7).integers(1, 2**31, (bands, rows), np.uint32) * np.uint32(2) + np.uint32(1)
    for band in range(bands):
        key = np.full(len(filled), band, np.uint64)
        for factor in factors[band]:
            product = values * factor
            product ^= product >> np.uint32(15)
            product *= np.uint32(0x2C1B3C6D)
            key = mixed(key + np.minimum.reduceat(product, edges[filled]))
        out[filled, band] = key
    return out.view(np.int64)


def _flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    bounds = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy(zero_copy_only=False)[bounds[0]: bounds[-1]], bounds - bounds[0]


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(id, class, bands)`` for rows ``(id, text)`` that hold a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                found = band_hashes(*_flat_lists(part.column(2)), bands, rows)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * bands, pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], names=["id", "class", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return (docs.select("id", _text_class("text").alias("class"), word_hashes(F.col("text")).alias("hashes"))
            .where(F.size("hashes") > 0).mapInArrow(run, f"id {kind}, class binary, bands array<long>"))


def _text_class(text_col: str):
    return F.unhex(F.md5(F.concat_ws(" ", words(F.col(text_col)))))


@F.pandas_udf(T.DoubleType())
def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """Similarity of the full shingle sets of two columns of word hashes."""
    def sets(column: pd.Series) -> list[np.ndarray]:
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in column]))).astype(np.int64)
        values, edges = shingles(np.concatenate(column.tolist()).astype(np.int64), bounds)
        return [np.unique(values[a:b]) for a, b in zip(edges[:-1], edges[1:])]

    out = []
    for a, b in zip(sets(left), sets(right)):
        common = len(np.intersect1d(a, b, assume_unique=True))
        out.append(common / (len(a) + len(b) - common))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.ArrayType(T.LongType()))
def shingle_sets(column: pd.Series) -> pd.Series:
    """The distinct shingles of each row of word hashes."""
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in column]))).astype(np.int64)
    values, edges = shingles(np.concatenate(column.tolist()).astype(np.int64), bounds)
    return pd.Series([np.unique(values[a:b]).view(np.int64) for a, b in zip(edges[:-1], edges[1:])])


def pairs_by_rare_shingles(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of different groups that may be similar enough, for rows
    ``(node, group, outside)``, with at least one node outside.

    Shingles are put in order from rare to frequent. Two sets can only be similar
    enough if, at their first common shingle, enough shingles are left in both.
    """
    sets = stored(nodes.join(texts, "node").select("node", "group", "outside", shingle_sets(word_hashes(F.col("text"))).alias("set")), "shingle_sets")
    single = sets.select("node", "group", "outside", F.size("set").alias("size"), F.explode("set").alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    first = (single.join(counts, "shingle").groupBy("node", "group", "outside", "size")
             .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("order"))
             .select("node", "group", "outside", "size",
                     F.posexplode(F.slice("order", F.lit(1), F.col("size") - F.ceil(THRESHOLD * F.col("size")).cast("int") + 1)).alias("at", "entry"))
             .select("node", "group", "outside", "size", "at", "entry.shingle"))
    left, right = first.where("outside").alias("x"), first.alias("y")
    common = THRESHOLD / (1 + THRESHOLD) * (F.col("x.size") + F.col("y.size"))
    near = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") != F.col("y.group")) & (
        F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at")) >= common - 1e-6)
    return left.join(right, near).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of node numbers whose texts are similar enough."""
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(first, "a").join(second, "b")
            .where(jaccard(word_hashes(F.col("text_a")), word_hashes(F.col("text_b"))) >= THRESHOLD).select("a", "b").distinct())


def similar_sets(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Whether each of the first sets (rows) is similar enough to each of the second."""
    sizes = np.array([len(x) for x in first + second])
    owners = np.repeat(np.arange(len(sizes)), sizes)
    _, numbers, holders = np.unique(np.concatenate(first + second), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(holders[numbers] > 1)
    shared = shared[np.argsort(numbers[shared], kind="stable")]
    owners, numbers = owners[shared], np.cumsum(np.diff(numbers[shared], prepend=-1) > 0) - 1
    common = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, numbers[-1] + 1 if len(numbers) else 0, COLUMNS):
        a, b = np.searchsorted(numbers, (start, start + COLUMNS))
        held = np.zeros((len(sizes), COLUMNS), np.float32)
        held[owners[a:b], numbers[a:b] - start] = 1
        common += held[:len(first)] @ held[len(first):].T
    common = common.astype(np.float64)
    return common / (sizes[:len(first), None] + sizes[len(first):] - common) >= THRESHOLD


def link_counts(members: DataFrame, links: DataFrame, texts: DataFrame) -> DataFrame:
    """``(node, links)``: the number of similar texts of every member ``(node, group)``
    of a group, given links ``(a, b)`` that connect the groups."""
    pairs = links.select(F.least("a", "b").alias("node"), F.greatest("a", "b").alias("other")).distinct()
    known = pairs.join(members, "node").groupBy("group").agg(F.count(F.lit(1)).alias("known"))
    sized = members.join(members.groupBy("group").agg(F.count(F.lit(1)).alias("size")).join(known, "group"), "group")
    complete = F.col("known") == F.col("size") * (F.col("size") - 1) / 2
    blocks = F.ceil(F.col("size") / BLOCK)
    open_ = (sized.where(~complete).withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .join(texts, "node").select("node", "group", "block", "blocks", shingle_sets(word_hashes(F.col("text"))).alias("set")))
    met = (open_.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "set"))

    def count(table: pa.Table) -> pa.Table:
        nodes, block = table["node"].to_numpy(), table["block"].to_numpy()
        values = table["set"].combine_chunks()
        values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
        flat, bounds = _flat_lists(values)
        sets = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        low, high = np.flatnonzero(block == table["low"][0].as_py()), np.flatnonzero(block == table["high"][0].as_py())
        found = np.zeros(len(nodes), np.int64)
        if len(low) and len(high):
            similar = similar_sets([sets[k] for k in low], [sets[k] for k in high])
            found[low] = similar.sum(1)
            if table["low"][0] == table["high"][0]:
                found -= 1
            else:
                found[high] = similar.sum(0)
        return pa.table({"node": nodes, "links": found})

    counted = (met.groupBy("group", "low", "high").applyInArrow(count, "node long, links long")
               .groupBy("node").agg(F.sum("links").alias("links")))
    return sized.where(complete).select("node", (F.col("size") - 1).alias("links")).unionByName(counted)


def _grouped_classes(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """For rows ``(id, text)``: their signatures, the classes with their groups, the
    verified links and the texts of all classes that have any candidate."""
    signed = stored(signatures(rows, *choose_bands()), "signatures")
    nodes = stored(signed.groupBy("class").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "classes")

    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(entries.join(sizes, "bucket"), "buckets")
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    leaders = (shared.join(weights, "node").groupBy("bucket")
               .agg(F.max(F.struct("weight", "node"))["node"].alias("leader")))
    led = (shared.join(leaders, "bucket").where("node <> leader")
           .select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct())

    wanted = nodes.join(shared.select("node").distinct(), "node").select(F.col("class").alias("wanted"), "first_id", "node")
    texts = stored(rows.withColumn("class", _text_class("text"))
                   .join(wanted, (F.col("class") == F.col("wanted")) & F.col("id").eqNullSafe(F.col("first_id")))
                   .select("node", "text").dropDuplicates(["node"]), "candidate_texts")
    links = stored(verified(led, texts), "leader_links")

    groups = connected_components(links)
    placed = stored(shared.select("bucket", "node").join(groups, "node", "left")
                    .withColumn("group", F.coalesce("group", "node")), "placed")
    by_group = placed.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
    split = (by_group.groupBy("bucket").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.sum("n").alias("size"),
                                            F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups"))
    members = placed.join(split, "bucket").withColumn("outside", F.col("group") != F.col("largest"))
    few = members.where(F.col("size") <= CROWDED)
    outside = few.where("outside").select("bucket", F.col("node").alias("x"), F.col("group").alias("x_group"))
    apart = (outside.join(few, "bucket").where(F.col("group") != F.col("x_group"))
             .select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")))
    crowd = members.where(F.col("size") > CROWDED).groupBy("node", "group").agg(F.bool_or("outside").alias("outside"))
    apart = apart.unionByName(pairs_by_rare_shingles(crowd, texts)).distinct()
    checked = led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = stored(verified(apart.join(checked, ["a", "b"], "left_anti"), texts), "more_links")

    every = links.unionByName(more)
    groups = connected_components(every).distinct()
    members = (nodes.select("class", "node", "first_id", "copies").join(groups, "node", "left")
               .withColumn("alone", F.col("group").isNull()).withColumn("group", F.coalesce("group", "node")))
    return signed, members, every, texts


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, class_id, links)`` for every document: the smallest id of its group of
    near duplicates and the number of other texts that are similar to its own."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed, members, every, texts = _grouped_classes(rows)
    counts = link_counts(members.where(~F.col("alone")).select("node", "group"), every, texts)
    names = members.groupBy("group").agg(F.min("first_id").alias("class_id"))
    by_class = members.join(names, "group").join(counts, "node", "left").select("class", "class_id", F.coalesce("links", F.lit(0)).alias("links"))
    grouped = signed.select("id", "class").join(by_class, "class").select("id", "class_id", "links")
    wordless = rows.where(F.size(words(F.col("text"))) == 0).select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return grouped.unionByName(wordless).withColumnRenamed("id", id_col)


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, that of the smallest id; wordless ones all stay."""
    members = _grouped_classes(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))[1]
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "node"))["node"].alias("kept")
    repeated = members.where(~F.col("alone") | (F.col("copies") > 1))
    repeated = stored(repeated.join(repeated.groupBy("group").agg(first), "group")
                      .select("class", "first_id", (F.col("node") == F.col("kept")).alias("kept")), "repeated_texts")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), _text_class(text_col).alias("class"))
    chosen = rows.join(repeated.where("kept").withColumnRenamed("class", "wanted"),
                       (F.col("class") == F.col("wanted")) & F.col("id").eqNullSafe(F.col("first_id"))).dropDuplicates(["class"])
    return rows.join(repeated, "class", "left_anti").select("doc.*").unionByName(chosen.select("doc.*"))


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
