"""Exact deduplication of texts with a two-pass Bloom filter.

The first pass sets two cells per text in a blocked Bloom filter and keeps the
cells that were set more than once; the second pass tests every text against
them. A text whose cells were not both set again is certainly unique and passes
straight through. Only the others are shuffled, by the SHA-256 of the text, to
settle exactly which of them are equal.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space; NULL counts as empty. Of equal texts the one with the
smallest id stays, NULL ids last.

The filter takes 16 bits per document up to ``MAX_FILTER_BITS`` (16 MB, the most
that is broadcast). Beyond that more unique texts take the exact path, and the
result is the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import stored
from quire.sources.tables import read_table

BITS_PER_BLOCK = 32768
BITS_PER_DOCUMENT = 16
MAX_FILTER_BITS = 2**27


def normalised(text: Column) -> Column:
    """The text with one space for every run of white space; single spaces need no work."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _cells(text_hash: str) -> tuple[Column, Column]:
    """Two bit positions inside a block, from separate bits of the hash."""
    return (F.shiftrightunsigned(text_hash, 49).cast("int"),
            F.shiftrightunsigned(text_hash, 34).bitwiseAND(F.lit(BITS_PER_BLOCK - 1)).cast("int"))


def _bit(bitmap: str, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(F.col(bitmap), F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, position % 8) == 1


def with_possible_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_maybe_repeated`` for ``_hash``; false only if the hash occurs once."""
    blocks = max(1, min(MAX_FILTER_BITS, 2 ** math.ceil(math.log2(1 + BITS_PER_DOCUMENT * rows.count()))) // BITS_PER_BLOCK)
    block = F.pmod("_hash", F.lit(blocks)).alias("_block")
    first, second = _cells("_hash")
    repeated = (
        rows.select(block, F.explode(F.array(first, second)).alias("cell"))
        .groupBy("_block", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .groupBy("_block").agg(F.bitmap_construct_agg(F.col("cell").cast("long")).alias("_bitmap"))
    )
    return (rows.withColumn("_block", block).join(F.broadcast(repeated), "_block", "left")
            .withColumn("_maybe_repeated", F.coalesce(_bit("_bitmap", first) & _bit("_bitmap", second), F.lit(False)))
            .drop("_hash", "_block", "_bitmap"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id that stays for its text, how many documents
    share the text, whether this one stays, and the text's SHA-256.

    Rows that repeat both id and text cannot be told apart and carry the same
    verdict; ``without_exact_duplicates`` leaves one of them.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256")), "text_digests")
    rows = with_possible_repeats(digests.withColumn("_hash", F.xxhash64("text_sha256")))
    alone = rows.where(~F.col("_maybe_repeated")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    repeated = rows.where("_maybe_repeated")
    groups = repeated.groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    settled = repeated.join(groups, "text_sha256").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.unionByName(settled).withColumnRenamed("id", id_col)


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept.

    Each task first reduces its copies of a text to one, so a text that fills a
    third of the table still sends one row per task.
    """
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(normalised(F.col(text_col))).alias("_hash"))
    rows = with_possible_repeats(packed)
    own_id = F.col("doc")[id_col]
    settled = (rows.where("_maybe_repeated").groupBy(F.sha2(normalised(F.col("doc")[text_col]), 256).alias("sha"))
               .agg(F.min_by("doc", F.struct(own_id.isNull(), own_id)).alias("doc")))
    return rows.where("NOT _maybe_repeated").select("doc.*").unionByName(settled.select("doc.*"))


def exact_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of the documents table."""
    return exact_groups(read_table(spark, data_dir, "documents"))
