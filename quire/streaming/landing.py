"""Landing of the live rating stream in the stored ratings history.

A record is known by its sequence number and its payload, so a delivery that is repeated, a
batch that is replayed after a failure and another run over the same stream add nothing.
Each micro-batch leaves out what the store already holds; only stored records within the
batch's range of sequence numbers are read for that, which follow the order of the
stream. Records that cannot be decoded go to a table of their own with the reason.

One run at a time may land records in a store.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans.cleaning import RATING_COLUMNS
from quire.plans.inputs import SourceFrames
from quire.session import new_run_dir
from quire.sources import streams
from quire.sources.sinks import AppendedTable
from quire.streaming.decode import read_payloads
from quire.streaming.jobs import run_available_batches

LANDED_COLUMNS = ["sequence_number", "user_id", "isbn", "rating", "rating_timestamp"]
RATINGS_SCHEMA = ("sequence_number string, payload_digest string, user_id long, isbn string, rating long, "
                  "rating_timestamp timestamp")
REJECTED_SCHEMA = ("sequence_number string, payload_digest string, shard_id string, partition_key string, "
                   "approximate_arrival_timestamp timestamp, data binary, reason string")
RECORD = ["sequence_number", "payload_digest"]


class RatingStore:
    """Ratings history with landed stream records, and the records that were rejected."""

    def __init__(self, spark: SparkSession, root: str):
        self.ratings = AppendedTable(spark, f"{root}/ratings", RATINGS_SCHEMA)
        self.rejected = AppendedTable(spark, f"{root}/rejected", REJECTED_SCHEMA)

    def start_with(self, history: DataFrame) -> None:
        """Copy existing ratings into a store that holds nothing yet."""
        if self.ratings.is_new():
            none = F.lit(None).cast("string")
            self.ratings.append(history.select(none.alias("sequence_number"), none.alias("payload_digest"), *RATING_COLUMNS))

    def history(self) -> DataFrame:
        """All stored ratings, landed ones included, with the columns of the ratings table."""
        return self.ratings.read().select(*RATING_COLUMNS)

    def landed(self) -> DataFrame:
        return self.ratings.read().where("sequence_number IS NOT NULL").select(*LANDED_COLUMNS)

    def land(self, batch: DataFrame, epoch_id: int = 0) -> None:
        """Add the records of a micro-batch that the store does not hold yet."""
        first_delivery = F.min(F.struct("approximate_arrival_timestamp", "shard_id", "partition_key"))
        records = (batch.groupBy("sequence_number", "data").agg(first_delivery.alias("d")).select("sequence_number", "data", "d.*")
                   .withColumn("payload_digest", F.sha2("data", 256)))
        read = read_payloads(records)
        for table, rows in ((self.ratings, read.where("reason IS NULL")), (self.rejected, read.where("reason IS NOT NULL"))):
            first, last = rows.agg(F.min("sequence_number"), F.max("sequence_number")).first()
            if first is None:
                continue
            stored = table.read().where(F.col("sequence_number").between(first, last)).select(*RECORD)
            new = rows.join(stored, RECORD, "left_anti")
            if not new.isEmpty():
                table.append(new)


class StoredRatingFrames(SourceFrames):
    """The tables of a data folder, with the ratings taken from a store."""

    def __init__(self, spark: SparkSession, data_dir: str, store: RatingStore):
        super().__init__(spark, data_dir)
        self.store = store

    @cached_property
    def ratings(self) -> DataFrame:
        return self.store.history()


def land_stream(store: RatingStore, records: DataFrame, checkpoint: str) -> None:
    """Land what has arrived and stop; a later run goes on from the checkpoint."""
    run_available_batches(records, store.land, checkpoint)


def land_stream_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rating stream to a stored copy of the ratings and return what was added."""
    run = new_run_dir(spark, "land_stream_ratings")
    store = RatingStore(spark, run)
    store.start_with(SourceFrames(spark, data_dir).ratings)
    land_stream(store, streams.rating_stream(spark, data_dir), f"{run}/checkpoint")
    return store.landed()


# ---------------------------------------------------------------- reference SQL (DuckDB)

LAND_STREAM_RATINGS_SQL = """
WITH p AS (SELECT DISTINCT sequence_number, data FROM rating_stream),
f AS (SELECT sequence_number, decode(data) AS j FROM p WHERE json_valid(decode(data))),
g AS (SELECT sequence_number, json_extract_string(j, '$.user_id') AS u, json_extract_string(j, '$.isbn') AS isbn,
             json_extract_string(j, '$.rating_timestamp') AS ts, json_extract_string(j, '$.rating') AS r FROM f),
t AS (SELECT sequence_number, isbn,
             CASE WHEN regexp_matches(u, '^[+-]?[0-9]+$') THEN TRY_CAST(u AS BIGINT) END AS user_id,
             CASE WHEN regexp_matches(r, '^[+-]?[0-9]+$') THEN TRY_CAST(r AS BIGINT) END AS rating,
             CASE WHEN regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  THEN timezone('UTC', try_strptime(ts, '%Y-%m-%d %H:%M:%S')) END AS rating_timestamp FROM g)
SELECT sequence_number, user_id, isbn, rating, rating_timestamp FROM t
WHERE user_id IS NOT NULL AND rating_timestamp IS NOT NULL
"""
