"""One latest-value store of trailing-day reader features, fed by batch and stream.

Batch history fills the store; the stream's closed windows are then pushed into it. Per
reader the newer row stays whole, and on equal times the pushed one, so lookups get
the fresher value and a repeated push changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.plans import feature_tables as ft
from quire.plans.inputs import SourceFrames
from quire.plans.serving import materialize
from quire.session import new_run_dir
from quire.sources import streams
from quire.sources.sinks import KeyedTable
from quire.streaming.jobs import STORE_COLUMNS, STORE_SCHEMA, STREAM_PUSH_LATEST_WINDOWS_SQL, conform, feed_from_stream


def feed_from_batch(store: KeyedTable, ratings: DataFrame) -> None:
    """Merge every reader's newest trailing-day row into ``store``."""
    materialize(store, conform(ft.agg_user_features_1d(ratings), STORE_SCHEMA), "rating_timestamp")


def live_and_batch_reader_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after the batch history and then the stream were merged into it."""
    run = new_run_dir(spark, "live_and_batch_reader_store")
    store = KeyedTable(spark, f"{run}/store", "user_id")
    feed_from_batch(store, SourceFrames(spark, data_dir).ratings)
    feed_from_stream(store, streams.rating_stream(spark, data_dir), f"{run}/checkpoint")
    return store.read().select(*STORE_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LIVE_AND_BATCH_READER_STORE_SQL = f"""
SELECT user_id, rating_timestamp, avg_day_user_rating, count_day_user_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating_timestamp DESC, pushed DESC) AS rn FROM (
    SELECT user_id, rating_timestamp, avg_day_user_rating, count_day_user_rating, 0 AS pushed
    FROM ({ft.AGG_USER_FEATURES_1D_SQL})
    UNION ALL
    SELECT user_id, rating_timestamp, avg_day_user_rating, count_day_user_rating, 1
    FROM ({STREAM_PUSH_LATEST_WINDOWS_SQL})))
WHERE rn = 1
"""
