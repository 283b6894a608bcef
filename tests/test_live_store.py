"""Batch history and stream windows share one latest-value store."""
from quire.streaming import live_store
from tests.oracle import assert_same


def test_store_matches_sql(spark, sf001):
    assert_same(live_store.live_and_batch_reader_store_job(spark, sf001), sf001, live_store.LIVE_AND_BATCH_READER_STORE_SQL)
