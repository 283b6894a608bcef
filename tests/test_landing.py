import datetime as dt

import pytest
from quire.streaming import landing
from tests.oracle import assert_same

RAW = "sequence_number string, shard_id string, partition_key string, approximate_arrival_timestamp timestamp, data binary"


def payload(user="5", isbn="a", time="2022-12-01 10:00:00", rating="7"):
    return f'{{"user_id": "{user}", "isbn": "{isbn}", "rating_timestamp": "{time}", "rating": "{rating}"}}'.encode()


def records(spark, rows):
    arrived = dt.datetime(2022, 12, 1, 12)
    return spark.createDataFrame([(s, "shard", "5", arrived + dt.timedelta(minutes=k), bytearray(d)) for k, (s, d) in enumerate(rows)], RAW)


def test_landed_ratings_match_sql(spark, sf001):
    assert_same(landing.land_stream_ratings_job(spark, sf001), sf001, landing.LAND_STREAM_RATINGS_SQL)


def test_records_are_known_by_number_and_payload(spark, tmp_path):
    store = landing.RatingStore(spark, str(tmp_path))
    store.land(records(spark, [("1", payload()), ("1", payload()), ("1", payload(rating="8")), ("2", payload())]))
    store.land(records(spark, [("2", payload()), ("1", payload()), ("3", payload(rating="x")), ("0", payload())]))
    got = sorted((r.sequence_number, r.rating is None, r.rating or 0) for r in store.landed().collect())
    assert got == [("0", False, 7), ("1", False, 7), ("1", False, 8), ("2", False, 7), ("3", True, 0)]


def test_rejected_records_keep_their_payload_and_reason(spark, tmp_path):
    store = landing.RatingStore(spark, str(tmp_path))
    bad = {"1": (payload()[:20], "unreadable"), "2": (payload(user="x"), "no reader"), "3": (payload(time="soon"), "no time"),
           "4": (b"", "unreadable"), "5": (b'{"isbn": "a"}', "no reader"), "6": (payload() + b"}", "unreadable")}
    for _ in range(2):
        store.land(records(spark, [(s, d) for s, (d, _) in bad.items()]))
    assert {r.sequence_number: (bytes(r.data), r.reason) for r in store.rejected.read().collect()} == bad
    assert store.rejected.read().count() == len(bad) and store.landed().count() == 0


def test_interrupted_batch_stays_invisible_and_is_landed_later(spark, tmp_path, monkeypatch):
    store = landing.RatingStore(spark, str(tmp_path))
    batch = records(spark, [("1", payload()), ("2", b"{")])
    monkeypatch.setattr(store.rejected, "append", lambda df: (_ for _ in ()).throw(OSError("disk is gone")))
    with pytest.raises(OSError):
        store.land(batch)
    monkeypatch.undo()
    store.land(batch)
    assert store.landed().count() == 1 and store.rejected.read().count() == 1
