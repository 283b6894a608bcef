"""Stores survive interrupted writes; streams read one-file and many-file tables."""

from pathlib import Path

import pytest

from quire.functions.columns import trimmed_whole_number
from quire.plans import feature_tables
from quire.plans.inputs import SourceFrames
from quire.sources import sinks, tables


def test_interrupted_publication_keeps_the_version_before(spark, tmp_path):
    store = sinks.VersionedTable(spark, str(tmp_path / "store"))
    assert store.read() is None
    store.write(spark.range(3))

    def interrupted(version):
        raise OSError("interrupted")

    store.publish, publish = interrupted, store.publish
    with pytest.raises(OSError):
        store.write(spark.range(5))
    assert store.read().count() == 3
    store.publish = publish
    store.write(store.read().union(spark.range(7, 8)))
    assert sorted(r.id for r in store.read().collect()) == [0, 1, 2, 7]


def test_unreadable_pointer_is_an_error(spark, tmp_path):
    store = sinks.VersionedTable(spark, str(tmp_path / "store"))
    store.write(spark.range(3))
    for part in Path(store.pointer_path).glob("part-*"):
        part.write_bytes(b"not a Parquet file")
    for check in Path(store.pointer_path).glob(".part-*.crc"):
        check.unlink()
    with pytest.raises(Exception):
        store.read()


def test_white_space_of_any_kind_is_stripped_from_ids(spark):
    rows = spark.createDataFrame([("\t12 \n",), (" 7",), ("1 2",)], "t string")
    assert [r[0] for r in rows.select(trimmed_whole_number("t")).collect()] == [12, 7, None]


def test_refresh_reads_only_its_lookback(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    rows = feature_tables.rows_for_range(SourceFrames(spark, sf001), feature_tables.FEATURE_TABLES["agg_user_features_1d"],
                                         "2022-12-30T00:00:00", "2022-12-31T00:00:00")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(rating_timestamp" in plan and "LessThan(rating_timestamp" in plan
