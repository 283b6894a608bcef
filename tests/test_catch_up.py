"""A run without dates brings every stored table to its full build."""

from types import SimpleNamespace

import pytest

from quire.plans import catch_up, cleaning, feature_tables as ft
from quire.plans.inputs import SourceFrames
from quire.session import new_run_dir
from quire.sources.sinks import KeyedTable
from tests.oracle import normalize, spark_rows


def frames(src: SourceFrames, condition: str) -> SimpleNamespace:
    ratings = src.ratings.where("rating_timestamp >= '2022-06-20'").where(condition)
    return SimpleNamespace(ratings=ratings, clean_books=src.clean_books, clean_users=cleaning.clean_users(src.users, ratings))


def test_tables_continue_from_where_they_stopped(spark, odd):
    src, root = SourceFrames(spark, odd), new_run_dir(spark, "catch_up_test")
    first = {r.model_name: r for r in catch_up.catch_up(spark, frames(src, "rating_timestamp < '2022-07-01 12:00:00'"), root).collect()}
    assert all(r.high_water_date is None and r.rows_before == 0 for r in first.values())
    whole, total = frames(src, "true"), {}
    for run in range(2):
        for r in catch_up.catch_up(spark, whole, root).collect():
            assert r.rows_before == (total if run else first)[r.model_name].rows_after
            total[r.model_name] = r
    for name, table in ft.FEATURE_TABLES.items():
        want = table.build(whole)
        got = catch_up.read_feature_table(spark, root, name).select(*want.columns)
        assert normalize(spark_rows(got)) == normalize(spark_rows(want)), name
        latest = KeyedTable(spark, f"{root}/latest/{name}", table.key).read()
        assert latest.count() == want.where(f"{table.time_col} is not null").select(table.key).distinct().count()


def test_null_keys_publish_nothing(spark, odd):
    src, root = SourceFrames(spark, odd), new_run_dir(spark, "catch_up_test")
    broken = frames(src, "true")
    broken.ratings = broken.ratings.selectExpr("user_id", "cast(null as string) as isbn", "rating", "rating_timestamp")
    with pytest.raises(ValueError, match="agg_book_features"):
        catch_up.catch_up(spark, broken, root)
    assert catch_up.read_feature_table(spark, root, "agg_user_features") is None
