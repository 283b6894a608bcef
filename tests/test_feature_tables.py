from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quire.operators.trailing import trailing_count_mean, trailing_totals, trailing_windows
from quire.plans import cleaning, feature_tables as ft
from quire.plans.inputs import SourceFrames
from tests.oracle import assert_same

D0 = datetime(2021, 3, 1, tzinfo=timezone.utc)
DAY = 86_400_000_000


@pytest.mark.parametrize("bucket", [None, 3_600_000_000, 86_400_000_000])
def test_trailing_day_edge_case(spark, bucket):
    # 2 at d0; 4 and 6 at d1; 8 at d1 + 1 microsecond.
    d1 = D0 + timedelta(days=1)
    rows = [(1, D0, 2), (1, d1, 4), (1, d1, 6), (1, d1 + timedelta(microseconds=1), 8),
            (2, None, 5), (3, D0, None)]
    df = spark.createDataFrame(rows, "user_id long, ts timestamp, rating long")
    out = trailing_count_mean(df, ["user_id"], "ts", "rating", 86_400_000_000, "n", "m", bucket)
    got = sorted((r.user_id, r.ts, r.n, r.m) for r in out.collect())
    assert got == [
        (1, D0.replace(tzinfo=None), 1, 2.0),
        (1, d1.replace(tzinfo=None), 3, 4.0),
        (1, d1.replace(tzinfo=None), 3, 4.0),
        (1, (d1 + timedelta(microseconds=1)).replace(tzinfo=None), 3, 6.0),
        (3, D0.replace(tzinfo=None), 0, None),
    ]


def test_trailing_category_edge_case(spark):
    # Category X: 2 at d0; category Y: 10 at d1. Without a key: 2, 6.
    d1 = D0 + timedelta(days=1)
    df = spark.createDataFrame([("X", D0, 2), ("Y", d1, 10), (None, d1, 4), (None, d1, 6)],
                               "category string, ts timestamp, rating long")
    keyed = trailing_count_mean(df, ["category"], "ts", "rating", 365 * 86_400_000_000, "n", "m")
    assert sorted((r.category or "", r.m) for r in keyed.collect()) == [("", 5.0), ("", 5.0), ("X", 2.0), ("Y", 10.0)]
    flat = trailing_count_mean(df.where("category is not null"), [], "ts", "rating",
                               365 * 86_400_000_000, "n", "m")
    assert sorted(r.m for r in flat.collect()) == [2.0, 6.0]


@pytest.mark.parametrize("name,sql", [
    ("agg_book_features", ft.AGG_BOOK_FEATURES_SQL),
    ("agg_user_features", ft.AGG_USER_FEATURES_SQL),
    ("agg_user_features_1d", ft.AGG_USER_FEATURES_1D_SQL),
    ("avg_book_category_ratings", ft.AVG_BOOK_CATEGORY_RATINGS_SQL),
    ("bucketed_age", ft.BUCKETED_AGE_SQL),
])
def test_feature_tables_match_sql(spark, odd, name, sql):
    df = ft.FEATURE_TABLES[name].build(SourceFrames(spark, odd))
    assert_same(df, odd, sql)


def test_feature_table_job_publishes(spark, sf001):
    out = ft.agg_book_features_job(spark, sf001)
    assert out.columns == ["isbn", "rating_timestamp", "avg_yr_book_rating", "count_yr_book_rating"]
    assert_same(out, sf001, ft.AGG_BOOK_FEATURES_SQL)


def test_checks_and_bounds(spark, odd):
    assert_same(ft.not_null_checks_job(spark, odd), odd, ft.NOT_NULL_CHECKS_SQL)
    assert_same(ft.high_water_bounds_job(spark, odd), odd, ft.HIGH_WATER_BOUNDS_SQL)


def test_incremental_refresh_equals_full_build(spark, odd):
    assert_same(ft.incremental_refresh_job(spark, odd), odd, ft.AGG_BOOK_FEATURES_SQL)


@pytest.mark.parametrize("job,sql", [
    (cleaning.clean_books_job, cleaning.CLEAN_BOOKS_SQL),
    (cleaning.clean_users_job, cleaning.CLEAN_USERS_SQL),
    (cleaning.first_rating_time_job, cleaning.FIRST_RATING_TIME_SQL),
    (cleaning.users_with_first_rating_job, cleaning.USERS_WITH_FIRST_RATING_SQL),
    (cleaning.drop_invalid_books_job, cleaning.DROP_INVALID_BOOKS_SQL),
    (cleaning.strip_category_wrapper_job, cleaning.STRIP_CATEGORY_WRAPPER_SQL),
    (cleaning.user_history_job, cleaning.USER_HISTORY_SQL),
    (cleaning.export_csv_samples_job, cleaning.EXPORT_CSV_SAMPLES_SQL),
    (cleaning.publish_source_tables_job, cleaning.PUBLISH_SOURCE_TABLES_SQL),
])
def test_cleaning_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_synthetic_signups_are_reproducible(spark, odd):
    from datetime import datetime
    from quire.sources import tables
    users = tables.users(spark, odd)
    a = cleaning.synthesize_signup_dates(users, 7)
    b = cleaning.synthesize_signup_dates(users.repartition(5).orderBy("age"), 7)
    c = cleaning.synthesize_signup_dates(users, 8)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    assert rows_a != sorted(map(tuple, c.collect()), key=repr)
    assert all(datetime(2020, 1, 1) <= r[6] < datetime(2023, 1, 2) for r in rows_a)
    # Exact copies draw equal times, so copies stay copies and nothing else merges.
    assert users.groupBy(*users.columns).count().where("count > 1").count() > 0
    assert a.distinct().count() == users.distinct().count()
    assert len(rows_a) == users.count()


def test_only_busy_keys_are_swept_in_time_buckets(spark):
    events = spark.createDataFrame(
        [(None if k == 4 else k, datetime(2021, 1, 1, tzinfo=timezone.utc) + timedelta(hours=7 * i), None if i % 11 == 0 else i % 10)
         for k in range(5) for i in range(20 * (k + 1))], "k long, t timestamp, v long").cache()
    windows = [(3 * 86_400_000_000, "n3", "m3"), (86_400_000_000, "n1", "m1")]
    wanted = sorted(map(repr, trailing_windows(events, ["k"], "t", "v", windows, bucket_micros=None).collect()))
    for busy_rows in (0, 50, 1000):
        out = trailing_windows(events, ["k"], "t", "v", windows, busy_rows=busy_rows)
        shuffles = out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        assert sorted(map(repr, out.collect())) == wanted
    assert shuffles == 1  # without busy keys the events are shuffled once, and nothing else is


def test_events_are_shuffled_before_their_exits_are_added(spark):
    events = spark.createDataFrame([("a", 1, 5)], "k string, us long, v long").select("k", F.timestamp_micros("us").alias("t"), "v")
    plan = trailing_windows(events, ["k"], "t", "v", [(10, "n", "m")])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_rows_are_attached_to_busy_and_other_keys_alike(spark):
    rows = [(k, i * 7 % 50 * DAY // 10, i % 5) for k, n in (("busy", 40), ("calm", 6), ("unknown", 3)) for i in range(n)]
    events = spark.createDataFrame(rows, "k string, us long, v long").select("k", F.timestamp_micros("us").alias("t"), "v")
    names = spark.createDataFrame([("busy", "B"), ("calm", "C"), ("unused", "U")], "k string, name string")
    wanted = trailing_windows(events, ["k"], "t", "v", [(DAY, "n", "total")], bucket_micros=None).join(names, "k", "left")
    wanted = sorted(map(repr, wanted.select("k", "t", "v", "name", "n").collect()))
    later = events.withColumn("extra", F.lit(1))
    for busy_rows in (0, 10, 1000):
        out = trailing_totals(later, ["k"], "t", "v", [(DAY, "n", "total")], busy_rows=busy_rows, counted=events, attached=[names])
        assert sorted(map(repr, out.select("k", "t", "v", "name", "n").collect())) == wanted
