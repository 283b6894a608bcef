from datetime import datetime, timedelta, timezone

import pytest
from quire.plans import training
from quire.plans.inputs import SourceFrames
from tests.oracle import assert_same

DAY = 86_400_000_000


def _d(n):
    return datetime(2021, 1, 1, tzinfo=timezone.utc) + timedelta(days=n)


def test_views_with_one_row_per_key_need_no_sweep(spark, sf001):
    src = SourceFrames(spark, sf001)
    src.clean_books, src.clean_users = src.clean_books.limit(10**6), src.clean_users.limit(10**6)
    plan = training.training_set(src, "model_v1")._jdf.queryExecution().executedPlan().toString()
    assert "last(" not in plan and "Window" not in plan


@pytest.mark.parametrize("set_name,strict,sql", [
    ("model_v1", False, training.TRAINING_SET_MODEL_V1_SQL),
    ("model_v2", False, training.TRAINING_SET_MODEL_V2_SQL),
    ("model_v3", False, training.TRAINING_SET_MODEL_V3_SQL),
    ("model_v4", False, training.TRAINING_SET_MODEL_V4_SQL),
    ("model_v4", True, training.TRAINING_SET_MODEL_V4_STRICT_SQL),
])
def test_training_sets_match_asof_sql(spark, odd, set_name, strict, sql):
    df = training.training_set(SourceFrames(spark, odd), set_name, strict_rating_views=strict)
    assert df.columns == training.SPINE_COLUMNS + training.feature_columns(set_name)
    assert_same(df, odd, sql)


def test_rating_feature_frame(spark, odd):
    assert_same(training.rating_feature_frame_job(spark, odd), odd, training.RATING_FEATURE_FRAME_SQL)


def test_requests_point_in_time_features(spark, odd):
    assert_same(training.requests_point_in_time_features_job(spark, odd), odd,
                training.REQUESTS_POINT_IN_TIME_FEATURES_SQL)


def test_windows_over_the_same_readers_share_a_sweep(spark, odd):
    src = SourceFrames(spark, odd)
    views = [training.FEATURE_VIEWS[v] for v in ("user_agg_rating_features", "agg_user_features_1d")]
    spine = training.request_spine(src.lookup_requests)
    together = training.attach_views(spine, "requested_at", views, src)
    apart = training.attach_views(training.attach_views(spine, "requested_at", views[:1], src), "requested_at", views[1:], src)
    assert together._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1
    assert sorted(map(repr, together.collect())) == sorted(map(repr, apart.collect()))


def test_event_sweep_equals_general_asof(spark, odd):
    src = SourceFrames(spark, odd)
    fast = training.training_set(src, "model_v4")
    general = training.training_set(src, "model_v4", spine=src.ratings.select(*training.SPINE_COLUMNS))
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, general.collect()), key=repr)
