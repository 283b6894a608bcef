"""SQL views, freshness, skew between training and serving, and stream against batch."""

from datetime import datetime, timezone

import pytest

from quire.plans import cleaning, sql_views, training
from quire.session import stored
from tests.oracle import assert_same


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_sql_view_rows_match_sql(spark, odd):
    assert_same(sql_views.sql_view_training_rows_job(spark, odd), odd, sql_views.SQL_VIEW_TRAINING_ROWS_SQL)


def test_sql_view_without_its_time_column_is_refused(spark, odd):
    cleaning.publish_source_tables_job(spark, odd)
    view = sql_views.SqlFeatureView("timeless", "SELECT user_id, age FROM users", "user_id", "signup_date", "2020-01-01", 10)
    with pytest.raises(ValueError, match="does not return signup_date"):
        sql_views.publish_view(spark, view)
    assert not spark.catalog.tableExists(f"{cleaning.SOURCE_DATABASE}.timeless")
    assert spark.catalog.currentDatabase() == "default"


def test_strict_rows_match_sql(spark, odd):
    assert_same(training.training_set_model_v3_strict_job(spark, odd), odd, training.TRAINING_SET_MODEL_V3_STRICT_SQL)
