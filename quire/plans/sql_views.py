"""Feature views written as SQL text over the published source tables.

A view is any query over the catalog tables ``books``, ``users`` and ``ratings``
that returns a key and a time column. It is published in the catalog, so other jobs
and people can read it by name, and its features can be attached to every rating.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.columns import MICROS_PER_DAY, instant_micros
from quire.operators.asof import AsOfSource, asof_join
from quire.plans import cleaning
from quire.plans.training import SPINE_COLUMNS
from quire.sources.tables import read_catalog_table


@dataclass(frozen=True)
class SqlFeatureView:
    """A query, its key and time columns, the first time it serves and its TTL."""

    name: str
    query: str
    key: str
    time_col: str
    start: str
    ttl_days: int


READER_DEMOGRAPHICS = SqlFeatureView(
    "reader_demographics", "SELECT user_id, signup_date, age, country FROM users",
    "user_id", "signup_date", "2020-01-01T00:00:00", 3_650)


def publish_view(spark: SparkSession, view: SqlFeatureView, database: str = cleaning.SOURCE_DATABASE) -> DataFrame:
    """Publish ``view`` as ``database.name`` and return its rows.

    Table names in the query are looked up in ``database``. A query without the key
    or time column is refused before anything is published.
    """
    query = view.query.strip().rstrip(";")
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        found = {c.lower() for c in spark.sql(query).columns}
        missing = [c for c in (view.key, view.time_col) if c.lower() not in found]
        if missing:
            raise ValueError(f"view {view.name}: the query does not return {' and '.join(missing)}")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{view.name}` AS SELECT * FROM (\n{query}\n) "
                  f"WHERE `{view.time_col}` >= timestamp_micros({instant_micros(view.start)})")
    finally:
        spark.catalog.setCurrentDatabase(before)
    return read_catalog_table(spark, f"`{database}`.`{view.name}`")


def attach_sql_view(spine: DataFrame, view: SqlFeatureView, rows: DataFrame) -> DataFrame:
    """Every rating with the view's other columns as of the rating's time."""
    features = [c for c in rows.columns if c.lower() not in (view.key.lower(), view.time_col.lower())]
    inner = {c: f"_feature_{i}" for i, c in enumerate(features)}  # a feature may be named like a column of the ratings
    source = rows.select(F.col(view.key).alias("_view_key"), F.col(view.time_col).alias("_view_time"),
                         *[F.col(f"`{c}`").alias(n) for c, n in inner.items()])
    out = asof_join(spine, [view.key], "rating_timestamp", [
        AsOfSource(source, ("_view_key",), "_view_time", tuple(inner.values()), view.ttl_days * MICROS_PER_DAY)])
    return out.select(*spine.columns, *[F.col(n).alias(c) for c, n in inner.items()])


def sql_view_training_rows_job(spark: SparkSession, data_dir: str, view: SqlFeatureView = READER_DEMOGRAPHICS,
                               database: str = cleaning.SOURCE_DATABASE) -> DataFrame:
    """Publish the source tables and ``view``, then attach the view to every rating."""
    cleaning.publish_source_tables_job(spark, data_dir, database)
    rows = publish_view(spark, view, database)
    ratings = read_catalog_table(spark, f"`{database}`.`ratings`").select(*SPINE_COLUMNS)
    return attach_sql_view(ratings, view, rows)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SQL_VIEW_TRAINING_ROWS_SQL = f"""
SELECT r.user_id, r.isbn, r.rating_timestamp, r.rating,
       CASE WHEN v.signup_date >= r.rating_timestamp - INTERVAL 3650 DAY THEN v.age END AS age,
       CASE WHEN v.signup_date >= r.rating_timestamp - INTERVAL 3650 DAY THEN v.country END AS country
FROM ratings r ASOF LEFT JOIN (
  SELECT user_id, signup_date, age, country FROM ({cleaning.CLEAN_USERS_SQL})
  WHERE signup_date >= TIMESTAMPTZ '2020-01-01 00:00:00+00') v
ON r.user_id = v.user_id AND r.rating_timestamp >= v.signup_date
"""
