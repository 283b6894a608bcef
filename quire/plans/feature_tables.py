"""The five per-event feature tables and their upkeep.

* ``bucketed_age``: ten-year age bucket per cleaned reader, keyed by sign-up.
* ``agg_book_features`` / ``agg_user_features``: trailing-365-day rating mean
  and count of the book / reader at every rating, the rating itself included.
* ``agg_user_features_1d``: the same over the trailing day.
* ``avg_book_category_ratings``: trailing-365-day mean and count of all
  ratings in the rated book's category, stored under the rated book.

Each table is written as a date-partitioned Parquet table and published only
after its key column is checked to be never NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.columns import MICROS_PER_DAY, age_bucket, day_number, instant_micros
from quire.operators.filters import time_range
from quire.operators.trailing import trailing_count_mean, trailing_windows
from quire.plans import cleaning
from quire.plans.inputs import SourceFrames
from quire.session import new_run_dir
from quire.sources import sinks

YEAR_MICROS = 365 * MICROS_PER_DAY
DAY_MICROS = MICROS_PER_DAY


def bucketed_age(clean_users: DataFrame) -> DataFrame:
    return clean_users.select("user_id", "signup_date", age_bucket("age").alias("bucketedAge"))


def agg_book_features(ratings: DataFrame) -> DataFrame:
    out = trailing_count_mean(ratings, ["isbn"], "rating_timestamp", "rating", YEAR_MICROS,
                              "count_yr_book_rating", "avg_yr_book_rating")
    return out.select("isbn", "rating_timestamp", "avg_yr_book_rating", "count_yr_book_rating")


def agg_user_features(ratings: DataFrame) -> DataFrame:
    out = trailing_count_mean(ratings, ["user_id"], "rating_timestamp", "rating", YEAR_MICROS,
                              "count_yr_user_rating", "avg_yr_user_rating")
    return out.select("user_id", "rating_timestamp", "avg_yr_user_rating", "count_yr_user_rating")


def agg_user_features_1d(ratings: DataFrame) -> DataFrame:
    out = trailing_count_mean(ratings, ["user_id"], "rating_timestamp", "rating", DAY_MICROS,
                              "count_day_user_rating", "avg_day_user_rating")
    return out.select("user_id", "rating_timestamp", "avg_day_user_rating", "count_day_user_rating")


def ratings_with_category(ratings: DataFrame, clean_books: DataFrame) -> DataFrame:
    """Ratings with their book's category; unknown books keep a NULL category."""
    return ratings.join(clean_books.select("isbn", "category"), "isbn", "left")


def avg_book_category_ratings(ratings: DataFrame, clean_books: DataFrame) -> DataFrame:
    # Most ratings are in a busy category, so all are swept in time buckets without counting them first.
    out = trailing_windows(ratings_with_category(ratings, clean_books), ["category"], "rating_timestamp", "rating",
                           [(YEAR_MICROS, "count_yr_category_rating", "avg_yr_category_rating")], busy_rows=0)
    return out.select("isbn", "rating_timestamp", "avg_yr_category_rating", "count_yr_category_rating")


@dataclass(frozen=True)
class FeatureTable:
    """A stored per-event feature table and how an incremental run reads it."""

    name: str
    key: str
    time_col: str
    lookback_days: int
    build: Callable[[SourceFrames], DataFrame]
    # Builds the table from ratings already narrowed to a time range.
    build_from: Callable[[SourceFrames, DataFrame], DataFrame]


FEATURE_TABLES: dict[str, FeatureTable] = {
    t.name: t
    for t in [
        FeatureTable("bucketed_age", "user_id", "signup_date", 0,
                     lambda s: bucketed_age(s.clean_users),
                     lambda s, r: bucketed_age(s.clean_users)),
        FeatureTable("agg_book_features", "isbn", "rating_timestamp", 364,
                     lambda s: agg_book_features(s.ratings),
                     lambda s, r: agg_book_features(r)),
        FeatureTable("agg_user_features", "user_id", "rating_timestamp", 364,
                     lambda s: agg_user_features(s.ratings),
                     lambda s, r: agg_user_features(r)),
        FeatureTable("agg_user_features_1d", "user_id", "rating_timestamp", 0,
                     lambda s: agg_user_features_1d(s.ratings),
                     lambda s, r: agg_user_features_1d(r)),
        FeatureTable("avg_book_category_ratings", "isbn", "rating_timestamp", 364,
                     lambda s: avg_book_category_ratings(s.ratings, s.clean_books),
                     lambda s, r: avg_book_category_ratings(r, s.clean_books)),
    ]
}

DATE_PARTITION = "event_date"


def with_date_partition(df: DataFrame, time_col: str) -> DataFrame:
    """Add the UTC date partition column and bring the rows of a date together.

    A date-partitioned write then makes a few files per date instead of one per task
    and date. Rebalancing splits a date with many rows over several tasks, and needs
    no sample of the rows, for which they would be computed twice.
    """
    dated = df.withColumn(DATE_PARTITION, F.date_from_unix_date(day_number(time_col).cast("int")))
    return dated.hint("rebalance", DATE_PARTITION)


def publish_feature_table(spark: SparkSession, root: str, table: FeatureTable, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new date-partitioned version, checking while writing
    that its key is never NULL, and publish it only if the check passes."""
    store = sinks.VersionedTable(spark, f"{root}/{table.name}")
    version, checks = store.write(
        with_date_partition(df, table.time_col),
        zero_checks={"null_keys": F.count_if(F.col(table.key).isNull())},
        partition_by=[DATE_PARTITION],
    )
    if checks["null_keys"]:
        raise ValueError(f"{table.name}: {checks['null_keys']} NULL keys in {table.key}; not published")
    stored = spark.read.schema(T.StructType([*df.schema, T.StructField(DATE_PARTITION, T.DateType())]))
    return stored.parquet(store.version_path(version)).select(*df.columns)


def feature_table_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    table = FEATURE_TABLES[name]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        df = table.build(SourceFrames(spark, data_dir))
        return publish_feature_table(spark, new_run_dir(spark, "feature_tables"), table, df)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Build, check and publish the {name} feature table."
    return job


bucketed_age_job = feature_table_job("bucketed_age")
agg_book_features_job = feature_table_job("agg_book_features")
agg_user_features_job = feature_table_job("agg_user_features")
agg_user_features_1d_job = feature_table_job("agg_user_features_1d")
avg_book_category_ratings_job = feature_table_job("avg_book_category_ratings")


# ---------------------------------------------------------------- checks and bounds


def not_null_report(built: dict[str, DataFrame]) -> DataFrame:
    """One row per table: model_name, column_name, null_count, passed."""
    out = None
    for name, df in built.items():
        key = FEATURE_TABLES[name].key
        row = df.agg(F.count_if(F.col(key).isNull()).cast("long").alias("null_count")).select(
            F.lit(name).alias("model_name"), F.lit(key).alias("column_name"), "null_count",
            (F.col("null_count") == 0).alias("passed"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def not_null_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceFrames(spark, data_dir)
    return not_null_report({name: t.build(src) for name, t in FEATURE_TABLES.items()})


def high_water_report(built: dict[str, DataFrame]) -> DataFrame:
    """Newest stored date per table and the date range an incremental run reads."""
    out = None
    for name, df in built.items():
        table = FEATURE_TABLES[name]
        row = df.agg(F.max(table.time_col).alias("_hw")).select(
            F.lit(name).alias("model_name"),
            F.date_from_unix_date(day_number("_hw").cast("int")).alias("high_water_date"),
        ).select(
            "model_name", "high_water_date",
            F.date_sub("high_water_date", table.lookback_days).alias("read_from"),
            F.date_add("high_water_date", 1).alias("read_to"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def high_water_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceFrames(spark, data_dir)
    return high_water_report({name: t.build(src) for name, t in FEATURE_TABLES.items()})


# ---------------------------------------------------------------- incremental refresh


def rows_for_range(src: SourceFrames, table: FeatureTable, start: str, end: str | None) -> DataFrame:
    """The table's rows with time in ``[start, end)``, each computed with its
    full lookback: only ratings from ``start - window`` on are read."""
    lookback_start = instant_micros(start) - (table.lookback_days + 1) * MICROS_PER_DAY
    narrowed = src.ratings.where(F.col("rating_timestamp") >= F.timestamp_micros(F.lit(lookback_start)))
    narrowed = time_range(narrowed, "rating_timestamp", None, end)
    return time_range(table.build_from(src, narrowed), table.time_col, start, end)


def replace_dates(rows: DataFrame, table: FeatureTable, path: str) -> None:
    """Write ``rows`` in place of the stored date partitions that they fall in."""
    (with_date_partition(rows, table.time_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE_PARTITION).parquet(path))


def refresh_range(spark: SparkSession, src: SourceFrames, table: FeatureTable, path: str,
                  start: str, end: str) -> None:
    """Recompute ``[start, end)`` and replace exactly those date partitions.

    Dynamic partition overwrite makes the run idempotent: repeating it, or
    refreshing overlapping ranges, leaves the same stored table.
    """
    replace_dates(rows_for_range(src, table, start, end), table, path)


def incremental_refresh_job(spark: SparkSession, data_dir: str,
                            initial_end: str = "2022-07-01T00:00:00",
                            start: str = "2022-07-01T00:00:00",
                            end: str = "2023-01-01T00:00:00") -> DataFrame:
    """Store the book trailing-year table built from ratings before
    ``initial_end``, refresh ``[start, end)`` twice, and return the stored table."""
    src = SourceFrames(spark, data_dir)
    table = FEATURE_TABLES["agg_book_features"]
    path = f"{new_run_dir(spark, 'incremental_refresh')}/{table.name}"
    initial = table.build_from(src, time_range(src.ratings, "rating_timestamp", None, initial_end))
    with_date_partition(initial, table.time_col).write.mode("overwrite").partitionBy(DATE_PARTITION).parquet(path)
    refresh_range(spark, src, table, path, start, end)
    refresh_range(spark, src, table, path, start, end)
    return spark.read.parquet(path).drop(DATE_PARTITION)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _trailing_sql(key: str, span: str, avg_name: str, count_name: str, source: str = "ratings",
                  out_key: str | None = None) -> str:
    return f"""
SELECT {out_key or key}, rating_timestamp,
       avg(rating) OVER w AS {avg_name}, count(rating) OVER w AS {count_name}
FROM {source}
WHERE rating_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY {key} ORDER BY rating_timestamp
             RANGE BETWEEN INTERVAL {span} PRECEDING AND CURRENT ROW)
"""


AGG_BOOK_FEATURES_SQL = _trailing_sql("isbn", "365 DAY", "avg_yr_book_rating", "count_yr_book_rating")
AGG_USER_FEATURES_SQL = _trailing_sql("user_id", "365 DAY", "avg_yr_user_rating", "count_yr_user_rating")
AGG_USER_FEATURES_1D_SQL = _trailing_sql("user_id", "1 DAY", "avg_day_user_rating", "count_day_user_rating")
AVG_BOOK_CATEGORY_RATINGS_SQL = _trailing_sql(
    "category", "365 DAY", "avg_yr_category_rating", "count_yr_category_rating",
    source=f"(SELECT r.*, b.category FROM ratings r LEFT JOIN ({cleaning.CLEAN_BOOKS_SQL}) b ON r.isbn = b.isbn)",
    out_key="isbn",
)

AGE_BUCKET_SQL = """CAST(CASE WHEN age IS NULL OR age > 100 THEN 10 WHEN age < 0 THEN -1
            WHEN age <= 10 THEN 0 ELSE ceil(age / 10) - 1 END AS BIGINT)"""

BUCKETED_AGE_SQL = f"""
SELECT user_id, signup_date, {AGE_BUCKET_SQL} AS bucketedAge FROM ({cleaning.CLEAN_USERS_SQL})
"""

NOT_NULL_CHECKS_SQL = f"""
SELECT 'bucketed_age' AS model_name, 'user_id' AS column_name,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_count,
       count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM ({BUCKETED_AGE_SQL})
UNION ALL SELECT 'agg_book_features', 'isbn', CAST(count(*) FILTER (WHERE isbn IS NULL) AS BIGINT),
       count(*) FILTER (WHERE isbn IS NULL) = 0 FROM ({AGG_BOOK_FEATURES_SQL})
UNION ALL SELECT 'agg_user_features', 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT),
       count(*) FILTER (WHERE user_id IS NULL) = 0 FROM ({AGG_USER_FEATURES_SQL})
UNION ALL SELECT 'agg_user_features_1d', 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT),
       count(*) FILTER (WHERE user_id IS NULL) = 0 FROM ({AGG_USER_FEATURES_1D_SQL})
UNION ALL SELECT 'avg_book_category_ratings', 'isbn', CAST(count(*) FILTER (WHERE isbn IS NULL) AS BIGINT),
       count(*) FILTER (WHERE isbn IS NULL) = 0 FROM ({AVG_BOOK_CATEGORY_RATINGS_SQL})
"""


def _bounds_sql(name: str, source_sql: str, time_col: str, lookback: int) -> str:
    return f"""
SELECT '{name}' AS model_name, hw AS high_water_date,
       CAST(hw - INTERVAL {lookback} DAY AS DATE) AS read_from, CAST(hw + INTERVAL 1 DAY AS DATE) AS read_to
FROM (SELECT CAST(timezone('UTC', max({time_col})) AS DATE) AS hw FROM ({source_sql}))
"""


HIGH_WATER_BOUNDS_SQL = " UNION ALL ".join([
    _bounds_sql("bucketed_age", BUCKETED_AGE_SQL, "signup_date", 0),
    _bounds_sql("agg_book_features", AGG_BOOK_FEATURES_SQL, "rating_timestamp", 364),
    _bounds_sql("agg_user_features", AGG_USER_FEATURES_SQL, "rating_timestamp", 364),
    _bounds_sql("agg_user_features_1d", AGG_USER_FEATURES_1D_SQL, "rating_timestamp", 0),
    _bounds_sql("avg_book_category_ratings", AVG_BOOK_CATEGORY_RATINGS_SQL, "rating_timestamp", 364),
])

INCREMENTAL_REFRESH_SQL = AGG_BOOK_FEATURES_SQL
