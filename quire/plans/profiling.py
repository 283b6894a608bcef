"""Profiling of the catalog, the register and the ratings.

Counts, ranges, value shares and top-k lists are ordinary aggregates with
map-side combining; shares divide by a scalar subquery (``DataFrame.scalar``)
so no row ever moves to a single task. Approximate distinct counts use
mergeable HLL sketches, which stay exact in their small-cardinality mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.plans import cleaning
from quire.plans.inputs import SourceFrames
from quire.sources import tables


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in named.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def time_range(df: DataFrame, time_col: str, prefix: str) -> DataFrame:
    return df.agg(F.min(time_col).alias(f"min_{prefix}"), F.max(time_col).alias(f"max_{prefix}"))


def group_count(df: DataFrame, col: str, count_name: str) -> DataFrame:
    """Rows per value of ``col``; NULL is its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def duplicate_key_profile(df: DataFrame, key: str) -> DataFrame:
    """Per key: its row count and the non-NULL count of every other column,
    largest ``age`` count first when there is an age column."""
    others = [c for c in df.columns if c != key]
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(f"{c}_count") for c in others]
    )
    order = [F.col("age_count").desc()] if "age" in others else []
    return out.orderBy(*order, F.col(key).asc())


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value's row count and share of the non-NULL rows."""
    present = df.where(F.col(col).isNotNull())
    total = present.select(F.count(F.lit(1))).scalar()
    return group_count(present, col, "row_count").withColumn("share", F.col("row_count") / total)


def top_k_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most common non-NULL values with their shares; ties by value."""
    top = value_shares(df, col).orderBy(F.col("row_count").desc(), F.col(col).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col(col).asc()))
    return top.select(rank.cast("int").alias("rank"), col, "row_count", "share")


def top_k_coverage(df: DataFrame, col: str, k: int) -> DataFrame:
    """Combined share of the ``k`` most common non-NULL values."""
    top = value_shares(df, col).orderBy(F.col("row_count").desc(), F.col(col).asc()).limit(k)
    return top.agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("coverage"))


# Values whose share is at or below this are folded into one 'other' row.
LONG_TAIL_THRESHOLD = 0.001471
OTHER = "other"


def long_tail(df: DataFrame, col: str, threshold: float = LONG_TAIL_THRESHOLD) -> DataFrame:
    """Shares of common values plus one ``'other'`` row holding the rest."""
    shares = value_shares(df, col)
    label = F.when(F.col("share") > threshold, F.col(col)).otherwise(F.lit(OTHER))
    folded = shares.select(label.alias(col), "share")
    empty_tail = df.sparkSession.createDataFrame([(OTHER, 0.0)], f"{col} string, share double")
    return folded.unionByName(empty_tail).groupBy(col).agg(F.sum("share").alias("share"))


def schema_profile(named: dict[str, DataFrame]) -> DataFrame:
    """Per stored column: position, Spark type name and non-NULL count."""
    out = None
    for name, df in named.items():
        entries = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count(F.col(f"`{f.name}`")).alias("non_null_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        rows = df.agg(F.array(*entries).alias("cols")).select(F.explode("cols").alias("c")).select(
            F.lit(name).alias("table_name"), "c.column_name", "c.position", "c.data_type", "c.non_null_count"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


# Sketch size for approximate distinct counts: 2^14 registers, exact in the
# sketch's coupon mode up to well beyond 1,000 values, about 1% error above.
PROFILE_SKETCH_LG_K = 14
# Per-book reader counts hold for every single book, of millions, so they use as many.
PER_KEY_SKETCH_LG_K = 14


def approx_distinct(c, lg_k: int = PROFILE_SKETCH_LG_K):
    """Rounded HLL estimate of the distinct non-NULL values of ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def _sketchable(col: F.Column, data_type) -> F.Column:
    from pyspark.sql import types as T
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        # The sketch skips empty values; a fixed prefix keeps '' countable.
        return F.concat(F.lit("v"), col.cast("string")) if isinstance(data_type, T.StringType) \
            else F.concat(F.lit(b"v"), col)
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return col
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # Distinct doubles compared exactly: hash their bit pattern as text.
        return F.when(col.isNotNull(), col.cast("string"))
    return col.cast("string")


def approx_distinct_profile(named: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in named.items():
        entries = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                approx_distinct(_sketchable(F.col(f"`{f.name}`"), f.dataType)).alias("approx_distinct"),
            )
            for f in df.schema.fields
        ]
        rows = df.agg(F.array(*entries).alias("cols")).select(F.explode("cols").alias("c")).select(
            F.lit(name).alias("table_name"), "c.column_name", "c.approx_distinct"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def approx_readers_per_book(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("isbn").agg(approx_distinct(F.col("user_id"), PER_KEY_SKETCH_LG_K).alias("approx_readers"))


# ---------------------------------------------------------------- jobs


def _main(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, data_dir, name) for name in tables.MAIN_TABLES}


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_counts(_main(spark, data_dir))


def rating_time_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_range(tables.ratings(spark, data_dir), "rating_timestamp", "rating_timestamp")


def users_per_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_count(SourceFrames(spark, data_dir).clean_users, "country", "user_count")


def duplicate_user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_key_profile(tables.users(spark, data_dir).select(*cleaning.USER_COLUMNS), "user_id")


def distinct_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.books(spark, data_dir).select("language").distinct()


def distinct_category_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.books(spark, data_dir).agg(F.count_distinct("category").alias("category_count"))


def category_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_shares(tables.books(spark, data_dir), "category")


def top_50_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k_values(tables.books(spark, data_dir), "category", 50)


def top_100_category_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k_coverage(tables.books(spark, data_dir), "category", 100)


def category_long_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_tail(tables.books(spark, data_dir), "category")


def schema_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_profile(_main(spark, data_dir))


def approx_distinct_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_profile(_main(spark, data_dir))


def approx_readers_per_book_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_readers_per_book(tables.ratings(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TABLE_ROW_COUNTS_SQL = """
SELECT 'books' AS table_name, count(*) AS row_count FROM books
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'ratings', count(*) FROM ratings
"""

RATING_TIME_RANGE_SQL = """
SELECT min(rating_timestamp) AS min_rating_timestamp, max(rating_timestamp) AS max_rating_timestamp FROM ratings
"""

USERS_PER_COUNTRY_SQL = f"SELECT country, count(*) AS user_count FROM ({cleaning.CLEAN_USERS_SQL}) GROUP BY country"

DUPLICATE_USER_PROFILE_SQL = """
SELECT user_id, count(*) AS row_count, count(location) AS location_count, count(city) AS city_count,
       count(state) AS state_count, count(country) AS country_count, count(age) AS age_count,
       count(signup_date) AS signup_date_count
FROM users GROUP BY user_id
"""

DISTINCT_LANGUAGES_SQL = "SELECT DISTINCT language FROM books"

DISTINCT_CATEGORY_COUNT_SQL = "SELECT count(DISTINCT category) AS category_count FROM books"

CATEGORY_SHARES_SQL = """
SELECT category, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM books WHERE category IS NOT NULL) AS share
FROM books WHERE category IS NOT NULL GROUP BY category
"""

TOP_50_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, category) AS INTEGER) AS rank, category, row_count, share
FROM ({CATEGORY_SHARES_SQL}) ORDER BY row_count DESC, category LIMIT 50
"""

TOP_100_CATEGORY_COVERAGE_SQL = f"""
SELECT coalesce(sum(share), 0) AS coverage
FROM (SELECT share FROM ({CATEGORY_SHARES_SQL}) ORDER BY row_count DESC, category LIMIT 100)
"""

CATEGORY_LONG_TAIL_SQL = f"""
SELECT category, sum(share) AS share FROM (
  SELECT CASE WHEN share > {LONG_TAIL_THRESHOLD} THEN category ELSE '{OTHER}' END AS category, share
  FROM ({CATEGORY_SHARES_SQL})
  UNION ALL SELECT '{OTHER}', 0.0)
GROUP BY category
"""
