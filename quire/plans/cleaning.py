"""Cleaning of the catalog and the reader register.

* ``clean_books``: one row per isbn, the earliest-published listing, with a
  creation time at noon UTC on 1 January of the publication year.
* ``clean_users``: sign-ups pulled back to the reader's first rating when that
  came earlier, then one row per reader.
* Junk filters, category unwrapping, synthetic sign-up times, CSV samples and
  publication of the cleaned tables to a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.columns import seeded_uniform_timestamp, strip_list_wrapper, year_to_timestamp
from quire.operators.dedupe import first_per_key
from quire.session import new_run_dir
from quire.sources import sinks, tables

BOOK_COLUMNS = ["isbn", "book_title", "book_author", "year_of_publication", "publisher",
                "summary", "language", "category"]
USER_COLUMNS = ["user_id", "location", "city", "state", "country", "age", "signup_date"]
RATING_COLUMNS = ["user_id", "isbn", "rating", "rating_timestamp"]

# Working database of the published source tables.
SOURCE_DATABASE = "quire_source"


def clean_books(books: DataFrame) -> DataFrame:
    """One row per isbn (exact string): smallest year first (unknown last), then
    title, author, publisher, summary, language and category; values unchanged."""
    kept = first_per_key(
        books.select(*BOOK_COLUMNS),
        ["isbn"],
        ["year_of_publication", "book_title", "book_author", "publisher", "summary",
         "language", "category"],
    )
    return kept.withColumn("created_at", year_to_timestamp("year_of_publication"))


def first_rating_time(ratings: DataFrame) -> DataFrame:
    """Earliest non-NULL rating time per reader (partial aggregation, skew safe)."""
    return (
        ratings.where(F.col("rating_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.min("rating_timestamp").alias("first_rating_timestamp"))
    )


def users_with_first_rating(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every register row whose reader has a rating time, with that earliest time."""
    return users.select(*USER_COLUMNS).join(first_rating_time(ratings), "user_id", "inner")


def repair_signup(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Move each sign-up back to the reader's first rating if that came earlier."""
    joined = users.select(*USER_COLUMNS).join(first_rating_time(ratings), "user_id", "left")
    return joined.withColumn(
        "signup_date", F.least("signup_date", "first_rating_timestamp")
    ).select(*USER_COLUMNS)


def clean_users(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Repaired sign-ups, then one row per reader: earliest sign-up (unknown
    last), then smallest age, location, city, state, country."""
    return first_per_key(
        repair_signup(users, ratings),
        ["user_id"],
        ["signup_date", "age", "location", "city", "state", "country"],
    )


def drop_invalid_books(books: DataFrame) -> DataFrame:
    """Drop rows whose category is exactly '9' or whose year is 1678 or earlier;
    rows with unknown category or year stay."""
    invalid = (F.col("category") == "9") | (F.col("year_of_publication") <= 1678)
    return books.select(*BOOK_COLUMNS).where(~F.coalesce(invalid, F.lit(False)))


def strip_category_wrapper(books: DataFrame) -> DataFrame:
    """Unwrap categories stored as a one-element list literal such as ['Fiction']."""
    return books.select(*BOOK_COLUMNS).withColumn("category", strip_list_wrapper("category"))


# Synthetic sign-up times are drawn from this half-open interval (UTC).
SIGNUP_START = "2020-01-01T00:00:00"
SIGNUP_END = "2023-01-02T00:00:00"


def synthesize_signup_dates(users: DataFrame, seed: int) -> DataFrame:
    """Replace sign-up times by seeded uniform draws that depend only on the
    seed and the row's own values."""
    return users.select(*USER_COLUMNS).withColumn(
        "signup_date",
        seeded_uniform_timestamp(seed, SIGNUP_START, SIGNUP_END, *USER_COLUMNS),
    )


def user_history(users: DataFrame, ratings: DataFrame, user_id: int) -> tuple[DataFrame, DataFrame]:
    """All ratings rows and all register rows of one reader."""
    return (
        ratings.select(*RATING_COLUMNS).where(F.col("user_id") == F.lit(user_id)),
        users.select(*USER_COLUMNS).where(F.col("user_id") == F.lit(user_id)),
    )


SAMPLE_ROWS = 100


def csv_samples(books: DataFrame, users: DataFrame, ratings: DataFrame,
                n: int = SAMPLE_ROWS) -> dict[str, DataFrame]:
    """First ``n`` rows of the cleaned books (by isbn), cleaned users (by
    user_id) and ratings (by user, isbn, time, rating; NULLs last)."""
    return {
        "books": clean_books(books).orderBy(F.col("isbn").asc_nulls_last()).limit(n),
        "users": clean_users(users, ratings).orderBy(F.col("user_id").asc_nulls_last()).limit(n),
        "ratings": ratings.select(*RATING_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_last() for c in ["user_id", "isbn", "rating_timestamp", "rating"]])
        .limit(n),
    }


# ---------------------------------------------------------------- jobs


def clean_books_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalog and store it as Parquet with millisecond times."""
    cleaned = clean_books(tables.books(spark, data_dir))
    sinks.write_parquet(cleaned, f"{new_run_dir(spark, 'clean_books')}/books", millis=True)
    return cleaned


def clean_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the register and store it as Parquet with millisecond times."""
    cleaned = clean_users(tables.users(spark, data_dir), tables.ratings(spark, data_dir))
    sinks.write_parquet(cleaned, f"{new_run_dir(spark, 'clean_users')}/users", millis=True)
    return cleaned


def first_rating_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_rating_time(tables.ratings(spark, data_dir))


def users_with_first_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_with_first_rating(tables.users(spark, data_dir), tables.ratings(spark, data_dir))


def drop_invalid_books_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_invalid_books(tables.books(spark, data_dir))


def strip_category_wrapper_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strip_category_wrapper(tables.books(spark, data_dir))


def synthesize_signup_dates_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return synthesize_signup_dates(tables.users(spark, data_dir), seed)


def user_history_job(spark: SparkSession, data_dir: str, user_id: int = 97) -> DataFrame:
    """Return one reader's ratings rows and write their register rows next to them
    as the table ``users`` of the run."""
    rated, registered = user_history(tables.users(spark, data_dir), tables.ratings(spark, data_dir), user_id)
    sinks.write_parquet(registered, f"{new_run_dir(spark, 'user_history')}/users")
    return rated


def export_csv_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three samples as CSV files and return the books sample."""
    samples = csv_samples(tables.books(spark, data_dir), tables.users(spark, data_dir),
                          tables.ratings(spark, data_dir))
    out = new_run_dir(spark, "csv_samples")
    for name, df in samples.items():
        sinks.write_csv(df, f"{out}/{name}")
    return samples["books"]


def publish_source_tables_job(spark: SparkSession, data_dir: str,
                              database: str = SOURCE_DATABASE) -> DataFrame:
    """Replace the working database's books, users and ratings tables with the
    cleaned data and report the stored row counts."""
    books, users, ratings = (tables.books(spark, data_dir), tables.users(spark, data_dir),
                             tables.ratings(spark, data_dir))
    written = {
        "books": clean_books(books),
        "users": clean_users(users, ratings),
        "ratings": ratings,
    }
    counts = None
    for name, df in written.items():
        sinks.overwrite_table(spark, df, database, name)
        stored = spark.table(f"`{database}`.`{name}`").groupBy().agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("table_name"), "row_count")
        counts = stored if counts is None else counts.unionByName(stored)
    return counts


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_BOOKS_SQL = """
SELECT isbn, book_title, book_author, year_of_publication, publisher, summary, language, category,
       CASE WHEN year_of_publication >= 1
            THEN make_timestamptz(year_of_publication, 1, 1, 12, 0, 0, 'UTC') END AS created_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY isbn
      ORDER BY year_of_publication NULLS LAST, book_title NULLS LAST, book_author NULLS LAST,
               publisher NULLS LAST, summary NULLS LAST, language NULLS LAST, category NULLS LAST) AS rn
  FROM books)
WHERE rn = 1
"""

FIRST_RATING_TIME_SQL = """
SELECT user_id, min(rating_timestamp) AS first_rating_timestamp
FROM ratings WHERE rating_timestamp IS NOT NULL GROUP BY user_id
"""

CLEAN_USERS_SQL = f"""
WITH first_rating AS ({FIRST_RATING_TIME_SQL}),
repaired AS (
  SELECT u.user_id, u.location, u.city, u.state, u.country, u.age,
         CASE WHEN u.signup_date IS NULL THEN f.first_rating_timestamp
              WHEN f.first_rating_timestamp IS NULL THEN u.signup_date
              WHEN f.first_rating_timestamp < u.signup_date THEN f.first_rating_timestamp
              ELSE u.signup_date END AS signup_date
  FROM users u LEFT JOIN first_rating f ON u.user_id = f.user_id)
SELECT user_id, location, city, state, country, age, signup_date FROM (
  SELECT *, row_number() OVER (
      PARTITION BY user_id
      ORDER BY signup_date NULLS LAST, age NULLS LAST, location NULLS LAST, city NULLS LAST,
               state NULLS LAST, country NULLS LAST) AS rn
  FROM repaired)
WHERE rn = 1
"""

USERS_WITH_FIRST_RATING_SQL = f"""
SELECT u.user_id, u.location, u.city, u.state, u.country, u.age, u.signup_date, f.first_rating_timestamp
FROM users u JOIN ({FIRST_RATING_TIME_SQL}) f ON u.user_id = f.user_id
"""

DROP_INVALID_BOOKS_SQL = """
SELECT isbn, book_title, book_author, year_of_publication, publisher, summary, language, category
FROM books
WHERE NOT coalesce(category = '9' OR year_of_publication <= 1678, false)
"""

STRIP_CATEGORY_WRAPPER_SQL = """
SELECT isbn, book_title, book_author, year_of_publication, publisher, summary, language,
       CASE WHEN starts_with(category, '[''') AND ends_with(category, ''']') AND length(category) >= 4
            THEN substr(category, 3, length(category) - 4) ELSE category END AS category
FROM books
"""

USER_HISTORY_SQL = "SELECT user_id, isbn, rating, rating_timestamp FROM ratings WHERE user_id = 97"

EXPORT_CSV_SAMPLES_SQL = f"SELECT * FROM ({CLEAN_BOOKS_SQL}) ORDER BY isbn LIMIT 100"

PUBLISH_SOURCE_TABLES_SQL = f"""
SELECT 'books' AS table_name, count(*) AS row_count FROM ({CLEAN_BOOKS_SQL})
UNION ALL SELECT 'users', count(*) FROM ({CLEAN_USERS_SQL})
UNION ALL SELECT 'ratings', count(*) FROM ratings
"""
