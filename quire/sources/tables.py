"""Batch sources: the five tables of the book-rating service.

Tables are stored as Parquet, one file or folder per table, under a data folder
given by the caller. Timestamps are read as UTC instants; a column stored
without a zone is cast to an instant so that window and watermark functions
accept it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOOKS = "books"
USERS = "users"
RATINGS = "ratings"
RATING_STREAM = "rating_stream"
LOOKUP_REQUESTS = "lookup_requests"

MAIN_TABLES = (BOOKS, USERS, RATINGS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to UTC instants, leaving others alone."""
    casts = {
        f.name: F.col(f.name).cast(T.TimestampType())
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its stored schema (Parquet footer)."""
    return as_instants(spark.read.parquet(table_path(data_dir, name)))


def read_catalog_table(spark: SparkSession, name: str, time_col: str | None = None,
                       start=None, end=None) -> DataFrame:
    """Read a catalog table, optionally keeping ``start <= time_col < end``."""
    df = as_instants(spark.table(name))
    if time_col is not None:
        from quire.operators.filters import time_range
        df = time_range(df, time_col, start, end)
    return df


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BOOKS)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USERS)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATINGS)


def rating_stream_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATING_STREAM)


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUP_REQUESTS)
