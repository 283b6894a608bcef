"""The raw tables of one data folder, with their cleaned forms built lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quire.plans import cleaning
from quire.sources import tables


class SourceFrames:
    """Books, users, ratings, the rating stream (as a batch) and lookup requests."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def books(self) -> DataFrame:
        return tables.books(self.spark, self.data_dir)

    @cached_property
    def users(self) -> DataFrame:
        return tables.users(self.spark, self.data_dir)

    @cached_property
    def ratings(self) -> DataFrame:
        return tables.ratings(self.spark, self.data_dir).select(*cleaning.RATING_COLUMNS)

    @cached_property
    def lookup_requests(self) -> DataFrame:
        return tables.lookup_requests(self.spark, self.data_dir)

    @cached_property
    def clean_books(self) -> DataFrame:
        return cleaning.clean_books(self.books)

    @cached_property
    def clean_users(self) -> DataFrame:
        return cleaning.clean_users(self.users, self.ratings)


class CatalogFrames(SourceFrames):
    """The same frames from the published tables of a catalog database, where books
    and users are stored cleaned."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def _table(self, name: str) -> DataFrame:
        return tables.read_catalog_table(self.spark, f"`{self.database}`.`{name}`")

    @cached_property
    def ratings(self) -> DataFrame:
        return self._table(tables.RATINGS).select(*cleaning.RATING_COLUMNS)

    @cached_property
    def clean_books(self) -> DataFrame:
        return self._table(tables.BOOKS)

    @cached_property
    def clean_users(self) -> DataFrame:
        return self._table(tables.USERS)
