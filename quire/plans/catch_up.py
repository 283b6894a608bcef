"""Daily upkeep without dates: every feature table continues from its own stored rows.

The four rating tables recompute their newest stored date, which may be stored only
in part, and all that follows. The reader table is rebuilt whole, since a first
rating that arrives late moves a reader's sign-up to another date. New rows are
written once, checked for NULL keys, and only then replace dates and enter the
latest-value stores. A repeated run changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.columns import day_number
from quire.plans import feature_tables as ft
from quire.plans.inputs import SourceFrames
from quire.plans.serving import materialize
from quire.session import stored
from quire.sources.sinks import KeyedTable

# The column whose sum is reported for each table.
TOTALS = {
    "bucketed_age": "bucketedAge",
    "agg_book_features": "count_yr_book_rating",
    "agg_user_features": "count_yr_user_rating",
    "agg_user_features_1d": "count_day_user_rating",
    "avg_book_category_ratings": "count_yr_category_rating",
}


def table_path(root: str, name: str) -> str:
    return f"{root}/tables/{name}"


def read_feature_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The stored table, or None if it was never written."""
    try:
        return spark.read.parquet(table_path(root, name)).drop(ft.DATE_PARTITION)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def rebuilt_whole(table: ft.FeatureTable) -> bool:
    return table.name == "bucketed_age"


def catch_up(spark: SparkSession, src: SourceFrames, root: str) -> DataFrame:
    """Extend the feature tables and latest-value stores under ``root`` to all of ``src``.

    One row per table: newest date and rows before the run (NULL and 0 for a new
    table), rows after it, and the sum of the table's count or bucket column.
    """
    before, new_rows = {}, {}
    for name, table in ft.FEATURE_TABLES.items():
        old = read_feature_table(spark, root, name)
        day, rows = (None, 0) if old is None else old.agg(day_number(F.max(table.time_col)), F.count(F.lit(1))).first()
        before[name] = day, rows
        if day is None or rebuilt_whole(table):
            found = table.build(src)
        else:
            start = spark.range(1).select(F.date_from_unix_date(F.lit(day).cast("int")).cast("string")).first()[0]
            found = ft.rows_for_range(src, table, start, None)
        new_rows[name] = stored(found, f"caught_up/{name}")

    failed = [r.model_name for r in ft.not_null_report(new_rows).collect() if not r.passed]
    if failed:
        raise ValueError(f"NULL keys in the new rows of {', '.join(failed)}; nothing was published")

    report = []
    for name, table in ft.FEATURE_TABLES.items():
        day, rows = before[name]
        if rebuilt_whole(table):
            (ft.with_date_partition(new_rows[name], table.time_col).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy(ft.DATE_PARTITION).parquet(table_path(root, name)))
        else:
            ft.replace_dates(new_rows[name], table, table_path(root, name))
        after = read_feature_table(spark, root, name)
        latest = KeyedTable(spark, f"{root}/latest/{name}", table.key)
        materialize(latest, after if latest.read() is None else new_rows[name], table.time_col)
        report.append(after.agg(F.count(F.lit(1)).alias("rows_after"), F.sum(TOTALS[name]).alias("feature_total")).select(
            F.lit(name).alias("model_name"), F.date_from_unix_date(F.lit(day).cast("int")).alias("high_water_date"),
            F.lit(rows).cast("long").alias("rows_before"), "rows_after", "feature_total"))
    return reduce(DataFrame.unionByName, report)
