"""Sinks: Parquet and CSV writers and a versioned table with checked publication.

A versioned table keeps every write in its own folder and moves a small
pointer only after the new version has been written and checked. Readers
follow the pointer, so a job never overwrites the version it is reading and a
failed check never exposes new rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.columns import truncate_to_millis
from quire.session import new_run_dir


def millisecond_times(df: DataFrame) -> DataFrame:
    """Truncate every timestamp column to milliseconds."""
    casts = {
        f.name: truncate_to_millis(f.name)
        for f in df.schema.fields
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
    }
    return df.withColumns(casts) if casts else df


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None, millis: bool = False) -> None:
    """Write Parquet; ``millis=True`` stores times at millisecond precision."""
    out = millisecond_times(df) if millis else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header row and no index column.

    Meant for small samples: the rows go through one writer task.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def overwrite_table(spark: SparkSession, df: DataFrame, database: str, table: str) -> None:
    """Create ``database`` if missing and replace ``database.table`` with ``df``.

    Every replacement has a folder of its own. Frames planned on the table before it keep
    their rows, and files that an earlier session left behind are never in the way.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    path = f"{new_run_dir(spark, 'tables')}/{database}.{table}"
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"`{database}`.`{table}`")


class VersionedTable:
    """A Parquet table whose readers see only checked, fully written versions."""

    POINTER_SCHEMA = "turn long, version string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def pointer_path(self) -> str:
        return f"{self.root}/_current"

    def version_path(self, version: str) -> str:
        return f"{self.root}/v={version}"

    def current_version(self) -> str | None:
        row = self._last_pointer()
        return row["version"] if row else None

    def _last_pointer(self):
        """The newest published pointer; only a store that was never written has none."""
        try:
            pointers = self.spark.read.schema(self.POINTER_SCHEMA).parquet(self.pointer_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return pointers.orderBy(F.desc("turn"), "version").first()

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def write(
        self,
        df: DataFrame,
        zero_checks: dict[str, Column] | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> tuple[str, dict[str, int]]:
        """Write ``df`` as a new version and publish it if every check is 0.

        ``zero_checks`` are aggregate expressions (such as a NULL count) that
        are observed while the rows are written, so checking costs no extra
        pass. Returns the version and the observed values; the pointer moves
        only when all of them are 0.
        """
        version = uuid.uuid4().hex
        path = self.version_path(version)
        observed = df
        observation = None
        if zero_checks:
            observation = Observation(f"checks_{version}")
            observed = df.observe(observation, *[e.alias(n) for n, e in zero_checks.items()])
        write_parquet(observed, path, partition_by=partition_by)
        values = dict(observation.get) if observation is not None else {}
        if all(v == 0 for v in values.values()):
            self.publish(version)
        return version, values

    def publish(self, version: str) -> None:
        """Append a pointer to ``version``. Earlier pointers stay, so an interrupted
        publication leaves the version before it in place."""
        last = self._last_pointer()
        pointer = self.spark.createDataFrame([(last["turn"] + 1 if last else 0, version)], self.POINTER_SCHEMA)
        pointer.coalesce(1).write.mode("append").parquet(self.pointer_path)


class AppendedTable:
    """A Parquet table that grows by whole batches. Readers see a batch once it is complete;
    one that was interrupted stays invisible."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _batches(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch string").parquet(f"{self.root}/_batches")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def is_new(self) -> bool:
        return self._batches() is None

    def read(self) -> DataFrame:
        batches = self._batches()
        if batches is None:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, batch string").parquet(f"{self.root}/rows")
        return rows.join(batches, "batch", "left_semi").drop("batch")

    def append(self, df: DataFrame) -> None:
        batch = uuid.uuid4().hex
        columns = T.StructType.fromDDL(self.schema)
        df.select(*[F.col(c.name).cast(c.dataType) for c in columns]).write.parquet(f"{self.root}/rows/batch={batch}")
        self.spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").parquet(f"{self.root}/_batches")


class KeyedTable:
    """A Parquet table that is updated by key, in buckets of a hash of the key.

    An update rewrites only the buckets that its keys fall in. They are written to a folder of
    their own and published together with one small file, so an interrupted update leaves
    all rows as they were. One writer at a time.
    """

    POINTER_SCHEMA = "turn long, bucket int, version string"

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def versions(self) -> tuple[int, dict[int, str]]:
        """The number of the last update and the folder that holds each bucket."""
        try:
            pointers = self.spark.read.schema(self.POINTER_SCHEMA).parquet(f"{self.root}/_current")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, {}
        found = pointers.groupBy("bucket").agg(F.max(F.struct("turn", "version")).alias("p")).select("bucket", "p.*").collect()
        return max(r["turn"] for r in found), {r["bucket"]: r["version"] for r in found}

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """All rows, or those of some buckets; None if nothing was ever stored there."""
        _, versions = self.versions()
        paths = [f"{self.root}/v={v}/bucket={b}" for b, v in sorted(versions.items()) if buckets is None or b in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def update(self, rows: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace every bucket that ``rows`` fall in by ``merge(stored rows, new rows)``.

        ``rows`` are read twice. The merged rows must keep at least one row per bucket.
        """
        touched = [r[0] for r in rows.select(self._bucket().alias("b")).distinct().collect()]
        if not touched:
            return
        turn, _ = self.versions()
        version = uuid.uuid4().hex
        merged = merge(self.read(touched), rows).withColumn("bucket", self._bucket())
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.root}/v={version}")
        pointers = self.spark.createDataFrame([(turn + 1, b, version) for b in touched], self.POINTER_SCHEMA)
        pointers.coalesce(1).write.mode("append").parquet(f"{self.root}/_current")
