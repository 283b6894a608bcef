"""Answer a running stream of feature lookup requests from the latest-value store.

The store is published as whole versions, each with the values known at its time. Every
micro-batch looks up which versions exist, so a running stream uses a new one without a
restart. A request is answered from the newest version at or before its own time, and later
versions never change an answer. Answers are kept by request id: a replayed batch adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions.columns import instant_micros
from quire.plans.inputs import SourceFrames
from quire.plans.serving import attach_latest_values, entity_snapshot, read_requests, view_rows
from quire.plans.training import FEATURE_SETS, FEATURE_VIEWS, VIEW_SQL
from quire.session import stored
from quire.sources.sinks import AppendedTable

EARLIEST_VALUE = "1900-04-20T00:00:00"
VIEWS = [FEATURE_VIEWS[name] for name in FEATURE_SETS["model_v4"]]
ENTITIES = ("isbn", "user_id")
REQUEST_SCHEMA = "request_id long, user_id string, isbn string, requested_at timestamp"
ANSWER_SCHEMA = ("request_id long, user_id long, isbn string, published_at timestamp, requested_at timestamp, Language string, "
                 "Category string, country string, avg_yr_book_rating double, count_yr_book_rating long, avg_yr_user_rating double, "
                 "count_yr_user_rating long, avg_day_user_rating double, count_day_user_rating long, avg_yr_category_rating double, "
                 "count_yr_category_rating long")


class PublishedValues:
    """Versions of the latest values of all views, each named for the time it was published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.times = AppendedTable(spark, f"{root}/times", "published_us long")

    def published(self) -> list[int]:
        return sorted(r[0] for r in self.times.read().distinct().collect())

    def publish(self, rows: dict[str, DataFrame], at: str) -> None:
        """Publish each key's newest row before ``at``. A version that exists stays as it is."""
        at_us = instant_micros(at)
        if at_us in self.published():
            return
        for key in ENTITIES:
            snapshot = entity_snapshot(VIEWS, rows, key, instant_micros(EARLIEST_VALUE), at_us)
            snapshot.write.mode("errorifexists").parquet(self._path(at_us, key))
        self.times.append(self.spark.createDataFrame([(at_us,)], "published_us long"))

    def read(self, at_us: int) -> dict[str, DataFrame]:
        return {key: self.spark.read.parquet(self._path(at_us, key)) for key in ENTITIES}

    def _path(self, at_us: int, key: str) -> str:
        return f"{self.root}/values/{at_us}/{key}"


class Answers:
    """Micro-batch handler that answers requests, and the table of its answers."""

    def __init__(self, values: PublishedValues, root: str):
        self.values = values
        self.table = AppendedTable(values.spark, root, ANSWER_SCHEMA)

    def __call__(self, batch: DataFrame, epoch_id: int = 0) -> None:
        asked = F.unix_micros("requested_at")
        first, last = batch.agg(F.min(asked), F.max(asked)).first()
        if first is None:
            return
        span = F.col("requested_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        requests = read_requests(batch).join(self.table.read().where(span).select("request_id"), "request_id", "left_anti")
        times = self.values.published()
        before = requests if not times else requests.where(asked < times[0])
        found = before.withColumn("published_at", F.lit(None).cast("timestamp"))
        for at, following in zip(times, [*times[1:], None]):
            if at > last or (following is not None and following <= first):
                continue  # no request of this batch belongs to this version
            part = requests.where((asked >= at) & (F.lit(True) if following is None else asked < following))
            answers = attach_latest_values(part.withColumn("published_at", F.timestamp_micros(F.lit(at))), self.values.read(at), VIEWS)
            found = found.unionByName(answers, allowMissingColumns=True)
        missing = {c: F.lit(None) for v in VIEWS for c in v.feature_names if c not in found.columns}
        self.table.append(found.withColumns(missing) if missing else found)

    def read(self) -> DataFrame:
        return self.table.read().drop("requested_at")


def feature_rows(src: SourceFrames) -> dict[str, DataFrame]:
    """The rows of every view, built once for all versions that are published from them."""
    return {v.name: stored(view_rows(v, src), f"feature_rows/{v.name}") for v in VIEWS}


def answer_requests(answers: Answers, folder: str, checkpoint: str, interval: str = "1 second") -> StreamingQuery:
    """Start answering the requests that arrive as Parquet files in ``folder``."""
    requests = answers.values.spark.readStream.schema(REQUEST_SCHEMA).parquet(folder)
    return (requests.writeStream.foreachBatch(answers).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


# ---------------------------------------------------------------- reference SQL (DuckDB)


def answers_sql(published: list[str]) -> str:
    """The answers to all lookup requests if the store is published at these times."""
    times = ", ".join(f"(TIMESTAMPTZ '{t.replace('T', ' ')}+00')" for t in published)
    uid = "TRY_CAST(CASE WHEN regexp_matches(trim(user_id), '^[+-]?[0-9]+$') THEN trim(user_id) END AS BIGINT)"
    joins, columns = [], []
    for i, v in enumerate(VIEWS):
        rows = f"SELECT * FROM ({VIEW_SQL[v.name]}) WHERE f >= TIMESTAMPTZ '1900-04-20 00:00:00+00'"
        joins.append(f"ASOF LEFT JOIN ({rows}) v{i} ON v{i}.{v.key} = q.{v.key} AND q.published_at > v{i}.f")
        columns += [f"CASE WHEN v{i}.f >= q.requested_at - INTERVAL {v.ttl_days} DAY THEN v{i}.{c} END AS {c}" for c in v.feature_names]
    return f"""
WITH times(t) AS (VALUES {times}),
q AS (SELECT request_id, {uid} AS user_id, isbn, requested_at, (SELECT max(t) FROM times WHERE t <= requested_at) AS published_at
      FROM lookup_requests)
SELECT q.request_id, q.user_id, q.isbn, q.published_at, {", ".join(columns)} FROM q {" ".join(joins)}
"""
