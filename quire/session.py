"""Spark session defaults and the shared working folder.

Every job in this package is a plain DataFrame composition, so the only session
settings that matter for correctness are the UTC session time zone and ANSI
casts; the rest are performance defaults (adaptive execution, skew-join
splitting, Arrow transfer) that suit both a laptop and a large cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None,
    app_name: str = "quire",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster, pass ``master=None`` and let spark-submit decide; the shuffle
    partition count is then left to the cluster configuration and AQE.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder, as a URI or path, for tables and snapshots this package writes.

    Uses ``spark.checkpoint.dir``. A local session without that setting uses its
    warehouse folder; a cluster session without it is refused, because files
    written to one machine's disk are invisible to the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Name of a fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/quire-runs/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    path = spark.conf.get("spark.checkpoint.dir", None) or new_run_dir(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the written rows.

    Cuts the lineage: later steps reread the files instead of recomputing
    ``df``, also after an executor is lost.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
