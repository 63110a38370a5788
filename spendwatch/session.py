"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Pin the session settings that results depend on.

    Window bounds, timestamp parsing and text rendering of times all follow the
    session zone; every job treats times as UTC. JSON objects may repeat a
    member name; the last one counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting is used as is. Only when it is unset does the job set
    one, under the session's warehouse folder, which is shared storage on a
    cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_spendwatch_checkpoints"
    sc.setCheckpointDir(current)
    current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write an intermediate result once to the shared checkpoint folder and continue from its files.

    Steps that read it more than once do not compute it again, each reads only
    the columns it needs, and a lost executor costs no recomputation. ``by``
    names a column to partition the files by.
    """
    path = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
