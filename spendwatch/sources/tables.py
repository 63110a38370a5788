"""Declared schemas of the input relations and a reader for a folder of them.

Each relation is one Parquet dataset named ``<relation>.parquet`` inside a data
folder. The schemas below are the declared reader schemas, used by the
streaming jobs (a file stream needs one) and for documentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOLDER_COLUMNS = [
    "id", "first_name", "last_name", "dob", "email", "avg_credit_spend",
    "tier", "credit_limit", "notes",
]

HOLDER_SCHEMA = (
    "id BIGINT, first_name STRING, last_name STRING, dob STRING, email STRING, "
    "avg_credit_spend DOUBLE, tier DECIMAL(2,0), credit_limit DECIMAL(12,2), notes STRING"
)

HOLDER_LOAD_SCHEMA = (
    "line_no BIGINT, id BIGINT, first_name STRING, last_name STRING, dob STRING, "
    "email STRING, avg_credit_spend DOUBLE"
)

HOLDER_CHANGES_SCHEMA = (
    "seq BIGINT, op STRING, change_ts TIMESTAMP, db_name STRING, schema_name STRING, "
    "table_name STRING, " + HOLDER_SCHEMA
)

QUEUE_MSGS_SCHEMA = (
    "delivery_tag BIGINT, queue_name STRING, received_at TIMESTAMP, redelivered BOOLEAN, body STRING"
)

TXN_TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

SCHEMAS = {
    "holder_load": HOLDER_LOAD_SCHEMA,
    "holders_t0": HOLDER_SCHEMA,
    "holders_t1": HOLDER_SCHEMA,
    "holder_changes": HOLDER_CHANGES_SCHEMA,
    "queue_msgs": QUEUE_MSGS_SCHEMA,
    "txn_topic": TXN_TOPIC_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one relation of a data folder as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one relation of a data folder as a file stream with its declared schema.

    A relation stored as a folder of files is streamed file by file; one stored
    as a single file is streamed from the data folder, limited to that file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
