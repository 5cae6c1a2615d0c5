"""Stored tables of the audience domain, read with fixed schemas.

Each table is a Parquet dataset ``<tables_dir>/<name>.parquet``. Reading with a
declared schema (rather than inferring one) keeps jobs stable when files differ,
and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types of each table, as the jobs read them.
SCHEMAS = {
    "view_log": "seq BIGINT, msg STRING, published TIMESTAMP",
    "device_log": "seq BIGINT, device_id BIGINT, pt STRING, channel STRING, album_id STRING, published TIMESTAMP",
    "relay_topic": "partition INT, offset BIGINT, value BINARY, published TIMESTAMP",
    "kv_store": "key STRING, value STRING",
    "kv_ops": "seq BIGINT, op STRING, key STRING, value STRING, issued TIMESTAMP",
    "rating_store": "user_ts STRING, channel STRING, payload STRING",
    "counter_state": "scope STRING, name STRING, viewers BIGINT",
    "archive_store": "archive_id BIGINT, msg STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
