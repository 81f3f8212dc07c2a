"""Listing of the files already present in the local mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from greenwatch.sources.observations import read_typed

MIRROR_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def read_existing_files(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, MIRROR_SCHEMA, "existing_files")


DOWNLOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("run_started_at", T.TimestampType()),
        T.StructField("target_path", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def read_download_log(spark: SparkSession, path: str) -> DataFrame:
    """The ledger of the download runs, one row per record, numbered as written."""
    return read_typed(spark, path, DOWNLOAD_LOG_SCHEMA, "download_log")
