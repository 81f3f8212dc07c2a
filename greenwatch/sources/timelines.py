"""The stored daily timelines, one table per data type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenwatch.functions.text import DATA_TYPES
from greenwatch.sinks.tables import read_published

# Fixed schema of a stored timeline table.
TIMELINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("region", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("day_of_year", T.IntegerType()),
        T.StructField("vhi", T.DoubleType()),
    ]
)
TIMELINE_COLUMNS = TIMELINE_TABLE_SCHEMA.fieldNames()


def timeline_table_name(data_type: str) -> str:
    return f"{data_type}_timeline"


def read_timeline_table(spark: SparkSession, root: str, data_type: str) -> DataFrame:
    return read_published(spark, root, timeline_table_name(data_type), TIMELINE_TABLE_SCHEMA)


def read_timeline_tables(spark: SparkSession, root: str, data_types=DATA_TYPES) -> DataFrame:
    """The stored tables read back and tagged with their data type."""
    return reduce(DataFrame.unionByName, [
        read_timeline_table(spark, root, t).select(F.lit(t).alias("data_type"), *TIMELINE_COLUMNS) for t in data_types])
