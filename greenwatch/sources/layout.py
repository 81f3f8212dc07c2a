"""Tile-map layout of the map regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenwatch.sources.observations import read_typed

LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("tile_id", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
    ]
)


def read_tile_layout(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, LAYOUT_SCHEMA, "tile_layout")


# A layout line: ``code|name``, row and column. The name may hold commas.
LAYOUT_LINE = r"(?s)^([+-]?\d+\|.*),([+-]?\d+),([+-]?\d+)$"


def read_layout_file(spark: SparkSession, path: str) -> DataFrame:
    """The layout from its text file: a header, one ``code|name,row,col`` line per
    region, and anything else, such as script code, which is skipped."""
    lines = spark.read.text(path).where(F.col("value").rlike(LAYOUT_LINE))
    tile_id, row, col = (F.regexp_extract("value", LAYOUT_LINE, k) for k in (1, 2, 3))
    return lines.select(tile_id.alias("tile_id"), row.cast("int").alias("row"), col.cast("int").alias("col"))
