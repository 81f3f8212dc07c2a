"""Observation rows of the regional Parquet assets.

Rows are read with a fixed schema and cast once at the scan. A missing input
column is an error rather than a column of NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenwatch.functions.calendar import as_utc_instant
from greenwatch.sources.files import MissingColumnError, check_files

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("REGION_NR", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("vhi_mean", T.DoubleType()),
        T.StructField("availability_percentage", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def check_columns(found: T.StructType, expected: T.StructType, what: str) -> None:
    names = {f.name.lower() for f in found.fields}
    missing = [f.name for f in expected.fields if f.name.lower() not in names]
    if missing:
        raise MissingColumnError(f"{what} lacks column(s): {', '.join(missing)}")


def typed_columns(found: T.StructType, schema: T.StructType) -> list:
    """One expression per field of ``schema`` over a frame with schema
    ``found``: the column itself when the types match, else one cast.
    Instants stored as dates, zone-less timestamps or text are read as UTC."""
    by_name = {f.name.lower(): f for f in found.fields}
    cols = []
    for f in schema.fields:
        src = by_name[f.name.lower()]
        c = F.col(src.name)
        if src.dataType != f.dataType:
            if isinstance(f.dataType, T.TimestampType):
                c = as_utc_instant(c, src.dataType.simpleString())
            else:
                c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return cols


def read_typed(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet as ``schema``: the folder is listed once, the footer's
    columns are checked against the schema, and each column is cast once right
    after the scan (a no-op, removed by the optimizer, when types already match)."""
    raw = spark.read.parquet(path)
    check_columns(raw.schema, schema, what)
    return raw.select(*typed_columns(raw.schema, schema))


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Observation rows as ``OBSERVATION_SCHEMA``; ``path`` is a file, folder or glob.
    If there are several files, the footer of each is checked for the columns."""
    rows = read_typed(spark, path, OBSERVATION_SCHEMA, "observations")
    if len(rows.inputFiles()) > 1:
        check_files(spark, path, OBSERVATION_SCHEMA.fieldNames())
    return rows


# Columns an asset file itself holds; the file name comes from the scan.
ASSET_FILE_SCHEMA = T.StructType([f for f in OBSERVATION_SCHEMA.fields if f.name not in ("file_name", "published_at")])


def read_mirror_folder(spark: SparkSession, mirror_root: str, data_type: str) -> DataFrame:
    """Every Parquet file directly in ``<mirror_root>/<data_type>/`` (not
    recursive, so files outside a type folder are never read), with the
    asset's own file name from the scan's file metadata and the folder as
    ``data_type``. Columns are checked and cast once at the scan."""
    folder = f"{mirror_root.rstrip('/')}/{data_type}"
    raw = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "false").parquet(folder)
    check_columns(raw.schema, ASSET_FILE_SCHEMA, f"mirror folder {data_type}")
    cols = typed_columns(raw.schema, ASSET_FILE_SCHEMA)
    return raw.select(F.lit(data_type).alias("data_type"), *cols, F.col("_metadata.file_name").alias("file_name"))


def read_mirror(spark: SparkSession, mirror_root: str, data_types=("vegetation", "forest")) -> DataFrame:
    """All type folders of a mirror as one table keyed by ``data_type``, after a
    check that every file has the columns."""
    check_files(spark, [f"{mirror_root.rstrip('/')}/{t}" for t in data_types], ASSET_FILE_SCHEMA.fieldNames())
    parts = [read_mirror_folder(spark, mirror_root, t) for t in data_types]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
