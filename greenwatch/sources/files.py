"""Checks of Parquet files by their footers.

A scan of many files takes the columns from one of them, and reads a column that
another file lacks as NULL. These checks look into every file. Tasks open only the
end of each file, so that none is read in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

UNREADABLE, MISSING_COLUMN = "unreadable", "missing_column"


class MissingColumnError(ValueError):
    """An input table lacks a column the jobs need."""


def parquet_files(spark: SparkSession, paths: str | list[str], pattern: str = "*.parquet") -> DataFrame:
    """(path, length, and the columns in folder names) of the Parquet files in ``paths``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(paths).drop("modificationTime", "content")


def open_file(path: str) -> pa.NativeFile:
    """A file of any storage that pyarrow knows, opened for reads at any place."""
    scheme, host, inside = re.fullmatch(r"(?:([a-z0-9]+):)?(?://([^/]*))?(/.*)", path).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem().open_input_file(inside)
    storage, base = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host or ''}")
    return storage.open_input_file(f"{base.rstrip('/')}{inside}")


def file_report(files: DataFrame, needed: Sequence[str]) -> DataFrame:
    """``files`` (path, ...) with what is wrong with each, and its rows.

    problem is 'unreadable' for a file without a whole footer, 'missing_column' for one
    that lacks a column of ``needed``, the first of which missing_column names, else
    NULL. Letter case of columns does not count. n_rows is NULL for unreadable files.
    A file that does not exist is an error.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                with open_file(path) as file:
                    try:
                        footer = pq.ParquetFile(file)
                    except (pa.ArrowInvalid, OSError):
                        found.append((UNREADABLE, None, None))
                        continue
                    names = {name.lower() for name in footer.schema_arrow.names}
                    missing = next((name for name in needed if name.lower() not in names), None)
                    found.append((missing and MISSING_COLUMN, missing, footer.metadata.num_rows))
            told = pd.DataFrame(found, columns=["problem", "missing_column", "n_rows"], dtype=object)
            yield pd.concat([batch.reset_index(drop=True), told], axis=1)

    added = T.StructType.fromDDL("problem string, missing_column string, n_rows long").fields
    return files.mapInPandas(run, T.StructType([*files.schema.fields, *added]))


def check_files(spark: SparkSession, paths: str | list[str], needed: Sequence[str], pattern: str = "*.parquet") -> None:
    """Fail if any Parquet file in ``paths`` is unreadable or lacks a needed column."""
    fault = file_report(parquet_files(spark, paths, pattern), needed).where("problem IS NOT NULL").first()
    if fault is not None:
        raise MissingColumnError(f"{fault['path']} " + (
            f"lacks column(s): {fault['missing_column']}" if fault["missing_column"] else "is no whole Parquet file"))
