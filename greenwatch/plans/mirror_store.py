"""One stored table with the rows of all mirror files.

Files are added to the mirror, and some are rewritten in place with more rows. A
refresh replaces the rows of such files and leaves those of all others alone. The
table is stored in parts by data type and file, and only parts with changed files
are written anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenwatch.functions.calendar import utc_day
from greenwatch.functions.text import data_type_of
from greenwatch.plans import inputs
from greenwatch.session import output_root
from greenwatch.sinks.tables import TableMerge, latest_commit, publish_and_read, publish_by_partition, read_published
from greenwatch.sources.files import file_report, parquet_files
from greenwatch.sources.observations import ASSET_FILE_SCHEMA

STORE = "mirror_store"
PARTS = 64  # per data type


def _file_rows(obs: DataFrame) -> DataFrame:
    return obs.withColumn("data_type", data_type_of("file_name")).where(F.col("data_type").isNotNull())


def _part() -> Column:
    return F.concat_ws("_", "data_type", F.pmod(F.xxhash64("file_name"), F.lit(PARTS)))


def _reach(rows: DataFrame) -> int:
    """Just after the latest publication, in epoch microseconds; 0 without rows."""
    return rows.agg(F.coalesce(F.max(F.unix_micros("published_at")) + 1, F.lit(0))).first()[0]


def load_mirror_store(obs: DataFrame, root: str) -> None:
    """Store the rows of all files anew."""
    rows = _file_rows(obs)
    publish_by_partition(rows, root, STORE, _part(), _reach(rows))


def refresh_mirror_store(obs: DataFrame, root: str) -> None:
    """Bring the stored table up to the files as they are now. A file with rows
    published since the last load has been added or rewritten: its rows replace
    those stored. Without such files nothing is written. A refresh that was overtaken
    by another one starts again."""
    rows, stored_ = _file_rows(obs), False
    while not stored_:
        base = latest_commit(obs.sparkSession, root, STORE)
        since = base["merged_upto"]
        newer = rows.where(F.col("published_at") >= F.timestamp_micros(F.lit(since)))
        changed = rows.join(newer.select("file_name").distinct(), "file_name", "left_semi").select(rows.columns)
        stored_ = TableMerge(changed, root, STORE, _part(), lambda stored, new: stored.join(
            new.select("file_name").distinct(), "file_name", "left_anti").unionByName(new),
            merged_upto=max(since, _reach(newer)), base=base).commit(repeat=False)


def read_mirror_store(spark: SparkSession, root: str) -> DataFrame:
    schema = "REGION_NR bigint, date timestamp, vhi_mean double, availability_percentage double, file_name string, published_at timestamp, data_type string"
    return read_published(spark, root, STORE, schema=schema)


def mirror_store_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime, out_root: str | None = None) -> DataFrame:
    """Load the files as they stood at ``cutoff``, refresh the table, and list its
    files with their rows and days, and whether the refresh added, replaced or kept them."""
    root = out_root or output_root(spark)
    obs = inputs.observations(spark, data_dir)
    load_mirror_store(obs.where(F.col("published_at") < F.lit(cutoff)), root)
    refresh_mirror_store(obs, root)
    old = F.col("published_at") < F.lit(cutoff)
    files = read_mirror_store(spark, root).groupBy("file_name", "data_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(utc_day("date")).alias("first_day"), F.max(utc_day("date")).alias("last_day"),
        F.count_if(old).alias("_old"))
    action = F.when(F.col("_old") == 0, "added").when(F.col("_old") < F.col("n_rows"), "replaced").otherwise("kept")
    return files.select("file_name", "data_type", "n_rows", "first_day", "last_day", action.alias("action"))


def mirror_file_check(spark: SparkSession, mirror_root: str, out_root: str | None = None) -> DataFrame:
    """Write and return a report of all mirror files: which are unreadable or lack a
    column that the timelines need, and the rows of the others."""
    report = file_report(parquet_files(spark, mirror_root), ASSET_FILE_SCHEMA.fieldNames())
    return publish_and_read(report, out_root or output_root(spark), "mirror_file_check")
