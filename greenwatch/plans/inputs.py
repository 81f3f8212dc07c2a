"""Input tables of a data folder and the observation slices jobs start from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenwatch.functions.calendar import default_current_year, utc_instant, year_start
from greenwatch.functions.text import DATA_TYPES, code_of
from greenwatch.operators.observations import coded_scan, observation_scan
from greenwatch.operators.timeline import daily_timeline
from greenwatch.sources.catalog import read_catalog_pages
from greenwatch.sources.layout import read_layout_file, read_tile_layout
from greenwatch.sources.mirror import read_download_log, read_existing_files
from greenwatch.sources.observations import read_observations
from greenwatch.sources.timelines import read_timeline_tables

CURRENT_YEAR_CONF = "spark.greenwatch.currentYear"
LAYOUT_FILE_CONF = "spark.greenwatch.layoutFile"
TIMELINE_CONF = "spark.greenwatch.timelineRoot"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, table_path(data_dir, "observations"))


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog_pages(spark, table_path(data_dir, "catalog_pages"))


def existing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_existing_files(spark, table_path(data_dir, "existing_files"))


def download_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_download_log(spark, table_path(data_dir, "download_log"))


def tile_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout text file named by ``spark.greenwatch.layoutFile`` if set, else the table."""
    layout_file = spark.conf.get(LAYOUT_FILE_CONF, None)
    if layout_file:
        return read_layout_file(spark, layout_file)
    return read_tile_layout(spark, table_path(data_dir, "tile_layout"))


def resolve_year(spark: SparkSession, current_year: int | None) -> int:
    """The given year, else ``spark.greenwatch.currentYear``, else the run date's year."""
    if current_year is not None:
        return int(current_year)
    conf = spark.conf.get(CURRENT_YEAR_CONF, None)
    return int(conf) if conf else default_current_year()


def observations_between(obs: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows whose UTC day lies in [start, end), filtered on the raw instant so
    the predicate reaches the Parquet scan."""
    if start is not None:
        obs = obs.where(F.col("date") >= F.lit(utc_instant(start)))
    if end is not None:
        obs = obs.where(F.col("date") < F.lit(utc_instant(end)))
    return obs


def scan_of(obs: DataFrame, data_type: str | None = None,
            start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    rows = observation_scan(observations_between(obs, start, end))
    if data_type is not None:
        rows = rows.where(F.col("data_type") == F.lit(data_type))
    return rows


def scan(spark: SparkSession, data_dir: str, data_type: str | None = None,
         start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return scan_of(observations(spark, data_dir), data_type, start, end)


def timeline_of(obs: DataFrame, data_type: str | None = None,
                start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Daily timeline of observation rows, optionally one data type and a day range."""
    rows = coded_scan(observations_between(obs, start, end))
    if data_type is not None:
        rows = rows.where(F.col("type_code") == F.lit(code_of(data_type)))
    return daily_timeline(rows)


def timeline(spark: SparkSession, data_dir: str, data_type: str | None = None,
             start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return timeline_of(observations(spark, data_dir), data_type, start, end)


def series(spark: SparkSession, data_dir: str, data_type: str | None = None,
           start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The daily timeline that jobs analyse: read from the stored tables under
    ``spark.greenwatch.timelineRoot`` if that is set, else aggregated from observations.
    Both give the same rows, if the tables are current."""
    root = spark.conf.get(TIMELINE_CONF, None)
    if not root:
        return timeline(spark, data_dir, data_type, start, end)
    rows = read_timeline_tables(spark, root, DATA_TYPES if data_type is None else (data_type,))
    rows = rows if start is None else rows.where(F.col("date") >= F.lit(start))
    return rows if end is None else rows.where(F.col("date") < F.lit(end))


def timeline_through(spark: SparkSession, data_dir: str, data_type: str | None, year: int) -> DataFrame:
    """All days up to the end of ``year``."""
    return series(spark, data_dir, data_type, None, year_start(year + 1))


def current_timeline(spark: SparkSession, data_dir: str, data_type: str | None, year: int) -> DataFrame:
    return series(spark, data_dir, data_type, year_start(year), year_start(year + 1))


def history_timeline(spark: SparkSession, data_dir: str, data_type: str | None, year: int) -> DataFrame:
    return series(spark, data_dir, data_type, None, year_start(year))
