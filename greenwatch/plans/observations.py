"""Jobs over observation rows and daily timelines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from greenwatch.operators import observations as ob
from greenwatch.operators import tiles as ti
from greenwatch.operators import timeline as tl
from greenwatch.plans import inputs
from greenwatch.session import output_root
from greenwatch.sinks.tables import publish_and_read
from greenwatch.sources.layout import read_layout_file


def observation_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows typed by file name, with their UTC day."""
    return inputs.scan(spark, data_dir)


def observation_quarantine(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rows that cannot contribute to a clean timeline, written with their reason."""
    rows = ob.observation_quarantine(inputs.observations(spark, data_dir))
    return publish_and_read(rows, out_root or output_root(spark), "observation_quarantine")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data type and region: rows, rows passing the availability gate, rows at the threshold, rows without availability."""
    return ob.quality_gate(ob.coded_scan(inputs.observations(spark, data_dir)))


def availability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly availability per data type and region with the gate's pass share."""
    return ob.availability_profile(ob.coded_scan(inputs.observations(spark, data_dir)))


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical observation rows with their number of copies."""
    return ob.duplicate_observations(inputs.observations(spark, data_dir))


def revised_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-days whose values come from more than one file, with value and publication spread."""
    return ob.revised_observations(ob.typed_rows_with_published(inputs.observations(spark, data_dir), coded=True))


def late_arrivals(spark: SparkSession, data_dir: str, lag_days: int = 30) -> DataFrame:
    """Per asset file: rows, rows published more than ``lag_days`` late, and the largest delay in days."""
    return ob.late_arrivals(inputs.observations(spark, data_dir), lag_days)


def approx_series_per_file(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Estimated distinct regions per asset file, with exact row counts. A sketch holds 2^``precision`` buckets."""
    return ob.approx_series_per_file(inputs.observations(spark, data_dir), precision)


def daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean index value per data type, region and day."""
    return inputs.timeline(spark, data_dir)


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year, day of year and ISO week of every timeline row."""
    return tl.calendar_keys(inputs.timeline(spark, data_dir))


def region_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days covered, valued days and mean/min/max index per series and year."""
    return tl.region_year_summary(inputs.timeline(spark, data_dir))


def rolling_7day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day mean of every timeline row."""
    return tl.rolling_mean(inputs.timeline(spark, data_dir), 7)


def timeline_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days inside each series' timeline."""
    return tl.timeline_coverage_gaps(inputs.timeline(spark, data_dir))


def forest_vs_vegetation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and vegetation values of each region on the days both exist, and their difference."""
    return tl.forest_vs_vegetation_gap(tl.gated(ob.coded_scan(inputs.observations(spark, data_dir))))


def seasonal_peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week of the largest weekly mean per series and year."""
    return tl.seasonal_peak_week(inputs.timeline(spark, data_dir))


def region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monitored region of the timelines with its map label ('' off the map)."""
    regions = tl.gated(ob.coded_scan(inputs.observations(spark, data_dir))).select("region").distinct()
    return ti.region_labels(regions, ti.region_tiles(inputs.tile_layout(spark, data_dir)))


def region_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code, display name and grid cell of every tile-map layout row."""
    return ti.region_tiles(inputs.tile_layout(spark, data_dir))


def region_tiles_of_file(spark: SparkSession, layout_file: str) -> DataFrame:
    """As ``region_tiles``, from the layout's text file."""
    return ti.region_tiles(read_layout_file(spark, layout_file))


def timeline_changes(spark: SparkSession, data_dir: str, cutoff: dt.datetime, out_root: str | None = None) -> DataFrame:
    """Region-days added to the daily timeline or revised in it since ``cutoff``, written as a change list."""
    changes = tl.timeline_changes(ob.coded_scan(inputs.observations(spark, data_dir), "published_at"), cutoff)
    return publish_and_read(changes, out_root or output_root(spark), "timeline_changes")
