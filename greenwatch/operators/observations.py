"""Operators over raw observation rows: typing by file name, quality reports
and audits of repeated, revised and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenwatch.functions.calendar import MICROS_PER_DAY, utc_day
from greenwatch.functions.text import data_type_code, data_type_name, data_type_of
from greenwatch.operators.common import valued

# Rows with availability strictly above this share of cloud-free pixels are used.
MIN_AVAILABILITY = 40.0


def observation_scan(obs: DataFrame) -> DataFrame:
    """Assign each row to its data type folder by file name and take its UTC day.

    Rows whose file name names no data type are dropped; repeated rows stay.
    Columns: data_type, region, day, vhi_mean, availability_percentage, file_name.
    """
    typed = obs.select(
        data_type_of("file_name").alias("data_type"),
        F.col("REGION_NR").alias("region"),
        utc_day("date").alias("day"),
        "vhi_mean",
        "availability_percentage",
        "file_name",
    )
    return typed.where(F.col("data_type").isNotNull())


def coded_scan(obs: DataFrame, *more: str) -> DataFrame:
    """As ``observation_scan`` with the data type as its integer code
    (``type_code``), the cheaper form for the timeline aggregation, and without
    the file name. ``more`` names further columns to keep."""
    typed = obs.select(
        data_type_code("file_name").alias("type_code"),
        F.col("REGION_NR").alias("region"),
        utc_day("date").alias("day"),
        "vhi_mean",
        "availability_percentage",
        *more,
    )
    return typed.where(F.col("type_code").isNotNull())


def _type_key(rows: DataFrame) -> str:
    return "type_code" if "type_code" in rows.columns else "data_type"


def _type_name(key: str):
    return (data_type_name("type_code") if key == "type_code" else F.col("data_type")).alias("data_type")


def passes_gate(min_availability: float = MIN_AVAILABILITY):
    """Strict availability gate: exactly the threshold and NULL fail."""
    return F.col("availability_percentage") > F.lit(min_availability)


def quality_gate(scan: DataFrame, min_availability: float = MIN_AVAILABILITY) -> DataFrame:
    """Per data type and region: rows, rows passing the gate, rows exactly at
    the threshold and rows without availability."""
    a = F.col("availability_percentage")
    key = _type_key(scan)
    counts = scan.groupBy(key, "region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(passes_gate(min_availability)).alias("n_passed"),
        F.count_if(a == F.lit(min_availability)).alias("n_at_threshold"),
        F.count_if(a.isNull()).alias("n_null_availability"),
    )
    return counts.select(_type_name(key), "region", "n_rows", "n_passed", "n_at_threshold", "n_null_availability")


def availability_profile(scan: DataFrame, min_availability: float = MIN_AVAILABILITY) -> DataFrame:
    """Monthly availability per data type and region, with the gate's pass share."""
    key = _type_key(scan)
    monthly = scan.groupBy(
        key, "region", F.year("day").alias("year"), F.month("day").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(passes_gate(min_availability)).alias("n_passed"),
        F.avg("availability_percentage").alias("mean_availability"),
    )
    return monthly.select(
        _type_name(key),
        "region",
        "year",
        "month",
        "n_rows",
        "n_passed",
        (F.col("n_passed") / F.col("n_rows")).alias("pass_share"),
        "mean_availability",
    )


QUARANTINE_CHECKS = (
    "no_data_type",
    "missing_vhi",
    "vhi_out_of_range",
    "missing_availability",
    "availability_out_of_range",
)


def observation_quarantine(obs: DataFrame) -> DataFrame:
    """Rows that cannot contribute to a clean timeline, with the first failing check.

    The quarantine is a report; it does not change the timeline.
    """
    v, a = F.col("vhi_mean"), F.col("availability_percentage")
    reason = (
        F.when(data_type_of("file_name").isNull(), F.lit("no_data_type"))
        .when(v.isNull() | F.isnan(v), F.lit("missing_vhi"))
        .when((v < 0) | (v > 100), F.lit("vhi_out_of_range"))
        .when(a.isNull(), F.lit("missing_availability"))
        .when((a < 0) | (a > 100), F.lit("availability_out_of_range"))
    )
    return obs.withColumn("reason", reason).where(F.col("reason").isNotNull())


def duplicate_observations(obs: DataFrame) -> DataFrame:
    """Groups of identical rows (NULL equals NULL, NaN equals NaN) with more than one copy.

    Grouping on all columns aggregates copies map-side first, so a group that
    holds a large share of all rows is still counted in parallel.
    """
    cols = list(obs.columns)
    return obs.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def revised_observations(scan_with_published: DataFrame) -> DataFrame:
    """Region-days whose rows come from at least two files, with value and
    publication spread. Input: typed rows with ``published_at``."""
    key = _type_key(scan_with_published)
    agg = scan_with_published.groupBy(key, "region", "day").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(valued("vhi_mean")).alias("min_vhi"),
        F.max(valued("vhi_mean")).alias("max_vhi"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )
    return agg.where(F.col("n_files") >= 2).select(
        _type_name(key), "region", "day", "n_files", "n_rows", "min_vhi", "max_vhi", "first_published", "last_published")


def typed_rows_with_published(obs: DataFrame, coded: bool = False) -> DataFrame:
    """Typed rows (as ``observation_scan``) that keep ``published_at``; with
    ``coded`` the type is the integer ``type_code``."""
    type_col = data_type_code("file_name").alias("type_code") if coded else data_type_of("file_name").alias("data_type")
    typed = obs.select(
        type_col,
        F.col("REGION_NR").alias("region"),
        utc_day("date").alias("day"),
        "vhi_mean",
        "file_name",
        "published_at",
    )
    return typed.where(F.col("type_code" if coded else "data_type").isNotNull())


def late_arrivals(obs: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per asset file: rows, rows published more than ``lag_days`` after their
    scene instant, and the largest delay in whole days (rounded down)."""
    delay = F.unix_micros("published_at") - F.unix_micros("date")
    per_file = obs.select("file_name", delay.alias("delay")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay") > F.lit(lag_days * MICROS_PER_DAY)).alias("n_late"),
        F.max("delay").alias("max_delay"),
    )
    return per_file.select(
        "file_name",
        "n_rows",
        "n_late",
        F.floor(F.col("max_delay") / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_delay_days"),
    )


def approx_series_per_file(obs: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct regions per asset file by a HyperLogLog sketch in one pass (fixed-size
    buffers merge map-side), with the exact row count."""
    return obs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("REGION_NR", precision)).cast("double").alias("regions_estimate"),
    )
