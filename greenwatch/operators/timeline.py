"""Daily timelines and per-series profiles over them.

A timeline has one row per (data_type, region, date): the unweighted mean of
the gated observation values of that day. Everything here is keyed by
(data_type, region) series; windows are bounded by the time span, not by the
number of observation rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenwatch.functions.calendar import day_of_year, iso_week
from greenwatch.functions.text import code_of, data_type_name
from greenwatch.operators.common import valued
from greenwatch.operators.observations import MIN_AVAILABILITY, passes_gate

SERIES = ("data_type", "region")


def gated(scan: DataFrame, min_availability: float = MIN_AVAILABILITY) -> DataFrame:
    """Scan rows passing the availability gate (pushed into the Parquet scan)."""
    return scan.where(passes_gate(min_availability))


def daily_timeline(scan: DataFrame, min_availability: float = MIN_AVAILABILITY) -> DataFrame:
    """One mean value per data type, region and day from the gated rows
    (``observation_scan`` or ``coded_scan`` rows).

    NULL values are skipped, a day of only NULLs is NULL and a NaN makes the
    day NaN. Repeated rows count each time. The aggregate runs partially before
    the shuffle, so a hot region is reduced map-side.
    """
    key = "type_code" if "type_code" in scan.columns else "data_type"
    daily = gated(scan, min_availability).groupBy(key, "region", "day").agg(F.avg("vhi_mean").alias("vhi"))
    data_type = data_type_name("type_code") if key == "type_code" else F.col("data_type")
    return daily.select(
        data_type.alias("data_type"),
        "region",
        F.col("day").alias("date"),
        day_of_year("day").alias("day_of_year"),
        "vhi",
    )


def calendar_keys(timeline: DataFrame) -> DataFrame:
    """Calendar year, day of year and ISO week of every timeline row. The year
    is the calendar year, not the ISO week-year."""
    return timeline.select(
        "data_type",
        "region",
        "date",
        F.year("date").alias("year"),
        day_of_year("date").alias("day_of_year"),
        iso_week("date").alias("week_of_year"),
    )


def region_year_summary(timeline: DataFrame) -> DataFrame:
    """Days covered, valued days and mean/min/max per series and calendar year."""
    v = valued("vhi")
    return timeline.groupBy("data_type", "region", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(v).alias("n_valued"),
        F.avg(v).alias("mean_vhi"),
        F.min(v).alias("min_vhi"),
        F.max(v).alias("max_vhi"),
    )


def rolling_mean(timeline: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean over ``days`` calendar days (not rows) for every row."""
    w = Window.partitionBy(*SERIES).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    v = valued("vhi")
    return timeline.select(
        "data_type",
        "region",
        "date",
        "vhi",
        F.count(v).over(w).cast("int").alias("n_in_window"),
        F.avg(v).over(w).alias(f"vhi_{days}d"),
    )


def timeline_coverage_gaps(timeline: DataFrame) -> DataFrame:
    """Runs of missing days between consecutive present days of each series."""
    w = Window.partitionBy(*SERIES).orderBy("date")
    stepped = timeline.select("data_type", "region", "date", F.lag("date").over(w).alias("prev"))
    gaps = stepped.where(F.datediff("date", "prev") > 1)
    return gaps.select(
        "data_type",
        "region",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev") - 1).cast("int").alias("gap_days"),
    )


def forest_vs_vegetation_gap(gated_scan: DataFrame, first: str = "forest", second: str = "vegetation") -> DataFrame:
    """Both timelines of a region on the days both exist, and their difference.

    Computed straight from gated scan rows with one aggregation per (region,
    day) holding both types' means, which equals pairing the two timelines
    with one shuffle instead of three.
    """
    v = F.col("vhi_mean")
    if "type_code" in gated_scan.columns:
        dt, first_key, second_key = F.col("type_code"), F.lit(code_of(first)), F.lit(code_of(second))
    else:
        dt, first_key, second_key = F.col("data_type"), F.lit(first), F.lit(second)
    both = gated_scan.groupBy("region", F.col("day").alias("date")).agg(
        F.count_if(dt == first_key).alias("_n1"),
        F.avg(F.when(dt == first_key, v)).alias("forest_vhi"),
        F.count_if(dt == second_key).alias("_n2"),
        F.avg(F.when(dt == second_key, v)).alias("vegetation_vhi"),
    )
    return both.where((F.col("_n1") > 0) & (F.col("_n2") > 0)).select(
        "region",
        "date",
        "forest_vhi",
        "vegetation_vhi",
        (F.col("forest_vhi") - F.col("vegetation_vhi")).alias("diff"),
    )


def seasonal_peak_week(timeline: DataFrame) -> DataFrame:
    """Week of the largest weekly mean per series and calendar year (smallest
    week on ties), from weeks with at least one valued day."""
    weekly = (
        timeline.groupBy("data_type", "region", F.year("date").alias("year"), iso_week("date").alias("week"))
        .agg(F.avg(valued("vhi")).alias("wv"))
        .where(F.col("wv").isNotNull())
    )
    return weekly.groupBy("data_type", "region", "year").agg(
        F.max_by("week", F.struct(F.col("wv"), -F.col("week"))).cast("int").alias("peak_week"),
        F.max("wv").alias("peak_vhi"),
        F.count(F.lit(1)).cast("int").alias("n_weeks"),
    )


def daily_sums(scan: DataFrame, min_availability: float = MIN_AVAILABILITY) -> DataFrame:
    """Sum and number of the gated values behind each timeline row of ``coded_scan``
    rows. Unlike means, these can be added up when more rows arrive."""
    sums = gated(scan, min_availability).groupBy("type_code", "region", F.col("day").alias("date")).agg(
        F.sum("vhi_mean").alias("vhi_sum"), F.count("vhi_mean").alias("vhi_count"))
    return sums.select(data_type_name("type_code").alias("data_type"), "region", "date", "vhi_sum", "vhi_count")


def added_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Two sets of ``daily_sums`` rows as one."""
    return stored.unionByName(new).groupBy("data_type", "region", "date").agg(
        F.sum("vhi_sum").alias("vhi_sum"), F.sum("vhi_count").alias("vhi_count"))


def timeline_of_sums(sums: DataFrame) -> DataFrame:
    """The daily timeline that ``daily_sums`` rows stand for."""
    return sums.select("data_type", "region", "date", day_of_year("date").alias("day_of_year"),
                       (F.col("vhi_sum") / F.nullif("vhi_count", F.lit(0))).alias("vhi"))


def timeline_partition(timeline: DataFrame):
    """Storage partition of a timeline row: data type and calendar year."""
    return F.concat_ws("_", F.col("data_type"), F.year("date").cast("string"))


def mirror_timeline(mirror_rows: DataFrame, min_availability: float = MIN_AVAILABILITY) -> DataFrame:
    """Daily timeline of a mirror read folder by folder: the folder is the data
    type, the instant's UTC day is the day."""
    from greenwatch.functions.calendar import utc_day

    scan = mirror_rows.select("data_type", F.col("REGION_NR").alias("region"), utc_day("date").alias("day"),
                              "vhi_mean", "availability_percentage")
    return daily_timeline(scan, min_availability)


# Daily means at most this far apart count as the same.
SAME_VALUE = 1e-6


def timeline_changes(scan: DataFrame, cutoff: dt.datetime, min_availability: float = MIN_AVAILABILITY) -> DataFrame:
    """Region-days that rows published from ``cutoff`` on add to the daily timeline or
    revise in it, with the value before and after.

    ``scan``: ``coded_scan`` rows with ``published_at``. One aggregate holds both
    timelines, so nothing is joined. NULL equals NULL and NaN equals NaN.
    """
    known, before, after = F.col("published_at") < F.lit(cutoff), F.col("vhi_before"), F.col("vhi_after")
    days = gated(scan, min_availability).groupBy("type_code", "region", "day").agg(
        F.count_if(known).alias("_known"),
        F.avg(F.when(known, F.col("vhi_mean"))).alias("vhi_before"),
        F.avg("vhi_mean").alias("vhi_after"),
    )
    same = before.eqNullSafe(after) | F.coalesce(F.abs(before - after) <= SAME_VALUE, F.lit(False))
    change = F.when(F.col("_known") == 0, F.lit("added")).when(~same, F.lit("changed"))
    return days.select(data_type_name("type_code").alias("data_type"), "region", F.col("day").alias("date"),
                       change.alias("change"), "vhi_before", "vhi_after").where(F.col("change").isNotNull())
