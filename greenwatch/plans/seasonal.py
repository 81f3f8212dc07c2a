"""Jobs comparing the current year with history, and what is built on them.

Parameters: ``data_type`` (default 'forest') and ``current_year`` (default
from ``spark.greenwatch.currentYear``, else the run date's year). The weekly
comparison reads all days up to the end of the current year once; other jobs
read the current year and the history as two scans. All bounds are pushed into
Parquet. With ``spark.greenwatch.timelineRoot`` set, the jobs start from the timelines
stored there instead of the observations; only ``alert_replay`` needs the latter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenwatch.functions.calendar import year_start
from greenwatch.functions.text import code_of
from greenwatch.operators import alerts as al
from greenwatch.operators import classes as cl
from greenwatch.operators import seasonal as se
from greenwatch.operators import segments as sg
from greenwatch.operators import tiles as ti
from greenwatch.operators.observations import coded_scan
from greenwatch.plans import inputs

FOREST = "forest"
BOTH_TYPES = ("forest", "vegetation")


def _slices(spark, data_dir, data_type, current_year):
    year = inputs.resolve_year(spark, current_year)
    return inputs.current_timeline(spark, data_dir, data_type, year), inputs.history_timeline(spark, data_dir, data_type, year)


def daily_baseline(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Historical 10th and 90th percentiles per region and day of year."""
    year = inputs.resolve_year(spark, current_year)
    return se.daily_baseline(inputs.history_timeline(spark, data_dir, data_type, year))


def daily_vs_history(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Every current-year day beside its historical 10-90 band."""
    current, history = _slices(spark, data_dir, data_type, current_year)
    return se.daily_vs_history(current, se.daily_baseline(history))


def approx_daily_baseline(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Daily historical percentiles with bounded rank error and bounded memory per group."""
    year = inputs.resolve_year(spark, current_year)
    return se.approx_daily_baseline(inputs.history_timeline(spark, data_dir, data_type, year))


def weekly_mean(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Current-year weekly mean per region and ISO week."""
    year = inputs.resolve_year(spark, current_year)
    return se.weekly_mean(inputs.current_timeline(spark, data_dir, data_type, year))


def weekly_baseline(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Historical percentiles of pooled daily values per region and ISO week."""
    year = inputs.resolve_year(spark, current_year)
    return se.weekly_baseline(inputs.history_timeline(spark, data_dir, data_type, year))


def approx_weekly_baseline(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Weekly historical percentiles with bounded rank error and bounded memory per group."""
    year = inputs.resolve_year(spark, current_year)
    return se.approx_weekly_baseline(inputs.history_timeline(spark, data_dir, data_type, year))


def weekly_vs_history(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Each region's current-year weekly mean beside its historical percentiles
    for the same ISO week."""
    year = inputs.resolve_year(spark, current_year)
    return se.weekly_comparison(inputs.timeline_through(spark, data_dir, data_type, year), year)


def weekly_vs_history_all_types(spark: SparkSession, data_dir: str, current_year: int | None = None) -> DataFrame:
    """The weekly comparison of both data types in one pass, keyed by data type."""
    year = inputs.resolve_year(spark, current_year)
    series = inputs.timeline_through(spark, data_dir, None, year)
    return se.weekly_comparison(series.where(series["data_type"].isin(*BOTH_TYPES)), year, ("data_type", "region"))


def history_depth(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Values and distinct years behind each weekly baseline."""
    year = inputs.resolve_year(spark, current_year)
    return se.history_depth(inputs.history_timeline(spark, data_dir, data_type, year))


def year_over_year_weekly(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """This year's weekly means beside last year's for the same week."""
    year = inputs.resolve_year(spark, current_year)
    this_year = se.weekly_mean(inputs.current_timeline(spark, data_dir, data_type, year))
    last_year = se.weekly_mean(inputs.current_timeline(spark, data_dir, data_type, year - 1))
    return se.year_over_year_weekly(this_year, last_year)


def weekly_percentile_rank(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Mid-rank of each weekly mean among the same week's historical daily values."""
    current, history = _slices(spark, data_dir, data_type, current_year)
    return se.weekly_percentile_rank(se.weekly_mean(current), history)


def anomaly_zscore(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Standardised anomaly of each weekly mean against the same week's history."""
    current, history = _slices(spark, data_dir, data_type, current_year)
    return se.anomaly_zscore(se.weekly_mean(current), history)


def season_window(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None,
                  first_week: int = sg.FIRST_WEEK, last_week: int = sg.LAST_WEEK) -> DataFrame:
    """Weekly comparison rows of the growing season."""
    return sg.season_window(weekly_vs_history(spark, data_dir, data_type, current_year), first_week, last_week)


def season_bands(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Nested percentile bands of the season window, one row per week and band."""
    return sg.season_bands(season_window(spark, data_dir, data_type, current_year))


def weekly_bands(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """The four nested weekly bands for every current-year week (no season clip)."""
    return sg.season_bands(weekly_vs_history(spark, data_dir, data_type, current_year))


def daily_tile_bands(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Daily comparison of map regions placed in their tile cells."""
    tiles = ti.region_tiles(inputs.tile_layout(spark, data_dir))
    return ti.daily_tile_bands(daily_vs_history(spark, data_dir, data_type, current_year), tiles)


def daily_band_exceedance(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Current-year days outside their historical 10-90 band."""
    return al.daily_band_exceedance(daily_vs_history(spark, data_dir, data_type, current_year))


def below_baseline_alerts(spark: SparkSession, data_dir: str, current_year: int | None = None) -> DataFrame:
    """Weeks of both data types below the 10th or above the 90th historical percentile."""
    return al.below_baseline_alerts(weekly_vs_history_all_types(spark, data_dir, current_year), ("data_type", "region"))


def drought_spells(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Runs of consecutive weeks below the historical 20th percentile."""
    return al.drought_spells(weekly_vs_history(spark, data_dir, data_type, current_year))


def weekly_gap_interpolation(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Weekly means with missing weeks filled on straight lines between valued weeks."""
    return al.weekly_gap_interpolation(weekly_mean(spark, data_dir, data_type, current_year))


def daily_classes(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Health class and rank of every current-year day."""
    year = inputs.resolve_year(spark, current_year)
    return cl.daily_classes(inputs.current_timeline(spark, data_dir, data_type, year))


def daily_class_share(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Days and share of days per health class for each region."""
    return cl.daily_class_share(daily_classes(spark, data_dir, data_type, current_year))


def class_transitions(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Counts of week-to-week moves between health classes."""
    return cl.class_transitions(weekly_mean(spark, data_dir, data_type, current_year))


def weekly_pairs(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Each season week with the region's next observed week."""
    return sg.weekly_pairs(weekly_mean(spark, data_dir, data_type, current_year))


def threshold_crossings(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Where each weekly line segment crosses a class threshold."""
    return sg.threshold_crossings(weekly_pairs(spark, data_dir, data_type, current_year))


def classified_segments(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Weekly line pieces of the season, cut at class thresholds and classed."""
    return sg.classified_segments(weekly_pairs(spark, data_dir, data_type, current_year))


def segment_legend(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Classified segment pieces with class rank and colour."""
    return sg.segment_legend(classified_segments(spark, data_dir, data_type, current_year))


def class_week_share(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Weeks and share of the season line in each health class per region."""
    return cl.class_week_share(classified_segments(spark, data_dir, data_type, current_year))


def tile_placement(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Weekly comparison of map regions with their tile name and cell."""
    tiles = ti.region_tiles(inputs.tile_layout(spark, data_dir))
    return ti.tile_placement(weekly_vs_history(spark, data_dir, data_type, current_year), tiles)


def tile_latest_class(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Latest weekly health class of every map tile."""
    tiles = ti.region_tiles(inputs.tile_layout(spark, data_dir))
    return ti.tile_latest_class(tiles, weekly_mean(spark, data_dir, data_type, current_year))


def drought_tile_clusters(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Connected groups of dry map tiles sharing a grid edge."""
    return ti.drought_tile_clusters(tile_latest_class(spark, data_dir, data_type, current_year))


def alert_record_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks below and above the band of the years before, for every series and year."""
    return al.alert_record_by_year(inputs.series(spark, data_dir))


def alert_replay(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Weekly alerts as they stood when each week closed, beside what is known now."""
    year = inputs.resolve_year(spark, current_year)
    obs = inputs.observations_between(inputs.observations(spark, data_dir), end=year_start(year + 1))
    return al.alert_replay(coded_scan(obs, "published_at").where(F.col("type_code") == F.lit(code_of(data_type))), year)
