"""Jobs that learn from the daily timeline: what comes next, and which regions behave alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenwatch.functions.calendar import year_start
from greenwatch.operators import outlook as ou
from greenwatch.operators import profiles
from greenwatch.plans import inputs
from greenwatch.plans.seasonal import FOREST
from greenwatch.session import checkpoint_root


def _signals(spark: SparkSession, data_dir: str, data_type: str, year: int) -> tuple[DataFrame, DataFrame]:
    """Weekly signals of the weeks that ended before ``year``, to learn from, and of all up to its end.
    The weekly means are kept as a checkpoint, so that learning does not read the observations again."""
    checkpoint_root(spark)
    weekly = ou.weekly_series(inputs.timeline_through(spark, data_dir, data_type, year)).checkpoint()
    return ou.with_signals(weekly.where(F.date_add("week", 6) < F.lit(year_start(year)))), ou.with_signals(weekly)


def next_week_forecast(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Forecast of each region's weekly mean for the week after its last one, beside the mean of that week in earlier years."""
    past, signals = _signals(spark, data_dir, data_type, inputs.resolve_year(spark, current_year))
    return ou.forecast(signals.where("vhi IS NULL"), ou.fit_forecast(past))


def drought_onset_classifier(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None) -> DataFrame:
    """Chance, for each region and week that starts in the current year, the coming one too, that four dry weeks begin."""
    year = inputs.resolve_year(spark, current_year)
    past, signals = _signals(spark, data_dir, data_type, year)
    return ou.dry_risk(signals.where(F.col("week") >= F.lit(year_start(year))), ou.fit_dry_risk(past))


def region_profile_clusters(spark: SparkSession, data_dir: str, data_type: str = FOREST, current_year: int | None = None,
                            groups: int = profiles.GROUPS) -> DataFrame:
    """Groups of regions whose index rises and falls in the same weeks, judged by all years before the current one."""
    checkpoint_root(spark)
    history = inputs.history_timeline(spark, data_dir, data_type, inputs.resolve_year(spark, current_year))
    return profiles.profile_groups(profiles.seasonal_curves(history).checkpoint(), groups)
