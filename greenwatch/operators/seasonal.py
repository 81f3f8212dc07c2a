"""Current year against history: percentile baselines and comparisons.

Slices are calendar years written as date ranges. Baselines pool the daily
values of all earlier years per (series, day of year) or (series, ISO week);
quantiles interpolate linearly at position (n - 1) * q. NaN is turned into
NULL before any mean or quantile, so both are skipped.

Each baseline and comparison aggregates on the same keys it is joined on, so
the join reuses the aggregate's partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenwatch.functions.calendar import before_year, in_year, iso_week
from greenwatch.operators.common import quantile_name, valued

DAILY_QUANTILES = (0.1, 0.9)
WEEKLY_QUANTILES = (0.1, 0.2, 0.3, 0.4, 0.6, 0.7, 0.8, 0.9)
KEYS = ("region",)

# Size parameter of the quantile sketches: ranks are off by about 0.3 % at most. Groups
# of up to about that many values are kept whole.
SKETCH_K = 1024
STEPS = 200


def current_slice(timeline: DataFrame, year: int) -> DataFrame:
    return timeline.where(in_year("date", year))


def history_slice(timeline: DataFrame, year: int) -> DataFrame:
    return timeline.where(before_year("date", year))


def with_week(timeline: DataFrame) -> DataFrame:
    return timeline.withColumn("week_of_year", iso_week("date"))


def _quantile_columns(arr: str, quantiles: Sequence[float]):
    return [F.col(arr)[i].alias(quantile_name(q)) for i, q in enumerate(quantiles)]


def exact_baseline(values: DataFrame, keys: Sequence[str], period: str, quantiles: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles of ``vhi`` per keys and period, one shared
    buffer per group for all quantiles; NULL for a group without valued rows."""
    agg = values.groupBy(*keys, period).agg(F.percentile(valued("vhi"), list(quantiles)).alias("_q"))
    return agg.select(*keys, period, *_quantile_columns("_q", quantiles))


def daily_baseline(history: DataFrame, keys: Sequence[str] = KEYS, quantiles=DAILY_QUANTILES) -> DataFrame:
    """Historical quantiles per series and day of year (not leap-aligned)."""
    return exact_baseline(history, keys, "day_of_year", quantiles)


def daily_vs_history(current: DataFrame, baseline: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every current-year day beside its day-of-year band; NULL band without history."""
    cur = current.select(*keys, "date", "day_of_year", "vhi")
    joined = cur.join(baseline, [*keys, "day_of_year"], "left")
    bands = [c for c in baseline.columns if c not in (*keys, "day_of_year")]
    return joined.select(*keys, "date", "day_of_year", "vhi", *bands)


def weekly_mean(current: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean of the valued daily values per series and ISO week; the year slice
    stays the calendar year."""
    return with_week(current).groupBy(*keys, "week_of_year").agg(F.avg(valued("vhi")).alias("vhi"))


def weekly_baseline(history: DataFrame, keys: Sequence[str] = KEYS, quantiles=WEEKLY_QUANTILES) -> DataFrame:
    """Quantiles of the pooled daily values (not weekly means) per series and ISO week."""
    return exact_baseline(with_week(history), keys, "week_of_year", quantiles)


def weekly_vs_history(weekly: DataFrame, baseline: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every current-year week beside its historical quantiles; weeks only
    history has are not returned."""
    joined = weekly.join(baseline, [*keys, "week_of_year"], "left")
    bands = [c for c in baseline.columns if c not in (*keys, "week_of_year")]
    return joined.select(*keys, "week_of_year", "vhi", *bands)


def weekly_comparison(series: DataFrame, year: int, keys: Sequence[str] = KEYS, quantiles=WEEKLY_QUANTILES) -> DataFrame:
    """As ``weekly_vs_history``, from one pass over a timeline that ends with ``year``."""
    now, value = in_year("date", year), valued("vhi")
    weeks = with_week(series).groupBy(*keys, "week_of_year").agg(
        F.count_if(now).alias("_days"), F.avg(F.when(now, value)).alias("vhi"),
        F.percentile(F.when(before_year("date", year), value), list(quantiles)).alias("_q"))
    return weeks.where("_days > 0").select(*keys, "week_of_year", "vhi", *_quantile_columns("_q", quantiles))


def with_quantiles(groups: DataFrame, kept: Sequence[str], n: str, sketch: str, quantiles: Sequence[float]) -> DataFrame:
    """The columns ``kept`` of ``groups`` and quantiles of the ``n`` values in each
    ``sketch``, NULL without values.

    Each interpolates between the two values around its position (n - 1) q, as exact
    quantiles do. The sketch is read once, at ``STEPS`` even steps, and each value is
    taken from the step nearest to it; up to about that many values are thus exact.
    """
    ranks = F.array(*(F.lit(k / STEPS) for k in range(STEPS + 1)))
    read = groups.withColumn("_steps", F.when(F.col(n) > 0, F.kll_sketch_get_quantile_double(sketch, ranks)))
    n = F.col(n)

    def value_at(place: Column) -> Column:
        return F.get("_steps", F.least(F.round(STEPS * (place + 0.5) / n).cast("int"), F.lit(STEPS)))

    def quantile(q: float) -> Column:
        at = (n - 1) * F.lit(q)
        first, second = value_at(F.floor(at)), value_at(F.least(F.floor(at) + 1, n - 1))
        return first + (at - F.floor(at)) * (second - first)

    return read.select(*kept, *(quantile(q).alias(quantile_name(q)) for q in quantiles))


def approx_baseline(values: DataFrame, keys: Sequence[str], period: str, quantiles: Sequence[float]) -> DataFrame:
    """Quantiles with bounded rank error and bounded memory per group, from one
    mergeable sketch of each group."""
    agg = values.groupBy(*keys, period).agg(
        F.count(valued("vhi")).alias("_n"), F.kll_sketch_agg_double(valued("vhi"), SKETCH_K).alias("_s"))
    return with_quantiles(agg, (*keys, period), "_n", "_s", quantiles)


def weekly_sketches(timeline: DataFrame, keys: Sequence[str] = ("data_type", "region")) -> DataFrame:
    """One quantile sketch of the daily values per series, ISO week and calendar year,
    with their number. Sketches of several years merge to that of all."""
    return with_week(timeline).groupBy(*keys, "week_of_year", F.year("date").alias("year")).agg(
        F.count(valued("vhi")).alias("n_values"), F.kll_sketch_agg_double(valued("vhi"), SKETCH_K).alias("sketch"))


def baseline_of_sketches(sketches: DataFrame, keys: Sequence[str] = ("data_type", "region"), quantiles=WEEKLY_QUANTILES) -> DataFrame:
    """Weekly percentiles over all years of ``weekly_sketches`` rows, and the number of values behind them."""
    merged = sketches.groupBy(*keys, "week_of_year").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("_s"))
    return with_quantiles(merged, (*keys, "week_of_year", "n_values"), "n_values", "_s", quantiles)


def approx_daily_baseline(history: DataFrame, keys: Sequence[str] = KEYS, quantiles=DAILY_QUANTILES) -> DataFrame:
    return approx_baseline(history, keys, "day_of_year", quantiles)


def approx_weekly_baseline(history: DataFrame, keys: Sequence[str] = KEYS, quantiles=WEEKLY_QUANTILES) -> DataFrame:
    return approx_baseline(with_week(history), keys, "week_of_year", quantiles)


def history_depth(history: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Valued rows, distinct years and first/last year behind each weekly baseline."""
    y = F.year("date")
    return with_week(history).groupBy(*keys, "week_of_year").agg(
        F.count(valued("vhi")).alias("n_values"),
        F.count_distinct(y).alias("n_years"),
        F.min(y).alias("first_year"),
        F.max(y).alias("last_year"),
    )


def year_over_year_weekly(this_year: DataFrame, last_year: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """This year's weekly means beside last year's for the same week."""
    prev = last_year.select(*keys, "week_of_year", F.col("vhi").alias("vhi_last_year"))
    joined = this_year.join(prev, [*keys, "week_of_year"], "left")
    return joined.select(*keys, "week_of_year", "vhi", "vhi_last_year",
                         (F.col("vhi") - F.col("vhi_last_year")).alias("change"))


def _history_values(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_week(history).select(*keys, "week_of_year", valued("vhi").alias("h")).where(F.col("h").isNotNull())


def weekly_percentile_rank(weekly: DataFrame, history: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mid-rank of each weekly mean among the same week's historical daily values.

    Each weekly row meets the valued history rows of its week (at most seven
    per earlier year); the counting aggregate reuses the join's partitioning.
    """
    joined = weekly.join(_history_values(history, keys), [*keys, "week_of_year"], "left")
    vhi, h = F.col("vhi"), F.col("h")
    agg = joined.groupBy(*keys, "week_of_year", "vhi").agg(
        F.count(h).alias("n_history"),
        F.count_if(h < vhi).alias("_lt"),
        F.count_if(h == vhi).alias("_eq"),
    )
    rank = F.when((F.col("n_history") > 0) & F.col("vhi").isNotNull(),
                  (F.col("_lt") + F.lit(0.5) * F.col("_eq")) / F.col("n_history"))
    return agg.select(*keys, "week_of_year", "vhi", "n_history", rank.alias("pct_rank"))


def anomaly_zscore(weekly: DataFrame, history: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Standardised anomaly against the same week's historical daily values
    (sample standard deviation)."""
    stats = _history_values(history, keys).groupBy(*keys, "week_of_year").agg(
        F.avg("h").alias("hist_mean"),
        F.stddev_samp("h").alias("hist_std"),
    )
    joined = weekly.join(stats, [*keys, "week_of_year"], "left")
    z = F.when(F.col("hist_std") != 0, (F.col("vhi") - F.col("hist_mean")) / F.col("hist_std"))
    return joined.select(*keys, "week_of_year", "vhi", "hist_mean", "hist_std", z.alias("z"))


def season_ranking(timeline: DataFrame, first_week: int = 20, last_week: int = 30) -> DataFrame:
    """How dry each season was: the mean of its weekly means, each week counting once,
    and its rank among all years of the series, 1 being the driest. Means that are
    equal to six decimals share a rank."""
    weeks = with_week(timeline).where(F.col("week_of_year").between(first_week, last_week)).groupBy(
        "data_type", "region", F.year("date").alias("year"), "week_of_year").agg(F.avg(valued("vhi")).alias("vhi"))
    seasons = weeks.where(F.col("vhi").isNotNull()).groupBy("data_type", "region", "year").agg(
        F.count("*").cast("int").alias("n_weeks"), F.avg("vhi").alias("season_vhi"))
    series = Window.partitionBy("data_type", "region")
    return seasons.select("data_type", "region", "year", "n_weeks", "season_vhi",
                          F.rank().over(series.orderBy(F.round("season_vhi", 6))).alias("dry_rank"),
                          F.count("*").over(series).cast("int").alias("n_years"))
