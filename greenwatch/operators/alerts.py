"""Band exceedance, alerts, drought spells and gap filling over comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenwatch.functions.calendar import before_year, in_year, iso_week, week_closes
from greenwatch.functions.classes import class_name, class_rank
from greenwatch.operators.common import is_valued, valued
from greenwatch.operators.timeline import SERIES, gated

KEYS = ("region",)


def _below(v: str, bound: str):
    return is_valued(v) & is_valued(bound) & (F.col(v) < F.col(bound))


def _above(v: str, bound: str):
    return is_valued(v) & is_valued(bound) & (F.col(v) > F.col(bound))


def daily_band_exceedance(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Days outside the 10-90 band; equal to a bound is inside; NULL/NaN never flags."""
    side = F.when(_below("vhi", "p10"), F.lit("below")).when(_above("vhi", "p90"), F.lit("above"))
    flagged = daily.withColumn("side", side).where(F.col("side").isNotNull())
    margin = F.when(F.col("side") == "below", F.col("vhi") - F.col("p10")).otherwise(F.col("vhi") - F.col("p90"))
    return flagged.select(*keys, "date", "vhi", "p10", "p90", "side", margin.alias("margin"))


def band_alert(v: str = "vhi", low: str = "p10", high: str = "p90"):
    """'below_p10' / 'above_p90' when the value leaves the band, else NULL;
    NULL or NaN never alerts and a value on a bound is inside."""
    return F.when(_below(v, low), F.lit("below_p10")).when(_above(v, high), F.lit("above_p90"))


def below_baseline_alerts(weekly: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Weeks below the historical 10th or above the 90th percentile."""
    alert = band_alert()
    return weekly.select(*keys, "week_of_year", "vhi", "p10", "p90", alert.alias("alert")).where(
        F.col("alert").isNotNull()
    )


def drought_spells(weekly: DataFrame, keys: Sequence[str] = KEYS, bound: str = "p20") -> DataFrame:
    """Maximal runs of consecutive week numbers below ``bound``.

    Dry weeks minus their row number within the series is constant along a
    run of consecutive weeks (gaps and islands), so one window and one
    aggregate find every spell.
    """
    dry = weekly.where(_below("vhi", bound)).select(*keys, "week_of_year", "vhi")
    w = Window.partitionBy(*keys).orderBy("week_of_year")
    runs = dry.withColumn("_run", F.col("week_of_year") - F.row_number().over(w))
    spells = runs.groupBy(*keys, "_run").agg(
        F.min("week_of_year").alias("start_week"),
        F.max("week_of_year").alias("end_week"),
        F.min("vhi").alias("min_vhi"),
    )
    return spells.select(*keys, "start_week", "end_week",
                         (F.col("end_week") - F.col("start_week") + 1).cast("int").alias("n_weeks"), "min_vhi")


def weekly_gap_interpolation(weekly: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every week from the first to the last valued week of each series;
    missing or NULL weeks are filled on the straight line between the nearest
    valued weeks."""
    valued = weekly.where(F.col("vhi").isNotNull()).select(*keys, "week_of_year", "vhi")
    w = Window.partitionBy(*keys).orderBy("week_of_year")
    spans = valued.select(
        *keys,
        F.col("week_of_year").alias("w0"),
        F.col("vhi").alias("v0"),
        F.lead("week_of_year").over(w).alias("w1"),
        F.lead("vhi").over(w).alias("v1"),
    )
    upto = F.coalesce(F.col("w1") - 1, F.col("w0"))
    weeks = spans.select("*", F.explode(F.sequence(F.col("w0"), upto)).alias("week_of_year"))
    w_, w0, w1, v0, v1 = (F.col(c) for c in ("week_of_year", "w0", "w1", "v0", "v1"))
    vhi = F.when(w_ == w0, v0).otherwise(v0 + (w_ - w0) / (w1 - w0) * (v1 - v0))
    return weeks.select(*keys, "week_of_year", vhi.alias("vhi"), (w_ != w0).alias("filled"))


def region_bulletin(weekly: DataFrame, tiles: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Where each series stands in its latest valued week: the week's mean, class and
    10-90 band, its alert, and for how many weeks on end it has been dry (below the
    historical 20th percentile). ``label`` is the map name of the region, '' off the map."""
    latest = weekly.where(F.col("vhi").isNotNull()).groupBy(*keys).agg(
        F.max_by(F.struct("week_of_year", "vhi", "p10", "p90"), "week_of_year").alias("_w")).select(*keys, "_w.*")
    dry = drought_spells(weekly, keys).select(*keys, F.col("end_week").alias("week_of_year"), "n_weeks")
    names = tiles.select(F.col("code").alias("region"), "name")
    return latest.join(dry, [*keys, "week_of_year"], "left").join(names, "region", "left").select(
        *keys, F.coalesce("name", F.lit("")).alias("label"), F.col("week_of_year").alias("latest_week"), "vhi",
        class_name("vhi").alias("vhi_class"), "p10", "p90", band_alert().alias("alert"),
        F.coalesce("n_weeks", F.lit(0)).alias("dry_weeks"))


def alert_record_by_year(timeline: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Weeks below and above the 10-90 band for every year of each series, each year
    judged by the years before it.

    The band is a running percentile over the series' days of the same ISO week, at
    most seven a year; the weekly and yearly counts reuse that partitioning in part.
    """
    days = timeline.select(*keys, iso_week("date").alias("week_of_year"), F.year("date").alias("year"), valued("vhi").alias("vhi"))
    earlier = Window.partitionBy(*keys, "week_of_year").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    weeks = days.withColumn("_q", F.percentile("vhi", [0.1, 0.9]).over(earlier)).groupBy(*keys, "week_of_year", "year").agg(
        F.avg("vhi").alias("vhi"), F.first("_q").alias("_q"))
    judged = weeks.select(*keys, "year", "vhi", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p90")).withColumn("alert", band_alert())
    return judged.groupBy(*keys, "year").agg(
        F.count_if(F.col("vhi").isNotNull() & F.col("p10").isNotNull()).alias("n_weeks"),
        F.count_if(F.col("alert") == "below_p10").alias("n_below"),
        F.count_if(F.col("alert") == "above_p90").alias("n_above"),
    ).withColumn("below_share", F.col("n_below") / F.nullif("n_weeks", F.lit(0)))


def alert_replay(scan: DataFrame, year: int) -> DataFrame:
    """Weekly alerts of ``year`` as they stood when each week closed, beside those of today.

    ``scan``: ``coded_scan`` rows of one data type up to the end of ``year``, with
    ``published_at``. A row counts for the first alert if it was published before its
    week closed in ``year``; this holds for the rows of earlier years too, which
    form the band. Both states come from the same two aggregates.
    """
    closes = F.array(*(F.lit(close).cast("timestamp") for close in week_closes(year)))
    known = F.col("published_at") < F.get(closes, iso_week("day") - 1)
    days = gated(scan).groupBy("region", "day").agg(
        F.avg(F.when(known, F.col("vhi_mean"))).alias("first"), F.avg("vhi_mean").alias("final"))
    now, past = in_year("day", year), before_year("day", year)
    states = [column for state in ("first", "final") for column in (
        F.avg(F.when(now, valued(state))).alias(f"vhi_{state}"),
        F.percentile(F.when(past, valued(state)), [0.1, 0.9]).alias(f"_{state}"))]
    weeks = days.groupBy("region", iso_week("day").alias("week_of_year")).agg(F.count_if(now).alias("_days"), *states)
    bands = {f"{state}_{name}": F.col(f"_{state}")[k] for state in ("first", "final") for k, name in enumerate(("p10", "p90"))}
    alerts = weeks.where("_days > 0").withColumns(bands).withColumns(
        {f"alert_{state}": band_alert(f"vhi_{state}", f"{state}_p10", f"{state}_p90") for state in ("first", "final")})
    return alerts.select("region", "week_of_year", "vhi_first", "alert_first", "vhi_final", "alert_final",
                         (~F.col("alert_first").eqNullSafe(F.col("alert_final"))).alias("changed"))


def drought_extent(timeline: DataFrame) -> DataFrame:
    """How widespread drought is in each week of each year: regions in the two driest
    classes by their weekly mean, their share, and the last earlier year in which as
    large a share was dry in that week."""
    rank = class_rank(F.round(F.avg(valued("vhi")), 6)).alias("class_rank")
    weeks = timeline.groupBy("data_type", "region", F.year("date").alias("year"), iso_week("date").alias("week_of_year")).agg(rank)
    extent = weeks.where(F.col("class_rank").isNotNull()).groupBy("data_type", "year", "week_of_year").agg(
        F.count("*").alias("n_regions"), F.count_if(F.col("class_rank") <= 2).alias("n_dry"),
        F.count_if(F.col("class_rank") == 1).alias("n_severe")).withColumn("dry_share", F.col("n_dry") / F.col("n_regions"))
    earlier = Window.partitionBy("data_type", "week_of_year").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = F.collect_list(F.struct("year", "dry_share")).over(earlier)
    return extent.withColumn("_years", years).select(
        "*", F.array_max(F.filter("_years", lambda y: y["dry_share"] >= F.col("dry_share"))["year"]).alias("last_as_dry_year")).drop("_years")
