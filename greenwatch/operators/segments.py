"""Season window, percentile bands and the classified weekly line.

Consecutive observed weeks of a region form line segments; each segment is
cut where it crosses a class threshold and every piece is classed by its
midpoint. Pairs come from ``lead`` over a window per series (at most 53 rows
each); the cut is one array expression per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenwatch.functions.classes import THRESHOLDS, class_name, colour_of_rank, rank_of_class
from greenwatch.functions.segments import crossings, pieces

KEYS = ("region",)
FIRST_WEEK = 20
LAST_WEEK = 30

# Nested chart bands, outermost first: name, lower and upper percentile column.
BANDS = (
    ("10-90", "p10", "p90"),
    ("20-80", "p20", "p80"),
    ("30-70", "p30", "p70"),
    ("40-60", "p40", "p60"),
)


def season_window(comparison: DataFrame, first_week: int = FIRST_WEEK, last_week: int = LAST_WEEK) -> DataFrame:
    """Weekly comparison rows of the growing season, weeks inclusive."""
    return comparison.where(F.col("week_of_year").between(first_week, last_week))


def season_bands(window: DataFrame, keys: Sequence[str] = KEYS, bands=BANDS) -> DataFrame:
    """One row per week and band with its bounds; NULL bounds without history."""
    rows = F.array(*[
        F.struct(F.lit(name).alias("band"), F.lit(rank).alias("band_rank"),
                 F.col(lo).alias("lower"), F.col(hi).alias("upper"))
        for rank, (name, lo, hi) in enumerate(bands, start=1)
    ])
    return window.select(*keys, "week_of_year", "vhi", F.inline(rows)).select(
        *keys, "week_of_year", "band", "band_rank", "lower", "upper", "vhi"
    )


def weekly_pairs(comparison: DataFrame, keys: Sequence[str] = KEYS,
                 first_week: int = FIRST_WEEK, last_week: int = LAST_WEEK) -> DataFrame:
    """Each week with the series' next present week (gaps are bridged), then
    the season filter; a pair reaching outside the window is dropped whole."""
    w = Window.partitionBy(*keys).orderBy("week_of_year")
    paired = comparison.select(
        *keys,
        "week_of_year",
        F.lead("week_of_year").over(w).alias("week_of_year_end"),
        "vhi",
        F.lead("vhi").over(w).alias("vhi_end"),
    )
    return paired.where(
        F.col("week_of_year_end").isNotNull()
        & F.col("vhi").isNotNull()
        & F.col("vhi_end").isNotNull()
        & (F.col("week_of_year") >= first_week)
        & (F.col("week_of_year_end") <= last_week)
    )


def _ends():
    return (
        F.col("week_of_year").cast("double"),
        F.col("vhi"),
        F.col("week_of_year_end").cast("double"),
        F.col("vhi_end"),
    )


def threshold_crossings(pairs: DataFrame, keys: Sequence[str] = KEYS, thresholds=THRESHOLDS) -> DataFrame:
    """Where each pair's line crosses a threshold, by linear interpolation."""
    x0, y0, x1, y1 = _ends()
    exploded = pairs.select(*keys, "week_of_year", "vhi", "vhi_end",
                            F.explode(crossings(x0, y0, x1, y1, thresholds)).alias("c"))
    direction = F.when(F.col("vhi_end") > F.col("vhi"), F.lit("up")).otherwise(F.lit("down"))
    return exploded.select(
        *keys,
        "week_of_year",
        F.col("c.y").alias("threshold"),
        F.col("c.x").alias("crossing_week"),
        direction.alias("direction"),
    )


def classified_segments(pairs: DataFrame, keys: Sequence[str] = KEYS, thresholds=THRESHOLDS) -> DataFrame:
    """Pieces of every pair between consecutive breakpoints, classed by midpoint."""
    x0, y0, x1, y1 = _ends()
    cut = pairs.select(*keys, F.inline(pieces(x0, y0, x1, y1, thresholds)))
    mid = (F.col("vhi") + F.col("vhi_end")) / 2
    return cut.select(*keys, "week_of_year", "week_of_year_end", "vhi", "vhi_end",
                      class_name(mid, thresholds).alias("vhi_class"))


def segment_legend(segments: DataFrame) -> DataFrame:
    """Class order and colour of every piece, looked up from the fixed legend
    (a literal map, so no join is needed)."""
    rank = rank_of_class("vhi_class")
    return segments.select("*", rank.alias("class_rank"), colour_of_rank(rank).alias("colour"))
