"""Health classes over days, weeks and segment pieces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenwatch.functions.classes import CLASS_LEGEND, class_name, class_rank

KEYS = ("region",)


def daily_classes(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The class and rank of every day; NULL or NaN gives NULL."""
    return daily.select(*keys, "date", "vhi", class_name("vhi").alias("vhi_class"),
                        class_rank("vhi").alias("class_rank"))


def daily_class_share(classes: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Days and share of days per class for each series (classed days only)."""
    counts = classes.where(F.col("vhi_class").isNotNull()).groupBy(*keys, "vhi_class").agg(
        F.count(F.lit(1)).alias("n_days")
    )
    total = F.sum("n_days").over(Window.partitionBy(*keys))
    return counts.select(*keys, "vhi_class", "n_days", (F.col("n_days") / total).alias("share"))


def class_week_share(segments: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Weeks the season line spends in each of the five classes, and the share.

    One aggregation per series with one conditional sum per class, then the
    five sums are unpacked into rows; classes without pieces get 0.
    """
    length = F.col("week_of_year_end") - F.col("week_of_year")
    sums = [F.coalesce(F.sum(F.when(F.col("vhi_class") == name, length)), F.lit(0.0)).alias(f"_w{rank}")
            for name, rank, _ in CLASS_LEGEND]
    per_series = segments.groupBy(*keys).agg(*sums, F.sum(length).alias("_total"))
    rows = F.array(*[
        F.struct(F.lit(name).alias("vhi_class"), F.lit(rank).alias("class_rank"), F.col(f"_w{rank}").alias("weeks"))
        for name, rank, _ in CLASS_LEGEND
    ])
    unpacked = per_series.select(*keys, "_total", F.inline(rows))
    share = F.when(F.col("_total") > 0, F.col("weeks") / F.col("_total"))
    return unpacked.select(*keys, "vhi_class", "class_rank", "weeks", share.alias("share"))


def class_transitions(weekly: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Counts of moves from each week's class to the next present week's class."""
    w = Window.partitionBy(*keys).orderBy("week_of_year")
    paired = weekly.select("vhi", F.lead("vhi").over(w).alias("next_vhi"))
    kept = paired.where(F.col("vhi").isNotNull() & F.col("next_vhi").isNotNull())
    return kept.groupBy(class_name("vhi").alias("from_class"), class_name("next_vhi").alias("to_class")).agg(
        F.count(F.lit(1)).alias("n_pairs")
    )
