"""Regions that behave alike: groups by the shape of the seasonal curve.

A region's curve is its mean index in each ISO week over all its years, as deviations
from the region's own mean and in units of its own spread. Regions of different
level thus fall into one group if they green up and dry out in the same weeks.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenwatch.functions.calendar import iso_week
from greenwatch.operators.common import valued

WEEKS = 52  # the rare week 53 counts with week 52
NEAR = 3  # weeks before and after one that smooth it
GROUPS = 4


def seasonal_curves(timeline: DataFrame) -> DataFrame:
    """(region, curve): 52 weekly values per region with mean 0 and spread 1.

    Every year has the same weight in a week, however many days it has. A week without
    values lies on the line between its neighbours, across the turn of the year;
    then each week becomes the mean of the seven around it, as clouds leave some regions
    with a few days only. A flat curve is 0 throughout; regions without any value are left out.
    """
    week = F.least(iso_week("date"), F.lit(WEEKS)).alias("week")
    yearly = timeline.groupBy("region", week, F.year("date").alias("year")).agg(F.avg(valued("vhi")).alias("vhi"))
    weekly = yearly.groupBy("region", "week").agg(F.avg("vhi").alias("vhi")).where("vhi IS NOT NULL")
    # Each known week fills the weeks up to the next one; the last goes on to the first of the next round.
    known = Window.partitionBy("region").orderBy("week")
    first = F.min_by(F.struct((F.col("week") + WEEKS).alias("week"), "vhi"), "week").over(Window.partitionBy("region"))
    after = F.coalesce(F.lead(F.struct("week", "vhi")).over(known), first)
    spans = weekly.select("region", "week", "vhi", after.alias("after"))
    step = (F.col("after.vhi") - F.col("vhi")) / (F.col("after.week") - F.col("week"))
    filled = spans.select("region", "week", "vhi", step.alias("step"), F.explode(
        F.sequence(F.lit(0), F.col("after.week") - F.col("week") - 1)).alias("n"))
    full = filled.select("region", (F.pmod(F.col("week") + F.col("n") - 1, F.lit(WEEKS)) + 1).alias("week"),
                         (F.col("vhi") + F.col("step") * F.col("n")).alias("vhi"))
    # Each week's value also counts for the weeks around it.
    smooth = full.select("region", F.explode(F.transform(F.sequence(F.lit(-NEAR), F.lit(NEAR)), lambda n: F.pmod(
        F.col("week") + n - 1, F.lit(WEEKS)) + 1)).alias("week"), "vhi").groupBy("region", "week").agg(F.avg("vhi").alias("vhi"))
    values = smooth.groupBy("region").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("week", "vhi"))), lambda x: x["vhi"]).alias("values"),
        F.avg("vhi").alias("mean"), F.stddev_pop("vhi").alias("spread"))
    return values.select("region", F.transform("values", lambda x: F.when(
        F.col("spread") > 1e-9, (x - F.col("mean")) / F.col("spread")).otherwise(0.0)).alias("curve"))


def profile_groups(curves: DataFrame, groups: int = GROUPS, seed: int = 1) -> DataFrame:
    """(region, profile, regions, peak_week, low_week, distance) for each region of ``curves``.

    profile numbers the groups from 1 by the number of their regions, the largest first;
    peak_week and low_week are those of the group's mean curve, and distance tells how
    far the region's curve lies from it: 0 if equal. There are at most as many
    groups as different curves. An empty table gives an empty result.
    """
    rows = curves.orderBy("region").select("region", "curve", array_to_vector("curve").alias("features"))
    different = curves.select("curve").distinct().limit(groups).count()
    if different < 2:  # k-means needs two groups at least
        found = rows.withColumn("group", F.lit(0))
    else:
        found = KMeans(k=different, seed=seed, predictionCol="group").fit(rows).transform(rows)
    weeks = found.select("group", F.posexplode("curve").alias("at", "value")).groupBy("group", "at").agg(
        F.avg("value").alias("value"), F.count("*").alias("regions"))
    centres = weeks.groupBy("group").agg(
        F.max("regions").alias("regions"), F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]).alias("centre"),
        (F.max_by("at", F.struct("value", -F.col("at"))) + 1).alias("peak_week"), (F.min_by("at", F.struct("value", "at")) + 1).alias("low_week"))
    ranked = centres.withColumn("profile", F.row_number().over(Window.orderBy(F.desc("regions"), "peak_week", "low_week", "group")))
    squares = F.zip_with("curve", "centre", lambda a, b: (a - b) * (a - b))
    return found.join(ranked, "group").select(
        "region", "profile", "regions", "peak_week", "low_week",
        F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x) / WEEKS).alias("distance"))
