"""What the coming weeks may bring: a forecast of the next weekly mean, and the risk of a dry month.

Both learn from earlier years how far a region's last weeks carry over into the
next ones. A week is described by what was known on its Monday: the mean of the
same week in earlier years, and by how much the weeks before it lay off theirs. Weeks
run from Monday to Sunday across the turn of the year, so the series has no seam.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenwatch.functions.calendar import iso_week
from greenwatch.operators.common import valued

MONTH = 4  # weeks
DRY = 0.2  # weeks below this quantile of their own past count as dry
SIGNALS = ("normal", "last_off", "month_off")


def weekly_series(timeline: DataFrame) -> DataFrame:
    """(region, week, vhi): the mean of each week with a value, by its Monday, and
    one more row without a value for the week after the region's last."""
    weeks = timeline.groupBy("region", F.trunc("date", "week").alias("week")).agg(
        F.avg(valued("vhi")).alias("vhi")).where("vhi IS NOT NULL")
    after = weeks.groupBy("region").agg(F.date_add(F.max("week"), 7).alias("week"))
    return weeks.unionByName(after.withColumn("vhi", F.lit(None).cast("double")))


def with_signals(weekly: DataFrame) -> DataFrame:
    """``weekly`` with what was known before each week, and whether a dry month began.

    normal is the mean of the same ISO week in earlier years, or else of all weeks of
    the region before; last_off and month_off say how far the last week and the last
    four lay off their normals, 0 if they are missing. dry is whether the four weeks
    from this one on lie below the dry quantile of their own past on average; NULL
    unless all four have values and a past.
    """
    series = weekly.withColumn("week_of_year", iso_week("week")).withColumn("number", F.floor(F.unix_date("week") / 7))
    earlier = Window.partitionBy("region", "week_of_year").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("region").orderBy("number")

    def weeks(first: int, last: int):
        return so_far.rangeBetween(first, last)

    known = series.select("*", F.avg("vhi").over(earlier).alias("same_week"), F.percentile("vhi", F.lit(DRY)).over(earlier).alias("low"))
    known = known.withColumn("normal", F.coalesce("same_week", F.avg("vhi").over(so_far.rowsBetween(Window.unboundedPreceding, -1))))
    off, below = F.col("vhi") - F.col("normal"), F.col("vhi") - F.col("low")
    return known.select(
        "region", "week", "week_of_year", "vhi", "normal",
        F.coalesce(F.avg(off).over(weeks(-1, -1)), F.lit(0.0)).alias("last_off"),
        F.coalesce(F.avg(off).over(weeks(-MONTH, -1)), F.lit(0.0)).alias("month_off"),
        F.when(F.count(below).over(weeks(0, MONTH - 1)) == MONTH, F.avg(below).over(weeks(0, MONTH - 1)) < 0).alias("dry"))


def _vectors(signals: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(SIGNALS), outputCol="signals").transform(signals.where("normal IS NOT NULL"))


def fit_forecast(signals: DataFrame) -> Model | None:
    """Learns the next week's mean from rows with a value; None without any."""
    rows = _vectors(signals.where("vhi IS NOT NULL"))
    return None if rows.isEmpty() else LinearRegression(featuresCol="signals", labelCol="vhi").fit(rows)


def forecast(signals: DataFrame, model: Model | None) -> DataFrame:
    """(region, week, week_of_year, vhi_forecast, vhi_normal), the forecast kept within
    0 to 100. Without a model it is the normal; rows without a normal are left out."""
    rows = _vectors(signals)
    rows = rows.withColumn("prediction", F.col("normal")) if model is None else model.transform(rows)
    return rows.select("region", "week", "week_of_year", F.greatest(F.lit(0.0), F.least(F.lit(100.0), "prediction")).alias("vhi_forecast"),
                       F.col("normal").alias("vhi_normal"))


def fit_dry_risk(signals: DataFrame) -> Model | None:
    """Learns the chance of a dry month from rows that tell whether one began; None without any."""
    rows = _vectors(signals.where("dry IS NOT NULL").withColumn("label", F.col("dry").cast("double")))
    return None if rows.isEmpty() else LogisticRegression(featuresCol="signals").fit(rows)


def dry_risk(signals: DataFrame, model: Model | None) -> DataFrame:
    """(region, week, week_of_year, risk): the chance, 0 to 1, that a dry month begins
    with the week. Without a model it is the share of dry weeks by definition."""
    rows = _vectors(signals)
    risk = F.lit(DRY) if model is None else vector_to_array("probability")[1]
    return (rows if model is None else model.transform(rows)).select("region", "week", "week_of_year", risk.alias("risk"))
