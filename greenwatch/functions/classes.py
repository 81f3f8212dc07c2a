"""Health classes of the index and their chart legend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Class thresholds of the vegetation health index: a value on a threshold
# takes the upper class.
THRESHOLDS = (20.0, 40.0, 60.0, 80.0)

# The five classes, lowest first, with their chart colours.
CLASS_LEGEND = (
    ("Severe stress", 1, "#7f0000"),
    ("Poor / dry", 2, "#d7301f"),
    ("Near-normal", 3, "#fdae61"),
    ("Good", 4, "#66bd63"),
    ("Very healthy", 5, "#1a9850"),
)

CLASS_NAMES = tuple(name for name, _, _ in CLASS_LEGEND)

LEGEND_SCHEMA = T.StructType(
    [
        T.StructField("vhi_class", T.StringType(), False),
        T.StructField("class_rank", T.IntegerType(), False),
        T.StructField("colour", T.StringType(), False),
    ]
)


def _valued(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v)


def class_rank(v: Column | str, thresholds=THRESHOLDS) -> Column:
    """Rank 1-5 of the class holding ``v``; NULL for NULL or NaN."""
    v = F.col(v) if isinstance(v, str) else v
    expr = F.lit(len(thresholds) + 1)
    for rank in range(len(thresholds), 0, -1):
        expr = F.when(v < F.lit(thresholds[rank - 1]), F.lit(rank)).otherwise(expr)
    return F.when(_valued(v), expr).cast("int")


def class_name(v: Column | str, thresholds=THRESHOLDS) -> Column:
    """Name of the class holding ``v``; NULL for NULL or NaN."""
    v = F.col(v) if isinstance(v, str) else v
    expr = F.lit(CLASS_NAMES[len(thresholds)])
    for rank in range(len(thresholds), 0, -1):
        expr = F.when(v < F.lit(thresholds[rank - 1]), F.lit(CLASS_NAMES[rank - 1])).otherwise(expr)
    return F.when(_valued(v), expr)


def colour_of_rank(rank: Column) -> Column:
    pairs = []
    for _, r, colour in CLASS_LEGEND:
        pairs += [F.lit(r), F.lit(colour)]
    return F.element_at(F.create_map(*pairs), rank)


def legend(spark: SparkSession) -> DataFrame:
    """The five-row class legend: class, rank and colour, in rank order."""
    return spark.createDataFrame(list(CLASS_LEGEND), LEGEND_SCHEMA)


def rank_of_class(name: Column | str) -> Column:
    """Rank of a class name column, via a literal map."""
    name = F.col(name) if isinstance(name, str) else name
    pairs = []
    for n, r, _ in CLASS_LEGEND:
        pairs += [F.lit(n), F.lit(r)]
    return F.element_at(F.create_map(*pairs), name)
