"""Array expressions that cut a line segment at class thresholds.

A segment runs from (x0, y0) to (x1, y1). The thresholds lying strictly
between y0 and y1 are crossed; each crossing sits at the x where the straight
line reaches the threshold. Taking consecutive points along the line
gives the pieces, each inside one class. All of it
is higher-order array functions, so it runs in the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from greenwatch.functions.classes import THRESHOLDS


def crossed_thresholds(y0: Column, y1: Column, thresholds=THRESHOLDS) -> Column:
    """Thresholds strictly between y0 and y1; touching one is no crossing."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    low, high = F.least(y0, y1), F.greatest(y0, y1)
    return F.filter(ts, lambda t: (t > low) & (t < high))


def crossing_x(x0: Column, y0: Column, x1: Column, y1: Column, t: Column) -> Column:
    """Inverse linear interpolation: the x at which the line reaches ``t``."""
    return x0 + (t - y0) / (y1 - y0) * (x1 - x0)


def crossings(x0: Column, y0: Column, x1: Column, y1: Column, thresholds=THRESHOLDS) -> Column:
    """array<struct<x, y>> of crossings; empty for flat lines, so no division by zero."""
    return F.transform(
        crossed_thresholds(y0, y1, thresholds),
        lambda t: F.struct(crossing_x(x0, y0, x1, y1, t).alias("x"), t.alias("y")),
    )


def breakpoints(x0: Column, y0: Column, x1: Column, y1: Column, thresholds=THRESHOLDS) -> Column:
    """Endpoints and crossings along the line. They are ordered by y, upwards or
    downwards as the line goes: where two lie a hair apart, rounding may give them
    one x, but their y never meet."""
    ends = F.array(F.struct(x0.alias("x"), y0.alias("y")), F.struct(x1.alias("x"), y1.alias("y")))
    inner = crossings(x0, y0, x1, y1, thresholds)  # in ascending order of the thresholds
    return F.concat(F.slice(ends, 1, 1), F.when(y0 <= y1, inner).otherwise(F.reverse(inner)), F.slice(ends, 2, 1))


def pieces(x0: Column, y0: Column, x1: Column, y1: Column, thresholds=THRESHOLDS) -> Column:
    """array<struct<week_of_year, week_of_year_end, vhi, vhi_end>>: consecutive breakpoints."""
    pts = breakpoints(x0, y0, x1, y1, thresholds)
    n = F.size(pts) - 1
    return F.zip_with(
        F.slice(pts, F.lit(1), n),
        F.slice(pts, F.lit(2), n),
        lambda a, b: F.struct(
            a["x"].alias("week_of_year"),
            b["x"].alias("week_of_year_end"),
            a["y"].alias("vhi"),
            b["y"].alias("vhi_end"),
        ),
    )
