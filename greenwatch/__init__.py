"""greenwatch: seasonal monitoring of keyed daily index series on Spark.

The library turns a catalog of landed asset pages into a mirror plan, reduces
quality-gated observation rows to daily timelines, compares the current year
with exact historical percentiles per day of year and ISO week, cuts the weekly
curve into classified pieces at class thresholds, and writes chart-ready tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and plan partial aggregation before each shuffle.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
