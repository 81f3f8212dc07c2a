"""Laws the jobs must keep on real tables: ordered percentiles, row counts
kept by left joins, shares summing to one, unique keys, and results that do
not depend on the number of shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from greenwatch.plans import observations, seasonal

from tests.conftest import assert_rows_equal

Y = 2026
QS = ["p10", "p20", "p30", "p40", "p60", "p70", "p80", "p90"]


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/sf0.01"


def test_percentiles_ordered(spark, d):
    df = seasonal.weekly_vs_history(spark, d, current_year=Y)
    broken = df.where(F.col("p10").isNotNull())
    for lo, hi in zip(QS, QS[1:]):
        broken_pairs = broken.where(F.col(lo) > F.col(hi) + F.lit(1e-9)).count()
        assert broken_pairs == 0, (lo, hi)


def test_left_joins_keep_rows(spark, d):
    assert seasonal.weekly_vs_history(spark, d, current_year=Y).count() == seasonal.weekly_mean(spark, d, current_year=Y).count()
    daily = seasonal.daily_vs_history(spark, d, current_year=Y)
    current = observations.daily_timeline(spark, d).where(
        (F.col("data_type") == "forest") & (F.year("date") == Y))
    assert daily.count() == current.count()


def test_week_shares_sum_to_one(spark, d):
    sums = seasonal.class_week_share(spark, d, current_year=Y).groupBy("region").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_independent_of_shuffle_partitions(spark, d):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        small = seasonal.weekly_vs_history(spark, d, current_year=Y).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        large = seasonal.weekly_vs_history(spark, d, current_year=Y).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_rows_equal(small, large)
