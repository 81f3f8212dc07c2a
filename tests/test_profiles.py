"""Groups of regions by their seasonal curves: curves by hand, and groups that the test plants."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from greenwatch.operators import profiles

TIMELINE = "region long, date date, vhi double"


def week_start(year, week):
    return dt.date.fromisocalendar(year, week, 1)


def test_curve_fills_missing_weeks_and_weighs_years_alike(spark):
    rows = [(1, week_start(2023, 10), 40.0), (1, week_start(2023, 10) + dt.timedelta(1), 60.0), (1, week_start(2024, 10), 10.0),
            (1, week_start(2023, 14), 50.0), (1, week_start(2024, 20), float("nan")), (2, week_start(2024, 5), 7.0), (3, week_start(2024, 5), None)]
    found = {r.region: r.curve for r in profiles.seasonal_curves(spark.createDataFrame(rows, TIMELINE)).collect()}
    assert set(found) == {1, 2} and found[2] == [0.0] * 52
    values = [30 + 20 * (w - 10) / 4 if 10 <= w <= 14 else 50 - 20 * ((w - 14) % 52) / 48 for w in range(1, 53)]
    values = [sum(values[(w + n) % 52] for n in range(-3, 4)) / 7 for w in range(52)]
    mean = sum(values) / 52
    spread = math.sqrt(sum((v - mean) ** 2 for v in values) / 52)
    assert found[1] == pytest.approx([(v - mean) / spread for v in values])


def test_regions_with_one_season_form_a_group(spark):
    """Made-up regions: 12 peak in week 20 and 6 in week 35, at very different levels."""
    def value(region, week):
        peak = 20 if region < 12 else 35
        return 10 + 3 * region + (1 + region % 4) * math.cos(2 * math.pi * (week - peak) / 52) + 0.05 * math.sin(region * week)

    rows = [(region, week_start(year, week), value(region, week)) for region in range(18) for year in (2022, 2023) for week in range(1, 53)]
    curves = profiles.seasonal_curves(spark.createDataFrame(rows, TIMELINE))
    found = profiles.profile_groups(curves, 2).collect()
    assert sorted((r.region, r.profile, r.regions) for r in found) == [(n, 1, 12) if n < 12 else (n, 2, 6) for n in range(18)]
    assert all(abs(r.peak_week - (20, 35)[r.profile - 1]) <= 1 and r.distance < 0.2 for r in found)


def test_few_or_no_regions(spark):
    none = spark.createDataFrame([], TIMELINE)
    assert profiles.profile_groups(profiles.seasonal_curves(none)).count() == 0
    same = spark.range(3).select("id", F.lit(dt.date(2024, 5, 6)), F.col("id") * 10.0).toDF("region", "date", "vhi")
    assert [(r.profile, r.regions, r.distance) for r in profiles.profile_groups(profiles.seasonal_curves(same)).collect()] == [(1, 3, 0.0)] * 3
