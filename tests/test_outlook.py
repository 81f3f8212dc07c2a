"""The forecast and the dry risk: signals by hand, and accuracy on years that the models have not seen."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from greenwatch.operators import outlook as ou
from greenwatch.plans import inputs

TIMELINE = "region long, date date, vhi double"


def test_signals_know_only_earlier_weeks(spark):
    nan = float("nan")
    rows = [(dt.date(2024, 6, 3), 40.0), (dt.date(2024, 6, 5), 50.0), (dt.date(2025, 6, 2), 30.0), (dt.date(2025, 6, 9), nan),
            (dt.date(2025, 6, 16), 60.0)]
    weekly = ou.weekly_series(spark.createDataFrame([(1, *r) for r in rows], TIMELINE))
    found = ou.with_signals(weekly).orderBy("week").collect()
    assert [(r.week, r.vhi, r.normal, r.last_off, r.month_off, r.dry) for r in found] == [
        (dt.date(2024, 6, 3), 45.0, None, 0.0, 0.0, None),
        (dt.date(2025, 6, 2), 30.0, 45.0, 0.0, 0.0, None),
        (dt.date(2025, 6, 16), 60.0, 37.5, 0.0, -15.0, None),
        (dt.date(2025, 6, 23), None, 45.0, 22.5, 3.75, None)]


def test_dry_months(spark):
    mondays = [dt.date(year, 6, day) for year, first in ((2024, 3), (2025, 2)) for day in range(first, first + 22, 7)]
    rows = [(region, day, 50.0 if day.year == 2024 else value) for region, value in ((1, 40.0), (2, 60.0)) for day in mondays]
    found = ou.with_signals(ou.weekly_series(spark.createDataFrame(rows, TIMELINE))).where("dry IS NOT NULL").collect()
    assert sorted((r.region, r.week, r.dry) for r in found) == [(1, mondays[4], True), (2, mondays[4], False)]


def test_models_are_optional(spark):
    signals = ou.with_signals(ou.weekly_series(spark.createDataFrame([], TIMELINE)))
    assert ou.fit_forecast(signals) is None and ou.fit_dry_risk(signals) is None
    assert ou.forecast(signals, None).count() == ou.dry_risk(signals, None).count() == 0


@pytest.fixture(scope="module")
def split(spark, data_root):
    """Weeks before 2025 to learn from, and the later ones."""
    weekly = ou.weekly_series(inputs.timeline_through(spark, f"{data_root}/sf0.01", "forest", 2026)).cache()
    return ou.with_signals(weekly.where("week < DATE'2024-12-25'")), ou.with_signals(weekly).where("week >= DATE'2025-01-01'")


def test_forecast_beats_the_normal_and_the_last_week(split):
    past, later = split
    found = ou.forecast(later, ou.fit_forecast(past)).join(later.select("region", "week", "vhi", "last_off"), ["region", "week"])
    error = found.agg(*(F.avg(F.abs(F.col("vhi") - guess)) for guess in (
        F.col("vhi_forecast"), F.col("vhi_normal"), F.col("vhi_normal") + F.col("last_off")))).first()
    assert error[0] < 0.95 * min(error[1:])


def test_dry_risk_ranks_unseen_weeks(split):
    past, later = split
    told = later.where("dry IS NOT NULL").select("region", "week", F.col("dry").cast("double").alias("label"))
    found = ou.dry_risk(later, ou.fit_dry_risk(past)).join(told, ["region", "week"])
    assert BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(found) > 0.8
