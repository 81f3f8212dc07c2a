"""Reports over one small observation table, with results worked out by hand."""

import datetime as dt
import math

import pytest

from greenwatch.plans import observations as ob
from greenwatch.plans import seasonal as se
from greenwatch.sources.observations import OBSERVATION_SCHEMA

NAN = float("nan")
FOREST, AGAIN, PLANTS, OTHER = "a_forest.parquet", "b_FOREST.parquet", "a_vegetation.parquet", "other.parquet"


def day(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


# Made up: region, day, value, availability, file. Rows are published the day after, unless a day is given.
ROWS = [
    (1, day(2024, 6, 3), 30.0, 80.0, FOREST),
    (1, day(2025, 6, 3), 40.0, 80.0, FOREST),
    (1, day(2026, 6, 1), 10.0, 80.0, FOREST),
    (1, day(2026, 6, 2), 30.0, 80.0, FOREST),
    (1, day(2026, 6, 2), 30.0, 80.0, FOREST),
    (1, day(2026, 6, 2), 60.0, 80.0, AGAIN, day(2026, 7, 20)),
    (1, day(2026, 6, 8), 70.0, 80.0, FOREST),
    (1, day(2026, 6, 9), NAN, 80.0, FOREST),
    (1, day(2026, 6, 10), 50.0, 40.0, FOREST),
    (1, day(2026, 6, 11), 101.0, 30.0, FOREST),
    (1, day(2026, 6, 2), 25.0, 80.0, PLANTS),
    (2, day(2026, 6, 2), 50.0, None, PLANTS),
    (2, day(2026, 6, 3), 50.0, 120.0, PLANTS),
    (1, day(2026, 6, 2), 50.0, 80.0, OTHER),
]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    rows = [(r[0], r[1], *r[2:5], r[5] if len(r) > 5 else r[1] + dt.timedelta(days=1)) for r in ROWS]
    spark.createDataFrame(rows, OBSERVATION_SCHEMA).write.parquet(f"{scratch}/reports/observations.parquet")
    return f"{scratch}/reports"


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_rows_set_aside(spark, folder):
    assert rows_of(ob.observation_quarantine(spark, folder), "reason", "REGION_NR", "file_name") == [
        ("availability_out_of_range", 2, PLANTS), ("missing_availability", 2, PLANTS), ("missing_vhi", 1, FOREST),
        ("no_data_type", 1, OTHER), ("vhi_out_of_range", 1, FOREST)]


def test_repeated_revised_and_late_rows(spark, folder):
    assert rows_of(ob.duplicate_observations(spark, folder), "REGION_NR", "vhi_mean", "copies") == [(1, 30.0, 2)]
    assert rows_of(ob.revised_observations(spark, folder), "data_type", "region", "day", "n_files", "n_rows", "min_vhi", "max_vhi") == [
        ("forest", 1, dt.date(2026, 6, 2), 2, 3, 30.0, 60.0)]
    assert rows_of(ob.late_arrivals(spark, folder), "file_name", "n_rows", "n_late", "max_delay_days") == [
        (FOREST, 9, 0, 1), (PLANTS, 3, 0, 1), (AGAIN, 1, 1, 48), (OTHER, 1, 0, 1)]


def test_monthly_availability(spark, folder):
    found = ob.availability_profile(spark, folder).where("year = 2026")
    assert rows_of(found, "data_type", "region", "month", "n_rows", "n_passed", "pass_share", "mean_availability") == [
        ("forest", 1, 6, 8, 6, 0.75, 68.75), ("vegetation", 1, 6, 1, 1, 1.0, 80.0), ("vegetation", 2, 6, 2, 1, 0.5, 120.0)]


def test_years_of_a_timeline(spark, folder):
    this_year = "year = 2026 AND data_type = 'forest'"
    assert rows_of(ob.region_year_summary(spark, folder).where(this_year), "region", "n_days", "n_valued", "mean_vhi", "min_vhi", "max_vhi") == [
        (1, 4, 3, 40.0, 10.0, 70.0)]
    assert rows_of(ob.seasonal_peak_week(spark, folder), "data_type", "region", "year", "peak_week", "peak_vhi", "n_weeks") == [
        ("forest", 1, 2024, 23, 30.0, 1), ("forest", 1, 2025, 23, 40.0, 1), ("forest", 1, 2026, 24, 70.0, 2),
        ("vegetation", 1, 2026, 23, 25.0, 1), ("vegetation", 2, 2026, 23, 50.0, 1)]
    assert rows_of(ob.forest_vs_vegetation_gap(spark, folder), "region", "date", "forest_vhi", "vegetation_vhi", "diff") == [
        (1, dt.date(2026, 6, 2), 40.0, 25.0, 15.0)]
    keys = ob.calendar_keys(spark, folder).where("date = DATE'2026-06-02' AND data_type = 'forest'").first()
    assert (keys["year"], keys["day_of_year"], keys["week_of_year"]) == (2026, 153, 23)


def test_weeks_against_earlier_years(spark, folder):
    assert rows_of(se.history_depth(spark, folder, current_year=2026), "region", "week_of_year", "n_values", "n_years", "first_year", "last_year") == [
        (1, 23, 2, 2, 2024, 2025)]
    assert rows_of(se.year_over_year_weekly(spark, folder, current_year=2026), "region", "week_of_year", "vhi", "vhi_last_year", "change") == [
        (1, 23, 25.0, 40.0, -15.0), (1, 24, 70.0, None, None)]
    everything = rows_of(se.weekly_vs_history_all_types(spark, folder, current_year=2026), "data_type", "region", "week_of_year", "vhi", "p10")
    assert everything == [("forest", 1, 23, 25.0, 31.0), ("forest", 1, 24, 70.0, None), ("vegetation", 1, 23, 25.0, None),
                          ("vegetation", 2, 23, 50.0, None)]
    assert rows_of(se.below_baseline_alerts(spark, folder, current_year=2026), "data_type", "region", "week_of_year", "vhi", "p10", "p90", "alert") == [
        ("forest", 1, 23, 25.0, 31.0, 39.0, "below_p10")]


def test_classes_of_days_and_weeks(spark, folder):
    days = {r["date"].day: r["vhi_class"] for r in se.daily_classes(spark, folder, current_year=2026).collect()}
    assert days[9] is None and len({days[n] for n in (1, 2, 8)}) == 3
    shares = rows_of(se.daily_class_share(spark, folder, current_year=2026), "vhi_class", "n_days", "share")
    assert [s[0] for s in shares] == sorted(days[n] for n in (1, 2, 8))
    assert all(n == 1 and math.isclose(share, 1 / 3) for _, n, share in shares)
    (moved,) = se.class_transitions(spark, folder, current_year=2026).collect()
    assert moved["n_pairs"] == 1 and moved["to_class"] == days[8] and moved["from_class"] not in days.values()
