import datetime as dt
import math


from greenwatch.operators.observations import coded_scan, observation_scan, quality_gate
from greenwatch.operators.timeline import (
    added_sums, daily_sums, daily_timeline, rolling_mean, timeline_coverage_gaps, timeline_of_sums)
from greenwatch.sources.observations import OBSERVATION_SCHEMA

from tests.conftest import assert_rows_equal

UTC = dt.timezone.utc


def obs(spark, rows):
    """Observation rows, made up for the test, from (region, 'YYYY-MM-DD', vhi, availability[, file_name]) tuples."""
    full = []
    for r in rows:
        region, day, vhi, avail = r[:4]
        name = r[4] if len(r) > 4 else "vhi_forest_x.parquet"
        y, m, d = map(int, day.split("-"))
        ts = dt.datetime(y, m, d, tzinfo=UTC)
        full.append((region, ts, vhi, avail, name, ts + dt.timedelta(days=3)))
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def test_daily_timeline_golden(spark):
    rows = [
        (31, "2023-03-01", 20.0, 100.0),
        (31, "2024-03-01", 30.0, 90.0),
        (31, "2024-03-01", 50.0, 41.0),
        (31, "2024-03-01", 99.0, 40.0),
        (32, "2024-03-01", None, 80.0),
        (32, "2024-03-02", 70.0, None),
    ]
    out = daily_timeline(observation_scan(obs(spark, rows))).select("region", "date", "day_of_year", "vhi")
    assert_rows_equal(out.collect(), [
        (31, dt.date(2023, 3, 1), 60, 20.0),
        (31, dt.date(2024, 3, 1), 61, 40.0),
        (32, dt.date(2024, 3, 1), 61, None),
    ])


def test_time_of_day_and_nan(spark):
    base = dt.datetime(2024, 5, 1, tzinfo=UTC)
    rows = [
        (5, base, 10.0, 90.0, "a_FOREST.parquet", base),
        (5, base + dt.timedelta(hours=23, minutes=59), 30.0, 90.0, "b_forest.parquet", base),
        (6, base, float("nan"), 90.0, "a_forest.parquet", base),
        (6, base, 3.0, 90.0, "a_forest.parquet", base),
        (7, base, 3.0, 90.0, "vhi_vegetation_forest.parquet", base),
        (8, base, 3.0, 90.0, "combined.parquet", base),
    ]
    out = daily_timeline(observation_scan(spark.createDataFrame(rows, OBSERVATION_SCHEMA))).collect()
    got = {(r["data_type"], r["region"]): r["vhi"] for r in out}
    assert got[("forest", 5)] == 20.0
    assert math.isnan(got[("forest", 6)])
    assert ("forest", 7) in got and all(k[1] != 8 for k in got)


def test_repeated_rows_count_each_time(spark):
    rows = [(1, "2024-01-02", 10.0, 50.0)] * 2 + [(1, "2024-01-02", 40.0, 50.0)]
    out = daily_timeline(observation_scan(obs(spark, rows))).collect()
    assert out[0]["vhi"] == 20.0


def test_quality_gate_counts(spark):
    rows = [(1, "2024-01-02", 10.0, 40.0), (1, "2024-01-03", 10.0, None), (1, "2024-01-04", 10.0, 40.5)]
    r = quality_gate(observation_scan(obs(spark, rows))).collect()[0]
    assert (r["n_rows"], r["n_passed"], r["n_at_threshold"], r["n_null_availability"]) == (3, 1, 1, 1)


def test_rolling_window_uses_calendar_days(spark):
    rows = [(1, "2024-01-01", 10.0, 90.0), (1, "2024-01-07", 20.0, 90.0), (1, "2024-01-08", float("nan"), 90.0),
            (1, "2024-01-09", 60.0, 90.0)]
    out = {r["date"].day: r for r in rolling_mean(daily_timeline(observation_scan(obs(spark, rows)))).collect()}
    assert out[7]["n_in_window"] == 2 and out[7]["vhi_7d"] == 15.0
    assert out[8]["n_in_window"] == 1 and out[8]["vhi_7d"] == 20.0
    assert out[9]["n_in_window"] == 2 and out[9]["vhi_7d"] == 40.0


def test_coverage_gaps(spark):
    rows = [(1, "2024-01-01", 1.0, 90.0), (1, "2024-01-02", None, 90.0), (1, "2024-01-06", 1.0, 90.0)]
    gaps = timeline_coverage_gaps(daily_timeline(observation_scan(obs(spark, rows)))).collect()
    assert [(g["gap_start"], g["gap_end"], g["gap_days"]) for g in gaps] == [
        (dt.date(2024, 1, 3), dt.date(2024, 1, 5), 3)]


def test_merge_equals_rebuild(spark):
    old = [(1, "2024-01-01", 10.0, 90.0), (1, "2024-01-02", 20.0, 90.0), (2, "2024-01-01", 5.0, 90.0)]
    new = [(1, "2024-01-02", 40.0, 90.0), (3, "2024-01-05", 7.0, 90.0), (2, "2024-01-01", 99.0, 10.0)]
    nothing = [(4, "2024-01-05", None, 90.0)]
    sums = added_sums(daily_sums(coded_scan(obs(spark, old))), daily_sums(coded_scan(obs(spark, new + nothing))))
    got = {(r["region"], r["date"].day): r["vhi"] for r in timeline_of_sums(sums).collect()}
    assert got == {(1, 1): 10.0, (1, 2): 30.0, (2, 1): 5.0, (3, 5): 7.0, (4, 5): None}
