import datetime as dt

import pytest
from pyspark.sql import functions as F

from greenwatch.operators import seasonal as se
from greenwatch.operators import segments as sg
from greenwatch.operators import alerts as al
from greenwatch.operators import classes as cl

from tests.conftest import assert_rows_equal

TIMELINE = "data_type string, region bigint, date date, vhi double"


def timeline(spark, rows, region=1):
    """Timeline rows, made up for the test, from ('YYYY-MM-DD', vhi) pairs."""
    df = spark.createDataFrame([("forest", region, dt.date.fromisoformat(d), v) for d, v in rows], TIMELINE)
    return df.withColumn("day_of_year", F.dayofyear("date"))


def test_daily_comparison_golden(spark):
    t = timeline(spark, [("2022-03-02", 10.0), ("2023-03-02", 30.0), ("2024-03-01", 25.0)])
    out = se.daily_vs_history(se.current_slice(t, 2024), se.daily_baseline(se.history_slice(t, 2024))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["vhi"], round(r["p10"], 6), round(r["p90"], 6)) == (25.0, 12.0, 28.0)


@pytest.fixture(scope="module")
def weekly_case(spark):
    rows = [
        ("2020-05-18", 10.0), ("2021-05-24", 20.0), ("2022-05-23", 40.0), ("2023-05-22", 80.0), ("2023-05-23", None),
        ("2024-05-13", 5.0), ("2024-05-14", 15.0), ("2024-05-20", 50.0), ("2024-06-10", 90.0), ("2024-07-29", 30.0),
        ("2025-05-19", 99.0),
    ]
    t = timeline(spark, rows)
    weekly = se.weekly_mean(se.current_slice(t, 2024))
    base = se.weekly_baseline(se.history_slice(t, 2024))
    return se.weekly_vs_history(weekly, base)


def test_weekly_comparison_golden(weekly_case):
    rows = {r["week_of_year"]: r for r in weekly_case.collect()}
    assert {w: r["vhi"] for w, r in rows.items()} == {20: 10.0, 21: 50.0, 24: 90.0, 31: 30.0}
    p = [round(rows[21][c], 6) for c in ("p10", "p20", "p30", "p40", "p60", "p70", "p80", "p90")]
    assert p == [13, 16, 19, 24, 36, 44, 56, 68]
    assert rows[20]["p10"] is None and rows[31]["p90"] is None


def test_pairs_and_segments_golden(weekly_case):
    pairs = sg.weekly_pairs(weekly_case)
    assert sorted((r["week_of_year"], r["week_of_year_end"]) for r in pairs.collect()) == [(20, 21), (21, 24)]
    segs = sg.classified_segments(pairs).select("week_of_year", "week_of_year_end", "vhi", "vhi_end", "vhi_class")
    assert_rows_equal(segs.collect(), [
        (20.0, 20.25, 10.0, 20.0, "Severe stress"),
        (20.25, 20.75, 20.0, 40.0, "Poor / dry"),
        (20.75, 21.0, 40.0, 50.0, "Near-normal"),
        (21.0, 21.75, 50.0, 60.0, "Near-normal"),
        (21.75, 23.25, 60.0, 80.0, "Good"),
        (23.25, 24.0, 80.0, 90.0, "Very healthy"),
    ])


def test_bands_nested(weekly_case):
    bands = sg.season_bands(sg.season_window(weekly_case)).where("week_of_year = 21").orderBy("band_rank").collect()
    assert [b["band"] for b in bands] == ["10-90", "20-80", "30-70", "40-60"]
    for outer, inner in zip(bands, bands[1:]):
        assert outer["lower"] <= inner["lower"] <= inner["upper"] <= outer["upper"]


def pairs_df(spark, rows):
    return spark.createDataFrame([(1, 20, 21, a, b) for a, b in rows],
                                 "region bigint, week_of_year int, week_of_year_end int, vhi double, vhi_end double")


def test_split_edges(spark):
    segs = sg.classified_segments(pairs_df(spark, [(90.0, 30.0)])).orderBy("week_of_year").collect()
    assert [round(s["week_of_year_end"], 6) for s in segs[:-1]] == [20.166667, 20.5, 20.833333]
    assert len(segs) == 4
    one = sg.classified_segments(pairs_df(spark, [(40.0, 40.0)])).collect()
    assert [s["vhi_class"] for s in one] == ["Near-normal"]
    touch = sg.classified_segments(pairs_df(spark, [(20.0, 40.0)])).collect()
    assert [s["vhi_class"] for s in touch] == ["Poor / dry"]
    five = sg.classified_segments(pairs_df(spark, [(10.0, 90.0)])).orderBy("week_of_year").collect()
    assert [s["vhi_class"] for s in five] == ["Severe stress", "Poor / dry", "Near-normal", "Good", "Very healthy"]


def test_missing_endpoint_gives_no_pair(spark):
    cmp = spark.createDataFrame([(1, 20, None), (1, 21, 50.0), (1, 22, 60.0)], "region bigint, week_of_year int, vhi double")
    pairs = sg.weekly_pairs(cmp).collect()
    assert [(p["week_of_year"], p["week_of_year_end"]) for p in pairs] == [(21, 22)]


def test_crossings_direction(spark):
    rows = sg.threshold_crossings(pairs_df(spark, [(90.0, 30.0)])).orderBy("crossing_week").collect()
    assert [(r["threshold"], r["direction"]) for r in rows] == [(80.0, "down"), (60.0, "down"), (40.0, "down")]


def test_drought_spells_and_gap_fill(spark):
    cmp = spark.createDataFrame(
        [(1, 10, 5.0, 20.0), (1, 11, 6.0, 20.0), (1, 12, 30.0, 20.0), (1, 13, 1.0, 20.0), (1, 15, 2.0, 20.0),
         (1, 16, float("nan"), 20.0)],
        "region bigint, week_of_year int, vhi double, p20 double")
    spells = sorted((r["start_week"], r["end_week"], r["n_weeks"], r["min_vhi"]) for r in al.drought_spells(cmp).collect())
    assert spells == [(10, 11, 2, 5.0), (13, 13, 1, 1.0), (15, 15, 1, 2.0)]
    weekly = spark.createDataFrame([(1, 10, 10.0), (1, 12, None), (1, 14, 30.0)], "region bigint, week_of_year int, vhi double")
    filled = sorted((r["week_of_year"], r["vhi"], r["filled"]) for r in al.weekly_gap_interpolation(weekly).collect())
    assert filled == [(10, 10.0, False), (11, 15.0, True), (12, 20.0, True), (13, 25.0, True), (14, 30.0, False)]


def test_percentile_rank_and_zscore(spark):
    t = timeline(spark, [("2022-05-23", 10.0), ("2022-05-24", 20.0), ("2022-05-25", 20.0), ("2022-05-26", 40.0),
                         ("2024-05-20", 20.0)])
    weekly = se.weekly_mean(se.current_slice(t, 2024))
    history = se.history_slice(t, 2024)
    r = se.weekly_percentile_rank(weekly, history).collect()[0]
    assert (r["n_history"], r["pct_rank"]) == (4, 0.5)
    z = se.anomaly_zscore(weekly, history).collect()[0]
    assert z["hist_mean"] == 22.5 and abs(z["z"] - (20.0 - 22.5) / z["hist_std"]) < 1e-12


def test_class_shares(spark):
    segs = spark.createDataFrame([(1, 20.0, 21.0, "Good"), (1, 21.0, 24.0, "Poor / dry")],
                                 "region bigint, week_of_year double, week_of_year_end double, vhi_class string")
    rows = {r["vhi_class"]: r for r in cl.class_week_share(segs).collect()}
    assert len(rows) == 5 and rows["Good"]["weeks"] == 1.0 and rows["Severe stress"]["weeks"] == 0.0
    assert abs(sum(r["share"] for r in rows.values()) - 1.0) < 1e-12
