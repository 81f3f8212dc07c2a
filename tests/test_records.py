"""Change lists, replays, audits and the mirror store on small tables worked out by hand."""

import datetime as dt

import pytest

from greenwatch.functions.calendar import week_closes
from greenwatch.operators import alerts as al
from greenwatch.operators import timeline as tl
from greenwatch.operators.observations import coded_scan
from greenwatch.plans.mirror_store import load_mirror_store, read_mirror_store, refresh_mirror_store
from greenwatch.sinks.tables import latest_commit
from greenwatch.sources.observations import OBSERVATION_SCHEMA

NAN = float("nan")


def at(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def observations(spark, rows):
    """Rows of (day, value, publication), with a region, availability and file name if given."""
    full = [(r[3] if len(r) > 3 else 1, r[0], r[1], r[4] if len(r) > 4 else 80.0, r[5] if len(r) > 5 else "a_forest.parquet", r[2])
            for r in rows]
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def test_timeline_changes(spark):
    early, cutoff, late = at(2026, 6, 20), at(2026, 7, 1), at(2026, 7, 1)
    rows = [(at(2026, 6, 1), 50.0, early), (at(2026, 6, 1), 70.0, late),
            (at(2026, 6, 2), None, early), (at(2026, 6, 2), None, late),
            (at(2026, 6, 3), NAN, early), (at(2026, 6, 3), 40.0, late),
            (at(2026, 6, 4), 30.0, late),
            (at(2026, 6, 5), 50.0, early), (at(2026, 6, 5), 50.0, late),
            (at(2026, 6, 6), None, early), (at(2026, 6, 6), 20.0, late),
            (at(2026, 6, 7), 20.0, late, 1, 40.0)]
    changes = tl.timeline_changes(coded_scan(observations(spark, rows), "published_at"), cutoff)
    assert sorted((r["date"].day, r["change"], r["vhi_before"], r["vhi_after"]) for r in changes.collect()) == [
        (1, "changed", 50.0, 60.0), (4, "added", None, 30.0), (6, "changed", None, 20.0)]


def test_weeks_close_on_the_monday_after_their_last_day():
    assert week_closes(2026)[52] == at(2027, 1, 4)
    assert week_closes(2025)[0] == at(2026, 1, 5)  # the end of December lies in week 1
    assert week_closes(2025)[52] is None


def test_alert_replay_knows_only_what_was_published(spark):
    rows = [(at(2025, 6, 3), 50.0, at(2025, 6, 4)), (at(2025, 6, 4), 60.0, at(2025, 6, 5)),
            (at(2026, 6, 2), 40.0, at(2026, 6, 3)), (at(2026, 6, 2), 66.0, at(2026, 6, 8)),
            (at(2026, 6, 9), 10.0, at(2026, 6, 20))]
    replay = al.alert_replay(coded_scan(observations(spark, rows), "published_at"), 2026)
    assert sorted(tuple(r)[1:] for r in replay.collect()) == [
        (23, 40.0, "below_p10", 53.0, None, True), (24, None, None, 10.0, None, False)]


def test_each_year_is_judged_by_the_years_before(spark):
    days = [(dt.date(2024, 6, 4), 50.0), (dt.date(2024, 6, 5), 60.0), (dt.date(2025, 6, 3), 40.0), (dt.date(2026, 6, 2), 45.0),
            (dt.date(2026, 6, 9), NAN)]
    timeline = spark.createDataFrame([("forest", 1, *d) for d in days], "data_type string, region bigint, date date, vhi double")
    assert sorted(tuple(r)[2:] for r in al.alert_record_by_year(timeline).collect()) == [
        (2024, 0, 0, 0, None), (2025, 1, 1, 0, 1.0), (2026, 1, 0, 0, 0.0)]


def test_region_bulletin_counts_dry_weeks_on_end(spark):
    weeks = [(1, 1, 10.0), (1, 2, 10.0), (1, 4, 25.0), (1, 5, 15.0), (1, 6, None), (2, 1, 10.0), (2, 2, 30.0), (3, 1, None)]
    weekly = spark.createDataFrame([("forest", r, w, v, 20.0, 30.0, 90.0) for r, w, v in weeks],
                                   "data_type string, region bigint, week_of_year int, vhi double, p10 double, p20 double, p90 double")
    tiles = spark.createDataFrame([(1, "Alpha Vale")], "code bigint, name string")
    found = sorted((r["region"], r["label"], r["latest_week"], r["alert"], r["dry_weeks"]) for r in al.region_bulletin(weekly, tiles).collect())
    assert found == [(1, "Alpha Vale", 5, "below_p10", 2), (2, "", 2, None, 0)]


def test_mirror_store_replaces_rewritten_files_once(spark, scratch):
    root, early, late = f"{scratch}/store", at(2026, 1, 2), at(2026, 7, 2)
    kept = [(at(2026, 1, 1), 1.0, early, 1, 80.0, "k_forest.parquet")] * 2
    old = [(at(2026, 1, 1), 2.0, early, 1, 80.0, "r_forest.parquet")]
    new = [(at(2026, 7, 1), 3.0, late, 1, 80.0, "r_forest.parquet"), (at(2026, 7, 1), 4.0, late, 1, 80.0, "n_vegetation.parquet"),
           (at(2026, 7, 1), 5.0, late, 1, 80.0, "untyped.parquet")]
    load_mirror_store(observations(spark, kept + old), root)
    refresh_mirror_store(observations(spark, kept + old + new), root)
    version = latest_commit(spark, root, "mirror_store")["number"]
    refresh_mirror_store(observations(spark, kept + old + new), root)
    assert latest_commit(spark, root, "mirror_store")["number"] == version
    assert sorted(r["vhi_mean"] for r in read_mirror_store(spark, root).collect()) == pytest.approx([1, 1, 2, 3, 4])
