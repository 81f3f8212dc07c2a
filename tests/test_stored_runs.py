"""Overlapping runs on stored tables, jobs that start from them, and checks of files."""

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from greenwatch.operators import seasonal as se
from greenwatch.plans import inputs, mirror_store, observations, outputs, seasonal
from greenwatch.sinks.tables import TableMerge, folders_in_use, latest_commit, publish, read_published, unused_folders
from greenwatch.sources.files import MissingColumnError

from tests.conftest import assert_rows_equal

UTC = dt.timezone.utc
SCHEMA = "k bigint, year int, v bigint"


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def added(stored, new):
    return stored.unionByName(new).groupBy("k", "year").agg(F.sum("v").alias("v"))


def test_overlapping_merges_keep_the_rows_of_both(spark, root):
    first, second = (spark.createDataFrame(rows, SCHEMA) for rows in ([(1, 2024, 1), (2, 2025, 5)], [(1, 2024, 10), (3, 2026, 7)]))
    merges = [TableMerge(rows, root, "t", F.col("year"), added, batch=name) for rows, name in ((first, "a"), (second, "b"))]
    assert merges[1].commit() and merges[0].commit() and merges[0].commit()
    wanted = [(1, 2024, 11), (2, 2025, 5), (3, 2026, 7)]
    assert sorted(map(tuple, read_published(spark, root, "t", schema=SCHEMA).collect())) == wanted
    assert TableMerge(first, root, "t", F.col("year"), added, batch="a").commit()  # that batch is in already
    assert latest_commit(spark, root, "t")["number"] == 2
    late = TableMerge(first, root, "t", F.col("year"), added)
    TableMerge(second, root, "t", F.col("year"), added).commit()
    assert not late.commit(repeat=False)


def test_replacements_at_the_same_time_take_different_numbers(spark, root):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: publish(spark.range(n + 1).toDF("x"), root, "t"), range(6)))
    assert latest_commit(spark, root, "t")["number"] == 6
    unused = unused_folders(spark, root, "t")
    assert len(unused) == 5 and not set(unused) & set(folders_in_use(spark, root, "t"))


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_batches_may_end_in_any_order(spark, data_root, root, order):
    obs = inputs.observations(spark, f"{data_root}/sf0.001")
    late = F.col("published_at") >= F.lit(dt.datetime(2025, 1, 1, tzinfo=UTC))
    runs = [outputs.merge_batch(obs.where(part), root, name) for part, name in ((late, "late"), (~late, "early"))]
    for n in (*order, *order):
        runs[n].commit()
    assert_rows_equal(outputs.read_merged_timeline(spark, root).collect(), observations.daily_timeline(spark, f"{data_root}/sf0.001").collect())


def test_seasonal_jobs_start_from_the_stored_timeline(spark, data_root, root):
    folder = f"{data_root}/sf0.001"
    outputs.timeline_table_replace(spark, folder, out_root=root)
    jobs = (seasonal.weekly_vs_history, seasonal.daily_vs_history, seasonal.year_over_year_weekly, seasonal.history_depth,
            seasonal.weekly_vs_history_all_types, seasonal.anomaly_zscore, seasonal.classified_segments)
    wanted = [job(spark, folder, current_year=2026).collect() for job in jobs]
    spark.conf.set(inputs.TIMELINE_CONF, root)
    try:
        for job, rows in zip(jobs, wanted):
            assert_rows_equal(job(spark, "/no/such/folder", current_year=2026).collect(), rows)
    finally:
        spark.conf.unset(inputs.TIMELINE_CONF)


def test_year_rollover_is_within_its_bounds(spark, data_root, root):
    folder = f"{data_root}/sf0.01"
    found = outputs.baseline_year_rollover(spark, folder, current_year=2027, out_root=root)
    before = latest_commit(spark, root, outputs.SKETCHES)["parts"]
    outputs.store_sketches(inputs.current_timeline(spark, folder, None, 2026), root)
    after = latest_commit(spark, root, outputs.SKETCHES)["parts"]
    assert {year for year in after if after[year] != before[year]} == {"2026"}
    exact = {}
    for r in inputs.history_timeline(spark, folder, None, 2027).select("data_type", "region", F.weekofyear("date").alias("w"), "vhi").collect():
        exact.setdefault((r.data_type, r.region, r.w), []).extend([r.vhi] * (r.vhi is not None and r.vhi == r.vhi))
    rows = found.collect()
    assert {(r.data_type, r.region, r.week_of_year) for r in rows} == set(exact) and len(rows) == len(exact)
    for r in rows:
        values = sorted(exact[r.data_type, r.region, r.week_of_year])
        n = len(values)
        assert r.n_values == n
        for q in se.WEEKLY_QUANTILES:
            got = r[f"p{round(100 * q)}"]
            if not n:
                assert got is None
                continue
            low, high = int(q * (n - 1) - 0.01 * n // 1), -int(-(q * (n - 1) + 0.01 * n) // 1)
            assert values[max(low, 0)] - 1e-9 <= got <= values[min(high, n - 1)] + 1e-9


def test_season_ranking_by_hand(spark):
    day = dt.date(2024, 5, 13)  # Monday of week 20
    rows = [("forest", 1, day, 134, 10.0), ("forest", 1, day + dt.timedelta(1), 135, 30.0), ("forest", 1, day + dt.timedelta(7), 141, 50.0),
            ("forest", 1, dt.date(2023, 5, 15), 135, 35.0), ("forest", 1, dt.date(2022, 5, 16), 136, 36.0), ("forest", 1, dt.date(2022, 12, 1), 335, 0.0),
            ("forest", 1, dt.date(2021, 6, 1), 152, float("nan"))]
    timeline = spark.createDataFrame(rows, "data_type string, region bigint, date date, day_of_year int, vhi double")
    assert sorted(map(tuple, se.season_ranking(timeline).select("year", "n_weeks", "season_vhi", "dry_rank", "n_years").collect())) == [
        (2022, 1, 36.0, 3, 3), (2023, 1, 35.0, 1, 3), (2024, 2, 35.0, 1, 3)]


def test_files_are_checked_one_by_one(spark, root):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 5, 1, tzinfo=UTC), 10.0, 90.0, "a_forest", dt.datetime(2024, 5, 2, tzinfo=UTC))],
                                 "REGION_NR bigint, date timestamp, vhi_mean double, availability_percentage double, file_name string, published_at timestamp")
    for name, part in (("a b%20ü", rows.unionAll(rows)), ("c", rows.drop("vhi_mean"))):
        part.coalesce(1).write.parquet(f"{root}/files/name={name}")
    with open(f"{root}/files/broken.parquet", "wb") as file:
        file.write(b"PAR1 not a whole file")
    found = {r.path.split("/")[-2]: (r.problem, r.missing_column, r.n_rows) for r in mirror_store.mirror_file_check(
        spark, f"{root}/files/*", out_root=root).collect()}
    assert set(found.values()) == {(None, None, 2), ("missing_column", "vhi_mean", 1), ("unreadable", None, None)}
    table = f"{root}/observations.parquet"
    rows.write.parquet(table)
    rows.drop("published_at").write.mode("append").parquet(table)
    with pytest.raises(MissingColumnError, match="published_at"):
        observations.observation_scan(spark, root)
