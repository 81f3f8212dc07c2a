import tempfile

import pytest

from greenwatch.sources.observations import MissingColumnError, OBSERVATION_SCHEMA, read_observations


def test_missing_column_fails(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/obs"
    spark.createDataFrame([(1, 2.0)], "REGION_NR bigint, vhi_mean double").write.parquet(path)
    with pytest.raises(MissingColumnError, match="date"):
        read_observations(spark, path)


def test_types_cast_once_at_scan(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/obs"
    spark.createDataFrame(
        [(7, "2024-05-01 10:00:00", 3, 50.0, "a_forest.parquet", "2024-05-02 00:00:00")],
        "REGION_NR int, date string, vhi_mean int, availability_percentage float, file_name string, published_at string",
    ).write.parquet(path)
    df = read_observations(spark, path)
    assert df.schema == OBSERVATION_SCHEMA
    assert df.collect()[0]["vhi_mean"] == 3.0


def test_zone_less_instants_read_as_utc_in_any_session_zone(spark):
    import datetime as dt

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/obs"
    spark.createDataFrame(
        [(1, dt.date(2024, 3, 1), 1.0, 50.0, "a_forest.parquet", "2024-03-02 23:30:00"),
         (2, dt.date(2024, 3, 1), 1.0, 50.0, "a_forest.parquet", "2024-03-02T23:30:00+02:00")],
        "REGION_NR bigint, date date, vhi_mean double, availability_percentage double, file_name string, published_at string",
    ).write.parquet(path)
    from pyspark.sql import functions as F

    from greenwatch.functions.calendar import utc_day

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
        rows = read_observations(spark, path).select(
            "REGION_NR", utc_day("date").alias("day"), F.unix_micros("published_at").alias("p")).orderBy("REGION_NR").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["day"] for r in rows] == [dt.date(2024, 3, 1), dt.date(2024, 3, 1)]
    utc = dt.datetime(2024, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    assert rows[0]["p"] == int(utc.timestamp() * 1_000_000)
    assert rows[1]["p"] == int((utc - dt.timedelta(hours=2)).timestamp() * 1_000_000)
