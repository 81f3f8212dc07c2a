"""Streams fed file by file from a landing folder, in publication or fetch
order, must end equal to the batch jobs; a restart from the checkpoint must
neither lose nor double-count rows."""

import os
import tempfile

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from greenwatch.plans import expected_sql as sql, observations
from greenwatch.streaming import alerts, timeline

from tests.conftest import assert_rows_equal


def land(df, folder, order_col, n_files, start=0):
    """Split ``df`` by ``order_col`` into ``n_files`` Parquet files that arrive in that order."""
    bounded = df.withColumn("_bucket", F.ntile(n_files).over(Window.orderBy(order_col)))
    for i, part in enumerate(range(1, n_files + 1)):
        path = f"{folder}/tmp_{start + i:03d}"
        bounded.where(F.col("_bucket") == part).drop("_bucket").coalesce(1).write.parquet(path)
        name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        target = f"{folder}/part_{start + i:03d}.parquet"
        os.rename(f"{path}/{name}", target)
        os.utime(target, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def test_daily_timeline_stream_with_restart(spark, data_root):
    d = f"{data_root}/sf0.001"
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(landing)
    obs = spark.read.parquet(f"{d}/observations.parquet")
    first = obs.where(F.col("published_at") < F.lit("2022-01-01").cast("timestamp"))
    second = obs.where(F.col("published_at") >= F.lit("2022-01-01").cast("timestamp"))
    land(first, landing, "published_at", 3)
    timeline.start_daily_timeline(spark, landing, "part_*.parquet", out, ck)
    land(second, landing, "published_at", 3, start=3)
    got = timeline.start_daily_timeline(spark, landing, "part_*.parquet", out, ck)
    assert_rows_equal(got.collect(), observations.daily_timeline(spark, d).collect())


def halves(df, column):
    """Rows up to the middle of ``column``'s range, and the later ones."""
    middle = df.agg(F.timestamp_micros(((F.min(F.unix_micros(column)) + F.max(F.unix_micros(column))) / 2).cast("long"))).first()[0]
    return df.where(F.col(column) <= F.lit(middle)), df.where(F.col(column) > F.lit(middle))


def test_streams_take_tables_stored_as_folders(spark, data_root):
    d, scratch = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{d}/observations.parquet").repartition(3).write.parquet(f"{scratch}/observations.parquet")
    assert_rows_equal(timeline.streaming_daily_timeline(spark, scratch).collect(), observations.daily_timeline(spark, d).collect())


def test_weekly_alerts_stream_with_restart(spark, data_root):
    d = f"{data_root}/sf0.01"
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    first, second = halves(spark.read.parquet(f"{d}/observations.parquet"), "published_at")
    for start, part in ((0, first), (2, second)):
        land(part, landing, "published_at", 2, start=start)
        got = alerts.start_weekly_alerts(spark, landing, 2026, "part_*.parquet", out_root=f"{scratch}/out",
                                         checkpoint=f"{scratch}/ck")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW observations AS SELECT * FROM read_parquet('{d}/observations.parquet')")
    assert_rows_equal(got.collect(), con.execute(sql.STREAMING_WEEKLY_ALERTS.format(current_year=2026)).fetchall())
