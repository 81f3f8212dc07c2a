import datetime as dt
import os
import tempfile

import pytest

from greenwatch.operators.timeline import mirror_timeline
from greenwatch.sources.observations import MissingColumnError, read_mirror

UTC = dt.timezone.utc


def test_mirror_folders_are_scanned_per_type(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/parquet_files"
    rows = "REGION_NR bigint, date timestamp, vhi_mean double, availability_percentage double"
    t = dt.datetime(2024, 5, 1, 12, tzinfo=UTC)
    spark.createDataFrame([(1, t, 10.0, 90.0), (1, t, 30.0, 90.0)], rows).coalesce(1).write.parquet(f"{root}/forest/a")
    spark.createDataFrame([(1, t, 50.0, 90.0)], rows).coalesce(1).write.parquet(f"{root}/vegetation/b")
    spark.createDataFrame([(1, t, 99.0, 90.0)], rows).coalesce(1).write.parquet(f"{root}/unrouted")
    for folder in ("forest/a", "vegetation/b"):
        name = [f for f in os.listdir(f"{root}/{folder}") if f.endswith(".parquet")][0]
        os.rename(f"{root}/{folder}/{name}", f"{root}/{folder.split('/')[0]}/x_{folder[-1]}.parquet")
    mirror = read_mirror(spark, root)
    assert sorted(r["file_name"] for r in mirror.select("file_name").distinct().collect()) == ["x_a.parquet", "x_b.parquet"]
    got = {r["data_type"]: r["vhi"] for r in mirror_timeline(mirror).collect()}
    assert got == {"forest": 20.0, "vegetation": 50.0}


def test_one_mirror_file_without_a_column_is_an_error(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([(1, dt.datetime(2024, 5, 1, tzinfo=UTC), 10.0, 90.0)],
                                 "REGION_NR bigint, date timestamp, vhi_mean double, availability_percentage double")
    for folder in ("forest", "vegetation"):
        rows.write.parquet(f"{root}/{folder}")
    assert read_mirror(spark, root).count() == 2
    rows.drop("availability_percentage").write.mode("append").parquet(f"{root}/forest")
    with pytest.raises(MissingColumnError, match="availability_percentage"):
        read_mirror(spark, root)
