import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from greenwatch.plans import inputs, outputs
from greenwatch.sinks.tables import folders_in_use, latest_commit, publish, publish_partitions, read_published

from tests.conftest import assert_rows_equal


def test_publish_replaces_whole_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish(spark.range(5).toDF("x"), root, "t")
    publish(spark.range(2).toDF("x"), root, "t")
    assert sorted(r["x"] for r in read_published(spark, root, "t").collect()) == [0, 1]
    assert latest_commit(spark, root, "missing") is None


def test_timeline_tables_and_csv_round_trip(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    d = f"{data_root}/sf0.001"
    first = outputs.timeline_table_replace(spark, d, out_root=root).collect()
    again = outputs.timeline_table_replace(spark, d, out_root=root).collect()
    assert_rows_equal(first, again)
    stored = outputs.read_timeline_table(spark, root, "forest")
    assert stored.columns == ["region", "date", "day_of_year", "vhi"]
    csv = outputs.timeline_csv_export(spark, d, out_root=root)
    assert_rows_equal(csv.collect(), first)
    commit = latest_commit(spark, root, "vhi_timeline_forest.csv")
    lines = []
    for row in spark.read.text(commit["path"]).collect():
        lines.append(row["value"])
    header = [ln for ln in lines if ln.startswith("region")]
    assert header and header[0] == "region,date,day_of_year,vhi"


def test_csv_parts_are_globally_ordered(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    outputs.timeline_csv_export(spark, f"{data_root}/sf0.001", out_root=root)
    commit = latest_commit(spark, root, "vhi_timeline_vegetation.csv")
    rows = (spark.read.option("header", True).csv(commit["path"])
            .withColumn("f", F.input_file_name()).collect())
    by_file = {}
    for r in rows:
        by_file.setdefault(r["f"], []).append((int(r["region"]), r["date"]))
    ordered = [k for f in sorted(by_file) for k in by_file[f]]
    assert ordered == sorted(ordered)


def test_incremental_merge_equals_rebuild(spark, data_root):
    from greenwatch.plans import observations

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    d = f"{data_root}/sf0.001"
    cutoff = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    merged = outputs.incremental_timeline_merge(spark, d, cutoff, out_root=root)
    rebuilt = observations.daily_timeline(spark, d).collect()
    assert_rows_equal(merged.collect(), rebuilt)
    before = latest_commit(spark, root, outputs.MERGED)
    outputs.merge_new_observations(inputs.observations(spark, d), root)
    assert latest_commit(spark, root, outputs.MERGED) == before


def test_lost_data_is_an_error_and_an_empty_table_is_not(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([("a", 1)], "kind string, v bigint")
    publish_partitions(rows, root, "both", "kind", {"a": "t_a", "b": "t_b"})
    assert read_published(spark, root, "t_b", schema="v bigint").count() == 0
    assert folders_in_use(spark, root, "t_b") == [] and len(folders_in_use(spark, root, "t_a")) == 1
    os.rename(folders_in_use(spark, root, "t_a")[0].removeprefix("file:"), f"{root}/elsewhere")
    with pytest.raises(AnalysisException):
        read_published(spark, root, "t_a", schema="v bigint").count()


def test_upsert_rewrites_only_touched_partitions(spark):
    from pyspark.sql import functions as F

    from greenwatch.sinks.tables import latest_commit, publish_by_partition, upsert_by_partition

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([(1, 2024, 1.0), (2, 2024, 2.0), (3, 2025, 3.0)], "k bigint, year int, v double")
    part = F.col("year")
    publish_by_partition(rows, root, "t", part)
    before = dict(latest_commit(spark, root, "t")["parts"])
    changed = spark.createDataFrame([(2, 2024, 20.0), (4, 2024, 4.0)], "k bigint, year int, v double")
    upsert_by_partition(changed, root, "t", ["k"], part)
    after = dict(latest_commit(spark, root, "t")["parts"])
    assert after["2025"] == before["2025"] and after["2024"] != before["2024"]
    got = sorted(tuple(r) for r in read_published(spark, root, "t", schema=rows.schema).collect())
    assert got == [(1, 2024, 1.0), (2, 2024, 20.0), (3, 2025, 3.0), (4, 2024, 4.0)]
