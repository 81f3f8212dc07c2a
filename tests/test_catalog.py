import datetime as dt
import json

PQ = "application/vnd.apache.parquet"
UTC = dt.timezone.utc


def item(item_id, assets, when="2026-02-01T00:00:00Z", collection="eo.vhi.regions.v1"):
    body = {"id": item_id, "collection": collection, "properties": {"datetime": when}}
    if assets is not None:
        body["assets"] = assets
    return body


def asset(name, media=PQ):
    # Made-up asset host for the test.
    return {"type": media, "href": f"https://assets.test/x/{name}"}


def test_iso_instants(spark):
    from pyspark.sql import functions as F

    values = ["2026-01-01T00:00:00Z", "2026-01-01T00:00:00.5Z", "2026-01-01T02:00:00+02:00",
              "2026-01-01T00:00:00", "2026-01-01", "not a date", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    from greenwatch.functions.calendar import iso_instant

    got = [r["t"] for r in df.select(iso_instant(F.col("v")).alias("t")).collect()]
    midnight = dt.datetime(2026, 1, 1, tzinfo=UTC)
    assert [g.replace(tzinfo=UTC) if g else None for g in got] == [
        midnight, midnight + dt.timedelta(milliseconds=500), midnight, midnight, midnight, None, None]
