"""Weekly below/above-band alerts kept current from a stream of observations.

A current-year row is late, and ignored, when it is published more than
``grace_days`` after the close of its ISO week (the Monday 00:00 UTC after the
week); earlier years' rows always count, since they only feed the baseline.
The state store keeps one daily aggregate per (region, day) with the latest
publication instant seen; each batch upserts the changed days and recomputes
only the weeks they touch. A week counts as closed once the stream has seen a row published
``grace_days`` after its close; the stored alert table marks that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenwatch.functions.calendar import MICROS_PER_DAY, day_of_year, iso_week_end, year_start
from greenwatch.functions.text import code_of
from greenwatch.operators import seasonal as se
from greenwatch.operators.alerts import band_alert
from greenwatch.operators.observations import passes_gate, typed_rows_with_published
from greenwatch.plans.inputs import resolve_year
from greenwatch.sinks.tables import publish, read_published
from greenwatch.sources.observations import OBSERVATION_SCHEMA
from greenwatch.streaming.common import file_stream, merge_batches, read_or_none, stream_locations, table_pattern, upsert

GRACE_DAYS = 14
TIMELINE = "streaming_alert_timeline"
ALERTS = "streaming_weekly_alerts"
ALERT_COLUMNS = ["region", "week_of_year", "vhi", "p10", "p90", "alert"]


def close_micros(day: Column, grace_days: int = GRACE_DAYS) -> Column:
    """Epoch microseconds of the week's close plus the grace period."""
    return (F.unix_date(iso_week_end(day)).cast("long") + F.lit(grace_days)) * F.lit(MICROS_PER_DAY)


def on_time(rows: DataFrame, current_year: int, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Drops current-year rows published too long after their week closed."""
    day = F.col("day")
    this_year = (day >= F.lit(year_start(current_year))) & (day < F.lit(year_start(current_year + 1)))
    late = this_year & (F.unix_micros("published_at") > close_micros(day, grace_days))
    return rows.where(~late)


def on_time_daily(observations: DataFrame, current_year: int, data_type: str = "forest",
                  grace_days: int = GRACE_DAYS) -> DataFrame:
    """Daily means of the gated, on-time rows of one data type, with the latest
    publication instant of each day."""
    typed = typed_rows_with_published(observations.where(passes_gate()), coded=True)
    kept = on_time(typed.where(F.col("type_code") == F.lit(code_of(data_type))), current_year, grace_days)
    daily = kept.groupBy("region", "day").agg(F.avg("vhi_mean").alias("vhi"),
                                              F.max("published_at").alias("last_published"))
    return daily.select("region", F.col("day").alias("date"), day_of_year("day").alias("day_of_year"),
                        "vhi", "last_published")


def week_status_from(current: DataFrame, base: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    weekly = se.with_week(current).groupBy("region", "week_of_year").agg(
        F.avg(F.nanvl("vhi", F.lit(None).cast("double"))).alias("vhi"),
        F.max(close_micros(F.col("date"), grace_days)).alias("closes"))
    cmp = weekly.join(base, ["region", "week_of_year"], "left")
    return cmp.select("region", "week_of_year", "vhi", "p10", "p90", band_alert().alias("alert"), "closes")


def alerts_of(status: DataFrame, seen) -> DataFrame:
    closed = F.coalesce(F.col("closes") <= F.lit(seen if seen is not None else -1), F.lit(False))
    return status.where(F.col("alert").isNotNull()).select(*ALERT_COLUMNS, closed.alias("week_closed"))


PROGRESS = "streaming_alert_progress"
BASELINE = "streaming_alert_baseline"
STATUS = "streaming_alert_weeks"


def start_weekly_alerts(spark: SparkSession, landing_dir: str, current_year: int | None = None,
                        glob: str = "*.parquet", data_type: str = "forest", grace_days: int = GRACE_DAYS,
                        out_root: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all files available now; returns the current alerts.

    Each batch upserts the changed days, then recomputes only what they touch:
    the baseline of (region, week) keys that got history days, and the status
    of those keys plus the keys that got current-year days. Baseline and
    status tables are stored by week and upserted by key; the latest
    publication seen is kept in a one-row progress table. The alerts are written
    with every batch.
    """
    year = resolve_year(spark, current_year)
    root, checkpoint = stream_locations(spark, f"{ALERTS}-{year}-{data_type}", landing_dir, glob, out_root, checkpoint)
    stream = on_time_daily(file_stream(spark, landing_dir, OBSERVATION_SCHEMA, glob, max_files_per_trigger),
                           year, data_type, grace_days)
    week = F.col("week_of_year")

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = upsert(batch, root, TIMELINE, ("region", "date"), F.year("date"))
        keys = se.with_week(batch).select(
            "region", "week_of_year", (F.col("date") < F.lit(year_start(year))).alias("history")).distinct()
        history_keys = keys.where("history").select("region", "week_of_year").distinct()
        touched = keys.select("region", "week_of_year").distinct()
        history_rows = se.with_week(se.history_slice(stored, year)).join(history_keys, ["region", "week_of_year"], "left_semi")
        base_changed = se.weekly_baseline(history_rows.drop("week_of_year"), quantiles=(0.1, 0.9))
        base = upsert(base_changed, root, BASELINE, ("region", "week_of_year"), week)
        current = se.with_week(se.current_slice(stored, year)).join(touched, ["region", "week_of_year"], "left_semi")
        status = week_status_from(current.drop("week_of_year"), base.join(touched, ["region", "week_of_year"], "left_semi"),
                                  grace_days)
        weeks = upsert(status, root, STATUS, ("region", "week_of_year"), week)
        seen_before = read_or_none(spark, root, PROGRESS, PROGRESS_SCHEMA)
        batch_seen = batch.agg(F.max(F.unix_micros("last_published")).alias("seen"))
        both = batch_seen if seen_before is None else batch_seen.unionByName(seen_before)
        publish(both.agg(F.max("seen").alias("seen")), root, PROGRESS)
        publish(alerts_of(weeks, read_published(spark, root, PROGRESS).first()["seen"]), root, ALERTS)

    merge_batches(stream, merge, checkpoint)
    found = read_or_none(spark, root, ALERTS, STATUS_SCHEMA)
    return (spark.createDataFrame([], STATUS_SCHEMA) if found is None else found).select(*ALERT_COLUMNS)


PROGRESS_SCHEMA = T.StructType([T.StructField("seen", T.LongType())])
STATUS_SCHEMA = T.StructType([
    T.StructField("region", T.LongType()),
    T.StructField("week_of_year", T.IntegerType()),
    T.StructField("vhi", T.DoubleType()),
    T.StructField("p10", T.DoubleType()),
    T.StructField("p90", T.DoubleType()),
    T.StructField("alert", T.StringType()),
    T.StructField("closes", T.LongType()),
])


def streaming_weekly_alerts(spark: SparkSession, data_dir: str, current_year: int | None = None,
                            out_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """The alerts after streaming the folder's observation table."""
    return start_weekly_alerts(spark, table_pattern(data_dir, "observations"), current_year,
                               out_root=out_root, checkpoint=checkpoint)
