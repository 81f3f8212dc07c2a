"""Jobs that write stored outputs: timeline tables, CSV exports, chart
tables and the nightly monitor run.

Every output is replaced as a whole through a versioned commit (see
``greenwatch.sinks.tables``); jobs return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenwatch.functions.calendar import before_year, utc_instant, year_start
from greenwatch.functions.text import DATA_TYPES
from greenwatch.operators import alerts as al
from greenwatch.operators import catalog as ca
from greenwatch.operators import seasonal as se
from greenwatch.operators import segments as sg
from greenwatch.operators import tiles as ti
from greenwatch.operators.observations import coded_scan
from greenwatch.operators.timeline import added_sums, daily_sums, mirror_timeline, timeline_of_sums, timeline_partition
from greenwatch.plans import inputs
from greenwatch.session import output_root
from greenwatch.sinks.tables import (
    TableMerge,
    latest_commit,
    publish,
    publish_and_read,
    publish_by_partition,
    publish_partitions,
    read_published,
    upsert_by_partition,
)
from greenwatch.sources.observations import read_mirror
from greenwatch.sources.timelines import (
    TIMELINE_COLUMNS,
    TIMELINE_TABLE_SCHEMA,
    read_timeline_table,
    read_timeline_tables,
    timeline_table_name,
)

# The timeline that new observations are merged into, stored as sums.
MERGED = "merged_timeline"
DAILY_SUMS_SCHEMA = "data_type string, region bigint, date date, vhi_sum double, vhi_count bigint"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def csv_export_name(data_type: str) -> str:
    return f"vhi_timeline_{data_type}.csv"


def _root(spark, out_root):
    return out_root or output_root(spark)


def write_timeline_tables(timeline: DataFrame, root: str, data_types=DATA_TYPES) -> None:
    """Store one table per data type with the fixed timeline columns, all
    written by one job and each replaced as a whole."""
    fixed = timeline.where(F.col("data_type").isin(*data_types)).select(
        "data_type", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TIMELINE_TABLE_SCHEMA.fields]
    )
    publish_partitions(fixed, root, "timelines", "data_type", {t: timeline_table_name(t) for t in data_types})


def timeline_table_replace(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Store the daily timeline as forest_timeline and vegetation_timeline,
    replacing earlier content; returns both tables read back."""
    root = _root(spark, out_root)
    write_timeline_tables(inputs.timeline(spark, data_dir), root)
    return read_timeline_tables(spark, root)


def export_timeline_csv(timelines: DataFrame, root: str, data_types=DATA_TYPES) -> None:
    """One comma-separated output with header per data type, rows ascending by
    region then date across its ordered part files."""
    for t in data_types:
        rows = timelines.where(F.col("data_type") == t).select(*TIMELINE_COLUMNS).orderBy("region", "date")
        publish(rows, root, csv_export_name(t), fmt="csv")


def read_timeline_csv(spark: SparkSession, root: str, data_types=DATA_TYPES) -> DataFrame:
    parts = [read_published(spark, root, csv_export_name(t), schema=TIMELINE_TABLE_SCHEMA)
             .select(F.lit(t).alias("data_type"), *TIMELINE_COLUMNS) for t in data_types]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def timeline_csv_export(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Export each data type's timeline as CSV; returns both outputs parsed back.

    The timeline is stored once first and both exports read that table, so
    the observations are aggregated once.
    """
    root = _root(spark, out_root)
    write_timeline_tables(inputs.timeline(spark, data_dir), root)
    export_timeline_csv(read_timeline_tables(spark, root), root)
    return read_timeline_csv(spark, root)


def build_merged_timeline(obs: DataFrame, root: str, upto: dt.datetime) -> None:
    """Store the daily sums of the observations published before ``upto``, by data
    type and year, and record how far they reach."""
    sums = daily_sums(coded_scan(obs.where(F.col("published_at") < F.lit(upto))))
    publish_by_partition(sums, root, MERGED, timeline_partition(sums), (upto - EPOCH) // dt.timedelta(microseconds=1))


def merge_new_observations(obs: DataFrame, root: str) -> None:
    """Add the observations published since the last merge to the stored sums.

    Only these rows are read, and only the years they fall in are rewritten. The
    commit records how far the merge went, so a repeated merge adds nothing twice; one
    that was overtaken by another run starts again from the newer table.
    Rows that arrive with an earlier publication time than that need a rebuild, or a
    merge of their own (see ``merge_batch``).
    """
    stored = False
    while not stored:
        base = latest_commit(obs.sparkSession, root, MERGED)
        new = obs.where(F.col("published_at") >= F.timestamp_micros(F.lit(base["merged_upto"])))
        newest = new.agg(F.max(F.unix_micros("published_at"))).first()[0]
        if newest is None:
            return
        sums = daily_sums(coded_scan(new.where(F.col("published_at") <= F.timestamp_micros(F.lit(newest)))))
        stored = TableMerge(sums, root, MERGED, timeline_partition(sums), added_sums, merged_upto=newest + 1, base=base).commit(repeat=False)


def merge_batch(obs: DataFrame, root: str, batch: str) -> TableMerge:
    """Begin to add a named batch of observations to the stored sums; ``commit`` ends it.

    Batches may overlap in time with each other and with ``merge_new_observations``,
    end in any order and share region-days. A batch that is already in changes nothing.
    """
    sums = daily_sums(coded_scan(obs))
    return TableMerge(sums, root, MERGED, timeline_partition(sums), added_sums, batch=batch)


def read_merged_timeline(spark: SparkSession, root: str) -> DataFrame:
    return timeline_of_sums(read_published(spark, root, MERGED, schema=DAILY_SUMS_SCHEMA))


def incremental_timeline_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime,
                               out_root: str | None = None) -> DataFrame:
    """Build the stored timeline from rows published before ``cutoff``, merge the
    rows published since, and return it."""
    root = _root(spark, out_root)
    obs = inputs.observations(spark, data_dir)
    build_merged_timeline(obs, root, cutoff)
    merge_new_observations(obs, root)
    return read_merged_timeline(spark, root)


def history_backfill(spark: SparkSession, data_dir: str, cutoff: dt.datetime, current_year: int | None = None,
                     out_root: str | None = None) -> DataFrame:
    """Add the years before ``current_year`` to a stored timeline while a nightly run
    adds the rows published since ``cutoff``. Both begin from the same version of the
    table; returns the timeline with the rows of both."""
    root = _root(spark, out_root)
    obs, year = inputs.observations(spark, data_dir), inputs.resolve_year(spark, current_year)
    published = F.col("published_at") >= F.lit(cutoff)
    old = F.col("date") < F.lit(utc_instant(year_start(year)))
    base = daily_sums(coded_scan(obs.where(~published & ~old)))
    publish_by_partition(base, root, MERGED, timeline_partition(base))
    runs = [merge_batch(obs.where(~published & old), root, "history"), merge_batch(obs.where(published), root, "nightly")]
    for run in runs:
        run.commit()
    return read_merged_timeline(spark, root)


def up_to_year(timeline: DataFrame, year: int) -> DataFrame:
    return timeline.where(before_year("date", year + 1))


def _publish_both(df: DataFrame, root: str, name: str) -> DataFrame:
    stored = publish_and_read(df, root, name)
    publish(stored, root, f"{name}.csv", fmt="csv")
    return stored


def chart_tables_export(spark: SparkSession, data_dir: str, current_year: int | None = None,
                        data_type: str = "forest", out_root: str | None = None) -> DataFrame:
    """Write daily and weekly comparisons, season bands and legend-coloured
    segments as Parquet and CSV; returns the segments of map regions with
    their tile name and cell. The timeline of the data type is aggregated and
    stored once; all four tables are derived from the stored copy."""
    root = _root(spark, out_root)
    year = inputs.resolve_year(spark, current_year)
    up_to_now = inputs.timeline_through(spark, data_dir, data_type, year)
    series = publish_and_read(up_to_now, root, "chart_timeline")
    current, history = se.current_slice(series, year), se.history_slice(series, year)
    _publish_both(se.daily_vs_history(current, se.daily_baseline(history)), root, "chart_daily_vs_history")
    weekly = _publish_both(se.weekly_comparison(series, year), root, "chart_weekly_vs_history")
    _publish_both(sg.season_bands(sg.season_window(weekly)), root, "chart_season_bands")
    legend = _publish_both(sg.segment_legend(sg.classified_segments(sg.weekly_pairs(weekly))),
                           root, "chart_segment_legend")
    tiles = ti.region_tiles(inputs.tile_layout(spark, data_dir))
    placed = ti.tile_placement(legend, tiles)
    return placed.select("region", "name", "row", "col", "week_of_year", "week_of_year_end", "vhi", "vhi_end",
                         "vhi_class", "class_rank", "colour")


def monitor_nightly_run(spark: SparkSession, data_dir: str, current_year: int | None = None,
                        data_type: str = "forest", out_root: str | None = None,
                        mirror_root: str = ca.DEFAULT_ROOT) -> DataFrame:
    """The whole monitor run, each step written before the next reads it:

    1. the ingest plan from the catalog pages and the mirror listing;
    2. the daily timelines of both data types, stored as two tables;
    3. one CSV export per data type, from the stored tables;
    4. the weekly comparison of ``data_type``, from its stored table;
    5. the classified season segments, from the stored weekly comparison.

    Reruns replace every output; a failed run leaves the previous outputs
    readable. Returns the weekly comparison.
    """
    root = _root(spark, out_root)
    year = inputs.resolve_year(spark, current_year)
    manifest = ca.asset_manifest(ca.asset_routing(ca.parquet_assets(
        ca.catalog_item_rows(inputs.catalog_pages(spark, data_dir))), mirror_root))
    publish(ca.ingest_plan(manifest, inputs.existing_files(spark, data_dir)), root, "ingest_plan")

    write_timeline_tables(inputs.timeline(spark, data_dir), root)
    stored = read_timeline_tables(spark, root)
    export_timeline_csv(stored, root)

    series = up_to_year(stored.where(F.col("data_type") == data_type), year)
    weekly = publish_and_read(se.weekly_comparison(series, year), root, "weekly_vs_history")
    publish(sg.classified_segments(sg.weekly_pairs(weekly)), root, "classified_segments")
    return weekly


def monitor_from_mirror(spark: SparkSession, mirror_root: str, current_year: int | None = None,
                        data_type: str = "forest", out_root: str | None = None) -> DataFrame:
    """The monitor over a mirror folder: ``<mirror_root>/<data type>/*.parquet``.

    Stores both timelines, then takes everything else from them: one CSV export per
    data type, the weekly comparison of both, and the classified season segments of
    ``data_type``. A mirror file that lacks a column stops the run before anything
    is written. Returns the weekly comparison, keyed by data type.
    """
    root = _root(spark, out_root)
    year = inputs.resolve_year(spark, current_year)
    write_timeline_tables(mirror_timeline(read_mirror(spark, mirror_root)), root)
    stored = read_timeline_tables(spark, root)
    export_timeline_csv(stored, root)
    keys = ("data_type", "region")
    weekly = publish_and_read(se.weekly_comparison(up_to_year(stored, year), year, keys), root, "weekly_vs_history_all_types")
    of_type = weekly.where(F.col("data_type") == data_type)
    publish(sg.classified_segments(sg.weekly_pairs(of_type)), root, "classified_segments")
    return weekly


def region_bulletin(spark: SparkSession, data_dir: str, current_year: int | None = None,
                    out_root: str | None = None) -> DataFrame:
    """Store both timelines, and write from them where each region stands in its latest week."""
    root = _root(spark, out_root)
    year = inputs.resolve_year(spark, current_year)
    series = up_to_year(timeline_table_replace(spark, data_dir, root), year)
    weekly = publish_and_read(se.weekly_comparison(series, year, al.SERIES), root, "bulletin_weeks")
    return publish_and_read(al.region_bulletin(weekly, ti.region_tiles(inputs.tile_layout(spark, data_dir))), root, "region_bulletin")


def season_ranking(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Store both timelines, and write from them how dry each region's season was among all its years."""
    root = _root(spark, out_root)
    return publish_and_read(se.season_ranking(timeline_table_replace(spark, data_dir, root)), root, "season_ranking")


def drought_extent_by_week(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Store both timelines, and find from them the share of regions that are dry in each week."""
    return al.drought_extent(timeline_table_replace(spark, data_dir, _root(spark, out_root)))


SKETCHES = "weekly_sketches"
SKETCH_SCHEMA = "data_type string, region bigint, week_of_year int, year int, n_values bigint, sketch binary"
SKETCH_KEYS = ("data_type", "region", "week_of_year", "year")


def store_sketches(series: DataFrame, root: str) -> None:
    """Store the weekly sketches of a timeline by year, replacing those years it has."""
    upsert_by_partition(se.weekly_sketches(series), root, SKETCHES, SKETCH_KEYS, F.col("year"))


def stored_weekly_baseline(spark: SparkSession, root: str, current_year: int) -> DataFrame:
    """Historical weekly percentiles for ``current_year`` from the stored sketches."""
    stored = read_published(spark, root, SKETCHES, schema=SKETCH_SCHEMA)
    return se.baseline_of_sketches(stored.where(F.col("year") < current_year))


def baseline_year_rollover(spark: SparkSession, data_dir: str, current_year: int | None = None,
                           out_root: str | None = None) -> DataFrame:
    """Store the baselines of all years before the last one, add the last, and return
    the baselines for ``current_year``. The second step reads only the year it adds."""
    root, year = _root(spark, out_root), inputs.resolve_year(spark, current_year)
    store_sketches(inputs.history_timeline(spark, data_dir, None, year - 1), root)
    store_sketches(inputs.current_timeline(spark, data_dir, None, year - 1), root)
    return stored_weekly_baseline(spark, root, year)
