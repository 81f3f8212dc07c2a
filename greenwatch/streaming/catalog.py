"""The asset manifest kept current from a stream of landed catalog pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenwatch.functions.text import PARQUET_MEDIA_TYPE
from greenwatch.operators import catalog as ca
from greenwatch.sinks.tables import upsert_by_partition
from greenwatch.sources.catalog import BODY_SCHEMA, PAGE_SCHEMA
from greenwatch.streaming.common import file_stream, merge_batches, read_or_none, stream_locations, table_pattern, upsert

PAGE_ASSETS = "streaming_page_assets"
MANIFEST = "streaming_asset_manifest"
PAGE_KEYS = ("collection", "page_no")
PARTS = 64  # of the stored manifest

_ENTRIES = "array<struct<key:string,value:struct<type:string,href:string>>>"

MANIFEST_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("target_path", "href", "file_name", "data_type")])


def fetch_assets(body: Column, media_type: str = PARQUET_MEDIA_TYPE) -> Column:
    """array<struct<item_pos, asset_pos, href>> of a page body's Parquet
    assets, positions 0-based as written; NULL when the page has no item list."""
    doc = F.from_json(body, BODY_SCHEMA)
    per_item = F.transform(doc["features"], lambda item, i: F.filter(
        F.transform(
            F.coalesce(F.map_entries(item["assets"]), F.array().cast(_ENTRIES)),
            lambda e, j: F.struct(i.alias("item_pos"), j.alias("asset_pos"),
                                  e["value"]["type"].alias("type"), e["value"]["href"].alias("href")),
        ),
        lambda a: a["type"] == F.lit(media_type),
    ))
    return F.flatten(per_item)


def page_choices(pages: DataFrame, media_type: str = PARQUET_MEDIA_TYPE) -> DataFrame:
    """Per (collection, page_no), the Parquet assets of the valid fetch with
    the latest fetched_at (ties: larger page_id). Bodies are reduced to their
    asset list before the stateful aggregation, so the state holds assets,
    not page bodies."""
    per_fetch = pages.where(ca.is_valid_body("body")).select(
        *PAGE_KEYS, "page_id", "fetched_at", fetch_assets(F.col("body"), media_type).alias("assets"))
    return per_fetch.groupBy(*PAGE_KEYS).agg(
        F.max_by(F.struct("page_id", "assets"), F.struct("fetched_at", "page_id")).alias("chosen"))


def asset_rows(choices: DataFrame) -> DataFrame:
    """One row per chosen asset; a page without assets keeps one row with
    NULL positions, so it still replaces what an earlier fetch had listed."""
    exploded = choices.select(*PAGE_KEYS, F.col("chosen.page_id").alias("page_id"),
                              F.explode_outer("chosen.assets").alias("a"))
    return exploded.select(*PAGE_KEYS, "page_id",
                           F.col("a.item_pos").cast("int").alias("item_pos"),
                           F.col("a.asset_pos").cast("int").alias("asset_pos"),
                           F.col("a.href").alias("href"))


def page_range(rows: DataFrame, pages_per_range: int = 100):
    """Storage partition of page asset rows: a hash of the collection and a
    range of page numbers, so a batch of new pages rewrites only its ranges
    (the hash keeps folder names to plain characters)."""
    return F.concat_ws("_", F.xxhash64("collection").cast("string"),
                       F.floor(F.col("page_no") / pages_per_range).cast("string"))


def _targets(rows: DataFrame, root: str) -> DataFrame:
    return ca.asset_routing(rows.where(F.col("item_pos").isNotNull()), root)


def start_asset_discovery(spark: SparkSession, landing_dir: str, glob: str = "*.parquet",
                          out_root: str | None = None, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None, root: str = ca.DEFAULT_ROOT) -> DataFrame:
    """Run the page stream over all files available now; returns the manifest.

    Each batch replaces the asset rows of the pages whose chosen fetch
    changed, then recomputes the manifest entries of every target those pages
    listed before or list now. The manifest is stored in PARTS parts by target,
    and only those with such targets are rewritten. The manifest is
    saved before the page assets: if the run stops in between, the batch is
    repeated and still finds what its pages listed before.
    """
    out, checkpoint = stream_locations(spark, MANIFEST, landing_dir, glob, out_root, checkpoint)
    stream = page_choices(file_stream(spark, landing_dir, PAGE_SCHEMA, glob, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = asset_rows(batch)
        previous = read_or_none(spark, out, PAGE_ASSETS, rows.schema)
        touched, listed = _targets(rows, root).select("target_path"), rows
        if previous is not None:
            before = previous.join(batch.select(*PAGE_KEYS), list(PAGE_KEYS), "left_semi")
            touched = touched.unionByName(_targets(before, root).select("target_path"))
            listed = previous.join(batch.select(*PAGE_KEYS), list(PAGE_KEYS), "left_anti").unionByName(rows)
        touched = touched.distinct()
        candidates = _targets(listed, root).join(touched, "target_path", "left_semi")
        # A target that no page lists any more stays as a row that is not listed.
        recomputed = touched.join(ca.asset_manifest(candidates).withColumn("listed", F.lit(True)), "target_path", "left").select(
            *MANIFEST_SCHEMA.fieldNames(), F.coalesce("listed", F.lit(False)).alias("listed"))
        upsert_by_partition(recomputed, out, MANIFEST, ("target_path",), F.pmod(F.xxhash64("target_path"), F.lit(PARTS)))
        upsert(rows, out, PAGE_ASSETS, PAGE_KEYS, page_range(rows))

    merge_batches(stream, merge, checkpoint)
    got = read_or_none(spark, out, MANIFEST, T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("listed", T.BooleanType())]))
    return spark.createDataFrame([], MANIFEST_SCHEMA) if got is None else got.where("listed").drop("listed")


def streaming_asset_discovery(spark: SparkSession, data_dir: str, out_root: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """The manifest after streaming the folder's catalog pages."""
    return start_asset_discovery(spark, table_pattern(data_dir, "catalog_pages"), out_root=out_root, checkpoint=checkpoint)
