"""Tile-map layout: region names, grid cells and map-level summaries.

The layout is a fixed grid of a few dozen cells, which Spark broadcasts by its
size in bytes, so joins against growing tables don't shuffle those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenwatch.functions.classes import class_name, class_rank


def region_tiles(layout: DataFrame) -> DataFrame:
    """Code, display name and cell of each layout row. ``tile_id`` is
    ``code|name``; line breaks in the name become one space and surrounding
    white space is removed; accents are kept."""
    tid = F.col("tile_id")
    after = tid.substr(F.instr(tid, "|") + 1, F.length(tid))
    name = F.regexp_replace(F.regexp_replace(after, r"\r\n|\r|\n", " "), r"^\s+|\s+$", "")
    return layout.select(
        F.substring_index(tid, "|", 1).try_cast("bigint").alias("code"),
        name.alias("name"),
        "row",
        "col",
    )


def region_labels(regions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Label of every region: its tile name, or '' when it has no tile."""
    names = tiles.select("code", "name")
    joined = regions.join(names, regions["region"] == names["code"], "left")
    return joined.select(
        "region",
        F.coalesce(F.col("name"), F.lit("")).alias("label"),
        F.col("code").isNotNull().alias("on_map"),
    )


def tile_placement(comparison: DataFrame, tiles: DataFrame) -> DataFrame:
    """Weekly comparison rows of map regions with their tile name and cell."""
    cells = tiles
    joined = comparison.join(cells, comparison["region"] == cells["code"], "inner")
    rest = [c for c in comparison.columns if c != "region"]
    return joined.select("region", "name", "row", "col", *rest)


def daily_tile_bands(daily: DataFrame, tiles: DataFrame) -> DataFrame:
    """Current-year days of map regions with their 10-90 band and tile cell:
    the data of the daily small-multiple chart."""
    cells = tiles
    joined = daily.join(cells, daily["region"] == cells["code"], "inner")
    return joined.select("region", "name", "row", "col", "date", "day_of_year", "vhi", "p10", "p90")


def tile_latest_class(tiles: DataFrame, weekly: DataFrame) -> DataFrame:
    """Latest valued week of every tile's region, its mean and class; all
    tiles are kept. Weekly rows are cut to map regions before aggregating."""
    codes = tiles.select(F.col("code").alias("region"))
    on_map = weekly.where(F.col("vhi").isNotNull()).join(codes, "region", "left_semi")
    latest = on_map.groupBy("region").agg(
        F.max("week_of_year").alias("latest_week"),
        F.max_by("vhi", "week_of_year").alias("vhi"),
    )
    joined = tiles.join(latest, tiles["code"] == latest["region"], "left")
    return joined.select(
        "code", "name", "row", "col", "latest_week", "vhi",
        class_name("vhi").alias("vhi_class"), class_rank("vhi").alias("class_rank"),
    )


# Cells sharing an edge with a cell: row and column offsets.
EDGE_NEIGHBOURS = ((1, 0), (-1, 0), (0, 1), (0, -1))


def drought_tile_clusters(latest: DataFrame, dry_ranks=(1, 2)) -> DataFrame:
    """Connected groups of dry tiles that share a grid edge.

    Edges come from an equi-join of each tile's four neighbour cells with the
    tiles themselves. Labels start as the tile's own code; each round takes
    the smallest label among a tile and its neighbours, then jumps to the label
    of that label (labels are always codes in the same group), which halves
    distances per round. Rounds stop when no label changes; each round's
    labels are checkpointed to keep the plan short. The cluster id is the
    smallest code of the cluster.
    """
    from greenwatch.session import checkpoint_root

    checkpoint_root(latest.sparkSession)
    dry = latest.where(F.col("class_rank").isin(*dry_ranks)).select("code", "row", "col").checkpoint()
    around = F.array(*[F.struct((F.col("row") + dr).alias("row"), (F.col("col") + dc).alias("col"))
                       for dr, dc in EDGE_NEIGHBOURS])
    near = dry.select(F.col("code").alias("src"), F.explode(around).alias("cell")).select(
        "src", F.col("cell.row").alias("row"), F.col("cell.col").alias("col"))
    edges = near.join(dry.select(F.col("code").alias("dst"), "row", "col"), ["row", "col"]).select("src", "dst")
    edges = edges.checkpoint()
    labels = dry.select("code", F.col("code").alias("label")).checkpoint()
    changed = True
    while changed:  # labels only fall, so this ends
        offers = edges.join(labels.withColumnRenamed("code", "src"), "src").select(F.col("dst").alias("code"), "label")
        spread = labels.unionByName(offers).groupBy("code").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("code").alias("label"), F.col("label").alias("next"))
        jumped = spread.join(hop, "label", "left").select(
            "code", F.least(F.col("label"), F.coalesce(F.col("next"), F.col("label"))).alias("label"))
        updated = jumped.join(labels.withColumnRenamed("label", "old"), "code").checkpoint()
        labels = updated.select("code", "label")
        changed = not updated.where(F.col("label") != F.col("old")).isEmpty()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return labels.join(sizes, "label").select("code", F.col("label").alias("cluster_id"), "cluster_size")
