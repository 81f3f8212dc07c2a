"""Near-duplicate embeddings by spherical k-means cells.

Vectors are assigned to the cell of the nearest centre, and visit further cells
whose border is near. In large tables, cells are divided by a second k-means, over
the offsets of vectors from their centres. Equal vectors are compared as one.
Cosines are computed in blocks within each cell. Blocks report counts and a
spanning set of links, never all pairs, so dense groups stay small; one vector of
each connected group is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenwatch.llm.batches import small_batches
from greenwatch.llm.components import connected
from greenwatch.llm.storage import stored

BLOCK_ROWS = 2048
SAMPLE_PER_CELL = 24
MAX_CENTRES = 4096  # of each k-means: bounds the sample on the driver and the centres sent to the tasks


def closeness(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each point and centre, a number that is the higher the nearer they are."""
    return points @ centres.T - (centres * centres).sum(axis=1) / 2


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([closeness(points[at:at + BLOCK_ROWS], centres).argmax(axis=1)
                           for at in range(0, len(points), BLOCK_ROWS)])


def fit_centres(sample: np.ndarray, cells: int, spherical: bool = True, rounds: int = 6, seed: int = 7) -> np.ndarray:
    """Centres of k-means, of unit length if ``spherical``; fewer if the sample is small."""
    cells = min(cells, len(sample))
    centres = sample[np.random.default_rng(seed).choice(len(sample), cells, replace=False)]
    for _ in range(rounds):
        home = nearest(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        sizes = np.linalg.norm(sums, axis=1) if spherical else np.bincount(home, minlength=cells)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1e-300)[:, None], centres)
    return centres


def visited(points: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centre of each point, and the visits as (point, centre), by point: to
    the nearest centre and to those whose border with it is within ``reach``."""
    near = closeness(points, centres)
    best = near.argmax(axis=1)
    squares = (centres * centres).sum(axis=1)
    apart = np.sqrt(np.maximum(0, squares[best][:, None] + squares - 2 * centres[best] @ centres.T))
    return best, *np.nonzero(near >= near[np.arange(len(points)), best][:, None] - apart * reach)


def divided(vector: str, number: Column) -> Column:
    """The vector divided by a number. As an array of its own, the number is computed once a
    row; inside the function of a transform, Spark would compute it again for each component."""
    return F.zip_with(vector, F.array_repeat(number, F.size(vector)), lambda x, n: x / n)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(row, vec_id, unit: array of double) of every row; unit is null for vectors
    without a direction: null, zero, or with null, infinite or NaN components."""
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.when(usable, F.col("embedding").cast("array<double>")).alias("v"))
    # Scaled by the largest component first: squares of very small or large ones would leave the range of a double.
    top = rows.withColumn("top", F.array_max(F.transform("v", F.abs)))
    scaled = top.select("row", "vec_id", F.when(F.col("top") > 0, divided("v", F.col("top"))).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return scaled.select("row", "vec_id", divided("v", norm).alias("unit"))


def cell_visits(units: DataFrame, centres: np.ndarray, offsets: np.ndarray, reach: float) -> DataFrame:
    """(row, copies, unit, cell, own, cells) with one row for each cell that a vector visits.

    A cell belongs to one of ``centres`` and, within its reach, to one of ``offsets``
    from it. own is the cell of the nearest centre and offset, cells has all that the
    vector visits: also those whose border with the nearest is within ``reach``.
    Vectors of another length than the centres have one cell per length.
    """
    size = centres.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1024):
            rows, copies, units = batch.columns
            lengths = pc.list_value_length(units).to_numpy()
            odd, fit = np.flatnonzero(lengths != size), np.flatnonzero(lengths == size)
            own, visits = -lengths.astype(np.int64), [[-n] for n in lengths]
            picked, cell = odd, own[odd]
            if len(fit):
                points = units.take(pa.array(fit)).flatten().to_numpy().reshape(-1, size)
                best, point, centre = visited(points, centres, reach)
                part, visit, offset = visited(points[point] - centres[centre], offsets, reach)
                own[fit] = best * len(offsets) + part[centre == best[point]]
                point, at = point[visit], centre[visit] * len(offsets) + offset
                for k, cells in zip(fit, np.split(at, np.searchsorted(point, np.arange(1, len(fit))))):
                    visits[k] = cells
                picked, cell = np.concatenate((odd, fit[point])), np.concatenate((cell, at))
            picked = pa.array(picked)
            yield pa.RecordBatch.from_arrays(
                [rows.take(picked), copies.take(picked), units.take(picked), pa.array(cell), pa.array(own).take(picked),
                 pa.array(visits, pa.list_(pa.int64())).take(picked)], ["row", "copies", "unit", "cell", "own", "cells"])

    return units.select("row", "copies", "unit").mapInArrow(
        run, "row long, copies long, unit array<double>, cell long, own long, cells array<long>")


def in_blocks(visits: DataFrame, block_rows: int) -> DataFrame:
    """``visits`` dealt to blocks (cell, i, j) that together compare each visitor of
    a cell (asks) once with each of the cell's home rows (answers)."""
    visits = visits.withColumn("home", F.col("own") == F.col("cell"))
    sizes = visits.groupBy("cell").agg(
        F.ceil(F.count_if("home") / block_rows).cast("int").alias("home_parts"),
        F.ceil(F.count("*") / block_rows).cast("int").alias("parts")).where("home_parts > 0")
    placed = visits.join(sizes, "cell").withColumn("at", F.xxhash64("row")).select(
        "*", F.pmod("at", "parts").cast("int").alias("own_i"), F.pmod("at", "home_parts").cast("int").alias("own_j"))

    def place(i, j, asks, answers):
        return F.struct(i.alias("i"), j.alias("j"), asks.alias("asks"), answers.alias("answers"))

    asking = F.transform(F.sequence(F.lit(0), F.col("home_parts") - 1), lambda j: place(
        F.col("own_i"), j, F.lit(True), F.col("home") & (j == F.col("own_j"))))
    answering = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.col("home") & (i != F.col("own_i"))),
        lambda i: place(i, F.col("own_j"), F.lit(False), F.lit(True)))
    return placed.select("row", "copies", "unit", "cell", "own", "cells", F.inline(F.concat(asking, answering)))


def link_block(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """(row, links, root) of the linked rows of one block.

    links counts the vectors, copies of a row included, of the answering rows whose
    cosine with an asking row is at least ``least``, itself left out. The answering row counts the link when it asks in the
    cell of the other; if it never goes there, it is counted for both here. root is the
    smallest row reachable in the block.
    """
    rows, units = block["row"].to_numpy(), np.stack(block["unit"].to_numpy())
    asks, answers = (np.flatnonzero(block[c].to_numpy()) for c in ("asks", "answers"))
    a, b = np.nonzero(units[asks] @ units[answers].T >= least)
    a, b = asks[a], answers[b]
    a, b = a[a != b], b[a != b]
    own, far = block["own"].to_numpy(), np.flatnonzero(block["own"].to_numpy()[a] != block["cell"].iloc[0])
    told = {row: set(block["cells"].iloc[row]) for row in np.unique(b[far])}
    once = far[np.array([cell not in told[row] for row, cell in zip(b[far], own[a[far]])], bool)]
    links, copies = np.zeros(len(rows), np.int64), block["copies"].to_numpy()
    np.add.at(links, a, copies[b])
    np.add.at(links, b[once], copies[a[once]])
    root, before = rows.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
    told = (links > 0) | (root != rows)
    return pd.DataFrame({"row": rows[told], "links": links[told], "root": root[told]})


def sampled_centres(units: DataFrame, most: int = MAX_CENTRES) -> tuple[np.ndarray, np.ndarray]:
    """Centres and offsets that together make about as many cells as the square root of the rows.

    They are fitted on about SAMPLE_PER_CELL vectors for each centre, of the most
    frequent length. Up to ``most`` centres suffice without offsets; beyond, as many offsets
    divide each cell as are needed.
    """
    length = units.groupBy(F.size("unit").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return np.ones((1, 1)), np.zeros((1, 1))
    wanted = math.isqrt(length["count"]) + 1
    cells = min(wanted, most)
    share = min(1.0, SAMPLE_PER_CELL * cells / length["count"])
    sample = units.where((F.size("unit") == length["size"]) & (
        F.pmod(F.xxhash64("unit"), F.lit(1 << 20)) <= int(share * (1 << 20)))).select("unit").limit(
        2 * SAMPLE_PER_CELL * cells).toArrow()["unit"].combine_chunks()
    points = sample.flatten().to_numpy().reshape(-1, length["size"])
    centres = fit_centres(points, cells) if len(points) else np.eye(1, length["size"])
    parts = min(-(-wanted // cells), most)
    if parts == 1 or not len(points):
        return centres, np.zeros((1, length["size"]))
    return centres, fit_centres(points - centres[nearest(points, centres)], parts, spherical=False)


def near_duplicates(vectors: DataFrame, least: float = 0.95, reach: float = 0.1,
                    block_rows: int = BLOCK_ROWS, most_centres: int = MAX_CENTRES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Links join rows whose cosine, in double precision, is at least ``least``. n_links
    counts them, component_id is the smallest vec_id reachable over links, and kept
    marks the row that names its component. Vectors without a direction (null,
    zero, or with null or non-finite components) link with nothing, vectors of
    different lengths not with each other. Repeated rows are vectors of their own,
    so equal ones link. A row without a vec_id links too, but names its component
    only if no other row does. An empty table gives an empty result.

    Every different vector is compared with all of its cell; equal ones share what is
    found for one of them. ``reach`` trades visits to further cells for the links
    found over cell borders. Cells of more than ``block_rows`` vectors are split in
    blocks, so that a dense cell is work for many tasks.
    """
    marks = F.struct(F.xxhash64("unit").alias("a"), F.xxhash64(F.lit(1), "unit").alias("b"))  # 128 bits name a vector
    units = stored(unit_vectors(vectors).withColumn("mark", F.when(F.col("unit").isNotNull(), marks)), "unit-vectors")
    different = stored(units.where("unit IS NOT NULL").groupBy("unit").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")).withColumn("mark", marks), "different-vectors")
    found = stored(in_blocks(cell_visits(different, *sampled_centres(different, most_centres), reach), block_rows).groupBy("cell", "i", "j").applyInPandas(
        lambda block: link_block(block, least), "row long, links long, root long"), "block-links")
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    roots = connected(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    grouped = (different.select("row", "copies", "vec_id", "mark").join(links, "row", "left")
               .join(roots.withColumnRenamed("node", "row"), "row", "left")
               .select("mark", "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "row").alias("root")))
    names = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    named = grouped.join(names, "root").select("mark", "n_links", "component_id", F.lit(True).alias("linked"))
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("vec_id"))
    return units.select("vec_id", "mark").join(named, "mark", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
