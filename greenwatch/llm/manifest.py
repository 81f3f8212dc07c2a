"""Merkle manifest of a dataset, with a proof for every row.

Every row is a leaf, the digest of its fields. The leaves of a source are joined by
threes up to one root, and the roots of the sources likewise up to the root of the
dataset. A manifest stores, for every inner node, which children its digest stands
for. A proof descends from the root along the digits of a leaf's rank, gathers the
children it passes by, and is then turned round: folded with the leaf it gives the
root again, and with anything else it does not.

Nodes are kept in segments of six levels, so that even a source of billions of rows
is built, and searched, in a few steps, each over groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FANOUT = 3
LEVELS = 6  # of a segment
SEGMENT = FANOUT ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = "/"  # names the tree over the roots of the sources
PATH = "before array<string>, after array<string>"  # what stands beside a node in its run, level by level


def record_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; null as a dash."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def tree_name(source: Column) -> Column:
    """Name of a source's tree; names sort as the sources do, null first."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def ranked(rows: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their rank from 0 within ``name``, written at ``path``.

    Rows are dealt by ranges, ranked within their part and moved up by the rows of
    the parts before, so that no group is sorted by one task. They are written first,
    as the ranges take a pass over them.
    """
    spark = rows.sparkSession
    rows.write.parquet(f"{path}-rows")
    spark.read.parquet(f"{path}-rows").repartitionByRange("name", *order).withColumn(
        "part", F.spark_partition_id()).write.parquet(f"{path}-dealt")
    dealt = spark.read.parquet(f"{path}-dealt")
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("name", "part").count().select("name", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("name", "part").orderBy(*order))
    dealt.join(starts, ["name", "part"]).withColumn("rank", F.col("start") + place - 1).drop("part", "start").write.parquet(path)
    return spark.read.parquet(path)


def climb(digests: list[str], levels: int) -> tuple[str, list[str], list[list[str]]]:
    """Joins consecutive digests by threes over some levels. Returns the top, and the
    inner nodes with their children."""
    nodes, children = [], []
    for _ in range(levels):
        runs = [digests[at:at + FANOUT] for at in range(0, len(digests), FANOUT)]
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
        nodes += digests
        children += runs
    return digests[0], nodes, children


def build_trees(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Tables of segments, lowest first, over the leaves ``nodes`` (name, rank, digest),
    written under ``path``. ``last`` marks the segment that holds a tree's root."""
    spark = nodes.sparkSession
    powers = F.array(*(F.lit(FANOUT ** k) for k in range(39)))
    levels = nodes.groupBy("name").count().select("name", F.size(F.filter(powers, lambda p: p < F.col("count"))).alias("left"))
    schema = "name string, segment long, left int, levels int, top string, nodes array<string>, children array<array<string>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                built = [climb(*x) for x in zip(part.column("digests").to_pylist(), part.column("levels").to_pylist())]
                text = pa.string()
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], *(pa.array([b[k] for b in built], kind) for k, kind in enumerate((text, pa.list_(text), pa.list_(pa.list_(text)))))],
                    ["name", "segment", "left", "levels", "top", "nodes", "children"])

    tables, height = [], levels.agg(F.max("left")).first()[0]
    while height is not None and (height > 0 or not tables):
        leaves = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
        groups = nodes.groupBy("name", F.floor(F.col("rank") / SEGMENT).alias("segment")).agg(leaves.alias("digests"))
        groups.join(levels, "name").select("name", "segment", "left", F.least("left", F.lit(LEVELS)).alias("levels"), "digests").mapInArrow(
            run, schema).write.parquet(f"{path}-{len(tables)}")
        tables.append(spark.read.schema(schema).parquet(f"{path}-{len(tables)}").withColumn("last", F.col("left") <= LEVELS))
        nodes = tables[-1].where("NOT last").select("name", F.col("segment").alias("rank"), F.col("top").alias("digest"))
        levels = levels.where(F.col("left") > LEVELS).withColumn("left", F.col("left") - LEVELS)
        height -= LEVELS
    return tables


def descend(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """(item, before, after) of each of ``requests`` (name, rank, item): its path from
    the bottom of ``segments``, which have the paths above them, to the root."""
    grouped = requests.groupBy("name", F.floor(F.col("rank") / SEGMENT).alias("segment")).agg(
        F.collect_list(F.struct("rank", "item")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.list_(pa.string())
        for batch in batches:
            for at in range(batch.num_rows):
                levels, top, nodes, children, *above = (column[at].as_py() for column in batch.columns[:-1])
                below, wanted, paths = dict(zip(nodes, children)), batch.column("wanted")[at].values, []
                for rank in wanted.field("rank").to_pylist():
                    node, passed = top, []
                    for place in reversed(range(levels)):
                        digit, run_ = rank // FANOUT ** place % FANOUT, below[node]
                        passed.append(("".join(run_[:digit]), "".join(run_[digit + 1:])))
                        node = run_[digit]
                    paths.append(passed[::-1])
                yield pa.RecordBatch.from_arrays(
                    [wanted.field("item"), *(pa.array([[step[k] for step in path] + above[k] for path in paths], texts) for k in range(2))],
                    ["item", "before", "after"])

    schema = T.StructType([requests.schema["item"], *T.StructType.fromDDL(PATH).fields])
    return grouped.join(segments, ["name", "segment"]).select(
        "levels", "top", "nodes", "children", "before", "after", "wanted").mapInArrow(run, schema)


def with_paths(tables: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest of ``tables`` with the path from each segment's top to the root.
    ``ends`` (name, before, after) has the paths above the trees."""
    found = None
    for table in reversed(tables):
        paths = table.where("last").join(ends, "name")
        if found is not None:
            inner = table.where("NOT last")
            up = descend(inner.select("name", F.col("segment").alias("rank"), F.struct("name", "segment").alias("item")), found)
            paths = paths.unionByName(inner.join(up.select("item.*", "before", "after"), ["name", "segment"]))
        found = paths
    return found


class Manifest:
    """A stored manifest: ``leaves`` (name, rank, doc_id, leaf, kept), the trees of the
    sources with their ranks, and the segments of all trees."""

    def __init__(self, leaves: DataFrame, sources: DataFrame, trees: list[DataFrame], top: list[DataFrame]):
        self.leaves, self.sources, self.trees, self.top = leaves, sources, trees, top

    def root(self) -> str | None:
        """Digest of the whole dataset; None for an empty one."""
        return self.top[-1].where("last").first()["top"] if self.top else None

    def proofs(self, wanted: Column | None = None) -> DataFrame:
        """(doc_id, leaf, subroot, kept, before, after) of every leaf, or of those for
        which ``wanted`` holds: all siblings on the way from the leaf to the root."""
        item = F.struct("doc_id", "leaf", "subroot", "kept")
        leaves = self.leaves.join(self.sources.select("name", F.col("digest").alias("subroot")), "name")
        leaves = leaves.where(F.lit(True) if wanted is None else wanted).select("name", "rank", item.alias("item"))
        if not self.top:
            return leaves.select("item.*", *(F.array().cast("array<string>").alias(side) for side in ("before", "after")))
        root = leaves.sparkSession.createDataFrame([(TOP, [], [])], f"name string, {PATH}")
        ends = descend(self.sources.select(F.lit(TOP).alias("name"), "rank", F.struct("name").alias("item")), with_paths(self.top, root))
        return descend(leaves, with_paths(self.trees, ends.select("item.name", "before", "after"))).select("item.*", "before", "after")


def write_manifest(rows: DataFrame, path: str, fields: Sequence[str] = FIELDS, keep: Sequence[str] = ()) -> Manifest:
    """Builds the manifest of ``rows`` at ``path``, a new folder on shared storage.

    ``fields`` go into the leaves; rows are ordered by doc_id within their source, null
    first, and rows that share a doc_id by their digest. Any other columns are ignored
    but for those named by ``keep``, which the proofs return. An empty table has no root.
    """
    leaves = ranked(rows.select(
        tree_name(F.col("source")).alias("name"), "doc_id", record_digest(*map(F.col, fields)).alias("leaf"),
        F.struct(F.lit(0).alias("_"), *keep).alias("kept")), f"{path}/leaves", ("doc_id", "leaf"))
    trees = build_trees(leaves.select("name", "rank", F.col("leaf").alias("digest")), f"{path}/trees")
    if not trees:
        return Manifest(leaves, leaves.select("name", "rank", F.col("leaf").alias("digest")), [], [])
    roots = trees[0].where("last")
    for table in trees[1:]:
        roots = roots.unionByName(table.where("last"))
    sources = ranked(roots.select(F.lit(TOP).alias("name"), F.col("name").alias("tree"), F.col("top").alias("digest")), f"{path}/sources", ("tree",))
    top = build_trees(sources, f"{path}/top")
    return Manifest(leaves, sources.select(F.col("tree").alias("name"), "rank", "digest"), trees, top)


def siblings_digest() -> Column:
    """Digest of the siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(F.arrays_zip("before", "after"), lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)


def folded(leaf: Column) -> Column:
    """The root that a leaf gives with the siblings of a proof."""
    return F.aggregate(F.arrays_zip("before", "after"), leaf, lambda node, s: F.sha2(
        F.concat(s["before"], node, s["after"]).cast("binary"), 256))
