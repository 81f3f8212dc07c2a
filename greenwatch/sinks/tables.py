"""Stored outputs with numbered versions.

Each write goes to a new version folder under ``<root>/<name>/``; once the data is
fully written, a commit record with the next number is created under
``<root>/<name>/_commits/``. Readers take the newest commit, so they see either the
previous or the new content, never a mix, and a failed run leaves the previous
version readable.

A number can be taken only once. A run that finds its number taken was overtaken: a
replacement takes the next one, a merge is repeated on the newer table, so that
overlapping runs lose nothing. The storage must refuse to rename a file over
another one, as HDFS does. Nothing is deleted: a version folder is never reused.

A table stored by partition keeps the folders of unchanged partitions, so its newest
commit may need old version folders; ``folders_in_use`` lists them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "sep": ",", "dateFormat": "yyyy-MM-dd"}


def new_version() -> str:
    """Sortable unique version id: UTC time to the microsecond plus a random tag."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a pattern, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or ())


def _try_commit(spark: SparkSession, root: str, name: str, number: int, record: dict) -> bool:
    """Create commit ``number`` of a table, whole or not at all; False if it exists."""
    fs = spark._jvm.org.apache.hadoop.fs
    folder = f"{root}/{name}/_commits"
    draft, target = fs.Path(f"{folder}/_{uuid.uuid4().hex}"), fs.Path(f"{folder}/{number:012d}.json")
    conf = spark._jsc.hadoopConfiguration()
    with_time = record | {"name": name, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    stream = draft.getFileSystem(conf).create(draft)
    stream.write(json.dumps(with_time).encode())
    stream.close()
    try:
        fs.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf).rename(
            draft, target, spark.sparkContext._gateway.new_array(fs.Options.Rename, 0))
    except Py4JJavaError as error:
        draft.getFileSystem(conf).delete(draft, False)
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    return True


def _commit(spark: SparkSession, root: str, name: str, path: str | None, fmt: str, parts: dict[str, str] | None = None,
            merged_upto: int | None = None) -> None:
    """Commit a replacement of the whole table, whatever its newest version is."""
    record = {"path": path, "format": fmt, "parts": parts, "merged_upto": merged_upto, "batches": []}
    while not _try_commit(spark, root, name, _newest_number(spark, root, name) + 1, record):
        pass


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet", partition_by=None,
            options: dict | None = None, version: str | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and commit it; returns the data path."""
    version = version or new_version()
    path = f"{root}/{name}/{version}"
    opts = dict(CSV_OPTIONS) if fmt == "csv" else {}
    opts.update(options or {})
    writer = df.write.format(fmt).mode("errorifexists").options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _commit(df.sparkSession, root, name, path, fmt)
    return path


def _newest_number(spark: SparkSession, root: str, name: str) -> int:
    records = _matching(spark, f"{root}/{name}/_commits/[0-9]*.json")
    return int(records[-1].rpartition("/")[2].removesuffix(".json")) if records else 0


def latest_commit(spark: SparkSession, root: str, name: str) -> dict | None:
    """The newest commit record of a table, or None before the first commit:
    path (None: the table is empty and has no folder), format, parts (folder of each
    partition), merged_upto (epoch microseconds up to which input rows are in),
    batches (names of the batches merged in) and number."""
    number = _newest_number(spark, root, name)
    if not number:
        return None
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_commits/{number:012d}.json")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")) | {"number": number}
    finally:
        stream.close()


def read_published(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                   options: dict | None = None) -> DataFrame:
    """The newest committed version of table ``name``. A missing data folder is an error."""
    commit = latest_commit(spark, root, name)
    if commit is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    by_partition = commit["parts"] is not None
    if schema is None and (by_partition or commit["path"] is None):
        raise ValueError(f"{name} is empty or stored by partition; pass its schema to read it")
    if commit["path"] is None or (by_partition and not commit["parts"]):
        return spark.createDataFrame([], schema)
    if by_partition:
        return _read_folders(spark, commit["parts"].values(), schema)
    reader = spark.read.format(commit["format"])
    opts = dict(CSV_OPTIONS) if commit["format"] == "csv" else {}
    opts.update(options or {})
    reader = reader.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(commit["path"])


def folders_in_use(spark: SparkSession, root: str, name: str) -> list[str]:
    """Data folders that the newest version of a table needs. Any other version
    folder of the table may be removed once no running job reads it."""
    commit = latest_commit(spark, root, name)
    if commit is None:
        return []
    return sorted((commit["parts"] or {}).values()) if commit["parts"] is not None else [commit["path"]] * bool(commit["path"])


def unused_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """Version folders of a table that its newest version does not need. They may be
    removed once no running job reads or writes them; the library never does so."""
    used = [_plain(folder) for folder in folders_in_use(spark, root, name)]
    found = _matching(spark, f"{root}/{name}/[0-9]*")
    return [folder for folder in found if not any(f"{path}/".startswith(f"{_plain(folder)}/") for path in used)]


def _plain(path: str) -> str:
    """A path without scheme and host, which listings add."""
    return path[path.index("/", path.index("://") + 3):] if "://" in path else path.partition(":")[2] or path


def publish_and_read(df: DataFrame, root: str, name: str, schema: T.StructType | None = None, **kw) -> DataFrame:
    """Publish, then return the committed table read back (a cut in the lineage)."""
    publish(df, root, name, **kw)
    return read_published(df.sparkSession, root, name, schema=schema if schema is not None else df.schema)


def publish_partitions(df: DataFrame, root: str, dataset: str, column: str, tables: dict[str, str],
                       version: str | None = None) -> str:
    """Write ``df`` once, partitioned by ``column``, and commit each partition
    value's folder as its own table: ``tables`` maps value -> table name. One
    job writes every table; each table flips to the new version on its commit.
    A value without rows is committed as an empty table."""
    version = version or new_version()
    path = f"{root}/{dataset}/{version}"
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    for value, name in tables.items():
        folder = f"{path}/{column}={value}"
        _commit(df.sparkSession, root, name, folder if _matching(df.sparkSession, folder) else None, "parquet")
    return path


PART = "_part"


def _read_folders(spark: SparkSession, folders, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*sorted(folders))


def _write_parts(df: DataFrame, path: str, part: Column) -> dict[str, str]:
    """Write ``df`` with one folder for each value of ``part`` (data files keep
    every column); returns the folder of each value written."""
    df.withColumn(PART, part.cast("string")).write.mode("errorifexists").partitionBy(PART).parquet(path)
    return {folder.rpartition(f"/{PART}=")[2]: folder for folder in _matching(df.sparkSession, f"{path}/{PART}=*")}


def publish_by_partition(df: DataFrame, root: str, name: str, part: Column, merged_upto: int | None = None) -> None:
    """Write ``df`` as a new version stored by ``part`` and commit its folders."""
    version = new_version()
    path = f"{root}/{name}/{version}"
    _commit(df.sparkSession, root, name, path, "parquet", _write_parts(df, path, part), merged_upto)


class TableMerge:
    """New rows on their way into a table stored by ``part``.

    The new rows are written when the merge begins, so their plan runs once. ``commit``
    combines them with the partitions they fall in; every other partition keeps its
    folder. If another run has stored something meanwhile, the rows are combined with
    the newer table instead, so both runs keep their rows, and readers see each whole.
    ``combine(stored, new)`` gives the new content of partitions that have stored rows.

    A merge named by ``batch`` happens once: it changes nothing if the table already
    holds that batch. The driver holds the names of the partitions, never rows.
    """

    def __init__(self, new: DataFrame, root: str, name: str, part: Column, combine: Callable[[DataFrame, DataFrame], DataFrame],
                 batch: str | None = None, merged_upto: int | None = None, base: dict | None = None):
        self.spark, self.schema, self.root, self.name, self.part = new.sparkSession, new.schema, root, name, part
        self.combine, self.batch, self.merged_upto = combine, batch, merged_upto
        self.base = base or latest_commit(self.spark, root, name)
        self.path = f"{root}/{name}/{new_version()}"
        self.written = _write_parts(new, self.path, part)

    def commit(self, repeat: bool = True) -> bool:
        """Store the merge. Without ``repeat``, gives up and returns False when overtaken."""
        while not self._try(self.base or {}):
            if not repeat:
                return False
            self.base = latest_commit(self.spark, self.root, self.name)
        return True

    def _try(self, base: dict) -> bool:
        batches, stored = base.get("batches", []), base.get("parts") or {}
        if not self.written or self.batch in batches:
            return True
        parts, both = dict(self.written), self.written.keys() & stored.keys()
        if both:
            merged = self.combine(*(_read_folders(self.spark, [of[value] for value in both], self.schema) for of in (stored, self.written)))
            parts |= _write_parts(merged, f"{self.path}-{uuid.uuid4().hex[:8]}", self.part)
        return _try_commit(self.spark, self.root, self.name, base.get("number", 0) + 1, {
            "path": self.path, "format": "parquet", "parts": stored | parts,
            "merged_upto": base.get("merged_upto") if self.merged_upto is None else self.merged_upto,
            "batches": batches + [self.batch] * (self.batch is not None)})


def merge_by_partition(new: DataFrame, root: str, name: str, part: Column,
                       combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``new`` into a table stored by ``part``, rewriting only the partitions
    that its rows fall in. Without new rows nothing changes."""
    TableMerge(new, root, name, part, combine).commit()


def upsert_by_partition(changed: DataFrame, root: str, name: str, keys, part: Column) -> None:
    """Replace the rows of ``changed``'s keys, and add those of new keys, in a table stored by ``part``."""
    merge_by_partition(changed, root, name, part, lambda stored, new: stored.join(
        new.select(*keys), list(keys), "left_anti").unionByName(new))
