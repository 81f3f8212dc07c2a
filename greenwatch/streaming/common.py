"""Stream sources and the upsert step shared by the streaming jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from greenwatch.session import checkpoint_root, output_root
from greenwatch.sources.files import check_files
from greenwatch.sinks.tables import latest_commit, publish, read_published, upsert_by_partition


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``landing_dir`` (oldest first), read with a fixed schema.
    A file there that lacks a column is an error, not a column of NULLs."""
    check_files(spark, landing_dir, schema.fieldNames(), glob)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def source_tag(landing_dir: str, glob: str) -> str:
    """Stable short name of a stream source: state and stored tables of one
    source never mix with another's, and a restart finds its own checkpoint."""
    return hashlib.sha1(f"{landing_dir.rstrip('/')}|{glob}".encode()).hexdigest()[:12]


def stream_locations(spark: SparkSession, job: str, landing_dir: str, glob: str,
                     out_root: str | None, checkpoint: str | None) -> tuple[str, str]:
    """(output root, checkpoint location) of a streaming job over one source."""
    tag = source_tag(landing_dir, glob)
    root = out_root or f"{output_root(spark)}/streams/{job}-{tag}"
    state_tag = source_tag(f"{landing_dir}|{root}", glob)
    return root, checkpoint or f"{checkpoint_root(spark)}/streams/{job}-{state_tag}"


def read_or_none(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame | None:
    """The newest version of a stored table, or None before its first commit."""
    return None if latest_commit(spark, root, name) is None else read_published(spark, root, name, schema=schema)


def upsert(changed: DataFrame, root: str, name: str, keys: Sequence[str], part: Column | None = None) -> DataFrame:
    """Replace the rows of ``changed``'s keys in table ``name`` (inserting new
    keys) and commit a new version; returns the new content read back. With
    ``part``, the table is stored by that expression and only the partitions
    the changed rows fall in are rewritten."""
    spark = changed.sparkSession
    if part is not None:
        upsert_by_partition(changed, root, name, keys, part)
        stored = read_or_none(spark, root, name, changed.schema)
        return stored if stored is not None else spark.createDataFrame([], changed.schema)
    current = read_or_none(spark, root, name, changed.schema)
    merged = changed if current is None else current.join(changed.select(*keys), list(keys), "left_anti").unionByName(changed)
    publish(merged, root, name)
    return read_published(spark, root, name, schema=changed.schema)


def table_pattern(data_dir: str, name: str) -> str:
    """Path pattern of a stored table, a single Parquet file or a folder of part
    files. A stream only accepts a single file if its path is a pattern."""
    return f"{data_dir}/{name}.parque[t]"


def merge_batches(stream: DataFrame, merge: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass everything available now to ``merge`` in batches, then stop; the next
    start resumes from ``checkpoint``. Each batch is written once before
    ``merge`` reads it, so that its stateful stage runs only once."""
    checkpoint_root(stream.sparkSession)
    query = (stream.writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: merge(batch.checkpoint(), batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
