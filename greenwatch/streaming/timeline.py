"""The daily timeline kept current from a stream of observation files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greenwatch.operators.observations import coded_scan
from greenwatch.operators.timeline import daily_timeline, timeline_partition
from greenwatch.sources.observations import OBSERVATION_SCHEMA
from greenwatch.streaming.common import file_stream, merge_batches, read_or_none, stream_locations, table_pattern, upsert

TIMELINE_KEYS = ("data_type", "region", "date")
TABLE = "streaming_daily_timeline"


def timeline_stream(observations: DataFrame) -> DataFrame:
    """Streaming daily means keyed by the integer data type code. The state
    store keeps (sum, count) per key, so late rows update their day no matter
    how late they arrive; update mode emits the keys a batch changed."""
    return daily_timeline(coded_scan(observations))


def start_daily_timeline(spark: SparkSession, landing_dir: str, glob: str = "*.parquet",
                         out_root: str | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None, table: str = TABLE) -> DataFrame:
    """Run the stream over all files available now; returns the stored timeline."""
    root, checkpoint = stream_locations(spark, table, landing_dir, glob, out_root, checkpoint)
    stream = timeline_stream(file_stream(spark, landing_dir, OBSERVATION_SCHEMA, glob, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, root, table, TIMELINE_KEYS, timeline_partition(batch))

    merge_batches(stream, merge, checkpoint)
    stored = read_or_none(spark, root, table, stream.schema)
    return stored if stored is not None else spark.createDataFrame([], stream.schema)


def streaming_daily_timeline(spark: SparkSession, data_dir: str, out_root: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """The stored timeline after streaming the folder's observation table."""
    return start_daily_timeline(spark, table_pattern(data_dir, "observations"), out_root=out_root, checkpoint=checkpoint)
