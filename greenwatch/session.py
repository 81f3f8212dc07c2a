"""Session settings and shared locations.

``build_session`` gives the settings the jobs are written for: UTC session
time, adaptive query execution with skew-join splitting and partition
coalescing, stream state on disk, and no web UI. ``output_root`` and ``checkpoint_root`` resolve the
shared folders jobs write to from the session itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.greenwatch.outputRoot"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "greenwatch", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def output_root(spark: SparkSession) -> str:
    """Folder for written outputs: ``spark.greenwatch.outputRoot`` if set, else
    ``greenwatch`` under the session's warehouse directory (shared storage on a
    cluster)."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return _strip(root)
    return _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/greenwatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder as named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the output root is set as the
    checkpoint directory, so ``DataFrame.checkpoint`` can cut lineage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip(current)
    named = spark.conf.get("spark.checkpoint.dir", None)
    target = _strip(named) if named else output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return _strip(sc.getCheckpointDir() or target)
