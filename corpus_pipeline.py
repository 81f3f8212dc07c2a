"""Prepares the documents table for training: a chain of stages, each of which works
on all that the one before kept.

``run`` applies them in order. Every stage takes (spark, docs, sf_dir) and its
result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenwatch.llm import mixing, pieces, quality, secrets, simhash
from greenwatch.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): every row of ``docs`` as one value with an own number, stored so that
    all later readers see the same. A doc_id may be missing or stand in several rows,
    and columns may have any names."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")), "numbered")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id,
    or any if none has one."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(
        F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row"))
    kept = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    rows = numbered(docs)
    taken = mixing.mix(rows.select("doc.doc_id", "doc.source", "doc.text", "row"), keep=("row",)).where("copies > 0").select("row", "copies")
    return rows.join(taken, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document taken."""
    return pieces.encoded(docs).select("doc_id", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
