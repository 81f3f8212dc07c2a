"""The operators applied to the tables of a data folder.

Each function takes (spark, sf_dir), runs one operator over its whole table with
production parameters, and returns its result with texts, spans and ids given as
digests, so that results of different runs can be compared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenwatch.llm import benchmarks, chat, divergence, licenses, mixing, pieces, quality, secrets, simhash, token_store, vectors
from greenwatch.session import output_root


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    found = secrets.secrets(_table(spark, sf_dir, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(secrets.KINDS)]
    plain = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("literal"))
    return found.select("doc_id", *counts[:3], _sha256(secrets.span_list(plain)).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"), counts[3])


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and licenses of every document."""
    found = licenses.scan_licenses(_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0)).cast("long").alias("first_word"),
        F.get("places", F.size("places") - 1).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    documents = _table(spark, sf_dir, "documents")
    model = quality.train(documents, _table(spark, sf_dir, "labels"))
    return documents.select("doc_id", quality.quality_score(model).alias("score")).withColumn(
        "kept", F.col("score") >= quality.LEAST_SCORE)


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Number and digest of the ids of encoded documents, and digest of the decoded texts."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document and what they decode to."""
    return piece_digests(pieces.encoded(_table(spark, sf_dir, "documents")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return vectors.near_duplicates(_table(spark, sf_dir, "embeddings"))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, written to a new store and read back from it."""
    path = f"{output_root(spark)}/tokens/{uuid.uuid4().hex}"
    token_store.write_tokens(_table(spark, sf_dir, "documents"), path)
    documents = token_store.read_tokens(spark, path).select("doc_id", "shard", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return documents.join(token_store.shard_starts(spark, path), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads back their turns and the text under the loss mask."""
    read = chat.formatted_conversations(turns).select(
        "conv_id", "formatted", chat.parsed(F.col("formatted")).alias("turns"),
        chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    turn_texts = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(F.array_join(turn_texts, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), _sha256(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = benchmarks.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda n, span: n + span["end"] - span["start"]).cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and by which terms."""
    return divergence.source_divergence(_table(spark, sf_dir, "documents"))
