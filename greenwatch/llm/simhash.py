"""Near duplicates by SimHash fingerprints.

A 64-bit fingerprint is embedded as its bit counts per segment. Two
fingerprints that differ in d bits have bit counts whose Manhattan distance is
at most d, so a range join on the grid of bit counts finds every pair within
the limit; the candidates are then compared bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenwatch.llm.batches import small_batches
from greenwatch.llm.components import connected
from greenwatch.llm.storage import stored

HASH_SEED = 42
SEGMENTS = 16  # of 64 / SEGMENTS bits each


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of each run of ``words`` words of a lower-cased text; a shorter
    text is one run, a text without words has none."""
    tokens = text.lower().split()
    if not tokens:
        return []
    digest = xxhash.xxh64_intdigest
    if len(tokens) <= words:
        return [digest(b" ".join(tokens), HASH_SEED)]
    runs = zip(*(itertools.islice(tokens, k, None) for k in range(words)))
    return [digest(run, HASH_SEED) for run in map(b" ".join, runs)]


def majority_bits(hashes: list[int], sizes: list[int]) -> np.ndarray:
    """Fingerprint of each text from the hashes of all: a bit is 1 when it is
    set in more than half of the text's hashes. ``sizes``: hashes per text."""
    out = np.zeros(len(sizes), dtype="<u8")
    counts = np.asarray(sizes)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.concatenate(([0], np.cumsum(counts[full])[:-1]))
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        packed = np.packbits(2 * ones > counts[full][:, None], axis=1, bitorder="little")
        out[full] = np.ascontiguousarray(packed).view("<u8").ravel()
    return out


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint: long) of every row of ``documents`` (doc_id, text).

    Only A-Z are lower-cased; words are split at ASCII white space. A null text
    counts as empty; a text without words has the fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 64):
            hashes, sizes = [], []
            for text in batch.column(1).to_pylist():
                own = shingle_hashes(text or b"", words)
                hashes += own
                sizes.append(len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(majority_bits(hashes, sizes).view("<i8"))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def bit_count_cell(fingerprint: Column, distance: int, segments: int = SEGMENTS) -> Column:
    """Grid cell of a fingerprint: its bit count in each segment as one digit, leaving
    room for steps of ``distance`` out of the range."""
    width, base = 64 // segments, _base(distance, segments)
    mask = (1 << width) - 1
    digits = [F.bit_count(F.shiftrightunsigned(fingerprint, width * k).bitwiseAND(F.lit(mask).cast("long")))
              .cast("long") * F.lit(base ** k).cast("long") for k in range(segments)]
    return sum(digits[1:], digits[0])


def _base(distance: int, segments: int) -> int:
    return 64 // segments + max(distance, 1) + 1


def grid_steps(distance: int, segments: int = SEGMENTS) -> list[int]:
    """Differences between cells at a Manhattan distance of at most ``distance``,
    one of each pair of opposite steps, and zero."""
    steps, base = {0}, _base(distance, segments)
    for _ in range(distance):
        steps |= {s + sign * base ** k for s in steps for k in range(segments) for sign in (1, -1)}
    return sorted(s for s in steps if s >= 0)


def similar_fingerprints(distinct: DataFrame, distance: int, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a, b) of different values of ``distinct`` (fingerprint: long) that
    differ in at most ``distance`` bits."""
    if distance < 0 or 64 % segments or _base(distance, segments) ** segments >= 1 << 62:
        raise ValueError("the segments must divide 64 bits, and the grid must fit a long")
    cells = distinct.select("fingerprint", bit_count_cell(F.col("fingerprint"), distance, segments).alias("cell"))
    steps = F.array(*(F.lit(s).cast("long") for s in grid_steps(distance, segments)))
    reach = cells.select(F.col("fingerprint").alias("a"), F.col("cell").alias("own"), F.explode(steps).alias("step"))
    reach = reach.select("a", (F.col("own") + F.col("step")).alias("cell"), (F.col("step") == 0).alias("same"))
    # Spark estimates the size of ``reach`` without its many steps and would broadcast it.
    return (reach.hint("merge").join(cells.withColumnRenamed("fingerprint", "b"), "cell")
            .where((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
                   & (~F.col("same") | (F.col("a") < F.col("b"))))
            .select("a", "b"))


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint: long, component_id) for every row of ``documents``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id reachable over links. Rows without a
    doc_id link like any other but never name a component unless all of its rows
    lack one. Equal fingerprints are compared once, however many documents share
    them. An empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(similar_fingerprints(distinct.select("fingerprint"), distance))
    groups = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    names = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
