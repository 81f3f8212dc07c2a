"""Document fingerprints as threshold-scaled sketches.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
Sketches of texts of any length can thus be compared and merged, and the share
of one in another estimates how much of one text the other contains.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenwatch.llm.batches import small_batches

SHINGLE_WORDS = 5
SCALE = 2  # one hash in so many is kept; many, so that texts of a few words have some too
BASE = 0x100000001B3  # odd, so that its powers have inverses among 64-bit integers
STEP = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Sketcher:
    """Sketches texts; keeps the powers that the hashes need."""

    def __init__(self, words: int = SHINGLE_WORDS, scale: int = SCALE):
        self.words, self.limit = words, np.uint64((1 << 32) // scale)
        self.up = self.down = np.empty(0, np.uint64)

    def sketch(self, text: bytes) -> np.ndarray:
        """Kept hashes of a text's shingles, ascending: 32-bit integers.

        A-Z are lower-cased, words split at ASCII white space. A text of fewer
        words is one shingle; a text without words has none. If no hash lies under
        the limit, the smallest stands for the text; sketches of longer texts that
        contain it lack that hash. With a scale of 2, this befalls one text of n
        shingles in 2 ** n.
        """
        letters = np.frombuffer(text.lower(), np.uint8)
        if len(letters) > len(self.up):
            self.up = _powers(BASE, 2 * len(letters))
            self.down = _powers(pow(BASE, -1, 1 << 64), 2 * len(letters))
        inside = np.concatenate(([False], (letters != 32) & ((letters < 9) | (letters > 13)), [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.uint32)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
            (letters.astype(np.uint64) + np.uint64(1)) * self.up[:len(letters)], dtype=np.uint64)))
        hashes = _mixed((sums[ends] - sums[starts]) * self.down[starts])
        size = min(self.words, len(hashes))
        runs = np.zeros(len(hashes) - size + 1, np.uint64)
        for k in range(size):
            runs = runs * np.uint64(STEP) + hashes[k:k + len(runs)]
        short = np.unique(_mixed(runs) >> np.uint64(32))
        kept = short[short < self.limit]
        return (kept if len(kept) else short[:1]).astype(np.uint32)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other has too; 1 for
    two texts without words, 0 for one."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def fingerprints(rows: DataFrame, texts: Mapping[str, str], likeness: Mapping[str, tuple[str, str]] | None = None,
                 words: int = SHINGLE_WORDS, scale: int = SCALE) -> DataFrame:
    """``rows`` with the text columns named by ``texts`` replaced by fingerprints.

    ``texts`` gives the name of each fingerprint column: the sketch as eight
    hexadecimal digits per hash, ascending. ``likeness`` adds columns (0 to 1) that
    compare two of the text columns. A null text counts as empty. Other columns,
    null or not, stay as they are.
    """
    likeness = likeness or {}
    rest = [c for c in rows.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(words, scale)
        for batch in small_batches(batches):
            found = {name: [sketcher.sketch(text or b"") for text in column.to_pylist()]
                     for name, column in zip(texts, batch.columns[len(rest):])}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(rest)],
                 *(pa.array([x.astype(">u4").tobytes().hex() for x in found[name]], pa.string()) for name in texts),
                 *(pa.array([containment(*x) for x in zip(found[a], found[b])], pa.float64())
                   for a, b in likeness.values())], names)

    kept = rows.select(*rest)
    names = [*rest, *texts.values(), *likeness]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema),
                        *(f"`{name}` string" for name in texts.values()), *(f"`{name}` double" for name in likeness)])
    return rows.select(*rest, *(F.col(name).cast("binary") for name in texts)).mapInArrow(run, schema)


def merged(sketched: DataFrame, fingerprint: str, by: Sequence[str], scale: int = SCALE) -> DataFrame:
    """Sketches of whole groups of texts: (*by, hash), one row for each different hash.

    ``sketched`` has the fingerprints as :func:`fingerprints` gives them. A merged
    sketch is the one that the group's texts would have together, so groups may be
    merged again. A higher ``scale`` than that of the fingerprints keeps
    accordingly fewer hashes, which is what large groups need. Null keys form a
    group of their own; texts without words, or null, add nothing. As rows, a group
    of any size is spread over many tasks. Hashes have 32 bits, so unions of over
    a hundred million shingles look a few percent more alike than they are.
    """
    digits = F.explode(F.regexp_extract_all(fingerprint, F.lit("(.{8})"))).alias("digits")
    hashes = sketched.select(*by, digits).select(*by, F.conv("digits", 16, 10).cast("long").alias("hash"))
    return hashes.where(F.col("hash") < F.lit((1 << 32) // scale)).distinct()


def group_containment(groups: DataFrame, others: DataFrame, by: Sequence[str]) -> DataFrame:
    """(*by, n_hashes, containment) for each group of ``groups`` with a hash: the
    estimated share of its shingles that the texts behind ``others`` hold.

    Both are merged sketches of one scale; all groups of ``others`` count together,
    such as the sources that a corpus has already.
    """
    held = others.select("hash").distinct().withColumn("held", F.lit(1))
    return groups.join(held, "hash", "left").groupBy(*by).agg(
        F.count("*").alias("n_hashes"), (F.count("held") / F.count("*")).alias("containment"))
