"""Token ids in sharded files with keyed access.

A store is a Parquet table with one row per shard of consecutive documents. The
ids lie in one raw payload; a minimal perfect hash sends each document key to
its slot, which holds a fingerprint of the key and the place of its ids. A
lookup thus costs the same however many documents a shard has, and reads no keys.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from greenwatch.llm.batches import small_batches

SHARD_TOKENS = 1 << 20
CACHED_WORDS = 800_000
TOKENIZER_FILE = "word_bpe_49k.json"
NO_KEY = -(1 << 63)  # stands for a null key inside a shard
SLOT = np.dtype([("print", "<u4"), ("row", "<u4"), ("rows", "<u4")])
SHARD_SCHEMA = ("shard long, first_key long, last_key long, documents long, tokens long, keys binary, seeds binary, slots binary, "
                "ends binary, payload binary")
BUCKET_KEYS = 4  # keys per bucket of the hash, on average


def _mixed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of integer keys under a seed."""
    x = keys.astype(np.uint64) + np.asarray(seed).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _prints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1 << 40) >> np.uint64(32)).astype("<u4")


def build_index(keys: np.ndarray) -> np.ndarray:
    """Seeds of a minimal perfect hash over different keys, one for each bucket.

    Buckets are placed from the largest on, each with the first seed that sends
    its keys to free slots; a single key takes a free slot directly, which the
    seed then names as -1 - slot.
    """
    buckets = max(1, -(-len(keys) // BUCKET_KEYS))
    seeds, taken = np.zeros(buckets, "<i4"), np.zeros(len(keys), bool)
    home = (_mixed(keys, 0) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    sizes = np.bincount(home, minlength=buckets)
    starts = np.cumsum(sizes) - sizes
    singles = []
    for bucket in np.argsort(-sizes, kind="stable"):
        own = keys[order[starts[bucket]:starts[bucket] + sizes[bucket]]]
        if len(own) == 1:
            singles.append(bucket)
        seed = 0
        while len(own) > 1:
            tries = np.arange(seed + 1, seed + 33)
            slots = (_mixed(own[None, :], tries[:, None]) % np.uint64(len(keys))).astype(np.int64)
            ranked = np.sort(slots, axis=1)
            good = np.flatnonzero(~taken[slots].any(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1))
            if len(good):
                seeds[bucket] = tries[good[0]]
                taken[slots[good[0]]] = True
                break
            seed += 32
    seeds[singles] = -1 - np.flatnonzero(~taken)
    return seeds


def slot_of(keys: np.ndarray, seeds: np.ndarray, slots: int) -> np.ndarray:
    """Slot that each key is sent to; a key that was never stored gets some slot too."""
    seed = seeds[(_mixed(keys, 0) % np.uint64(len(seeds))).astype(np.int64)].astype(np.int64)
    hashed = (_mixed(keys, np.maximum(seed, 0)) % np.uint64(slots)).astype(np.int64)
    return np.where(seed < 0, -1 - seed, hashed)


def pack_shard(number: int, keys: list[int], ids: list[bytes], width: int) -> dict:
    """One row of the store from the ascending keys of documents and their ids."""
    rows = np.array(keys, np.int64)
    different, first, count = np.unique(rows, return_index=True, return_counts=True)
    seeds = build_index(different)
    slots = np.zeros(len(different), SLOT)
    slots[slot_of(different, seeds, len(different))] = list(zip(_prints(different), first, count))
    ends = np.cumsum([len(x) // width for x in ids]).astype("<u4")
    return {"shard": number, "first_key": int(rows.min()), "last_key": int(rows.max()), "documents": len(keys), "tokens": int(ends[-1]), "keys": rows.astype("<i8").tobytes(),
            "seeds": seeds.tobytes(), "slots": slots.tobytes(), "ends": ends.tobytes(), "payload": b"".join(ids)}


def find_rows(shard: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and number of rows of each key within a shard; none for keys
    whose fingerprint isn't the stored one."""
    slots = np.frombuffer(shard["slots"], SLOT)
    found = slots[slot_of(keys, np.frombuffer(shard["seeds"], "<i4"), len(slots))]
    return found["row"].astype(np.int64), np.where(found["print"] == _prints(keys), found["rows"], 0).astype(np.int64)


class WordCoder:
    """Encodes texts with a tokenizer that drops white space, word by word, so that
    frequent words are encoded only once."""

    STEM = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
    SAMPLE = ("ab. c\nd", "Zebra, QUICK jumps.\nover", "the tokenizer")

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.words: dict[str, bytes] = {"": b""}
        if any(self.packed(text) != self.encode(text) for text in self.SAMPLE):
            raise ValueError(f"{file}: needs a tokenizer that encodes lower-case words by themselves")

    def packed(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def word(self, word: str) -> bytes:
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
            self.words[""] = b""
        parts = self.STEM.fullmatch(word)
        if not parts:
            ids = self.packed(word)
        elif (stem := parts[1].lower()) != word:
            ids = self.known(stem) + self.known(parts[2])
        elif word.isascii():  # such a word reaches the tokenizer's model as it is
            ids = np.array([token.id for token in self.tokenizer.model.tokenize(word)], f"<u{self.width}").tobytes()
        else:
            ids = self.packed(word)
        self.words[word] = ids
        return ids

    def known(self, word: str) -> bytes:
        ids = self.words.get(word)
        return self.word(word) if ids is None else ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian integers of ``width`` bytes."""
        get, word = self.words.get, self.word
        return b"".join([word(w) if (ids := get(w)) is None else ids for w in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=2)
def coder(file: str) -> WordCoder:
    """One coder per worker process and file."""
    return WordCoder(file)


def write_tokens(documents: DataFrame, path: str, end_id: int = 2, tokenizer_dir: str | None = None,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``documents`` (doc_id, text) and write them as a store at ``path``.

    Documents lie in ascending order of doc_id, null first, each followed by
    ``end_id``; a null or empty text is the end id alone. Rows that share a
    doc_id lie side by side; however many they are, they are dealt to several
    tasks and go on in the next shard. A shard ends after ``shard_tokens`` ids.
    ``tokenizer_dir`` holds the tokenizer on every machine and defaults to
    the environment variable TOKENIZER_DIR there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = coder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end = int(end_id).to_bytes(words.width, "little")
        number, keys, ids, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in small_batches(batches):
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                key = NO_KEY if key is None else key
                if size >= shard_tokens * words.width:
                    yield pa.RecordBatch.from_pylist([pack_shard(number, keys, ids, words.width)], schema)
                    number, keys, ids, size = number + 1, [], [], 0
                keys.append(key)
                ids.append(words.encode(text or "") + end)
                size += len(ids[-1])
        if keys:
            yield pa.RecordBatch.from_pylist([pack_shard(number, keys, ids, words.width)], schema)

    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.binary())
                        for name, kind in (field.split() for field in SHARD_SCHEMA.split(", "))])
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("mark"),
                            F.monotonically_increasing_id().alias("row"))  # parts equal rows
    ordered = rows.repartitionByRange("doc_id", "mark", "row").sortWithinPartitions("doc_id", "mark")
    ordered.select("doc_id", "text").mapInArrow(run, SHARD_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, shard, start, n_tokens, ids) of every document of the store at ``path``.

    start counts the ids before it in its shard (see ``shard_starts``); ids: binary,
    little-endian 32-bit integers. Each document is found through the index of
    its shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            shard = batch.to_pylist()[0]
            keys = np.frombuffer(shard["keys"], "<i8")
            ends = np.frombuffer(shard["ends"], "<u4").astype(np.int64)
            payload = np.frombuffer(shard["payload"], f"<u{len(shard['payload']) // shard['tokens']}")
            different = np.unique(keys)
            first, count = find_rows(shard, different)
            rows = np.repeat(first, count) + np.concatenate([np.arange(n) for n in count])
            starts = np.where(rows > 0, ends[rows - 1], 0)
            for k in range(0, len(rows), 256):
                part = slice(k, k + 256)
                yield pa.RecordBatch.from_arrays([
                    pa.array([None if key == NO_KEY else key for key in np.repeat(different, count)[part].tolist()],
                             pa.int64()),
                    pa.array(np.full(len(rows[part]), shard["shard"])), pa.array(starts[part]),
                    pa.array(ends[rows][part] - starts[part]),
                    pa.array([payload[a:b].astype("<u4").tobytes() for a, b in zip(starts[part], ends[rows][part])],
                             pa.binary())], ["doc_id", "shard", "start", "n_tokens", "ids"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return shards.mapInArrow(run, "doc_id long, shard long, start long, n_tokens long, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """(shard, shard_start): the ids of all shards before each one; a row per shard."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(SHARD_SCHEMA).parquet(path).select(
        "shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))


def look_up(shards: DataFrame, keys: list[int]) -> DataFrame:
    """(doc_id, ids: array of long) of the few documents named by ``keys``.

    Shards lie in the order of their keys, so only those whose range holds a wanted key
    are read: their index and payload, never the keys. A key may be found in a shard
    that lacks it once in four billion tries.
    """
    if not keys:
        return shards.sparkSession.createDataFrame([], "doc_id long, ids array<long>")
    near = reduce(or_, (F.lit(int(key)).between(F.col("first_key"), F.col("last_key")) for key in keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.array(keys, np.int64)
        for batch in small_batches(batches, 1):
            shard = batch.to_pylist()[0]
            ends = np.concatenate(([0], np.frombuffer(shard["ends"], "<u4").astype(np.int64)))
            payload = np.frombuffer(shard["payload"], f"<u{len(shard['payload']) // shard['tokens']}")
            rows = [(int(key), payload[ends[r]:ends[r + 1]].tolist())
                    for key, first, count in zip(wanted, *find_rows(shard, wanted)) for r in range(first, first + count)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["doc_id", "ids"])

    return shards.where(near).select("tokens", "seeds", "slots", "ends", "payload").mapInArrow(run, "doc_id long, ids array<long>")
