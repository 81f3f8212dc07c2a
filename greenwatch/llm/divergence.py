"""How much the sources of each language differ in their words.

A first pass counts exactly in how many documents of a language each term stands,
and keeps those in enough of them. The kept terms are packed into shards, each with
a minimal perfect hash that sends a term to its slot, where the term itself is
stored to verify the hit. The shards are broadcast in rounds of bounded size, and a
second pass counts the terms of every source in dense arrays of slots. Its counts
stay packed: one row has those of a source in one shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenwatch.llm.batches import small_batches
from greenwatch.llm.storage import stored

LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000  # probabilities are whole numbers of this part
SHARD_TERMS = 1 << 14
ROUND_TERMS = 1 << 21  # terms broadcast at once; more are counted in further passes
HELD_ENTRIES = 200_000  # different terms that a task gathers before it hands them on
HELD_WORDS = 1 << 22  # words that a task gathers, likewise
HELD_SLOTS = 1 << 23  # slots that a task counts in before it hands them on
SLICE_BYTES = 1 << 20  # of a long text that are split into terms at once
SOURCES_PER_BLOCK = 128

# A-Z become a-z, and every other ASCII character a space.
LETTERS = bytes(c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
COUNTS = "total long, slots array<int>, n array<long>"  # n: occurrences of the term at each slot that has any
TERM_SHARD = "lang string, shard int, shards int, salt int, levels array<binary>, terms array<string>"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text, slice by slice."""
    plain, at = text.translate(LETTERS), 0
    while at < len(plain):
        end = plain.find(b" ", at + SLICE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


class TermNumbers:
    """Numbers the terms of a language in the order in which they come."""

    def __init__(self):
        self.known: defaultdict[bytes, int] = defaultdict()
        self.known.default_factory = self.known.__len__

    def of(self, terms: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, terms), np.int32, len(terms))


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                            F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def frequent_terms(documents: DataFrame, least: int) -> DataFrame:
    """(lang, term) of the terms that stand in at least ``least`` documents of a language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, TermNumbers] = defaultdict(TermNumbers)
        held: dict[str, list[np.ndarray]] = defaultdict(list)  # each term once a document

        def told() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                terms = numbers[lang].known
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([*terms], pa.binary()),
                     pa.array(np.bincount(np.concatenate(parts), minlength=len(terms)))], ["lang", "term", "documents"])
            numbers.clear()
            held.clear()

        for batch in small_batches(batches):
            words = defaultdict(list)
            for number, (lang, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                words[lang] += [numbers[lang].of(part) + (np.int64(number) << 32) for part in terms_of(text)]
            for lang, parts in words.items():
                if parts:
                    held[lang].append(np.unique(np.concatenate(parts)).astype(np.int32))  # the lower half is the term
            if (sum(len(terms.known) for terms in numbers.values()) > HELD_ENTRIES
                    or sum(len(part) for parts in held.values() for part in parts) > HELD_WORDS):
                yield from told()
        yield from told()

    counts = _texts(documents).select("lang", "text").mapInArrow(run, "lang string, term binary, documents long")
    return counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(
        F.col("documents") >= least).select("lang", F.col("term").cast("string").alias("term"))


def _hashes(terms: list[bytes], salt: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(term, salt) for term in terms], np.uint64).view(np.int64)


def shard_of(hashes: np.ndarray, shards: np.ndarray | int) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(20)) % np.asarray(shards).astype(np.uint64)


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes.view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> list[np.ndarray]:
    """Minimal perfect hash over different hashes. On each level, those that have a
    place to themselves keep it, and the others go on to the next; the marked places
    of all levels, counted through, are the slots."""
    levels = []
    while len(hashes):
        places = _place(hashes, len(levels), 3 * len(hashes) // 2 + 1)
        levels.append(np.bincount(places, minlength=3 * len(hashes) // 2 + 1) == 1)
        hashes = hashes[~levels[-1][places]]
    return levels


def slots_of(hashes: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each hash; one that was never stored gets some slot, or the first."""
    slots, left, start = np.zeros(len(hashes), np.int64), np.arange(len(hashes)), 0
    for number, marked in enumerate(levels):
        places = _place(hashes[left], number, len(marked))
        kept = marked[places]
        slots[left[kept]] = start + (np.cumsum(marked) - 1)[places[kept]]
        left, start = left[~kept], start + int(marked.sum())
    return slots


def pack_terms(batch: pd.DataFrame) -> pd.DataFrame:
    """One shard of the terms: each is stored at the slot its perfect hash gives."""
    terms, salt = [term.encode() for term in batch["term"]], 0
    while len(np.unique(hashes := _hashes(terms, salt))) < len(terms):  # two terms with one hash: try another
        salt += 1
    levels, slots = perfect_hash(hashes), np.empty(len(terms), object)
    slots[slots_of(hashes, levels)] = batch["term"].to_numpy()
    first = batch.iloc[0]
    return pd.DataFrame({"lang": [first["lang"]], "shard": [first["shard"]], "shards": [first["shards"]], "salt": [salt],
                         "levels": [[level.tobytes() for level in levels]], "terms": [slots.tolist()]})


def term_shards(terms: DataFrame) -> DataFrame:
    """The kept terms (lang, term) in shards of about SHARD_TERMS terms of one language."""
    sizes = terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards"))

    @F.pandas_udf("int")
    def dealt(term: pd.Series, shards: pd.Series) -> pd.Series:
        return pd.Series(shard_of(_hashes([t.encode() for t in term], 0), shards.to_numpy()).astype(np.int32))

    placed = terms.join(sizes, "lang").select("lang", "term", "shards", dealt("term", "shards").alias("shard"))
    return placed.groupBy("lang", "shard").applyInPandas(pack_terms, TERM_SHARD)


class TermSlots:
    """Finds the slots of terms in the shards of one language that are at hand."""

    def __init__(self, shards: int):
        self.shards, self.held, self.size = shards, {}, 0

    def add(self, shard: int, salt: int, levels: list[bytes], terms: pa.Array) -> None:
        self.held[shard] = (self.size, salt, [np.frombuffer(level, bool) for level in levels], terms.cast(pa.binary()))
        self.size += len(terms)

    def find(self, terms: list[bytes]) -> np.ndarray:
        """Slots of different ``terms``, -1 for those that are not stored."""
        hashes, keys = _hashes(terms, 0), np.array(terms, object)
        shards, found = shard_of(hashes, self.shards), np.full(len(terms), -1)
        for shard, (start, salt, levels, stored_terms) in self.held.items():
            own = np.flatnonzero(shards == shard)
            if not len(own):
                continue
            mine = hashes[own] if not salt else _hashes(keys[own].tolist(), salt)
            slots = slots_of(mine, levels)
            same = pc.equal(stored_terms.take(pa.array(slots)), pa.array(keys[own], pa.binary())).to_numpy(zero_copy_only=False)
            found[own[same]] = start + slots[same]
        return found

    def parts(self, slots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """What ``slots`` has for each shard."""
        for shard, (start, _, _, terms) in self.held.items():
            yield shard, slots[start:start + len(terms)]


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), pa.array(np.concatenate(parts), kind))


def packed_counts(counts: list[np.ndarray]) -> list[pa.Array]:
    """The columns COUNTS, from the occurrences at all slots of each row."""
    slots = [np.flatnonzero(row) for row in counts]
    return [pa.array([int(row.sum()) for row in counts], pa.int64()), _lists(slots, pa.int32()),
            _lists([row[some] for row, some in zip(counts, slots)], pa.int64())]


def summed(counts: DataFrame, *keys: str) -> DataFrame:
    """One row for each ``keys`` of ``counts``, with the sums of its packed counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, key = np.zeros(0, np.int64), []
        for batch in batches:
            slots, n = (batch.column(name).flatten().to_numpy() for name in ("slots", "n"))
            sums = np.pad(sums, (0, max(0, int(slots.max(initial=-1)) + 1 - len(sums))))
            np.add.at(sums, slots, n)
            key = key or [batch.column(name).slice(0, 1) for name in keys]
        yield pa.RecordBatch.from_arrays([*key, *packed_counts([sums])], [*keys, "total", "slots", "n"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in counts.select(*keys).dtypes)
    return counts.select(*keys, "slots", "n").groupBy(*keys).applyInArrow(run, f"{kinds}, {COUNTS}")


def term_counts(documents: DataFrame, shards: DataFrame) -> DataFrame:
    """(lang, source, shard, and COUNTS): how often the stored terms occur in each source."""
    spark = documents.sparkSession
    terms = shards.agg(F.sum(F.size("terms"))).first()[0] or 0
    rounds, found = max(1, -(-terms // ROUND_TERMS)), None
    for number in range(rounds):
        own = spark.sparkContext.broadcast(shards.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(rounds)) == number).toArrow())

        def run(batches: Iterator[pa.RecordBatch], own=own) -> Iterator[pa.RecordBatch]:
            langs: dict[str, TermSlots] = {}
            table = own.value
            columns = (table[c].to_pylist() for c in ("lang", "shards", "shard", "salt", "levels"))
            for at, (lang, shards_, *shard) in enumerate(zip(*columns)):
                langs.setdefault(lang, TermSlots(shards_)).add(*shard, table["terms"][at].values)
            numbers: dict[str, TermNumbers] = defaultdict(TermNumbers)
            held: dict[tuple[str, str], list[np.ndarray]] = defaultdict(list)
            dense: dict[tuple[str, str], np.ndarray] = {}

            def count() -> None:
                # Sources share most of their terms, so each is looked up once for all.
                slots = {lang: langs[lang].find([*terms.known]) for lang, terms in numbers.items()}
                for (lang, source), parts in held.items():
                    if (lang, source) not in dense:
                        dense[lang, source] = np.zeros(langs[lang].size, np.int64)
                    places, counts = np.unique(slots[lang][np.concatenate(parts)], return_counts=True)
                    dense[lang, source][places[places >= 0]] += counts[places >= 0]
                numbers.clear()
                held.clear()

            def told() -> Iterator[pa.RecordBatch]:
                for (lang, source), slots in dense.items():
                    shards, counts = zip(*langs[lang].parts(slots))
                    rows = pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(shards), pa.string()), pa.array([source] * len(shards), pa.string()),
                         pa.array(shards, pa.int32()), *packed_counts(counts)], ["lang", "source", "shard", "total", "slots", "n"])
                    yield rows.filter(pc.greater(rows["total"], 0))
                dense.clear()

            words = 0
            for batch in small_batches(batches):
                for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                    if lang in langs:
                        for part in terms_of(text):
                            held[lang, source].append(numbers[lang].of(part))
                            words += len(part)
                if words > HELD_WORDS or sum(len(terms.known) for terms in numbers.values()) > HELD_ENTRIES:
                    count()
                    words = 0
                    if sum(map(len, dense.values())) > HELD_SLOTS:
                        yield from told()
            count()
            yield from told()

        counted = _texts(documents).mapInArrow(run, f"lang string, source string, shard int, {COUNTS}")
        found = counted if found is None else found.unionAll(counted)
    return summed(found, "lang", "source", "shard")


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed probability of terms in whole parts of SCALE, at least 1. Three digits
    are found at a time, as counts times SCALE may not fit 64 bits."""
    whole, rest = 0, counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + terms)
        whole = whole * 1000 + digits
    return whole + 1


def pair_distances(block: pd.DataFrame) -> pd.DataFrame:
    """Sums of distances over the terms of one shard between the sources of one or two
    blocks. Each row has the packed counts of a source, or none."""
    block = block.sort_values("number")
    numbers, parts = block["number"].to_numpy(), block["part"].to_numpy()
    p = np.zeros((len(block), int(block["terms"].iloc[0])), np.int64)
    if p.size:
        for own, total, kept, slots, n in zip(p, block["total"], block["kept"], block["slots"], block["n"]):
            if slots is not None:
                own[slots] = n
            own[:] = shares(own, total, kept)
    across = parts[0] != parts[-1]
    out = []
    for k in range(len(numbers)):
        others = np.flatnonzero(parts != parts[k] if across else numbers != numbers[k])
        q = p[others]
        out.append(pd.DataFrame({"lang": block["lang"].iloc[0], "number": numbers[k], "other": numbers[others],
                                 "value": ((p[k] - q) ** 2 // q).sum(axis=1)}))
    return pd.concat(out)


def leading_terms(counts: DataFrame, most: int) -> DataFrame:
    """(lang, source, shard, slot, value) of the terms above their share in the language:
    of each row of ``counts`` the ``most`` furthest ones, and all as far as the last of them."""
    def run(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks:
            found = []
            for row in block.itertuples():
                in_lang = np.zeros(row.lang_slots[-1] + 1, np.int64)
                in_lang[row.lang_slots] = row.lang_n
                p, q = shares(row.n, row.total, row.kept), shares(in_lang[row.slots], row.lang_total, row.kept)
                above = p > q
                slots, values = row.slots[above], ((p - q) ** 2 // q)[above]
                if len(values) > most:
                    far = values >= np.partition(values, -most)[-most]
                    slots, values = slots[far], values[far]
                found.append((slots, values))
            if found:
                slots, values = zip(*found)
                names = block[["lang", "source", "shard"]].loc[block.index.repeat([*map(len, slots)])]
                yield names.assign(slot=np.concatenate(slots), value=np.concatenate(values))

    return counts.mapInPandas(run, "lang string, source string, shard int, slot int, value long")


def top(rows: DataFrame, most: int | None = None) -> DataFrame:
    """Ranked by falling value, then by item, within language and source."""
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = rows.withColumn("rank", place)
    return ranked if most is None else ranked.where(F.col("rank") <= most)


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, most_terms: int = 200) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each apart.

    ``documents``: (lang, source, text); null counts as an empty text or name. Returns
    (lang, source, part, item, value, rank). Part 'pair' has every other source of the
    language, with the distance summed over all kept terms; part 'term' the
    ``most_terms`` terms that are furthest above their share in the language. All
    numbers are whole, so that results do not depend on how the work was divided.
    Repeated rows count as documents of their own; an empty table gives no rows.

    Every pair of sources is compared, so the work grows with their square; blocks of
    sources and terms keep each task small.
    """
    shards = stored(term_shards(frequent_terms(documents, least)), "term-shards")
    counts = stored(term_counts(documents, shards), "term-counts")
    groups = _texts(documents).select("lang", "source").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    sizes = shards.groupBy("lang").agg(F.sum(F.size("terms")).cast("long").alias("kept"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = stored(groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").select(
        "lang", "source", number.alias("number"), F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept")), "sources")

    in_lang = summed(counts, "lang", "shard").select("lang", "shard", F.col("slots").alias("lang_slots"), F.col("n").alias("lang_n"))
    lang_total = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    names = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    packed = counts.select("lang", "source", "shard", "slots", "n")
    terms = leading_terms(packed.join(sources, ["lang", "source"]).join(lang_total, "lang").join(in_lang, ["lang", "shard"]), most_terms)
    terms = top(terms.join(names, ["lang", "shard", "slot"]).select("lang", "source", "item", "value"), most_terms)

    # Every source has a row for each shard; a language without kept terms has one empty shard.
    filled = shards.select("lang", "shard", F.size("terms").alias("terms"))
    rows = sources.join(filled, "lang", "left").join(packed, ["lang", "source", "shard"], "left").withColumns(
        {"shard": F.coalesce("shard", F.lit(0)), "terms": F.coalesce("terms", F.lit(0))})
    blocks = sources.groupBy("lang").agg(F.floor(F.max("number") / SOURCES_PER_BLOCK).cast("int").alias("last"))
    part = F.floor(F.col("number") / SOURCES_PER_BLOCK).cast("int")
    rows = rows.join(blocks, "lang").select("lang", "number", "shard", "total", "kept", "terms", "slots", "n", part.alias("part"),
                                            F.explode(F.sequence(F.lit(0), "last")).alias("with"))
    apart = rows.groupBy("lang", "shard", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j")).applyInPandas(
        pair_distances, "lang string, number int, other int, value long").groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    pairs = apart.join(sources.select("lang", "number", "source"), ["lang", "number"]).join(
        sources.select("lang", F.col("number").alias("other"), F.col("source").alias("item")), ["lang", "other"])
    return top(pairs.select("lang", "source", "item", "value")).withColumn("part", F.lit("pair")).unionByName(
        terms.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")
