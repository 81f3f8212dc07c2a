"""Benchmark decontamination: passages of test items inside training texts.

Runs of consecutive words of the test items, the windows, are looked up in the
documents. A window holds a whole block of about half its words that starts at a
multiple of the block's length, wherever the window lies. So only these blocks of a
document are hashed, and tested against a small table of the items' blocks that
every task gets. Around the few blocks that pass, whole windows are joined with
those of the items by their words.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenwatch.llm.storage import stored

WINDOW_WORDS = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TABLE_BYTES = 1 << 19  # of the table of blocks sent to all tasks, however many items there are


def words_of(text: Column) -> Column:
    """Words of a text, A-Z in lower case; none for null. One pass lowers letters and
    turns all that stands between words into spaces."""
    between = "".join(c for c in map(chr, range(128)) if not c.isalnum())
    plain = F.translate(F.coalesce(text, F.lit("")), between + string.ascii_uppercase, " " * len(between) + string.ascii_lowercase)
    return F.array_remove(F.split(plain, " "), "")


def window_text(words: Column, start: Column, size: Column | int) -> Column:
    """``size`` words from ``start`` on, counted from 0, joined by spaces."""
    return F.array_join(F.slice(words, start + 1, size), " ")


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(item, size, words) of each different window of each item; an item of fewer
    words is one window. Rows with the same item_id are one item; null is an item ''."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(F.col("text")).alias("of"))
    size = F.least(F.size("of"), F.lit(window))
    starts = F.sequence(F.lit(0), F.size("of") - size)
    return items.where(F.size("of") > 0).select("item", size.alias("size"), F.explode(F.transform(
        starts, lambda at: window_text(F.col("of"), at, size))).alias("words")).distinct()


def block_words(size: Column | int) -> Column | int:
    """Length of the blocks of which a window of ``size`` words always holds a whole one."""
    return (size + 1) // 2 if isinstance(size, int) else F.floor((size + 1) / 2).cast("int")


def block_place(words: Column, start: Column, size: int) -> Column:
    """Place of a block in the table, from 1."""
    return (F.pmod(F.xxhash64(F.slice(words, start + 1, size)), F.lit(TABLE_BYTES)) + 1).cast("int")


def block_table(windows: DataFrame, size: int) -> bytes:
    """Table that marks the places of all blocks of ``size`` words in ``windows``."""
    words = F.split("words", " ")
    places = windows.where(block_words(F.col("size")) == size).select(F.explode(F.transform(
        F.sequence(F.lit(0), F.size(words) - size), lambda at: block_place(words, at, size))).alias("place")).distinct()
    table = bytearray(TABLE_BYTES)
    for place in places.toArrow()["place"].to_pylist():
        table[place - 1] = 1
    return bytes(table)


def possible_windows(words: Column, table: bytes, size: int, sizes: Sequence[int]) -> Column:
    """Windows (start, size, words) around the blocks of a document that are marked in
    the table. The first block that starts within a window stands for it."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(words) / size).cast("int")), lambda k: k * size)
    marked = F.filter(blocks, lambda at: (at + size <= F.size(words)) & (
        F.substring(F.lit(table), block_place(words, at, size), 1) == F.lit(b"\x01")))
    around = F.flatten(F.transform(marked, lambda at: F.sequence(F.greatest(at - size + 1, F.lit(0)), at)))

    def of_size(n: int) -> Column:
        inside = F.filter(around, lambda at: at + n <= F.size(words))
        return F.transform(inside, lambda at: F.struct(
            at.alias("start"), F.lit(n).alias("size"), window_text(words, at, n).alias("words")))
    return F.concat(*map(of_size, sizes))


def merged(hits: Column) -> Column:
    """Spans (start, end) of words covered by windows (start, size), apart and in order."""
    def add(spans: Column, hit: Column) -> Column:
        last, end = F.element_at(spans, -1), hit["start"] + hit["size"]
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], end).alias("end"))
        return F.when((F.size(spans) > 0) & (F.get(spans, F.size(spans) - 1)["end"] >= hit["start"]),
                      F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined))).otherwise(
            F.concat(spans, F.array(F.struct(hit["start"].alias("start"), end.alias("end")))))
    return F.aggregate(F.array_sort(hits), F.array().cast("array<struct<start:int,end:int>>"), add)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """Where windows of ``benchmark`` (item_id, text) stand in ``documents`` (doc_id, text).

    Returns for every row doc_id, n_words, spans (array of start, end: the words that
    lie in any window, from 0) and items (array of the ids of the items whose windows
    occur, as sorted strings), then the columns named by ``keep``. A null text has no
    words. Repeated rows are searched each. Items without words are nowhere.

    Windows that many items share are looked up once: the set of items behind a
    window has a name, and ids are gathered once for each combination of such sets.
    """
    windows = stored(item_windows(benchmark, window), "item-windows")
    members = F.concat_ws(":", F.count("*"), F.hex(F.bit_xor(F.xxhash64("item"))), F.hex(F.bit_xor(F.xxhash64(F.lit(1), "item"))))
    known = stored(windows.groupBy("words").agg(members.alias("set")), "benchmark-windows")
    sets = windows.join(known, "words").select("set", "item").distinct()
    sizes = sorted(row.size for row in windows.select("size").distinct().collect())  # at most ``window`` of them

    rows = documents.select("doc_id", *keep, F.monotonically_increasing_id().alias("_row"), words_of(F.col("text")).alias("_of"))
    tables = {size: block_table(windows, size) for size in sorted({block_words(n) for n in sizes})}
    found = [possible_windows(F.col("_of"), table, size, [n for n in sizes if block_words(n) == size]) for size, table in tables.items()]
    found = F.concat(*found) if found else F.array().cast("array<struct<start:int,size:int,words:string>>")
    # A row without a possible window goes on alone. Words start with no space, so that its own text matches nothing.
    alone = F.array(F.struct(F.lit(None).cast("int").alias("start"), F.lit(0).alias("size"), F.concat(F.lit(" "), F.col("_row").cast("string")).alias("words")))
    seen = rows.select("doc_id", *keep, "_row", F.size("_of").cast("long").alias("n_words"), found.alias("_found"))
    seen = seen.select("doc_id", *keep, "_row", "n_words", F.inline(F.when(F.size("_found") > 0, F.col("_found")).otherwise(alone)))
    hit = F.when(F.col("set").isNotNull(), F.struct("start", "size"))
    by_row = seen.join(known, "words", "left").groupBy("_row").agg(
        *(F.first(c).alias(c) for c in ("doc_id", *keep, "n_words")), merged(F.collect_set(hit)).alias("spans"),
        F.array_join(F.array_sort(F.collect_set("set")), ",").alias("_sets"))
    by_row = stored(by_row.withColumn("_sets", F.when(F.col("_sets") == "", F.concat(F.lit(" "), F.col("_row").cast("string")))
                                      .otherwise(F.col("_sets"))), "contamination")
    together = by_row.where(F.size("spans") > 0).select("_sets").distinct().withColumn("set", F.explode(F.split("_sets", ",")))
    items = together.join(sets, "set").groupBy("_sets").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return by_row.join(items, "_sets", "left").select(
        "doc_id", "n_words", "spans", F.coalesce("items", F.array().cast("array<string>")).alias("items"), *keep)


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans`` and what follows each of them up to the next
    word. ``spans`` is a column of ascending, separate (start, end)."""
    gaps, words = F.split(text, WORD), F.filter(F.split(text, BETWEEN_WORDS), lambda word: word != "")
    # Whole arrays are put side by side: one named inside a function would be computed again for each word.
    pieces = F.zip_with(words, F.slice(gaps, 2, F.size(gaps)), lambda word, gap: F.concat(word, gap))
    hit = F.flatten(F.transform(spans, lambda span, at: F.concat(
        F.array_repeat(F.lit(False), span["start"] - F.coalesce(F.get(spans, at - 1)["end"], F.lit(0))),
        F.array_repeat(F.lit(True), span["end"] - span["start"]))))  # none after the last span
    kept = F.zip_with(pieces, hit, lambda piece, cut: F.when(cut, F.lit("")).otherwise(piece))
    return F.concat(F.get(gaps, F.lit(0)), F.array_join(kept, ""))


def decontaminated(documents: DataFrame, benchmark: DataFrame, most: float = 0.5, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without the passages they share with ``benchmark``.

    The words of such passages are cut from the text; a document of which they make
    up more than the share ``most`` is dropped. All columns are kept.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    rows = stored(documents.select(F.monotonically_increasing_id().alias("doc_id"), "text", whole.alias("whole")), "numbered")
    found = contamination(rows.select("doc_id", "text"), benchmark, window).where(F.size("spans") > 0)
    hit = F.aggregate("spans", F.lit(0), lambda n, span: n + span["end"] - span["start"])
    cut = rows.join(found.select("doc_id", "spans", (hit / F.col("n_words")).alias("share")), "doc_id", "left").where(
        F.coalesce(F.col("share") <= most, F.lit(True)))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("spans")))
    return cut.select(F.col("whole").withField("text", text).alias("whole")).select("whole.*")
