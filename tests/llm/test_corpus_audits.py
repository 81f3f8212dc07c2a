"""Benchmark passages, source differences and manifests against plain versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from greenwatch.llm import benchmarks, divergence, manifest

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, item string, rank long"


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up items and documents that hold parts of them, with odd rows and columns
    whose names the operators use themselves."""
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in ("Wald", "été", "ÉTÉ", "x", "Rain", "9") for b in range(30)]
    items = [(n, ", ".join(rng.choices(vocabulary, k=rng.choice((1, 3, 9, 10, 30))))) for n in range(40)]
    items += [(41, items[3][1]), (41, items[3][1]), (None, items[5][1]), (42, None), (43, " .. ")]
    texts = [None, "", "...", "\n\n", "word " * 4000]
    for _ in range(150):
        own = rng.choices(vocabulary, k=rng.randrange(60))
        part = re.split(", ", rng.choice(items[:40])[1])[rng.randrange(3):]
        texts.append("\n".join(own[:20] + part + own[20:]).swapcase() if rng.random() < 0.5 else " ".join(own + part + part))
    rows = [(n if n % 9 else None, f"s{n % 4}" if n % 5 else None, ("de", "en", None)[n % 3], n, t, "kept", n) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[7:9], SCHEMA), spark.createDataFrame(items, "item_id long, text string")


def brute_force_hits(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(window, len(other))
        runs = {tuple(other[k:k + size]) for k in range(len(other) - size + 1)} if size else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k:k + size]) in runs:
                hit |= set(range(k, k + size))
                found.add("" if item is None else str(item))
    return len(own), hit, sorted(found)


def test_benchmark_passages_equal_brute_force(tables):
    documents, benchmark = tables
    items = [tuple(r) for r in benchmark.collect()]
    found = benchmarks.contamination(documents, benchmark, keep=("text", "item", "rank")).collect()
    assert len(found) == documents.count()
    for r in found:
        assert (r.n_words, {k for a, b in r.spans for k in range(a, b)}, r["items"]) == brute_force_hits(r.text, items)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
    assert benchmarks.contamination(documents, benchmark.limit(0)).where("size(items) > 0 or n_words is null").isEmpty()
    assert benchmarks.contamination(documents.limit(0), benchmark).isEmpty()


def test_decontaminated_texts(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [None, f"Before, {item.upper()}; and after it.", item, "Nothing (here)."]
    documents = spark.createDataFrame([(n, t, 7) for n, t in enumerate(texts)], "doc_id long, text string, spans int")
    left = benchmarks.decontaminated(documents, spark.createDataFrame([(1, item)], "item_id long, text string"), most=0.8)
    assert {tuple(r) for r in left.collect()} == {(0, None, 7), (1, "Before, and after it.", 7), (3, texts[3], 7)}


def test_source_divergence_equals_brute_force(tables):
    documents, _ = tables
    texts = [(r.lang or "", r.source or "", re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(LOWER)))
             for r in documents.collect()]
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in texts:
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
    kept = {lang: [t for t, n in of.items() if n >= 3] for lang, of in held.items()}

    def shares(lang, source):
        own = counts[lang, source]
        total = sum(own[t] for t in kept[lang]) + len(kept[lang])
        return {t: 1 + 10**9 * (own[t] + 1) // total for t in kept[lang]}

    wanted = set()
    for lang, source in [key for key in counts if key[1] is not None]:
        p, q = shares(lang, source), shares(lang, None)
        others = [(o, shares(lang, o)) for of, o in counts if of == lang and o not in (source, None)]
        pairs = [(sum((p[t] - r[t]) ** 2 // r[t] for t in p), o) for o, r in others]
        terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in p if counts[lang, source][t] and p[t] > q[t]]
        for part, values, most in (("pair", pairs, None), ("term", terms, 5)):
            ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
            wanted |= {(lang, source, part, item, value, n) for n, (value, item) in enumerate(ranked, 1)}
    assert {tuple(r) for r in divergence.source_divergence(documents, most_terms=5).collect()} == wanted
    assert divergence.source_divergence(documents.limit(0)).isEmpty()


def test_counts_of_a_source_take_one_row_a_shard(spark):
    texts = ["red green", "red blue", "red green blue", "green red blue blue"]
    documents = spark.createDataFrame([("en", f"s{n % 2}", text) for n, text in enumerate(texts)], "lang string, source string, text string").repartition(4)
    shards = divergence.term_shards(divergence.frequent_terms(documents, 3)).localCheckpoint()
    names = shards.first()["terms"]
    found = {r.source: (r.total, {names[slot]: n for slot, n in zip(r.slots, r.n)}) for r in divergence.term_counts(documents, shards).collect()}
    assert found == {"s0": (5, {"red": 2, "green": 2, "blue": 1}), "s1": (6, {"red": 2, "green": 1, "blue": 3})}
    assert divergence.term_counts(documents, shards).count() == 2


def test_shares_of_very_frequent_terms_are_exact():
    counts, total = [0, 10**10, 3 * 10**14], 4 * 10**14
    assert divergence.shares(np.array(counts), total, 7).tolist() == [1 + 10**9 * (n + 1) // (total + 7) for n in counts]


def test_small_shards_and_rounds_change_nothing(tables, monkeypatch):
    documents, _ = tables
    wanted = set(divergence.source_divergence(documents).collect())
    for name, value in {"SHARD_TERMS": 20, "ROUND_TERMS": 60, "SOURCES_PER_BLOCK": 2}.items():
        monkeypatch.setattr(divergence, name, value)
    assert set(divergence.source_divergence(documents).collect()) == wanted


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_force_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def test_manifest_and_proofs(tables, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "SEGMENT", 9)
    documents = tables[0].withColumn("other", F.lit("tampered"))
    built = manifest.write_manifest(documents, f"{tmp_path}/manifest", keep=("other", "rank"))
    leaves = defaultdict(list)
    for r in documents.collect():
        fields = (r.doc_id, r.source, r.lang, r.n_chars, r.text)
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))
        leaves[r.source].append((r.doc_id is not None, r.doc_id or 0, leaf))
    roots = {s: brute_force_root([leaf for *_, leaf in sorted(own)]) for s, own in leaves.items()}
    root = brute_force_root([roots[s] for s in sorted(roots, key=lambda s: (s is not None, s or ""))])
    assert built.root() == root
    proofs = built.proofs().select("*", manifest.folded(F.col("leaf")).alias("root"), manifest.folded(F.col("kept.other")).alias("bad"))
    rows = proofs.collect()
    assert len(rows) == documents.count() and all(r.root == root != r.bad for r in rows)
    assert sorted(r.subroot for r in rows) == sorted(roots[s] for s in leaves for _ in leaves[s])
    assert built.proofs(F.col("doc_id") == 4).count() == 1


def test_manifest_of_few_rows(spark, tmp_path):
    one = spark.createDataFrame([(None, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    built = manifest.write_manifest(one, f"{tmp_path}/one")
    assert built.root() == digest("-----") and built.proofs().select(manifest.folded(F.col("leaf"))).first()[0] == built.root()
    empty = manifest.write_manifest(one.limit(0), f"{tmp_path}/none")
    assert empty.root() is None and empty.proofs().isEmpty()


def test_spans_are_cut_from_long_texts(spark):
    """Ends within seconds only if time grows with the length of the text alone."""
    words = [f"w{n}" for n in range(200_000)]
    spans = [(n, n + 3) for n in range(0, 200_000, 50)]
    rows = spark.createDataFrame([("(" + ", ".join(words) + "!", spans), ("a b", [(0, 2)]), ("a b", []), ("--", []), ("a (b) c", [(1, 2)])],
                                 "text string, spans array<struct<start:int,end:int>>")
    found = [r[0] for r in rows.select(benchmarks.without_spans(F.col("text"), F.col("spans"))).collect()]
    assert found[0] == "(" + "".join(w + ", " for n, w in enumerate(words[:-1]) if n % 50 > 2) + "w199999!"
    assert found[1:] == ["", "a b", "--", "a (c"]
