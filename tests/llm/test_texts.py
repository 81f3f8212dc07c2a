"""Operators on texts against plain versions, with odd rows among the small ones."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from greenwatch.llm import licenses, mixing, pieces, secrets, simhash, sketches, token_store

SCHEMA = "doc_id long, text string, source string, lang string, extra string"
# Made up for the tests; so are the credentials below.
TEXTS = [None, "", " ", "a", "Über  den\tWald\n\n und ▁zurück", "word " * 3000, "日本語 🙂 é <s> </s> <|endoftext|>",
         "the same text twice in a row", "the same text twice in a row", "\x00   .,.,  end. The End",
         "This work is licensed under the GNU General Public License, version 3. All  rights-reserved."]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, t, "a" if n % 3 else None, "en", "x") for n, t in enumerate(TEXTS)] + [(None, "no id", "", None, None)]
    return spark.createDataFrame(rows + rows[3:4], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_assigned_and_plain_secrets():
    key = "AKIA" + "Z9" * 10
    text = f'''x = 1\nPassword: "hunter22x"\nBASE = "q7Rz81LmPw02sD"\nclient_secret_v2 = BASE\nid={key}\ntoken=abc\ncolour = "q7Rz81LmPw02sE"'''
    found = {(secrets.KINDS[k], text[start:end]) for start, k, end, _ in secrets.find_secrets(text)}
    assert found == {("assign", 'Password: "hunter22x'), ("literal", "q7Rz81LmPw02sD"), ("access", key)}
    assert "hunter22x" not in secrets.redact(text) and "colour" in secrets.redact(text)
    assert secrets.find_secrets("f" * 23) == [] and secrets.find_secrets("f" * 24) == [(0, 2, 24, 1.0)]


def test_secrets_with_special_characters_are_removed_whole():
    # Made-up credentials: the plain pattern stops at the special character.
    for name in ("password", "dbpassword"):
        for secret in ("hunter22!Xy9$Kp", "hunt3r!", "aaaaaaa#1", "abcdef@AKIA" + "Z9" * 10 + "!"):
            assert secrets.redact(f'{name} = "{secret}"\nx = 1') == f'{name.removesuffix("password")}[secret]"\nx = 1'
    assert secrets.redact('password: "Please enter it again"') == '[secret] enter it again"'


@pytest.mark.parametrize("form", [
    'api_key: str = "{}"', "const token: string = '{}';", 'token:str="{}"', 'secret: Optional[str] = "{}"',
    'password: string | null = "{}"', "let api_key: &'static str = \"{}\";", 'val token: String? = "{}"',
    'keys.secret: Map<String, String> = "{}"', 'password = b"{}"', "token = r'{}'", 'api_key = f"{}"', 'token = Rb"{}"',
    'secret = @"{}"', 'api_key: bytes = b"{}"', 'base: str = "{}"\ntoken: str = base'])
def test_secrets_after_types_and_string_prefixes(form):
    secret = "q7Rz81LmPw02sD"  # made up
    text = form.format(secret)
    assert ("literal", secret) in {(secrets.KINDS[k], text[start:end]) for start, k, end, _ in secrets.find_secrets(text)}


def test_encoded_values_are_no_types():
    text = "client_secret_v2: cTdSejgxTG1QdzAyc0Q=\nname: x"  # made up
    assert secrets.redact(text) == "client_secret_v2: [secret]\nname: x"


def test_secrets_of_odd_rows(documents, nothing):
    assert secrets.secrets(documents).where(F.size("spans") > 0).count() == 0
    assert secrets.redacted(documents).exceptAll(documents).count() == 0
    assert secrets.secrets(nothing).count() == 0


def test_licenses(documents, nothing):
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents).collect()}
    gpl = rows[10]
    assert gpl.labels == ["gpl", "reserved"] and gpl.places == [7, 12] and gpl.n_words == 15 and gpl.score == 1.0
    assert rows[0].n_words == rows[1].n_words == 0 and rows[5].n_words == 3000 and rows[4].labels == []
    assert licenses.scan_licenses(nothing).count() == 0


# Opening passages of real notices; the holder is made up.
NOTICES = {
    "mit": """Copyright (c) 2020 A. Holder. Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""}


def test_every_license_of_a_file_is_found(spark):
    sets = [[name] for name in NOTICES] + [["mit", "apache-2.0"], ["mit", "bsd", "apache-2.0"], list(NOTICES)]
    rows = [(n, "\n\n".join(NOTICES[name] for name in names)) for n, names in enumerate(sets)]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {n: sorted(names) for n, names in enumerate(sets)}


def test_licenses_by_name_and_tag(spark):
    rows = [(f"{label}: {text}", text) for label, tag, *names in licenses.NAMES
            for text in (f"// SPDX-License-Identifier: {tag}\nx = 1", *(f"Released under the {name}, see the file." for name in names))]
    rows += [("mit: second tag", "SPDX-License-Identifier: Apache-2.0 OR MIT"), (": no license", "Der Text kam mit dem Brief an; see the license.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len({label for label, *_ in licenses.NAMES}) >= 50
    assert [r.doc_id for r in found if r.doc_id.split(":")[0] not in (r.labels or [""])] == []


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    pool = ["cc", "CC", "by", "General", "public", "license", "all", "rights", "reserved", "é", "\u212A", "\u0130", "x"]
    texts = ["".join(rng.choice(pool) + rng.choice(" -\n\x7f") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    phrases = (*licenses.PHRASES, ("by cc by", "twice"))
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), phrases=phrases)
    for row in found.collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for phrase, label in phrases for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.places) == (len(words), sorted(at for at, _ in places))
        assert row.phrase_labels == sorted({label for _, label in places})


def test_pieces_equal_the_library(documents, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library, own, rng = sentencepiece.SentencePieceProcessor(model_file=file), pieces.PieceCoder(file), random.Random(5)
    texts = ["".join(rng.choice("ab the\n  ▁é漢.,<>10") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    for text in [t or "" for t in TEXTS] + texts + [" " * n + "if x" for n in range(40)]:
        ids = library.encode(text)
        assert own.encode(text).tolist() == ids and own.decode(np.array(ids, "i4")) == library.decode(ids)
    rows = {r.doc_id: r for r in pieces.encoded(documents).collect()}
    assert rows[0].ids == [] and rows[0].decoded == "" and rows[6].decoded == TEXTS[6]
    assert pieces.encoded(nothing).count() == 0


def test_rare_chunks_leave_the_piece_cache_and_frequent_ones_stay(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_CHUNKS", 100)
    file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library, own, rng = sentencepiece.SentencePieceProcessor(model_file=file), pieces.PieceCoder(file), random.Random(5)
    for _ in range(60):
        text = "often " + " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(20))
        assert own.encode(text).tolist() == library.encode(text)
        assert len(own.chunks) + len(own.older_chunks) <= 100 and " often" in own.chunks | own.older_chunks


def test_token_store_round_trip(spark, documents, nothing, scratch):
    path = f"{scratch}/tokens"
    token_store.write_tokens(documents, path, shard_tokens=50)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    rows = token_store.read_tokens(spark, path).join(token_store.shard_starts(spark, path), "shard").orderBy(
        F.col("shard_start") + F.col("start")).collect()
    at = 0
    for row, (key, text) in zip(rows, [(None, "no id"), *((n, TEXTS[n]) for n in (0, 1, 2, 3, 3, *range(4, 11)))], strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.shard_start + row.start, np.frombuffer(row.ids, "<u4").tolist()) == (key, at, ids)
        at += len(ids)
    found = token_store.look_up(spark.read.parquet(path), [7, 3, 999]).collect()
    assert sorted(r.doc_id for r in found) == [3, 3, 7]
    token_store.write_tokens(nothing, f"{scratch}/no-tokens")
    assert token_store.read_tokens(spark, f"{scratch}/no-tokens").count() == 0


def test_rows_of_one_key_go_on_in_other_shards(spark, scratch):
    rows = [(None, "the same text")] * 400 + [(5, f"text {n}") for n in range(400)] + [(6, "end")]
    path = f"{scratch}/tokens-of-few-keys"
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows into one task
    spark.conf.set(merging, False)
    try:
        token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, shard_tokens=100)
    finally:
        spark.conf.unset(merging)
    shards = spark.read.parquet(path)
    assert shards.agg(F.max("tokens")).first()[0] < 120
    found = token_store.read_tokens(spark, path).groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.count_distinct(F.shiftright("shard", 32)).alias("tasks")).collect()
    assert {r.doc_id: r.rows for r in found} == {None: 400, 5: 400, 6: 1}
    assert all(r.tasks > 1 for r in found if r.doc_id != 6)
    assert token_store.look_up(shards, [5]).distinct().count() == 400


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(3).integers(-2**60, 2**60, 5000))
    slots = token_store.slot_of(keys, token_store.build_index(keys), len(keys))
    assert sorted(slots) == list(range(len(keys)))


def test_sketches(documents, nothing):
    sketcher, rng = sketches.Sketcher(), random.Random(1)
    words = [f"w{rng.randrange(500)}" for _ in range(8000)]
    whole, part = sketcher.sketch(" ".join(words).encode()), sketcher.sketch(" ".join(words[:800]).encode())
    assert sketches.containment(whole, part) > 0.95
    assert 0.45 < sketches.containment(whole, sketcher.sketch(" ".join(words[:4000] + words[:10:-1][:4000]).encode())) < 0.6
    found = sketches.fingerprints(documents.select("doc_id", "text", "extra"), {"text": "fp"}, {"same": ("text", "text")})
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[7].fp == rows[8].fp != rows[3].fp and rows[0].fp == "" and all(r.same == 1 for r in rows.values())
    assert sketches.fingerprints(nothing, {"text": "fp"}).count() == 0


def test_short_texts_in_long_ones():
    sketcher, rng = sketches.Sketcher(), random.Random(8)
    words = [f"w{rng.randrange(5000)}" for _ in range(8000)]
    whole = sketcher.sketch(" ".join(words).encode())
    for size, least in ((10, 0.95), (25, 1.0)):
        parts = [sketcher.sketch(" ".join(words[k:k + size]).encode()) for k in range(0, 7900, 20)]
        assert np.mean([sketches.containment(whole, part) == 1 for part in parts]) >= least


def plain_fingerprint(text, words=3):
    tokens = text.encode().lower().split()
    runs = [b" ".join(tokens[k:k + words]) for k in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_simhash_groups(spark, documents, nothing):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert all(r.fingerprint % 2**64 == plain_fingerprint(TEXTS[n] or "") for n, r in rows.items() if n is not None)
    assert rows[7].component_id == rows[8].component_id == 7 and rows[2].component_id == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_simhash_of_many_texts_needs_no_large_broadcast(spark, small_broadcasts):
    texts = spark.range(3000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assert simhash.near_duplicates(texts).count() == 3000


def test_merged_sketches_equal_those_of_the_joined_texts(spark):
    rng = random.Random(4)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(6000)]
    rows = [("a", " ".join(words[:3000])), ("a", " ".join(words[2996:4000])), ("b", " ".join(words[2000:6000])), (None, "one"), ("c", None)]
    found = sketches.fingerprints(spark.createDataFrame(rows, "source string, text string"), {"text": "fp"})
    for scale in (2, 8):
        groups = sketches.merged(found, "fp", ["source"], scale)
        held = groups.where("source = 'a'").toPandas()["hash"]
        assert sorted(held) == sketches.Sketcher(scale=scale).sketch(" ".join(words[:4000]).encode()).tolist()
        share = {r.source: r.containment for r in sketches.group_containment(
            groups, groups.where("source = 'b'"), ["source"]).collect()}
        assert share["b"] == 1 and abs(share["a"] - 0.5) < 0.06 and "c" not in share
    assert sketches.merged(found.limit(0), "fp", ["source"]).count() == 0


def test_similar_fingerprints_equal_brute_force(spark):
    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(60)]
    values = {s ^ sum(1 << b for b in rng.sample(range(64), k)) for s in seeds for k in (0, 1, 2, 2, 3, 4)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    expected = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) % 2**64).bit_count() <= 2}
    pairs = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2).collect()
    assert len(pairs) == len(expected) and {frozenset(p) for p in pairs} == expected


def test_mix(spark, documents, nothing):
    rng = random.Random(4)
    # One source holds most rows; another is empty.
    rows = [(n, "w " * rng.randint(1, 50), f"s{min(rng.randrange(9), 3)}", "en", "") for n in range(3000)]
    big = spark.createDataFrame(rows + [(9999, " ", "s9", "en", "")], SCHEMA)
    result = mixing.mix(big).collect()
    by = {}
    for r in result:
        by.setdefault(r.source, []).append(r)
        assert r.size == len(re.findall(r"\S+", rows[r.doc_id][1] if r.doc_id < 3000 else "")) and r.taken <= 2 * r.size
    sizes = {s: sum(r.size for r in own) for s, own in by.items()}
    assert sum(own[0].target for own in by.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(sum(r.taken for r in own) - own[0].target) <= 60 for own in by.values())
    assert mixing.mix(documents).count() == documents.count() and mixing.mix(nothing).count() == 0
    assert sorted(result) == sorted(mixing.mix(big.repartition(7)).collect())


def test_secret_scan_takes_long_words():
    """The time grows with the length of a word, not with its square."""
    word = "x" * 2_000_000
    assert secrets.find_secrets(f"a = 1; {word} {'k-' * 1_000_000}: 5") == []


def test_plain_secrets_equal_a_plain_scan():
    rng = random.Random(11)
    parts = ["password", "Token", "api_key", "apikey", "SECRET", ": ", "=", " = ", '"', "'", "AKIA", "Z9" * 8, "abc123", "0f" * 12, "f" * 23, "ß", " ", "\n", "=="]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=40))
        wanted, at = [], 0
        while at < len(text):  # the first name, then the sign and the value, step by step
            name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:at + len(n)].lower() == n), None)
            k = at + len(name or "")
            k += text[k:k + 1] in ("'", '"')
            k += len(text[k:]) - len(text[k:].lstrip(" "))
            if name and text[k:k + 1] and text[k] in ":=":
                k += 1
                k += len(text[k:]) - len(text[k:].lstrip(" "))
                k += text[k:k + 1] in ("'", '"')
                end = k
                while end < len(text) and (text[end].isascii() and text[end].isalnum() or text[end] in "+/_.=-"):
                    end += 1
                if end > k:
                    wanted += [(at, end)] * (end - k >= 6)
                    at = end
                    continue
            at += 1
        assert [(start, end) for start, kind, end, _ in secrets.find_secrets(text) if kind == 0] == wanted, text
