"""Secret scans that follow assignments.

Texts are read as source or configuration code: names that are given literals
(``name = "literal"``, ``"name": "literal"``, ``name: literal``) become pairs,
names that are given other names take over their constants, and each literal is
scored by how sensitive the names are that it reaches. Plain patterns for
well-known forms of credentials run beside that.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenwatch.llm.batches import small_batches

KINDS = ("assign", "access", "hex", "literal")  # in the order of spans that start together

ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_LEAST = 6  # characters of the assigned value

# A type after a name, as in ``key: str = "..."``: alternatives joined by |, each perhaps with arguments.
ONE_TYPE = r"""&?(?:'\w+[\x20\t]+)?[A-Za-z_][\w.]*+(?:::\w++)*+(?:\[[^\]\n=]{0,99}+\]++|<[^>\n=]{0,99}+>++)?(?:\[\])*+[?!]?"""
TYPE = rf"{ONE_TYPE}(?:[\x20\t]*+\|[\x20\t]*+{ONE_TYPE})*+"
PREFIX = r"(?:[BbFfRrUuTt]{1,2}|u8|L|[@$]{1,2})?"  # of a string, as in b"..."

# A name and the sign that gives it a value, then the terms of that value. A run of letters
# is tried as a name once, from its start, so that time grows with its length only. After a type, = has a space
# before it or a string behind it: in ``key: QUJD=`` it belongs to the value.
TARGET = re.compile(
    rf"""(?a)(?<![\w.-])[\d.-]*+([A-Za-z_][\w.-]*+)["']?[\x20\t]*(?::[\x20\t]*+{TYPE}(?:[\x20\t]++=(?![=>~])|=(?=[\x20\t]*+{PREFIX}["']))"""
    r"""|:=|=>|[:=](?!=))[\x20\t]*""")
TERM = re.compile(
    rf"""(?a){PREFIX}"((?:[^"\\\n]|\\.)*)"|{PREFIX}'((?:[^'\\\n]|\\.)*)'|([A-Za-z0-9_$][\w+/=.$-]*)""")
PLUS = re.compile(r"[\x20\t]*\+[\x20\t]*")

# How sensitive a name is: the highest weight among its parts.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "api_key": 1.0, "private_key": 1.0, "access_key": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.7,
    "signature": 0.6, "key": 0.5,
}
PLACEHOLDER = re.compile(r"(?i)example|change.?me|placeholder|your[_-]|redacted|dummy|^(x+|\*+|null|none|true|false)$")
CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
SPAN = T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())])


def name_weight(name: str) -> float:
    """Sensitivity of an assigned name, 0 to 1: of its parts and pairs of parts."""
    parts = [p for p in re.split(r"[_.\-]+", CAMEL.sub("_", name).lower()) if p]
    return max((NAME_WEIGHTS.get(p, 0.0) for p in (*parts, *map("_".join, zip(parts, parts[1:])))), default=0.0)


def literal_weight(literal: str) -> float:
    """How much a literal looks like a credential, 0 to 1: by its length and the
    variety of its characters; words and placeholders score low."""
    if len(literal) < 8 or PLACEHOLDER.search(literal) or any(c.isspace() for c in literal):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    mixed = any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)
    return min(1.0, entropy / 3.5) * (1.0 if mixed else 0.5)


def assigned_literals(text: str) -> dict[tuple[int, int], float]:
    """Literals given to names, with the score of the most sensitive name each reaches.

    A name that is given another name takes over its constants as they stand at
    that point; terms joined by ``+`` all reach the name.
    """
    constants: dict[str, list[tuple[int, int]]] = {}
    scores: dict[tuple[int, int], float] = {}
    at = 0
    while target := TARGET.search(text, at):
        name, at, reached = target[1], target.end(), []
        while term := TERM.match(text, at):
            kind = term.lastindex
            if kind == 3 and term[3] in constants:
                reached += constants[term[3]]
            elif kind:
                reached.append(term.span(kind))
            at = term.end()
            if not (plus := PLUS.match(text, at)):
                break
            at = plus.end()
        constants[name] = reached = list(dict.fromkeys(reached))
        weight = name_weight(name)
        for start, end in reached:
            own = weight and weight * literal_weight(text[start:end])
            scores[start, end] = max(scores.get((start, end), 0.0), own)
    return scores


def covered_to(at: int, spans: list[tuple[int, int]]) -> int:
    """How far the spans, in order, cover a text from ``at`` on without a gap."""
    for start, end in spans:
        if start > at:
            break
        at = max(at, end)
    return at


def find_secrets(text: str, least_score: float = 0.5) -> list[tuple[int, int, int, float]]:
    """Spans (start, kind as its place in KINDS, end, score) in order, in code
    points. Literals that plain patterns cover wholly are left to them. Where the
    assignment pattern stops within a literal without white space, the rest
    belongs to the same secret, whatever the literal's own score."""
    found = [(m.start(), 2, m.end(), 1.0) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), 1.0) for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        assigned = [m for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LEAST]
        found += [(m.start(), 0, m.end(), 1.0) for m in assigned]
        values, plain = {m.start(1) for m in assigned}, sorted((start, end) for start, _, end, _ in found)
        for (start, end), score in assigned_literals(text).items():
            if start in values and not re.search(r"\s", text[start:end]):
                score = 1.0
            if score >= least_score and covered_to(start, plain) < end:
                found.append((start, 3, end, score))
    return sorted(found)


def secrets(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """(doc_id, spans) of every row of ``documents`` (doc_id, text).

    spans: array of (start, kind, end, score) in order, kind being the place in
    KINDS. A null or empty text has none. Repeated rows are scanned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                                   ("score", pa.float64())]))
        for batch in small_batches(batches):
            spans = [[dict(zip(("start", "kind", "end", "score"), s)) for s in find_secrets(text or "", least_score)]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("spans", T.ArrayType(SPAN))])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: str, mark: str = "[secret]", least_score: float = 0.5) -> str:
    """The text with each secret, or run of overlapping secrets, replaced by ``mark``."""
    out, at = [], 0
    for start, _, end, _ in find_secrets(text, least_score):
        if start >= at:
            out += (text[at:start], mark)
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def redacted(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced by ``mark``; null
    texts stay null, every other column stays as it is."""
    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text if text is None else redact(text, mark))

    return documents.withColumn("text", replaced("text"))
