"""Quality classifier by co-training.

Two classifiers look at different sides of a document: one at its text (runs of
three bytes), one at its page data (language, source, length, layout). Both start
from a sample of the labelled documents. Then, in each of some rounds over the whole
table, every task lets each classifier learn from those of its documents that the
other one is sure of, and the weights of all tasks are averaged. In the end the
outputs are calibrated on labelled documents held out from training, and combined to
score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenwatch.llm.batches import small_batches

TEXT_FEATURES = 1024
PAGE_FEATURES = 64
LAYOUT = 9  # page features that are numbers; the others are hashed names
MAX_LABELLED = 5000
ROUNDS = 4
SURE = 0.98  # confidence from which a classifier names a label
LEARN_ROWS = 2048  # named documents that a task learns from at once
LEAST_SCORE = 0.5


def text_features(text: bytes) -> np.ndarray:
    """Share of each hashed run of three bytes, square-rooted, of the whole text."""
    letters = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(letters) < 3:
        return np.zeros(TEXT_FEATURES, np.float32)
    runs = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77)
            + letters[2:] * np.uint32(0xC2B2AE3D))
    counts = np.bincount(runs >> np.uint32(22), minlength=TEXT_FEATURES)
    return np.sqrt(counts / len(runs)).astype(np.float32)


def page_features(text: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """Language and source, hashed, and the layout of the page."""
    out, size = np.zeros(PAGE_FEATURES, np.float32), max(len(text), 1)
    lines, words = text.count(b"\n") + 1, len(text.split())
    capitals = size - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = size - len(text.translate(None, b"0123456789"))
    marks = size - len(text.translate(None, b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
    out[:LAYOUT] = (1, np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 10, size / max(words, 1) / 20,
                    capitals / size * 4, digits / size * 4, marks / size * 4, float(not words))
    for name in (f"lang {lang}", f"source {source}"):
        out[LAYOUT + zlib.crc32(name.encode()) % (PAGE_FEATURES - LAYOUT)] += 0.5
    return out


def fit(x: np.ndarray, y: np.ndarray, good: float | None = None, start: np.ndarray | None = None,
        penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression, bias last, found from ``start`` on. With
    ``good``, the share of good rows there is, both classes weigh the same."""
    weight = (np.full(len(y), 1.0) if good is None else np.where(y > 0, 0.5 / good, 0.5 / (1 - good))).astype("f4") / np.float32(len(y))
    w = np.zeros(x.shape[1] + 1, np.float32) if start is None else start.astype(np.float32)
    velocity, rate = np.zeros_like(w), 4 / float(weight @ (1 + np.einsum("ij,ij->i", x, x)))
    for _ in range(steps):
        ahead = w + 0.95 * velocity
        errors = (weight * (_share(x @ ahead[:-1] + ahead[-1]) - y)).astype(np.float32)
        slope = np.append(errors @ x, errors.sum()) + penalty * w
        velocity = 0.95 * velocity - rate * slope
        w = w + velocity
    return w


def _share(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class QualityModel(NamedTuple):
    """Weights of the two classifiers, and of the sum of their outputs."""

    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Probability that documents are good."""
        views = np.stack([text @ self.text[:-1] + self.text[-1], page @ self.page[:-1] + self.page[-1]], axis=1)
        return _share(views @ self.combined[:-1] + self.combined[-1])


def views_of(text: list[bytes | None], lang: list[str | None], source: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Both sides of some documents."""
    return (np.stack([text_features(t or b"") for t in text]),
            np.stack([page_features(t or b"", *names) for t, *names in zip(text, lang, source)]))


def exchange_labels(documents: DataFrame, weights: list[np.ndarray], good: float, steps: int = 40) -> list[np.ndarray]:
    """Weights of both classifiers after each has learned from all of ``documents``
    that the other is sure of. Tasks start from ``weights``; theirs are averaged by
    the number of documents learned from, so the driver gets one set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sums, rows = ([], []), [np.zeros(len(w)) for w in weights], [0, 0]

        def learn(view: int) -> None:
            x, y = (np.concatenate(part) for part in zip(*held[view]))
            sums[view] += len(y) * fit(x, y, good, weights[view], steps=steps)
            rows[view] += len(y)
            held[view].clear()

        for batch in small_batches(batches):
            views = views_of(*(column.to_pylist() for column in batch.columns))
            for own, other in ((0, 1), (1, 0)):
                share = _share(views[own] @ weights[own][:-1] + weights[own][-1])
                sure = np.maximum(share, 1 - share) >= SURE
                if sure.any():
                    held[other].append((views[other][sure], (share[sure] > 0.5).astype(np.float32)))
                if sum(len(y) for _, y in held[other]) >= LEARN_ROWS:
                    learn(other)
        for view in (0, 1):
            if held[view]:
                learn(view)
        yield pa.RecordBatch.from_arrays(
            [pa.array([0, 1], pa.int32()), pa.array(rows, pa.int64()), pa.array([s.tolist() for s in sums], pa.list_(pa.float64()))],
            ["view", "rows", "sums"])

    told = _inputs(documents).mapInArrow(run, "view int, rows long, sums array<double>").where("rows > 0")
    means = told.select("view", "rows", F.posexplode("sums").alias("at", "sum")).groupBy("view", "at").agg(
        (F.sum("sum") / F.sum("rows")).alias("weight")).orderBy("view", "at").toPandas()
    found = [means.loc[means["view"] == view, "weight"].to_numpy(np.float32) for view in (0, 1)]
    return [new if len(new) else old for new, old in zip(found, weights)]


def _inputs(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("text").cast("binary"), F.col("lang").cast("string"), F.col("source").cast("string"))


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` documents with their labels (text, lang, source, doc_id, quality),
    chosen by a hash of the whole row and its place, however often a doc_id stands.
    Labels other than 0 and 1, and those without a doc_id, are unknown; of repeated
    labels the lowest counts."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, most / max(documents.select("doc_id").join(known, "doc_id", "left_semi").count(), 1))
    if share == 1.0:
        return documents.join(known, "doc_id").select("text", "lang", "source", "doc_id", "quality")
    place = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(1 << 30))
    some = documents.where(F.col("doc_id").isNotNull()).withColumn("_place", place).where(F.col("_place") < int(share * (1 << 30)))
    return some.join(known, "doc_id").select("text", "lang", "source", "doc_id", "quality")


def train(documents: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """Model from ``documents`` (doc_id, text, lang, source) and ``labels`` (doc_id, quality).

    About MAX_LABELLED labelled documents start and calibrate it; the exchange of
    labels covers all documents, labelled or not, and whole texts. None when the labels
    lack one of the classes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            views = views_of(*(column.to_pylist() for column in batch.columns[:3]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[3:], *(pa.array([*view], pa.list_(pa.float32())) for view in views)], ["doc_id", "quality", "text", "page"])

    some = labelled_sample(documents, labels, MAX_LABELLED)
    sample = some.select(
        F.col("text").cast("binary"), F.col("lang").cast("string"), F.col("source").cast("string"),
        F.col("doc_id").cast("long"), F.col("quality").cast("int")).mapInArrow(
        run, "doc_id long, quality int, text array<float>, page array<float>").toArrow()
    keys = sample["doc_id"].to_numpy()
    order = np.argsort(keys, kind="stable")
    y = sample["quality"].to_numpy()[order].astype(np.float32)
    held_out = np.array([zlib.crc32(str(key).encode()) % 4 == 0 for key in keys[order]], bool)
    if not all((y[rows] == kind).any() for rows in (~held_out, held_out) for kind in (0, 1)):
        return None
    views = [sample[name].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)[order] for name in ("text", "page")]
    good = float(y[~held_out].mean())
    weights = [fit(x[~held_out], y[~held_out], good) for x in views]
    for _ in range(rounds):
        # What was learned from named documents is corrected on those with true labels.
        weights = [fit(x[~held_out], y[~held_out], good, start, steps=40)
                   for x, start in zip(views, exchange_labels(documents, weights, good))]
    outputs = np.stack([x[held_out] @ w[:-1] + w[-1] for x, w in zip(views, weights)], axis=1)
    return QualityModel(*weights, fit(outputs, y[held_out]))


def quality_score(model: QualityModel | None) -> Column:
    """Score (0 to 1) of the columns text, lang and source of a row; 1 without a model.
    A null text counts as empty."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.Series:
        out = np.zeros(len(text))
        for at in range(0, len(text), 256):
            part = slice(at, at + 256)
            whole = [(t or "").encode() for t in text[part]]
            out[part] = model.score(np.stack([*map(text_features, whole)]),
                                    np.stack([*map(page_features, whole, lang[part], source[part])]))
        return pd.Series(out)

    return score("text", "lang", "source")


def good_documents(documents: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``documents`` that score at least ``least``, all columns kept."""
    return documents.where(quality_score(train(documents, labels)) >= least)
