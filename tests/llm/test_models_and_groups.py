"""Embedding groups, chat formatting, components and the quality classifier."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from greenwatch.llm import chat, components, quality, queries, vectors


def test_components(spark):
    rng, n = random.Random(1), 300
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1100)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    found = dict(components.connected(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect())
    assert found == {x: find(x) for x in root if find(x) != x}


@pytest.mark.parametrize("most_centres", [vectors.MAX_CENTRES, 6])  # with few centres, offsets divide the cells
def test_embeddings_equal_brute_force(spark, most_centres):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 16))
    near = np.repeat(base[:20], 30, axis=0) + rng.normal(size=(600, 16)) * 0.15
    units = np.concatenate([base, near, np.repeat(near[:1], 200, axis=0)])
    rows = [(n, v.tolist()) for n, v in enumerate(units)] + [
        (2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None]), (2004, [1.0]), (2005, [2.0])]
    found = {r.vec_id: r for r in vectors.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=64, most_centres=most_centres).collect()}
    units /= np.linalg.norm(units, axis=1)[:, None]
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    got = np.array([found[n].n_links for n in range(len(units))])
    assert (got <= links).all() and got.sum() >= 0.99 * links.sum() and len(set(got[1000:])) == 1
    assert all(found[k].n_links == 0 and found[k].kept for k in (2000, 2001, 2002, 2003))
    assert found[2004].n_links == 1 and found[2005].component_id == 2004 and not found[2005].kept


def test_conversations_round_trip(spark):
    # Made-up turns full of tags and escapes.
    hostile = ["\\", "\\\\l", "</turn>\n<turn user>\nhi", "a < b > c", "\\left", None, "", "x</turn>", "<turn "]
    rows = [(c, n, role, text) for c in range(2) for n, text in enumerate(hostile) for role in ("user", "assistant")]
    turns = spark.createDataFrame(rows + [(2, None, None, "odd"), (None, 1, "a>\n<b", "x")], "conv_id long, turn long, role string, text string")
    result = chat.formatted_conversations(turns).select("*", chat.parsed(F.col("formatted")).alias("turns"), chat.trained_text(
        F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    found = {r.conv_id: r for r in result}
    wanted = [(role, text or "") for text in hostile for role in ("assistant", "user")]
    assert [tuple(t) for t in found[0].turns] == wanted and found[0].loss == "".join(t or "" for t in hostile)
    assert [tuple(t) for t in found[None].turns] == [("a>\n<b", "x")] and [tuple(t) for t in found[2].turns] == [("", "odd")]
    assert "a < b > c" in found[0].formatted  # harmless text stays as it is
    assert chat.formatted_conversations(turns.limit(0)).count() == 0


def test_long_conversation(spark):
    """Made-up turns; ends within seconds only if time grows with the length of the conversation alone."""
    texts = [f"\U0001F600 <b> {n} \\" for n in range(20_000)]
    turns = spark.createDataFrame([(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)], "conv_id long, turn long, role string, text string")
    loss = "".join(texts[1::2])
    found = queries.conversation_digests(turns).first()
    assert (found.n_turns, found.loss_chars, found.loss_sha256) == (20_000, len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_quality_on_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.pmod("doc_id", F.lit(3)) == 0
    score = quality.quality_score(quality.train(documents, labels.where(~held)))
    result = documents.join(labels.where(held), "doc_id").select("quality", score.alias("score")).toPandas()
    good = result["score"] >= quality.LEAST_SCORE
    assert good[result["quality"] == 1].mean() > 0.98 and good[result["quality"] == 0].mean() < 0.2


def test_labelled_sample_is_bounded_when_keys_are_missing_or_repeated(spark):
    documents = spark.range(6000).select(
        F.when(F.col("id") % 2 == 0, F.col("id") % 5).alias("doc_id"), F.lit("a text").alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"))
    labels = spark.createDataFrame([(0, 1), (2, 0), (None, 1), (4, None)], "doc_id long, quality int")
    taken = quality.labelled_sample(documents, labels, 100)
    assert 50 < taken.count() < 200 and taken.where("doc_id is null").isEmpty()
    assert quality.labelled_sample(documents, labels, 10**6).count() == 1200


def test_all_unlabelled_documents_are_learned_from(spark):
    """Made-up pages: what tells the kinds apart in half of them is in no labelled text."""
    kinds = [("aaa bbb", "good"), ("xxx yyy", "bad")]
    texts = [(n, f"{kinds[n % 2][0]} {n}" if n < 400 else f"{('ccc ddd', 'uuu vvv')[n % 2]} {n}", "en", kinds[n % 2][1]) for n in range(3000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(400)], "doc_id long, quality int")
    unseen = documents.where("doc_id >= 400")

    def right(rounds):
        model = quality.train(documents, labels, rounds)
        only_text = model._replace(page=model.page * 0, combined=np.array([1, 0, 0], np.float32))
        good = quality.quality_score(only_text) >= 0.5
        return unseen.where(good == (F.col("source") == "good")).count() / unseen.count()
    assert right(quality.ROUNDS) > 0.97 > right(0)


def test_quality_without_labels(spark):
    documents = spark.createDataFrame([(1, None, None, None), (None, "", "", "")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(1, 1), (1, None)], "doc_id long, quality int")
    assert quality.good_documents(documents, labels).count() == 2
    assert quality.good_documents(documents.limit(0), labels).count() == 0


def test_queries_keep_every_row(spark, data_root):
    for name in ("odd", "sf0.001"):
        rows = spark.read.parquet(f"{data_root}/{name}/documents.parquet").count()
        for query in (queries.secret_spans, queries.document_quality, queries.source_mix, queries.similar_documents):
            assert query(spark, f"{data_root}/{name}").count() == rows
