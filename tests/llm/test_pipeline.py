"""Stages of the corpus pipeline on rows whose doc_id is missing or repeated."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from greenwatch.llm.storage import stored


def test_rows_without_own_doc_id_are_kept(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(60)]
    rows = [(None if n % 3 == 0 else n // 6, text, f"s{n % 2}") for n, text in enumerate(texts)]
    copies = [(99, texts[0], "s0"), (98, texts[0], "s0"), (None, texts[3], "s1")]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.text: r.doc_id for r in kept.collect()}
    assert kept.count() == 60 and found == {text: doc_id for doc_id, text, _ in rows} | {texts[0]: 98}
    # Every text has 40 words, and the mix takes 1.5 times all words, no document more than twice.
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, kept, "").collect())
    assert abs(sum(mixed.values()) - 90) <= 2 and max(mixed.values()) <= 2


def test_one_of_each_group_is_found_without_a_large_broadcast(spark, small_broadcasts):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.sha2((F.col("id") % 2000).cast("string"), 256).alias("text"))
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, "").where("doc_id < 2000").count() == 2000


def test_all_stages_leave_other_columns_alone(spark, data_root):
    """Columns named like those that the stages use themselves, odd rows, and no rows."""
    folder = f"{data_root}/odd"
    extra = {"row": 77, "copy": "c", "copies": 3, "spans": None, "share": 0.5, "doc": "d", "component_id": 9, "size": 1}
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.lit(value) for name, value in extra.items()})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, before = stored(stage(spark, docs, folder), "stage"), docs
        assert docs.columns == before.columns and 0 < docs.count()
        assert [tuple(r) for r in docs.select(*extra).distinct().collect()] == [tuple(extra.values())]
        assert stage(spark, before.limit(0), folder).isEmpty()
    assert corpus_pipeline.encode(spark, docs.limit(0), folder).isEmpty()
