"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies. These are
summed up along an order of the source's documents, from one random offset, and a
document is taken once for each whole number its share of the sum crosses. In that
order sizes rise over one half of the documents and fall over the other: what the
offset adds to the words taken on the way up, it takes from them on the way down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenwatch.llm.storage import stored

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
OFFSET_STEPS = 1 << 20  # offsets are multiples of 1 / OFFSET_STEPS, so sums of whole copies stay exact


def source_targets(sources: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Target words per source.

    ``sources`` (source, source_size) has a row per source. Weights are dealt in
    code point order of the names, repeating, null last; together the sources get
    ``budget`` times the words there are. No target exceeds ``most`` times its
    source's size: what is over goes to the other sources by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
    weighed = weighed.withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in the order of cap per unit of weight; those before a source in this order are full.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    words = budget * F.sum("source_size").over(everything)
    level = (words - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    filled = weighed.select("*", words.alias("words"), (F.col("cap") <= level * F.col("weight")).alias("full"))
    left = F.col("words") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return filled.select("source", "source_size", F.when(F.col("full"), F.col("cap"))
                         .otherwise(left * F.col("weight") / F.nullif(open_weight, F.lit(0.0))).alias("target"))


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0,
        seed: int = 7, keep: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each row of ``documents`` (doc_id, source, text).

    Returns doc_id, source, size (words), source_size, target (words wanted from
    the source), copies and taken (copies times size), then the columns named by
    ``keep``, unchanged. A null text has no words;
    rows without a source form a source of their own, as does the empty name. A
    source without words gets no copies. Equal rows count separately. An empty
    table gives an empty result.

    The rank of a document within its source is found without gathering a
    source in one task: rows are dealt by range, ranked within their part, and
    moved up by the rows of the parts before.
    """
    words = F.filter(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), lambda w: w != "")
    sizes = stored(documents.select("doc_id", "source", F.size(words).cast("long").alias("size"), *keep), "sizes")
    falling = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    sloped = sizes.withColumn("falling", falling).withColumn("slope", F.when(falling, -F.col("size")).otherwise(F.col("size")))
    dealt = stored(sloped.repartitionByRange("source", "falling", "slope", "doc_id")
                   .withColumn("part", F.spark_partition_id()), "sizes-by-range")
    parts = dealt.groupBy("source", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, most)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("s.source")), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    plan = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of"), F.col("part").alias("at"), "rows_before", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"),
        offset.alias("offset"))
    rank = F.row_number().over(Window.partitionBy("source", "part").orderBy("falling", "slope", "doc_id")) + F.col("rows_before")
    ranked = dealt.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    crossed = (F.floor(F.col("offset") + F.col("expected") * F.col("rank"))
               - F.floor(F.col("offset") + F.col("expected") * (F.col("rank") - 1)))
    taken = ranked.withColumn("rank", rank).withColumn(
        "copies", F.least(crossed, F.ceil("expected")).cast("long"))
    return taken.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"), *keep)
