"""Mix sources to target weights by cutting each source's random order at its budget.

Every document gets a random but repeatable key. Documents are ordered by key
within their source, sizes are summed along that order, and the order is cut
where the source's budget is used up. A source whose budget exceeds its size is
repeated whole first. The prefix sums are distributed: keys are uniform, so a
fixed split of the key range makes buckets of even size whatever the source;
sums of buckets give each bucket its offset, and only rows of one bucket are
sorted together. The number of buckets does not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elastica.llm.common import read_corpus, word_count, written

#: The key range is split into two to this power buckets for each source.
BUCKET_BITS = 12


def random_key(id_col: Column, seed: int) -> Column:
    return F.xxhash64(id_col, F.lit(seed))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Target size of every source: ``source, source_size, target``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the size of the whole table by them. No target exceeds
    ``max_repeats`` times the source's size; the excess is shared by weight
    among the others. If sources are ordered by size per weight, those that
    meet their limit are a prefix of that order. The share left for the others
    rises along the order while limits bind and falls afterwards, so its
    maximum is the final one. There is one row per source here.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    per_source = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_w", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1))
        .withColumn("_cap", F.col("source_size") * float(max_repeats))
    )
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    share = per_source.withColumn("_share", left / F.sum("_w").over(onward))
    final = share.withColumn("_level", F.max("_share").over(everything))
    target = F.least("_cap", F.col("_level") * F.col("_w"))
    return final.select("source", "source_size", target.alias("target"))


def cut_points(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's order is cut: ``repeats, cut_key, cut_id, cut_taken``.

    ``repeats`` whole passes come first; documents before the cut are taken once more, and the
    one at the cut gives the ``cut_taken`` words that are still missing. No cut: nulls.
    """
    budget = F.round("target").cast("long")
    repeats = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plans = targets.withColumn("repeats", repeats.cast("long"))
    plans = plans.withColumn("_rest", budget - F.col("repeats") * F.col("source_size"))
    bucketed = sized.withColumn("_bucket", F.shiftright("key", 64 - BUCKET_BITS))
    sums = bucketed.groupBy("source", "_bucket").agg(F.sum("size").alias("_size"))
    along = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_before", F.coalesce(F.sum("_size").over(along), F.lit(0)))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    # The cut falls into one bucket of each source; only that bucket's rows are sorted.
    where_cut = offsets.join(plans, same(offsets, plans)).where("_before < _rest and _rest <= _before + _size")
    where_cut = where_cut.select(offsets["source"].alias("_source"), F.col("_bucket").alias("_cut"), "_before", "_rest")
    near = bucketed.join(where_cut, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_cut")))
    inside = Window.partitionBy("_source", "_bucket").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = near.withColumn("_sum", F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    cuts = reached.where("_sum < _rest and _rest <= _sum + size").select(
        "_source", F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"), (F.col("_rest") - F.col("_sum")).alias("cut_taken")
    )
    return plans.join(cuts, plans["source"].eqNullSafe(cuts["_source"]), "left").drop("_source", "_rest")


def plan_mix(docs: DataFrame, weights: tuple[int, ...], max_repeats: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Sizes and keys of all documents, and the cut of every source; both are written tables."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = written(sized.withColumn("key", random_key(F.col("doc_id"), seed)), "mix-sizes")
    cuts = cut_points(sized, source_targets(sized, weights, max_repeats)).withColumnRenamed("source", "_source")
    return sized, written(cuts, "mix-cuts")


def against_cut(doc_id: Column, key: Column) -> Column:
    """-1, 0 or 1: whether a document comes before, at or after its source's cut; 1 without a cut."""
    first = F.lit(-(2**63))
    this, cut = F.struct(key, F.coalesce(doc_id, first)), F.struct("cut_key", F.coalesce("cut_id", first))
    return F.when(F.col("cut_key").isNull() | (this > cut), 1).when(this < cut, -1).otherwise(0)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``size`` is the number of words; ``taken`` is how many of them the mix
    takes, repeats counted, so that a source's total meets its target to the
    word. A null text has size 0, a null source is a source of its own, and
    rows that repeat both ``doc_id`` and ``source`` are treated alike.
    """
    sized, cuts = plan_mix(docs, weights, max_repeats, seed)
    joined = sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
    side = against_cut(F.col("doc_id"), F.col("key"))
    last = F.when(side < 0, F.col("size")).when(side == 0, F.least("cut_taken", "size")).otherwise(0)
    return joined.select("doc_id", "source", "size", "source_size", "target", (F.col("repeats") * F.col("size") + last).cast("long").alias("taken"))


def mixed_rows(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` that the mix takes, whole and as often as it takes them.

    The document at a source's cut is included whole, so a source may exceed
    its target by less than one document. Texts are not shuffled: every row is
    compared with the cut of its source.
    """
    cuts = plan_mix(docs, weights, max_repeats, seed)[1].select("_source", "repeats", "cut_key", "cut_id")
    # Packed into one column, the document's own columns can have any names.
    joined = docs.select(F.struct("*").alias("doc")).join(cuts, F.col("doc.source").eqNullSafe(F.col("_source")))
    side = against_cut(F.col("doc.doc_id"), random_key(F.col("doc.doc_id"), seed))
    copies = F.col("repeats") + F.when(side <= 0, 1).otherwise(0)
    return joined.select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("doc.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 1, 2, 3 in turn takes."""
    docs = read_corpus(spark, tables_dir, "documents")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
