"""Exact duplicates by sorting content.

Rows are dealt to partitions by sampled splitters over the start of the
normalised text and its hash, so equal texts meet in one partition whose rows
are sorted externally. A sorted aggregation then compares every whole text with
its neighbour and keeps one row of each run; texts are shuffled once.

A text that makes up a large share of the table would overload its partition.
Such texts are few by definition; they are found by counting hashes and reduced
to one row per task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.common import ascii_lower, read_corpus

#: Characters of a text that take part in a splitter, which bounds what the sampling collects.
SPLITTER_CHARS = 48
#: A text is frequent if more than this many rows, and more than one row in this many, have it.
FREQUENT = 1_000


def normalised(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit("")))


def digest(text: Column) -> Column:
    """SHA-256 of a normalised text; never null, which spares a join the test for it."""
    return F.coalesce(F.sha2(text, 256), F.lit(""))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min", columns: list[str] | None = None) -> DataFrame:
    """One row per different text: ``text_sha256``, ``row`` and ``group_size``.

    Texts are equal if they are identical after lower-casing A-Z; a null text
    counts as empty. ``row`` has the ``columns`` (all, if not given) of the row that stays, the one with the
    ``min`` or ``max`` identifier. Rows without identifier stay only if a group
    has no other, and among rows that repeat the identifier the order of their
    columns decides.
    """
    missing = F.col(id_col).isNull()
    # A struct as aggregation buffer makes Spark aggregate by sorting, one neighbour after the other.
    best = {"min": F.min(F.struct(missing, id_col, "_row")), "max": F.max(F.struct(~missing, id_col, "_row"))}[keep]
    reduced = (best.alias("_best"), F.count("*").alias("group_size"))
    text = normalised(F.col(text_col))
    rows = docs.select(text.alias("_text"), F.xxhash64(text).alias("_hash"), id_col, F.struct(*(columns or docs.columns)).alias("_row"))

    frequent = frequent_hashes(docs.select(F.xxhash64(text).alias("_hash")))
    others = rows.where(~F.col("_hash").isin(frequent)) if frequent else rows
    dealt = others.withColumn("_start", F.substring("_text", 1, SPLITTER_CHARS)).repartitionByRange("_start", "_hash")
    groups = dealt.groupBy("_start", "_hash", "_text").agg(*reduced).drop("_start", "_hash")
    if frequent:
        groups = groups.union(rows.where(F.col("_hash").isin(frequent)).groupBy("_text").agg(*reduced))
    return groups.select(digest(F.col("_text")).alias("text_sha256"), F.col("_best._row").alias("row"), "group_size")


def frequent_hashes(hashes: DataFrame) -> list[int]:
    """Hashes of frequent texts, fewer than ``FREQUENT`` of them."""
    least = max(FREQUENT, hashes.count() // FREQUENT)
    return [row[0] for row in hashes.groupBy("_hash").count().where(F.col("count") > least).collect()]


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min") -> DataFrame:
    """One row of ``docs`` for each different text; see ``exact_groups``."""
    return exact_groups(docs, id_col, text_col, keep).select("row.*")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows that repeat the kept identifier and its text are all marked as kept,
    for nothing tells them apart. A row without identifier is kept only if its
    whole group has none.
    """
    groups = exact_groups(docs, id_col, text_col, keep, columns=[id_col])
    groups = groups.select("text_sha256", F.col("row")[id_col].alias("keep_id"), "group_size")
    kept = F.col(id_col).eqNullSafe(F.col("keep_id"))
    clash = [c for c in docs.columns if c in ("keep_id", "group_size", "kept", "text_sha256")]
    return docs.drop(*clash).withColumn("text_sha256", digest(normalised(F.col(text_col)))).join(groups, "text_sha256").withColumn("kept", kept)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stands for its text; of equal texts the largest id stays."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_duplicates(docs, keep="max").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
