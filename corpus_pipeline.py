"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept; all but the last return the columns of ``documents``. Stages
are written as Parquet and read again, so a lost executor never costs more than
the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm import bpe, exact, jaccard, mixing, toxicity
from elastica.llm.common import read_corpus, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not call toxic."""
    labels = read_corpus(spark, tables_dir, "labels")
    model = toxicity.train(toxicity.labelled_sample(docs, labels, toxicity.FtrlSettings.max_rows))
    return docs.where(toxicity.toxic_probability(spark, model)(F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, letter case aside."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    read_corpus(spark, tables_dir, "documents")
    return jaccard.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that sources have weights 1, 2, 3 in turn."""
    return mixing.mixed_rows(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    read_corpus(spark, tables_dir, "documents")
    return bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the tokenized corpus."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
