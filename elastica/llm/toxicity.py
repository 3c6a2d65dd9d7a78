"""Toxicity scores by FTRL-proximal logistic regression over hashed word patterns.

Features are the words of a text, pairs and triples of neighbouring words, and
pairs that skip one word, hashed into a fixed number of slots; each counts once
per text. Training follows one pass after another over labelled texts, with a
learning rate of its own for every weight and an L1 penalty that leaves most
weights at zero, so the finished model is a short list of slots and weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.common import WordHashes, in_parts, read_corpus

#: Odd constants that give each word position in a pattern a hash of its own.
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


@dataclass(frozen=True)
class FtrlSettings:
    """``max_rows`` bounds the labelled texts used for the fit, and ``max_patterns`` the distinct word
    patterns of all of them together, which one task holds: the texts from the first one beyond it are left out.
    Slots found in fewer than ``min_texts`` texts count for nothing; the rest are the usual FTRL constants."""

    max_rows: int = 20_000
    max_patterns: int = 50_000_000
    min_texts: int = 3
    passes: int = 8
    slot_bits: int = 22
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1


def words_of(text: str) -> list[bytes]:
    """Lower-case words without the punctuation around them."""
    return [w for w in (w.strip(b".,;:!?\"'()[]|#$%&*") for w in text.lower().encode("utf-8", "replace").split()) if w]


def pattern_slots(text: str, hashes: WordHashes, slot_bits: int) -> np.ndarray:
    """Slots of the text's words, pairs, triples and skip pairs; a slot may repeat."""
    words = words_of(text)
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    a, b, c, d = MIXERS
    pairs = w[:-1] * a ^ w[1:] * b
    found = [w * d, pairs, w[:-2] * b ^ w[2:] * c, pairs[:-1] * c ^ w[2:] * d]
    return (np.concatenate(found) * a >> np.uint64(64 - slot_bits)).astype(np.int64)


def fit_ftrl(slots: np.ndarray, stops: np.ndarray, labels: list[int], settings: FtrlSettings) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots and weights that are not zero, and the intercept, which is not penalised.

    ``slots`` holds the distinct slots of all texts in one array; those of text i end at ``stops[i]``.
    """
    z, n = np.zeros(1 << settings.slot_bits), np.zeros(1 << settings.slot_bits)
    common = (np.bincount(slots, minlength=1 << settings.slot_bits) >= settings.min_texts)[slots]
    slots, stops = slots[common], np.concatenate([[0], np.cumsum(common)])[stops]
    spans = list(pairwise([0, *stops.tolist()]))
    bias, bias_n = 0.0, 0.0
    s = settings

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - s.l1, 0)
        return -shrunk / ((s.beta + np.sqrt(n)) / s.alpha + s.l2)

    for _ in range(s.passes):
        for (start, stop), label in zip(spans, labels):
            at = slots[start:stop]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            grown = ni + error * error
            z[at] = zi + error - (np.sqrt(grown) - np.sqrt(ni)) / s.alpha * w
            n[at] = grown
            bias_n += error * error
            bias -= s.alpha / (s.beta + np.sqrt(bias_n)) * error
    kept = np.flatnonzero(np.abs(z) > s.l1)
    return kept, weights(z[kept], n[kept]), bias


def train(labelled: DataFrame, settings: FtrlSettings = FtrlSettings()) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on ``text, label`` rows, at most ``settings.max_rows`` of them.

    Workers turn texts into slots; one task then goes through them in the
    order of their hash, so a fit can be repeated. Without rows the model is
    an intercept of 0.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_parts(batches):
            slots = [np.unique(pattern_slots(t or "", hashes, settings.slot_bits)).astype(np.int32) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("label"), pa.array(slots, pa.list_(pa.int32()))], ["order", "label", "slots"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One large array, of which only the filled part takes memory, goes back to the system when the fit is done.
        slots, ends, labels, used = np.empty(settings.max_patterns, np.int32), [], [], 0
        for batch in batches:
            found = batch.column("slots")
            stops = used + np.cumsum([0, *found.value_lengths().to_pylist()])[1:]
            fits = int((stops <= settings.max_patterns).sum())
            if fits:
                slots[used : stops[fits - 1]] = found.slice(0, fits).flatten()
            labels += batch.column("label").to_pylist()[:fits]
            ends += stops[:fits].tolist()
            used = int(stops[-1]) if len(stops) else used
        slots, weights, bias = fit_ftrl(slots[: ends[-1] if ends else 0], np.array(ends, np.int64), labels, settings)
        yield pa.RecordBatch.from_pydict({"slot": [-1, *slots.tolist()], "weight": [bias, *weights.tolist()]})

    ordered = labelled.select(F.xxhash64("text", "label").alias("order"), F.col("label").cast("int"), "text")
    features = ordered.mapInArrow(featurise, "order long, label int, slots array<int>")
    model = features.repartition(1).sortWithinPartitions("order").mapInArrow(fit, "slot long, weight double").toPandas()
    found = model[model.slot >= 0].sort_values("slot")
    return found.slot.to_numpy(), found.weight.to_numpy(), float(model.weight[model.slot < 0].sum())


def toxic_probability(spark: SparkSession, model: tuple[np.ndarray, np.ndarray, float], slot_bits: int = FtrlSettings.slot_bits) -> Callable[[Column], Column]:
    """A column function: the probability that a text is toxic.

    A null text counts as empty; an empty text's probability is the intercept's.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slots, weights, bias = shared.value
        table = np.zeros(1 << slot_bits, np.float32)
        table[slots] = weights
        hashes = WordHashes()
        for batch in texts:
            sums = []
            for text in batch:
                found = pattern_slots(text.as_py() or "", hashes, slot_bits)
                found = np.unique(found[table[found] != 0])
                sums.append(float(table[found].sum(dtype=np.float64)) + bias)
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -35, 35))))

    return judge


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], slot_bits: int = FtrlSettings.slot_bits) -> DataFrame:
    """``docs`` with ``score``, the :func:`toxic_probability` of ``text``, in place of any such column."""
    return docs.withColumn("score", toxic_probability(docs.sparkSession, model, slot_bits)(F.col("text")))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents, chosen by the hash of their id.

    The ids are chosen first, so only their texts are read on. Rows without a
    label are left out; a document with several labels is toxic if one says so.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth of documents.

    ``held_out`` marks documents whose label the model never saw; a document
    without id has no label and is not marked.
    """
    docs = read_corpus(spark, tables_dir, "documents")
    labels = read_corpus(spark, tables_dir, "labels")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = train(labelled_sample(docs, labels.where(fold != 0), FtrlSettings.max_rows))
    return score(docs, model).select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
