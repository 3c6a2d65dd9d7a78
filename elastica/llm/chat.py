"""Multi-party chat as training samples, one for each participant's perspective.

For every participant of a conversation the whole dialogue is rendered once,
with that speaker as the assistant and the others as named users. The loss mask
marks the assistant's own words. System turns are the same for everyone. On
request, long conversations are cut into parts; each then starts with the system
turns of the parts before it and is rendered for those who speak in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.common import read_corpus

#: Who speaks a turn without a speaker.
UNNAMED = "unknown"


def _plain(text: Column) -> Column:
    """A text must not end its own turn, so the markers' opening is taken apart in it."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def earlier_system_turns(rows: DataFrame) -> DataFrame:
    """For each part of a conversation, the system turns of the parts before it; of equal ones the last."""
    told = rows.where("conv_id is not null and speaker = 'system'").withColumnRenamed("part", "_told_in")
    parts = rows.where("conv_id is not null").select("conv_id", "part").distinct()
    return told.join(parts, "conv_id").where("_told_in < part").groupBy("conv_id", "speaker", "said", "part").agg(F.max("turn").alias("turn"))


def rotate_perspectives(turns: DataFrame, turns_per_sample: int | None = None) -> DataFrame:
    """One row per conversation, perspective and part: ``text``, ``loss_spans``, ``n_turns``.

    A conversation is one part, numbered 0, unless ``turns_per_sample`` says how
    many turn numbers a part covers. ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``role`` names the
    speaker, ``system`` being no participant. ``loss_spans`` are start and end
    (exclusive) of the assistant's words in characters. Exact repeats of a turn
    count once; different texts with one turn number are ordered by speaker and
    text. A null text is an empty turn, a null speaker is ``unknown``, a null
    turn number comes first. Turns without a conversation id stand alone, each
    in a sample of its own. A conversation with system turns only gives none.
    ``n_turns`` counts the system turns repeated from earlier parts too; of those
    with the same text, the last is repeated.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("speaker"), _plain(F.col("text")).alias("said")).distinct()
    alone = F.xxhash64("turn", "speaker", "said")
    part = F.when(F.col("conv_id").isNull(), alone).otherwise(F.floor(F.coalesce("turn", F.lit(0)) / turns_per_sample) if turns_per_sample else F.lit(0).cast("long"))
    rows = rows.withColumn("part", part)
    people = rows.where("speaker <> 'system'").select(
        F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), F.col("speaker").alias("perspective")
    ).distinct()
    if turns_per_sample:
        rows = rows.unionByName(earlier_system_turns(rows))
    seen = rows.join(people, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")))

    own = F.col("speaker") == F.col("perspective")
    head = F.when(own, "<|assistant|>\n").when(F.col("speaker") == "system", "<|system|>\n").otherwise(F.concat(F.lit("<|user name="), _plain(F.col("speaker")), F.lit("|>\n")))
    turn = F.struct("turn", "speaker", "said", head.alias("head"), own.alias("own"))
    samples = seen.groupBy("conv_id", "perspective", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    end = "<|end|>\n"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def extend(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["head"])
        stop = begin + F.length(turn["said"])
        span = F.array(F.struct(begin.alias("start"), stop.alias("end")))
        return F.struct((stop + len(end)).alias("at"), F.when(turn["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return samples.select(
        "conv_id",
        "perspective",
        "part",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["said"], F.lit(end))), "").alias("text"),
        F.aggregate("turns", start, extend, lambda state: state["spans"]).alias("loss_spans"),
        F.size("turns").alias("n_turns"),
    )


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return rotate_perspectives(read_corpus(spark, tables_dir, "conversations"))
