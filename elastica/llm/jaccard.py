"""Jaccard join of word n-gram sets with signature trees.

Every text becomes the set of its n-grams. Equal sets are joined at once, by
their digest. Different sets are first gathered into candidate groups by banded
min-hashes, with so many bands that a pair at the threshold is separated with a
probability of at most ``MISS``. Within a group a signature tree is searched:
its nodes hold the OR of their sets' token bitmaps and the range of their
sizes, and two nodes are compared further only if the largest overlap that
these allow can reach the threshold. Pairs that remain are compared exactly.

Pairs that other links connect already are passed over, so a large group of
near copies costs little more than a walk through it. A group too large for
one task is cut into blocks. In a second pass, what the blocks leave unconnected
visits the other blocks, in parts as bounded as the blocks are. It visits those
only that hold a set of a fitting size with which it shares one of its rarest
n-grams, as any two sets that link do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.common import WordHashes, in_parts, read_corpus, written
from elastica.llm.components import connected_components

#: Chance that a pair exactly at the threshold shares no band.
MISS = 1e-10
#: Sets, and n-grams in them, that one task compares.
BLOCK_SETS = 4_096
BLOCK_GRAMS = 4_000_000
#: Sets in a leaf of the tree, and children of an inner node.
LEAF, FANOUT = 32, 4
#: Cells in which n-grams are counted to tell rare from common ones.
CELLS = 1 << 18

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class JoinSettings:
    """Sets link if ``whole * intersection >= part * union``; ``band_rows`` min-hashes make a band."""

    words: int = 5
    part: int = 80
    whole: int = 100
    band_rows: int = 4

    @property
    def bands(self) -> int:
        return ceil(log(MISS) / log(1 - (self.part / self.whole) ** self.band_rows))


def gram_set(text: str, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams; a shorter text is one n-gram, an empty one has none."""
    tokens = text.encode("utf-8", "replace").lower().split()
    w = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    if not len(w):
        return w
    size = min(words, len(w))
    grams = np.full(len(w) - size + 1, size, np.uint64)
    for k in range(size):
        grams = grams * _STEP + w[k : len(w) - size + 1 + k]
    grams = (grams ^ grams >> np.uint64(32)) * _MIX
    return np.unique(grams ^ grams >> np.uint64(29))


def band_hashes(grams: np.ndarray, settings: JoinSettings) -> np.ndarray:
    """One 64-bit hash for each band of min-hashes."""
    rng = np.random.default_rng(5)
    count = settings.bands * settings.band_rows
    flips = rng.integers(0, 1 << 32, (count, 1), np.uint32)
    factors = rng.integers(0, 1 << 31, (count, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    lows = np.full(count, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 16_384):
        np.minimum(lows, ((short[at : at + 16_384] ^ flips) * factors).min(axis=1), out=lows)
    bands = np.arange(1, settings.bands + 1, dtype=np.uint64)
    for row in lows.reshape(settings.bands, -1).T.astype(np.uint64):
        bands = (bands ^ row) * _STEP
        bands ^= bands >> np.uint64(31)
    return bands


class SignatureTree:
    """Sets ordered by similarity, with bitmaps and size ranges for leaves and inner nodes.

    ``levels`` run from single sets to the root; a level is a tuple of OR-ed
    bitmaps, smallest and largest size, and the largest number of n-grams that
    share a bit with another of their set.
    """

    def __init__(self, sets: list[np.ndarray], bits: int):
        lowest = [int(s[0]) for s in sets]
        self.order = np.array(sorted(range(len(sets)), key=lambda k: (lowest[k], len(sets[k]), k)), np.int64)
        self.sets = [sets[k] for k in self.order]
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, grams in zip(maps, self.sets):
            bit = grams & np.uint64(bits - 1)
            np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        sizes = np.array([len(s) for s in self.sets], np.int64)
        level = (maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64))
        self.levels = [level]
        step = LEAF
        while len(level[1]) > 1:
            starts = np.arange(0, len(level[1]), step)
            joins = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
            level = tuple(join.reduceat(values, starts, axis=0) for join, values in zip(joins, level))
            self.levels.append(level)
            step = FANOUT

    def children(self, level: int, node: int) -> range:
        step = LEAF if level == 1 else FANOUT
        return range(node * step, min((node + 1) * step, len(self.levels[level - 1][1])))


def possible(a: tuple, b: tuple, settings: JoinSettings) -> np.ndarray:
    """For nodes of ``a`` against nodes of ``b``: may any of their sets link?"""
    common = np.bitwise_count(a[0][:, None] & b[0][None]).sum(axis=2, dtype=np.int64)
    overlap = np.minimum(np.minimum(a[2][:, None], b[2]), common + np.minimum(a[3][:, None], b[3]))
    return (settings.part + settings.whole) * overlap >= settings.part * (a[1][:, None] + b[1])


def tree_links(left: SignatureTree, right: SignatureTree, groups: tuple[np.ndarray, np.ndarray], settings: JoinSettings) -> Iterator[tuple[int, int]]:
    """Links between the sets of two trees (or of one with itself) that connect different groups.

    ``groups`` numbers the group each set of a tree is in; both arrays are updated as links are found.
    """
    stack = [(len(left.levels) - 1, 0, len(right.levels) - 1, 0)]
    pick = lambda tree, level, nodes: tuple(values[nodes.start : nodes.stop] for values in tree.levels[level])
    while stack:
        i, a, j, b = stack.pop()
        if left is right and (i, a) > (j, b) and i == j:
            continue
        down_left = left.children(i, a) if i and i >= j else range(a, a + 1)
        down_right = right.children(j, b) if j and j >= i else range(b, b + 1)
        next_i, next_j = i - (i > 0 and i >= j), j - (j > 0 and j >= i)
        near = possible(pick(left, next_i, down_left), pick(right, next_j, down_right), settings)
        if next_i or next_j:
            stack += [(next_i, down_left[x], next_j, down_right[y]) for x, y in np.argwhere(near)]
            continue
        near &= groups[0][down_left.start : down_left.stop, None] != groups[1][down_right.start : down_right.stop]
        for x, y in np.argwhere(near):
            x, y = down_left[x], down_right[y]
            one, other = groups[0][x], groups[1][y]
            if one == other:
                continue
            sizes = len(left.sets[x]) + len(right.sets[y])
            shared = len(np.intersect1d(left.sets[x], right.sets[y], assume_unique=True))
            if (settings.part + settings.whole) * shared >= settings.part * sizes:
                for numbers in groups:
                    numbers[numbers == one] = other
                yield x, y


def block_links(block: pd.DataFrame, settings: JoinSettings) -> pd.DataFrame:
    """Links in one block of sets: among its members, unless they were compared before, and between visitors and members."""
    sets = [np.frombuffer(grams, np.uint64) for grams in block["grams"]]
    keys, group_of = block["key"].to_numpy(), pd.factorize(block["component"])[0]
    longest = max(map(len, sets))
    bits = min(max(256, 1 << int(2 * longest - 1).bit_length()), 1 << 14)
    visiting = block["visitor"].to_numpy()
    trees = []
    for side in (~visiting, visiting):
        rows = np.flatnonzero(side)
        if len(rows):
            tree = SignatureTree([sets[r] for r in rows], bits)
            trees.append((tree, rows[tree.order]))
    found = []
    pairs = [(trees[0], trees[0])] if not block["compared"].iloc[0] else []
    pairs += [(trees[1], trees[0])] if len(trees) == 2 else []
    for (left, left_rows), (right, right_rows) in pairs:
        mine = group_of[left_rows]
        groups = (mine, mine if left is right else group_of[right_rows])
        found += [(keys[left_rows[x]], keys[right_rows[y]]) for x, y in tree_links(left, right, groups, settings)]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def gram_table(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """``id, text_hash, n, key, bands`` for rows of ``id, text``: size, digest and bands of the n-gram set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text"):
                grams = gram_set(text.as_py() or "", settings.words, hashes)
                sizes.append(len(grams))
                keys.append(set_key(grams))
                bands.append(band_hashes(grams, settings).view(np.int64) if len(grams) else None)
            arrays = [batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "text_hash", "n", "key", "bands"])

    hashed = docs.select("id", "text", F.xxhash64("text").alias("text_hash"))
    return hashed.mapInArrow(describe, "id long, text_hash long, n long, key long, bands array<long>")


def set_key(grams: np.ndarray) -> int:
    """Signed 64-bit digest of a set."""
    mixed = (grams ^ grams >> np.uint64(31)) * _STEP
    total = np.uint64(len(grams)) ^ np.add.reduce(mixed, dtype=np.uint64) ^ np.add.reduce(mixed >> np.uint64(7), dtype=np.uint64) << np.uint64(1)
    return int(np.array([total], np.uint64).view(np.int64)[0])


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``key, candidates``: sets connected by shared bands, named by the smallest key."""
    banded = sets.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = banded.join(written(shared.select("band", "first"), "shared-bands"), "band")
    return connected_components(edges.select(F.col("key").alias("a"), F.col("first").alias("b"))).toDF("key", "candidates")


def gather(docs: DataFrame, chosen: DataFrame, settings: JoinSettings) -> DataFrame:
    """``chosen`` (``id, key, ...``) with ``grams``, the sets' hashes, read from the documents again."""
    rest = [f for f in chosen.schema if f.name != "id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_parts(batches):
            grams = [gram_set(t or "", settings.words, hashes) for t in batch.column("text").to_pylist()]
            same = pa.array([set_key(g) == k for g, k in zip(grams, batch.column("key").to_pylist())], pa.bool_())
            columns = [*(batch.column(f.name) for f in rest), pa.array([g.tobytes() for g in grams], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in rest), "grams"]).filter(same)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest)
    return docs.join(chosen, "id").select("text", *(f.name for f in rest)).mapInArrow(read, f"{schema}, grams binary")


def cell_counts(sets: DataFrame) -> np.ndarray:
    """How many n-grams of ``sets`` fall into each cell, by their lowest bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in in_parts(batches, "grams"):
            grams = np.frombuffer(b"".join(batch.column("grams").to_pylist()), np.uint64)
            total += np.bincount((grams & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = sets.select("grams").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest(grams: np.ndarray, counts: np.ndarray, settings: JoinSettings) -> np.ndarray:
    """The rarest n-grams of a set, so many that two sets that link have one of them in common.

    A link needs ``part / whole`` of either set. In an order that is the same for
    all sets, the first n-gram that two such sets share has the rest of these after it.
    """
    needed = -(-settings.part * len(grams) // settings.whole)
    order = np.lexsort((grams, counts[(grams & np.uint64(CELLS - 1)).astype(np.int64)]))
    return grams[order[: len(grams) - needed + 1]]


def rare_grams(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """``candidates, key, component, block, n, rare`` for sets with ``grams``: their size and rarest n-grams."""
    shared = sets.sparkSession.sparkContext.broadcast(cell_counts(sets))
    names = ["candidates", "key", "component", "block"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "grams"):
            grams = [np.frombuffer(g, np.uint64) for g in batch.column("grams").to_pylist()]
            rare = [rarest(g, shared.value, settings).view(np.int64) for g in grams]
            arrays = [*(batch.column(name) for name in names), pa.array(map(len, grams), pa.int64()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, [*names, "n", "rare"])

    return sets.select(*names, "grams").mapInArrow(describe, "candidates long, key long, component long, block int, n long, rare array<long>")


def find_visits(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """``candidates, key, n, block``: the other blocks in which a set may find a link.

    Sets in the largest component of their candidate group stay where they are, as the others come to them.
    """
    counts = sets.groupBy("candidates", "component").agg(F.count("*").alias("members"))
    largest = counts.groupBy("candidates").agg(F.max_by("component", F.struct("members", "component")).alias("main"))
    rare = written(rare_grams(sets, settings), "rare-grams")
    held = rare.select("candidates", "block", "n", F.explode("rare").alias("gram")).groupBy("candidates", "gram", "block")
    held = held.agg(F.min("n").alias("smallest"), F.max("n").alias("largest"))
    others = rare.join(largest, "candidates").where("component <> main")
    asking = others.select("candidates", "key", "n", F.col("block").alias("own"), F.explode("rare").alias("gram"))
    fits = (settings.part * F.col("n") <= settings.whole * F.col("largest")) & (settings.part * F.col("smallest") <= settings.whole * F.col("n"))
    return asking.join(held, ["candidates", "gram"]).where(fits & (F.col("block") != F.col("own"))).select("candidates", "key", "n", "block").distinct()


def blocks_for(sets: str, grams: str) -> Column:
    """Number of blocks for so many sets and n-grams."""
    return F.greatest(F.ceil(F.col(sets) / BLOCK_SETS), F.ceil(F.col(grams) / BLOCK_GRAMS)).cast("int")


def join_sets(docs: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """``node, component`` of all sets that link with a different one."""
    groups = written(candidate_groups(sets).join(sets.select("key", "id", "n"), "key"), "candidate-groups")
    sizes = groups.groupBy("candidates").agg(F.count("*").alias("members"), F.sum("n").alias("grams_in"))
    placed = groups.join(written(sizes.select("candidates", blocks_for("members", "grams_in").alias("blocks")), "group-sizes"), "candidates")
    texts = written(gather(docs, placed.select("id", "key", "candidates", "blocks"), settings), "candidate-sets").dropDuplicates(["key"])

    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    member = texts.select("*", own.alias("block"), F.lit(False).alias("visitor"))
    compare = lambda rows, *cell: rows.groupBy("candidates", *cell).applyInPandas(lambda block: block_links(block, settings), "a long, b long")

    # First pass: within blocks, which the group's first set visits to tie them together.
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pivots = texts.where("blocks > 1 and key = candidates").select("*", every.alias("block"), F.lit(True).alias("visitor"))
    first = member.unionByName(pivots).withColumns({"component": F.col("key"), "compared": F.lit(False)})
    links = written(compare(first, "block"), "set-links")
    components = connected_components(links)
    if texts.where("blocks > 1").isEmpty():
        return components

    # Second pass, for groups in several blocks: visitors come in parts, each of which meets all members of the block.
    labelled = texts.where("blocks > 1").join(components.withColumnRenamed("node", "key"), "key", "left")
    labelled = labelled.select("candidates", "key", F.coalesce("component", "key").alias("component"), own.alias("block"), "grams")
    labelled = written(labelled, "labelled-sets")
    visits = written(find_visits(labelled, settings), "set-visits")
    coming = visits.groupBy("candidates", "block").agg(F.count("*").alias("visitors"), F.sum("n").alias("grams_in"))
    parts = written(coming.select("candidates", "block", blocks_for("visitors", "grams_in").alias("parts")), "visitor-parts")
    members = labelled.join(parts, ["candidates", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    visitors = visits.drop("n").join(parts, ["candidates", "block"]).join(labelled.drop("candidates", "block"), "key")
    visitors = visitors.withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), F.col("parts")).cast("int"))
    second = members.withColumn("visitor", F.lit(False)).unionByName(visitors.withColumn("visitor", F.lit(True)))
    return connected_components(links.union(compare(second.withColumn("compared", F.lit(True)), "block", "part")))


def link_documents(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_hash`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included. A text without words links with nothing. A row without ``doc_id``
    takes no part and has no component. Rows that repeat a text are linked,
    whatever their ids.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    table = written(gram_table(rows, settings), "gram-sets")
    named = table.where("n > 0 and id is not null")
    first = F.min(F.struct("id", "n", "bands")).alias("first")
    sets = written(named.groupBy("key").agg(first).select("key", "first.*"), "distinct-sets")
    linked = join_sets(rows, sets, settings).withColumnRenamed("node", "key")
    reached = written(sets.select("key", "id").join(linked, "key", "left").withColumn("component", F.coalesce("component", "key")), "set-components")
    smallest = reached.groupBy("component").agg(F.min("id").alias("component_id"))
    answers = written(reached.join(smallest, "component").select("key", "component_id"), "set-answers")
    joined = table.select("id", "text_hash", "n", "key").join(answers, "key", "left")
    own = F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("component_id")).otherwise(F.col("id"))
    return joined.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), own.alias("component_id"), "text_hash")


def drop_near_duplicates(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Documents without id are kept. Of rows that repeat an id, only those whose
    own text is a near copy go.
    """
    extra = link_documents(docs, settings).where("component_id <> doc_id")
    dropped = written(extra.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), "near-duplicates")
    same = (docs["doc_id"] == dropped["_id"]) & (F.xxhash64(docs["text"]) == dropped["_hash"])
    return docs.join(dropped, same, "left_anti")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles are equal for nine tenths or more."""
    docs = read_corpus(spark, tables_dir, "documents")
    linked = link_documents(docs, JoinSettings(words=3, part=90, whole=100, band_rows=5))
    return linked.select("doc_id", "n_shingles", "component_id")
