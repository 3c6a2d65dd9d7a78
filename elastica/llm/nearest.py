"""Approximate nearest neighbours by an adaptive scan over blocks of dimensions.

Vectors are scaled to length 1 and rotated at random, so that any part of the
dimensions tells about the whole distance. They are dealt to lists by their
nearest centre, and each query visits the lists nearest to it. Within a list,
the scan reads a block of dimensions for all candidates at once, tests from the
partial distance whether a candidate can still be near enough, abandons it if
not, and reads the next block for the rest only. What survives is ranked by the
exact cosine of the original vectors.

Centres and each query's distance bound come from a bounded sample; the answers
all come from the scan. A query that finds too few in its lists visits every
list, and no candidate within its bound is abandoned then.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.common import read_corpus, written


@dataclass(frozen=True)
class SearchSettings:
    """``sample_rows`` bounds what the index is fitted on.

    ``probed`` is the share of lists that each query visits: data without
    clusters needs a large one, and the scan makes far candidates cheap.
    ``slack`` is the number of standard errors by which a partial distance may
    exceed the bound before the candidate is abandoned.
    """

    lists: int = 32
    probed: float = 0.8
    sample_rows: int = 16_384
    block_dims: int = 16
    slack: float = 2.1
    candidates_per_block: int = 4_096
    queries_per_block: int = 256
    seed: int = 11


@dataclass(frozen=True)
class Index:
    """Rotation, list centres and the sample (both rotated) with its ids, each of them once."""

    rotation: np.ndarray
    centres: np.ndarray
    sample: np.ndarray
    sample_ids: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def fit_index(vectors: DataFrame, settings: SearchSettings) -> Index | None:
    """Fit on the rows with the smallest id hashes; ``None`` if there are no vectors."""
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(settings.sample_rows).collect()
    if not drawn:
        return None
    drawn = list({row.id: row for row in drawn}.values())
    rng = np.random.default_rng(settings.seed)
    sample = unit(np.array([row.vector for row in drawn], np.float64))
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    sample = sample @ rotation
    centres = sample[rng.choice(len(sample), min(settings.lists, len(sample)), replace=False)]
    for _ in range(10):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.sqrt((sums * sums).sum(axis=1))[:, None]
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return Index(rotation, centres, sample, np.array([row.id for row in drawn], np.int64))


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, always summed in the same order, so that equal vectors get equal scores."""
    return (left * right).sum(axis=1) / (np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1)))


def scan(queries: np.ndarray, bounds: np.ndarray, candidates: np.ndarray, block: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and candidate rows whose squared distance may be within the query's bound.

    After d of D dimensions a candidate is abandoned if its partial distance,
    scaled to D, exceeds the bound by more than ``slack`` standard errors.
    """
    dims = queries.shape[1]
    first = min(block, dims)

    def limit(read: int) -> np.ndarray:
        allowed = 1.0 if read == dims else (1 + slack / np.sqrt(read)) ** 2
        return bounds * allowed * read / dims + 1e-9

    q, c = queries[:, :first], candidates[:, :first]
    partial = (q * q).sum(axis=1)[:, None] + (c * c).sum(axis=1) - 2 * q @ c.T
    left, right = np.nonzero(partial <= limit(first)[:, None])
    partial = partial[left, right]
    for start in range(first, dims, block):
        stop = min(start + block, dims)
        gap = queries[left, start:stop] - candidates[right, start:stop]
        partial = partial + (gap * gap).sum(axis=1)
        alive = partial <= limit(stop)[left]
        left, right, partial = left[alive], right[alive], partial[alive]
    return left, right


def nearest(vectors: DataFrame, is_query: Column, k: int, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """The ``k`` nearest rows by cosine for each row where ``is_query`` holds.

    ``vectors`` has ``id`` (long) and ``vector`` (array of numbers). Returns
    ``query_id, rank, id, score``, best first, ties to the smaller id. A row is
    never its own neighbour; rows that repeat an id count once, by their best
    score. Rows without id or without a usable vector take no part, nor do
    vectors of another length than most have.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(F.col("id").isNotNull() & usable(F.col("vector")))
    size = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vectors = vectors.where(F.size("vector") == (size.n if size else 0))
    index = fit_index(vectors, settings)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    shared = spark.sparkContext.broadcast(index)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            near = (unit(_matrix(batch.column("vector"))) @ index.rotation @ index.centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.int32()), *batch.columns], ["list", "id", "vector"])

    def aim(batches: Iterator[pa.RecordBatch], probes: int) -> Iterator[pa.RecordBatch]:
        """Lists to visit, and the squared distance of the k-th nearest sample row."""
        index = shared.value
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                rotated, ids = unit(_matrix(part.column("vector"))) @ index.rotation, part.column("id").to_numpy()
                order = np.argsort(-(rotated @ index.centres.T), axis=1)[:, :probes]
                gaps = np.maximum(2 - 2 * rotated @ index.sample.T, 0)
                gaps[ids[:, None] == index.sample_ids] = np.inf
                bounds = np.minimum(np.partition(gaps, k - 1, axis=1)[:, k - 1], 4.0) if gaps.shape[1] >= k else np.full(len(part), 4.0)
                arrays = [pa.array(list(order), pa.list_(pa.int32())), pa.array(bounds), *part.columns]
                yield pa.RecordBatch.from_arrays(arrays, ["lists", "bound", "id", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    queries = vectors.where(is_query)
    n_rows = vectors.count()
    # Lists are cut into blocks by hash, so that neither a large list nor a frequent vector makes a large task.
    salt = lambda rows, most: F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 + rows // most)).cast("int")
    packed = lambda df, *columns: df.groupBy("list", "salt").agg(F.collect_list(F.struct(*columns)).alias("rows"))
    listed = vectors.mapInArrow(assign, f"list int, id long, vector {kind}")
    blocks = packed(listed.withColumn("salt", salt(n_rows // len(index.centres), settings.candidates_per_block)), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch], block_dims: int) -> Iterator[pa.RecordBatch]:
        rotation = shared.value.rotation
        for batch in batches:
            for cell, pack in zip(batch.column("candidates"), batch.column("queries")):
                found, asked = cell.values, pack.values
                ids, rows = found.field("id").to_numpy(), _matrix(found.field("vector"))
                query_ids, wanted = asked.field("id").to_numpy(), _matrix(asked.field("vector"))
                left, right = scan(unit(wanted) @ rotation, asked.field("bound").to_numpy(), unit(rows) @ rotation, block_dims, settings.slack)
                other = query_ids[left] != ids[right]
                left, right = left[other], right[other]
                steps = range(0, len(left), 65_536)
                scores = np.concatenate([np.empty(0), *(cosine(wanted[left[at : at + 65_536]], rows[right[at : at + 65_536]]) for at in steps)])
                order = np.lexsort((ids[right], -scores, left))
                left, right, scores = left[order], right[order], scores[order]
                # A repeated id may take several of the first places, so it counts once here already.
                _, first = np.unique(np.stack([left, ids[right]]), axis=1, return_index=True)
                first.sort()
                left, right, scores = left[first], right[first], scores[first]
                rank = np.arange(len(left)) - np.searchsorted(left, left)
                best = rank < k
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[left[best]]), pa.array(ids[right[best]]), pa.array(scores[best])], ["query_id", "id", "score"])

    def visit(queries: DataFrame, probes: int, block_dims: int) -> DataFrame:
        """``query_id, id, score`` of the best in each block of the ``probes`` nearest lists."""
        aimed = queries.mapInArrow(lambda batches: aim(batches, probes), f"lists array<int>, bound double, id long, vector {kind}")
        visits = aimed.withColumn("list", F.explode("lists")).withColumn("salt", salt(queries.count() * probes // len(index.centres), settings.queries_per_block))
        packs = packed(visits, "id", "bound", "vector")
        pairs = blocks.select("list", F.col("rows").alias("candidates")).join(packs.select("list", F.col("rows").alias("queries")), "list")
        return pairs.select("candidates", "queries").mapInArrow(lambda batches: search(batches, block_dims), "query_id long, id long, score double")

    near = written(visit(queries, max(1, round(settings.probed * len(index.centres))), settings.block_dims), "near-vectors")
    served = near.groupBy("query_id").agg(F.count_distinct("id").alias("n")).where(F.col("n") >= k)
    short = queries.join(served, queries["id"] == served["query_id"], "left_anti")
    # Read in one block, the distance is exact at once.
    hits = near.union(visit(short, len(index.centres), index.sample.shape[1]))
    once = hits.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth embedding."""
    table = read_corpus(spark, tables_dir, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("id") % 50 == 0, k=5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
