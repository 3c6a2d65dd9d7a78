"""Exact top-k search by inner product, block by block in the order of what a block can score.

Vectors are dealt to ranges and, within a range, put next to others with the same strongest terms
and cut into small blocks. A term is a dimension with its sign: each block
keeps every term's maximum, and a forward index with its vectors. For a query, the sum of the terms' maxima times
the query's weights bounds what any vector of a block can score. The query
takes the blocks in the order of these bounds and stops when the next bound
falls below its k-th best score, so nothing that belongs to the answer is missed.

A first k-th best score comes from a bounded sample, so that the search in
every range can stop early. Many queries share the work: in each round, a block is
scored at once for all queries that take it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.llm.common import read_corpus, written
from elastica.llm.whitening import matrix, of_usual_length, on_grid


@dataclass(frozen=True)
class TopkSettings:
    """``sample_rows`` is about the size of the sample for the first k-th best scores; the others bound what one task holds at a time."""

    range_rows: int = 8_192
    block_rows: int = 64
    queries: int = 1_024
    sample_rows: int = 4_096
    round_blocks: int = 16


def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as floats where these are exact and therefore faster."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    kind = np.float64 if most < 2**53 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    found = query[order]
    return order[np.arange(len(order)) - np.searchsorted(found, found) < k]


class Blocks:
    """Forward index and term maxima of one range of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        strongest = np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, :2]
        signed = 2 * strongest + (np.take_along_axis(vectors, strongest, axis=1) < 0)
        order = np.lexsort((ids, signed[:, 1:].sum(axis=1), signed[:, 0])) if vectors.shape[1] else np.argsort(ids)
        starts = np.arange(0, len(ids), block_rows)
        self.ids, self.rows = np.split(ids[order], starts[1:]), np.split(vectors[order], starts[1:])
        self.highest = np.maximum.reduceat(vectors[order], starts)
        self.lowest = np.minimum.reduceat(vectors[order], starts)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that a vector of each block (columns) can score for each query (rows)."""
        return dot(np.maximum(queries, 0), self.highest) + dot(np.minimum(queries, 0), self.lowest)

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int, per_round: int) -> tuple[np.ndarray, ...]:
        """Query positions, ids and scores of the ``k`` best others for each query, as far as they reach its ``floor``.

        Sorted by query, best first. The first round takes one block for each
        query, later ones twice as many, up to ``per_round``.
        """
        bounds, floor = self.bounds(queries), floor.copy()
        turns = np.argsort(-bounds, axis=1, kind="stable")
        found = [np.zeros(0, np.int64)] * 3
        start, width = 0, 1
        while start < len(self.rows):
            taken = turns[:, start : start + width]
            asks, column = np.nonzero(np.take_along_axis(bounds, taken, axis=1) >= floor[:, None])
            if not len(asks):
                break
            hits, blocks = [found], taken[asks, column]
            for block in np.unique(blocks):
                asking = asks[blocks == block]
                scores = dot(queries[asking], self.rows[block])
                left, right = np.nonzero((scores >= floor[asking][:, None]) & (ids[asking][:, None] != self.ids[block]))
                hits.append([asking[left], self.ids[block][right], scores[left, right]])
            found = [np.concatenate(column) for column in zip(*hits)]
            kept = best(found[0], found[2], found[1], k)
            found = [column[kept] for column in found]
            full = np.flatnonzero(np.diff(np.searchsorted(found[0], np.arange(len(ids) + 1))) == k)
            floor[full] = found[2][np.searchsorted(found[0], full) + k - 1]
            start, width = start + width, min(2 * width, per_round)
        return tuple(found)


def top_k(vectors: DataFrame, is_query: Column, k: int, settings: TopkSettings = TopkSettings()) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each row where ``is_query`` holds.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long). Returns ``query_id, rank,
    id, score``, best first, ties to the smaller id. Rows without id or vector
    take no part, nor do vectors of another length than most have. Of several rows with
    one id, the one with the greatest vector counts.
    """
    spark = vectors.sparkSession
    rows = of_usual_length(vectors.where("id is not null")).groupBy("id").agg(F.max("vector").alias("vector"))
    rows = written(rows, "search-vectors")
    queries = rows.where(is_query)
    n = rows.count()
    ranges, packs = 1 + n // settings.range_rows, 1 + queries.count() // settings.queries
    # The hash alone decides, so that each task sends its share of the sample and no more.
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 + n // settings.sample_rows)) == 0).toPandas()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    sample = spark.sparkContext.broadcast((drawn["id"].to_numpy(), np.array(drawn["vector"].tolist(), np.int64)))
    lowest = np.iinfo(np.int64).min

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the k-th best score in the sample."""
        blocks = Blocks(*sample.value, settings.block_rows)
        for batch in batches:
            floor = np.full(len(batch), lowest)
            query, _, score = blocks.search(batch.column("id").to_numpy(), matrix(batch.column("vector")), floor, k, settings.round_blocks)
            full = np.flatnonzero(np.bincount(query, minlength=len(batch)) == k)
            floor[full] = score[np.searchsorted(query, full) + k - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor)], ["id", "vector", "floor"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, pack in zip(batch.column("vectors"), batch.column("queries")):
                range_, asked = cell.values, pack.values
                blocks = Blocks(range_.field("id").to_numpy(), matrix(range_.field("vector")), settings.block_rows)
                ids = asked.field("id").to_numpy()
                query, found, score = blocks.search(ids, matrix(asked.field("vector")), asked.field("floor").to_numpy(), k, settings.round_blocks)
                yield pa.RecordBatch.from_pydict({"query_id": ids[query], "id": found, "score": score})

    dealt = lambda n: F.pmod(F.xxhash64("id", F.lit(3)), F.lit(n)).cast("int")
    stored = rows.groupBy(dealt(ranges).alias("range")).agg(F.collect_list(F.struct("id", "vector")).alias("vectors"))
    aimed = queries.mapInArrow(aim, "id long, vector array<long>, floor long")
    asked = aimed.groupBy(dealt(packs).alias("pack")).agg(F.collect_list(F.struct("id", "vector", "floor")).alias("queries"))
    # Every query is held against every range, pack by pack. These copies are many times what the
    # optimizer expects of them, so the join is told to shuffle them; a broadcast would pass them all through the driver.
    visits = asked.select("queries", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("range"))
    hits = stored.join(visits.hint("merge"), "range").select("vectors", "queries").mapInArrow(search, "query_id long, id long, score long")
    ranked = hits.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products with other vectors for every fiftieth embedding."""
    table = read_corpus(spark, tables_dir, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), on_grid(F.col("embedding"), 256).alias("vector"))
    return top_k(vectors, F.col("id") % 50 == 0, k=5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
