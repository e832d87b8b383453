"""Exact top-k search by inner product, pruned by score bounds (MaxScore).

Each dimension is a term: the postings of a block of vectors for it are its
column.  From a column's least and greatest value follows the most that the
term can add to a query's score.  Terms are split for each query and block:
essential ones are summed for all vectors, and the others only for vectors that
can still reach the scores found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries that are sent to the executors at a time; each such block reads the vectors once.
QUERY_ROWS = 32_768
#: Vectors from which each query's first bound is taken.
FIRST_ROWS = 10_000
BLOCK_ROWS, QUERY_CHUNK = 2048, 1024
#: Share of a query's possible spread of scores that the essential terms have to cover.
ESSENTIAL = 0.75


def _matrix(lists: pa.Array, scale: int, width: int = 0) -> np.ndarray:
    """floor(scale * x) of all components, a row for each vector; shorter vectors end with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))))
    rows = np.repeat(np.arange(len(lists)), lengths)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


class Best:
    """The k best vectors of each query so far, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int):
        self.queries, self.query_ids, self.least, self.k = queries, query_ids, least.copy(), k
        self.found = np.empty((3, 0), np.int64)  # query's row, vector's id, score

    def add(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        new = []
        for at in range(0, len(self.queries), QUERY_CHUNK):
            q = self.queries[at : at + QUERY_CHUNK]
            most, spread = np.maximum(q * low, q * high), np.abs(q) * (high - low)
            order = np.argsort(-spread, axis=1, kind="stable")
            covered = np.cumsum(np.take_along_axis(spread, order, 1), axis=1)
            essential = np.zeros(q.shape, bool)
            np.put_along_axis(essential, order, covered - np.take_along_axis(spread, order, 1) < ESSENTIAL * covered[:, -1:], 1)
            scores = np.where(essential, q, 0) @ vectors.T
            rest = np.where(essential, 0, most).sum(axis=1)
            row, col = np.nonzero(scores + rest[:, None] >= self.least[at : at + len(q), None])
            others = np.where(essential, 0, q)
            for i in range(0, len(row), 1 << 16):
                r, c = row[i : i + (1 << 16)], col[i : i + (1 << 16)]
                total = scores[r, c] + np.einsum("ij,ij->i", others[r], vectors[c])
                keep = (total >= self.least[at + r]) & (ids[c] != self.query_ids[at + r])
                new.append(np.stack([at + r[keep], ids[c[keep]], total[keep].astype(np.int64)]))
        found = np.concatenate([self.found, *new], axis=1)
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        full = self.found[:, place[place < self.k] == self.k - 1]
        self.least[full[0]] = np.maximum(self.least[full[0]], full[2])


def _search(vectors: DataFrame, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int, scale: int) -> DataFrame:
    """Each task's best k for each query: ``query_id``, ``vec_id``, ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.astype(np.float64), query_ids, least, k)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                best.add(_matrix(part["embedding"], scale, queries.shape[1])[:, : queries.shape[1]], part["vec_id"].to_numpy())
        row, ids, scores = best.found
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the greatest inner product for each query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; components x count as
    floor(scale * x).  Rows for which ``is_query`` holds are the queries.  They
    are searched against all rows but those with their own id.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller id.  Rows with a null id, a null vector, or a component that is null
    or not finite take no part; empty vectors and missing components are zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    queries = usable.where(is_query).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["vec_id"])
    n_blocks = -(-queries.count() // QUERY_ROWS)
    found = []
    for block in range(n_blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids, lists = own["vec_id"].to_numpy(), own["embedding"].combine_chunks()
        matrix = _matrix(lists if isinstance(lists, pa.ListArray) else lists.chunk(0), scale).astype(np.int32)
        # The k-th best of a few vectors is a bound that all others have to reach.
        first = _search(rows.limit(FIRST_ROWS), matrix, ids, np.full(len(ids), -np.inf), k, scale)
        bounds = {r.query_id: r.least for r in first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k).collect()}
        least = np.array([bounds.get(i, -np.inf) for i in ids.tolist()])
        found.append(_search(rows, matrix, ids, least, k, scale))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    ranked = every.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
