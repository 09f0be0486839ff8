"""Nearest neighbours of query vectors by largest inner product.

The search is exact.  Queries are taken in blocks of bounded size; each block is
sent to all tasks, which multiply it with their own vectors and keep the best of
them for every query.  The tasks' few best then meet by query.  Embeddings of 64
independent dimensions leave a neighbour graph nothing to follow: it needs more
comparisons for a worse result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table, stored

QUERY_BLOCK = 20_000  # queries held in memory at once, about
ROWS, COLUMNS = 512, 4096  # of the score matrix worked on at once
ROUNDING = 1e-9  # relative difference that two ways to add up a product may have


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and not just zeros."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def by_length(ids: list, vectors: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    groups: dict[int, tuple[list, list]] = {}
    for i, v in zip(ids, vectors):
        own = groups.setdefault(len(v), ([], []))
        own[0].append(i)
        own[1].append(v)
    return {n: (np.array(i, np.int64), np.array(v, np.float64)) for n, (i, v) in groups.items()}


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of each query, ties to the smaller id."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    kth = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    size = np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    row, column = np.nonzero((scores >= (kth - ROUNDING * size)[:, None]) & (scores > -np.inf))
    # Equal vectors get equal scores only if every product is added up in the same order.
    exact = np.concatenate([(queries[row[i:i + 50_000]] * vectors[column[i:i + 50_000]]).sum(axis=1)
                            for i in range(0, len(row), 50_000)] or [np.empty(0)])
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    top = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[top]], ids[column[top]], exact[top]


def search(batches: Iterator[pa.RecordBatch], shared, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n, (ids, vectors) in by_length(batch.column(0).to_pylist(), batch.column(1).to_pylist()).items():
            query_ids, queries = shared.value.get(n, (np.empty(0, np.int64), np.empty((0, n))))
            for q in range(0, len(queries), ROWS):
                parts = [best(query_ids[q:q + ROWS], queries[q:q + ROWS], ids[v:v + COLUMNS],
                              vectors[v:v + COLUMNS], k) for v in range(0, len(ids), COLUMNS)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)],
                                                 names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding",
            id_column: str = "vec_id") -> DataFrame:
    """The ``k`` nearest vectors of every query: ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, the inner product.

    Both tables have a long ``id_column`` and ``vector``.  A row with the query's id is not
    its neighbour; equal scores go to the smaller id.  Null ids, null and zero vectors and
    those with a null or infinite component take no part; vectors of different lengths don't meet.
    """
    vectors, queries = (d.where(usable(vector) & F.col(id_column).isNotNull()).select(id_column, vector)
                        for d in (vectors, queries))
    blocks = queries.count() // QUERY_BLOCK + 1
    context, found = vectors.sparkSession.sparkContext, []
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64(id_column), F.lit(blocks)) == block).distinct().collect()
        shared = context.broadcast(by_length(*([r[i] for r in rows] for i in (0, 1))))
        pairs = vectors.mapInArrow(lambda batches, shared=shared: search(batches, shared, k),
                                   "query_id bigint, vec_id bigint, score double")
        found.append(stored(pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)))
        shared.destroy()
    return reduce(DataFrame.unionByName, found).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest stored vectors of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
