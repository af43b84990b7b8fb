"""Exact top-k inner-product search that rules candidates out by their distances to pivots."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papersift.llm.storage import materialise
from papersift.session import ship_package


def scaled(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of float64, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(float), b.astype(float)
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, pivots: np.ndarray, k: int):
    """(query id, row id, score) of the ``k`` best ids per query by inner product, ties to smaller ids.

    An id that several rows hold counts once, by its best score.

    By the triangle inequality no row is nearer to a query than their distances to any pivot
    differ, and the largest such difference caps the inner product. Rows are scored in the order of
    that cap until the k-th best score exceeds the next cap.
    """
    to_rows, to_queries = _distances(rows, pivots), _distances(queries, pivots)
    norms = (rows.astype(float) ** 2).sum(1)
    found = []
    for q, own, near in zip(queries, query_ids.tolist(), to_queries):
        apart = np.zeros(len(rows))
        for p in range(len(pivots)):
            np.maximum(apart, np.abs(to_rows[:, p] - near[p]), out=apart)
        square = float((q.astype(float) ** 2).sum())
        cap = (norms + square - apart**2) / 2 + 1e-6 * (norms + square + 1)
        cap[row_ids == own] = -np.inf
        order = np.argsort(-cap)
        best_scores, best_ids, at, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, max(64, 4 * k)
        while at < len(order) and cap[order[at]] > -np.inf and (len(best_ids) < k or cap[order[at]] >= best_scores[-1]):
            some = order[at : at + step]
            some = some[cap[some] > -np.inf]
            scores = np.concatenate([best_scores, rows[some] @ q])
            ids = np.concatenate([best_ids, row_ids[some]])
            ranked = np.lexsort((ids, -scores))
            top = ranked[np.sort(np.unique(ids[ranked], return_index=True)[1])[:k]]
            best_scores, best_ids, at, step = scores[top], ids[top], at + step, step * 2
        found.append((np.full(len(best_ids), own), best_ids, best_scores))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3


def _search_blocks(pivots: np.ndarray, k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if len(queries) and len(rows):
            ids = [t.column("id").to_numpy() for t in (queries, rows)]
            q, r = (_matrix(t.column("v"), pivots.shape[1]) for t in (queries, rows))
            found = search(q, ids[0], r, ids[1], pivots, k)
        return pa.table(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    return run


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int = 32,
    block: int = 8192,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows of ``vectors`` for every row of ``queries``.

    Scores are inner products of the vectors in units of 1/1024. Rows with the query's own id are
    no candidates; rows that repeat an id count once, by their best score. Vectors that are null or
    hold a null or non-finite component take no part; shorter ones count as filled up with zeros.

    Both sides are dealt into blocks of about ``block`` rows by a hash, and every two blocks meet in
    one task that keeps ``k`` ids per query. The pivots are a fixed number of rows, spread widely.
    """
    ship_package(vectors.sparkSession)
    shape = lambda df: df.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col)).alias("v")).where("id IS NOT NULL AND v IS NOT NULL")
    # Equal rows would all be dealt into one block.
    rows, asked = materialise(shape(vectors).distinct(), "vectors"), materialise(shape(queries).distinct(), "queries")
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, asked.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0])
    pool = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(8 * pivots).select("v").toArrow().column("v"), width) if n else np.zeros((1, width), np.int64)
    chosen = [0]
    while len(chosen) < min(pivots, len(pool)):
        chosen.append(int(np.argmax(_distances(pool, pool[chosen]).min(1))))
    row_blocks, query_blocks = -(-max(n, 1) // block), -(-max(asked.count(), 1) // block)
    deal = lambda df, own, all_own, other, all_other: df.withColumn(own, F.pmod(F.xxhash64("id", "v"), F.lit(all_own))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(all_other - 1).cast("long")))
    )
    left = deal(asked, "_q", query_blocks, "_r", row_blocks).groupBy("_q", "_r")
    right = deal(rows, "_r", row_blocks, "_q", query_blocks).groupBy("_q", "_r")
    found = left.cogroup(right).applyInArrow(_search_blocks(pool[chosen], k), "query_id long, vec_id long, score long")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
