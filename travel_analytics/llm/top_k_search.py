"""Exact top-k search by inner product, one block of candidates at a time.

Components are the terms, their integer values the weights. Candidates lie in blocks
by ranges of vec_id; a block keeps the least and greatest weight of each term, which
bound every score in it. A query takes the blocks by falling bound, scores all vectors
of one through the block's forward index, and stops at the first block whose bound is
below its k-th score. Blocks are dealt into shards and queries into slices, so a task
holds one shard and one slice whatever the table's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_IDS = 512
SHARD_VECTORS, LEAST_SHARDS, SLICE_QUERIES = 16_384, 8, 1024
SCALE = 64


def weights(vector: Column | str) -> Column:
    """Each component as floor(SCALE * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.combine_chunks().flatten().to_numpy(), np.int64).reshape(len(column), -1)


def product(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where every sum is an integer it can hold, else in integers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(queries.shape[1], 1)
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, vector id, score) of each query's best k among the vectors, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    _, first = np.unique(ids // BLOCK_IDS, return_index=True)
    edges = np.append(first, len(ids))
    high, low = np.maximum.reduceat(vectors, first), np.minimum.reduceat(vectors, first)
    bound = product(np.maximum(queries, 0), high) + product(np.minimum(queries, 0), low)
    turn = np.argsort(-bound, axis=1, kind="stable")
    least = np.iinfo(np.int64).min
    best = np.full((len(queries), k), least)
    who = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(first)):
        block = turn[active, step]
        open_ = bound[active, block] >= best[active, -1]
        active, block = active[open_], block[open_]
        if not len(active):
            break
        for b in np.unique(block):
            some, own = active[block == b], slice(edges[b], edges[b + 1])
            score = product(queries[some], vectors[own])
            score[query_ids[some, None] == ids[None, own]] = least
            score = np.hstack([best[some], score])
            name = np.hstack([who[some], np.broadcast_to(ids[own], (len(some), edges[b + 1] - edges[b]))])
            top = np.lexsort((name, -np.maximum(score, least + 1)), axis=1)[:, :k]
            best[some], who[some] = np.take_along_axis(score, top, 1), np.take_along_axis(name, top, 1)
    row, place = np.nonzero(best > least)
    return query_ids[row], who[row, place], best[row, place]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Each query's ``k`` best other vectors: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id (unique) and embedding; other columns are left out.
    ``is_query`` picks the queries; they are candidates of one another. Vectors that
    are null, empty or hold null or non-finite components take no part, nor do rows
    without a vec_id. Vectors are compared with those of their own length only.
    """
    known = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    known = known.select(F.col("vec_id").cast("long").alias("vec_id"), weights("embedding").alias("weights"), is_query.alias("asks")).withColumn("terms", F.size("weights"))
    total, asking = known.agg(F.count("*"), F.count_if("asks")).first()
    shards, parts = max(LEAST_SHARDS, -(-total // SHARD_VECTORS)), max(1, -(-asking // SLICE_QUERIES))
    block = F.floor(F.col("vec_id") / BLOCK_IDS)
    shard = F.pmod(F.xxhash64(block), F.lit(shards)).cast("int")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    candidates = known.select("terms", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "vec_id", "weights")
    queries = known.where("asks").select("terms", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), part.alias("part"), "vec_id", "weights")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(left) and len(right):
            found = search(matrix(right["weights"]), right["vec_id"].to_numpy(), matrix(left["weights"]), left["vec_id"].to_numpy(), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("terms", "shard", "part")
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
