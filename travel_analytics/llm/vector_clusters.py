"""Cluster vectors around centroids, reading small approximations first.

The vectors are kept twice: in full, and as a file of approximations that has one small
cell number per component. For every centroid, lookup tables say how much each cell adds
to a vector's distance at least and at most. Where one centroid's interval lies below all
others, the cell numbers alone decide the cluster. Full vectors are fetched only where
intervals overlap, or where a vector moves and its components have to move with it: the
sums behind the centroids are carried from round to round and corrected by the moves.

The intervals leave out what a vector's distance to the middle of all centroids adds to
each of them, which makes them several times narrower and changes no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm.stages import stored
from travel_analytics.llm.top_k_search import matrix, product, usable

COMPONENTS, CLUSTERS, ROUNDS, SEED = 64, 8, 10, 3
SCALE = 1024
#: Cells per component; one byte holds a cell's number.
CELLS = 256
#: The cells' edges are quantiles of so many vectors. They change how often full vectors are fetched, not the result.
EDGE_VECTORS = 4096
ROWS_AT_ONCE = 512


def weights(vector: Column | str) -> Column:
    """Each component as floor(SCALE * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances (vectors x centroids)."""
    return (vectors**2).sum(1)[:, None] - 2 * product(vectors, centroids) + (centroids**2).sum(1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return distances(vectors, centroids).argmin(1)


def cell_ends(full: DataFrame, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(edges, least, greatest): the values at which cells begin, and those that each cell reaches, by component and cell."""
    ends = full.agg(*(f(F.col("weights")[j]) for f in (F.min, F.max) for j in range(components))).first()
    low, high = np.array(ends, np.int64).reshape(2, components, 1)
    some = full.orderBy(F.xxhash64("row"), "row").limit(EDGE_VECTORS).toArrow()
    edges = np.sort(matrix(some["weights"]), axis=0)[np.linspace(0, len(some) - 1, CELLS + 1).astype(int)[1:-1]].T
    return edges, np.hstack([low, np.maximum(edges, low)]), np.hstack([np.maximum(edges - 1, low), high])


def approximations(full: DataFrame, edges: np.ndarray) -> DataFrame:
    """(row, cells): one byte per component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(pa.chunked_array([batch.column("weights")]))
            cells = np.empty(vectors.shape, np.uint8)
            for j, edge in enumerate(edges):
                cells[:, j] = np.searchsorted(edge, vectors[:, j], "right")
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes() for c in cells], pa.binary())], names=["row", "cells"])

    return full.select("row", "weights").mapInArrow(run, "row long, cells binary")


def lookup_tables(centroids: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
    """What each cell adds to the distance at least and at most: (component and cell) x (bound, centroid)."""
    middle = centroids.sum(0) // len(centroids)
    # (x - c)^2 - (x - middle)^2 is linear in x, so a cell's ends bound it.
    slope, offset = 2 * (middle - centroids).T[:, None], (centroids**2 - middle**2).T[:, None]
    first, last = least[:, :, None] * slope + offset, greatest[:, :, None] * slope + offset
    return np.concatenate([np.minimum(first, last), np.maximum(first, last)], axis=2).reshape(-1, 2 * len(centroids))


def decided(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The cluster of each vector as far as its cells tell, else -1. Of equally near centroids none is decided."""
    place = cells + np.arange(cells.shape[1]) * CELLS
    bounds = np.concatenate([tables[place[a : a + ROWS_AT_ONCE]].sum(1) for a in range(0, len(place), ROWS_AT_ONCE)])
    low, high = np.split(bounds, 2, axis=1)
    best = high.argmin(1)
    rest = low.copy()
    rest[np.arange(len(best)), best] = np.iinfo(np.int64).max
    return np.where(rest.min(1) > high[np.arange(len(best)), best], best, -1)


def to_fetch(cells: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Rows whose full vector is needed: undecided under the tables of either round, or moving between them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            numbers = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(len(batch), -1).astype(np.int64)
            old, new = decided(numbers, before), decided(numbers, after)
            yield batch.select(["row"]).filter(pa.array((old != new) | (new < 0)))

    return cells.mapInArrow(run, "row long")


def moves(vectors: DataFrame, before: np.ndarray | None, after: np.ndarray) -> np.ndarray:
    """How ``vectors`` change each cluster's sums and, in the last column, its number of vectors."""
    clusters, components = after.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((clusters, components + 1), np.int64)
        for batch in batches:
            if len(batch):
                own = matrix(pa.chunked_array([batch.column("weights")]))
                counted = np.hstack([own, np.ones((len(own), 1), np.int64)])
                np.add.at(change, nearest(own, after), counted)
                if before is not None:
                    np.subtract.at(change, nearest(own, before), counted)
        cluster, place = np.nonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, place, change[cluster, place])], names=["cluster", "place", "change"])

    out = np.zeros((clusters, components + 1), np.int64)
    # One number per cluster and component reaches the driver.
    for r in vectors.select("weights").mapInArrow(run, "cluster long, place long, change long").groupBy("cluster", "place").agg(F.sum("change").alias("change")).collect():
        out[r.cluster, r.place] = r.change
    return out


def assigned(full: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(matrix(pa.chunked_array([batch.column("weights")])), centroids) if len(batch) else np.zeros((0, len(centroids)), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(away.argmin(1).astype(np.int32)), pa.array(away.min(1))], names=["vec_id", "cluster", "distance"])

    return full.select("vec_id", "weights").mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) per vector, and the centroids, after ``rounds`` rounds of assigning and averaging.

    ``vectors`` has vec_id and embedding; other columns are left out. Components become
    integers, floor(SCALE * x), so all sums are exact; they must stay below 2**26.
    Centroids start as the vectors whose ids have the least hash under ``seed``. A vector
    belongs to the nearest centroid, of equally near ones to the first; a centroid
    without vectors stays where it is. Vectors with another number of components, null
    or non-finite ones, and rows without a vec_id take no part; repeated rows count each.
    """
    known = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & (F.size("embedding") == components))
    # Numbered and stored once, so that both files name the same vector alike.
    full = stored(known.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), weights("embedding").alias("weights")))
    first = full.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "weights").limit(clusters).toArrow()
    centroids = matrix(first["weights"]) if len(first) else np.zeros((0, components), np.int64)
    if not len(centroids):
        return full.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    edges, least, greatest = cell_ends(full, components)
    cells = stored(approximations(full, edges))
    sums, before = np.zeros((len(centroids), components + 1), np.int64), None
    for _ in range(rounds):
        if before is None:
            sums += moves(full, None, centroids)
        else:
            fetched = to_fetch(cells, *(lookup_tables(c, least, greatest) for c in (before, centroids)))
            sums += moves(full.join(fetched, "row"), before, centroids)
        number = sums[:, -1:]
        before, centroids = centroids, np.where(number > 0, sums[:, :-1] // np.maximum(number, 1), centroids)
        if (before == centroids).all():
            break
    return assigned(full, centroids), centroids
