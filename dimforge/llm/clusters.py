"""Cluster integer vectors around centroids, with distances filtered by an n-simplex projection.

A few vectors are pivots. A vector's distances to them are kept, and fix its apex: its place in the
pivots' own plane, and its height above it. Two vectors differ by their places in the plane and, at
least, by the difference of their heights; at most, by the sum, when they lie on opposite sides. These
two bounds rule out most centroids; the others are compared by exact integer distances.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.store import written

#: Largest component, so that squared distances and sums over a cluster stay exact in 64 bits.
LARGEST = 1 << 24
#: Vectors compared at once.
_ROWS = 2048


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to the same row of ``b``."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Simplex:
    """Pivots and the edges between them, in coordinates of their own plane."""

    pivots: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, most: int) -> Simplex:
        """Up to ``most`` of ``vectors`` as pivots, each the one farthest from the plane of the last ones."""
        chosen, rest = [0], (vectors - vectors[0]).astype(float)
        axes: list[np.ndarray] = []
        reach = np.sqrt((rest**2).sum(1).max(initial=0))
        while len(chosen) < most:
            heights = np.sqrt((rest**2).sum(1))
            far = int(heights.argmax())
            if heights[far] <= 1e-3 * reach:  # a flat simplex would blur the bounds
                break
            chosen.append(far)
            axes.append(rest[far] / heights[far])
            rest = rest - np.outer(rest @ axes[-1], axes[-1])
        pivots = vectors[chosen]
        edges = (pivots[1:] - pivots[0]).astype(float) @ np.array(axes).T if axes else np.zeros((0, 0))
        return cls(pivots, np.tril(edges))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to the pivots, the table that is kept."""
        return np.stack([_squares(vectors, np.broadcast_to(p, vectors.shape)) for p in self.pivots], 1).astype(float)

    def apexes(self, table: np.ndarray) -> np.ndarray:
        """Places in the pivots' plane, then the height above it, from squared distances to the pivots."""
        place = np.zeros((len(table), len(self.edges)))
        for i, edge in enumerate(self.edges):
            known = place[:, :i] @ edge[:i]
            place[:, i] = ((table[:, 0] + edge @ edge - table[:, i + 1]) / 2 - known) / edge[i]
        return np.column_stack([place, np.sqrt(np.maximum(table[:, 0] - (place**2).sum(1), 0))])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tips: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid and squared distance to it, and how many distances that took.

    Equal distances go to the smaller number. ``tips`` are the centroids' apexes.
    """
    plane = np.maximum((apexes[:, None, :-1] ** 2).sum(2) + (tips[:, :-1] ** 2).sum(1) - 2 * apexes[:, :-1] @ tips[:, :-1].T, 0)
    low = plane + (apexes[:, -1:] - tips[:, -1]) ** 2
    high = plane + (apexes[:, -1:] + tips[:, -1]) ** 2
    # More than rounding can take away.
    blur = 1 + 1e-9 * ((apexes**2).sum(1) + (tips**2).sum(1).max())
    first = low.argmin(1)
    best = _squares(vectors, centroids[first])
    row, number = np.nonzero(low <= (np.minimum(high.min(1), best) + blur)[:, None])
    exact = _squares(vectors[row], centroids[number])
    begins = np.searchsorted(row, np.arange(len(vectors)))
    least = np.minimum.reduceat(exact, begins)
    at = np.flatnonzero(exact == least[row])  # in order of rows, then numbers
    return number[at[np.searchsorted(row[at], np.arange(len(vectors)))]], least, len(row) + len(vectors)


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, vectors and the kept distances, for some rows at a time."""
    for batch in batches:
        for low in range(0, batch.num_rows, _ROWS):
            part = batch.slice(low, _ROWS)
            yield part.column(0), *(part.column(i).flatten().to_numpy().reshape(part.num_rows, -1) for i in (1, 2))


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, pivots: int = 40) -> tuple[DataFrame, np.ndarray]:
    """Each row's vec_id, cluster (int) and squared distance (long) to its centroid, and the centroids.

    ``vectors`` has vec_id and ``vector``, integer arrays of one length; rows whose vector is null take
    no part, and components beyond ``LARGEST`` raise an error. Centroids start as the ``k`` rows with
    the smallest SHA-256 of ``seed:vec_id`` (a null id counts as empty text, equal ids by vector); with
    fewer rows there are fewer. A round replaces each centroid that has rows by their mean, rounded
    down. Repeated rows each count and have a result. The driver gets the centroids and nothing that
    grows with the rows. ``pivots`` of the first centroids are the pivots: vectors that spread in all
    directions need about as many as there are centroids before the bounds rule many out.
    """
    rows = vectors.filter("vector is not null").select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    drawn = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = [r.vector for r in rows.orderBy(drawn, "vector").select("vector").limit(k).collect()]
    if not start:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, 0), np.int64)
    centroids = np.array(start, np.int64)
    simplex = Simplex.of(centroids, pivots)
    width = centroids.shape[1]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, width)
            if found.size and max(found.max(), -found.min()) > LARGEST:
                raise ValueError(f"a component is beyond {LARGEST}")
            table = simplex.distances(found)
            kept = pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], table.ravel())
            yield pa.record_batch([batch.column(0), batch.column(1), kept], ["vec_id", "vector", "distances"])

    table = written(rows.mapInArrow(measured, "vec_id long, vector array<long>, distances array<double>"), "pivot-distances")

    def summed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Sums of each component over each cluster's rows, and their number as component -1."""
        tips, total = simplex.apexes(simplex.distances(centroids)), np.zeros((len(centroids), width + 1), np.int64)
        for _, found, kept in _arrays(batches):
            number, _, _ = nearest(found, simplex.apexes(kept), centroids, tips)
            np.add.at(total, number, np.column_stack([np.ones(len(found), np.int64), found]))
        number, part = np.nonzero(total)
        yield pa.record_batch([number.astype(np.int32), part.astype(np.int32) - 1, total[number, part]], ["cluster", "part", "total"])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tips = simplex.apexes(simplex.distances(centroids))
        for ids, found, kept in _arrays(batches):
            number, distance, _ = nearest(found, simplex.apexes(kept), centroids, tips)
            yield pa.record_batch([ids, number.astype(np.int32), distance], ["vec_id", "cluster", "distance"])

    for _ in range(rounds):
        sums = table.mapInArrow(functools.partial(summed, centroids=centroids), "cluster int, part int, total long")
        total = np.zeros((len(centroids), width + 1), np.int64)
        for r in sums.groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
            total[r.cluster, r.part + 1] = r.total
        filled = total[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, 1:] // total[filled, :1]
    return written(table.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clusters"), centroids
