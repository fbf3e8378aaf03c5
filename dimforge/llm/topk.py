"""Exact search for the vectors with the largest integer inner products, with a pivot table.

One more component gives all vectors the same length; then the largest inner product is the smallest
distance. By the triangle inequality, distances to a few pivot vectors bound the distance between any
query and candidate from below: the largest difference over the pivots is the best bound.

Candidates are packed into blocks. In a block, those near the same pivot stand together in groups, and the
table keeps each group's range of distances to every pivot. Queries are packed too, and each block of
queries meets each block of candidates once. Groups are evaluated in the order of their bounds, for all
queries at once whose k-th best score a group can still reach.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.store import written

BLOCK = "block int, ids binary, vectors binary, ranges binary"
#: Candidates in a group, and below every score.
_GROUP, _LOW = 512, -(2**62)


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _distances(vectors: np.ndarray, pivots: np.ndarray, length: float, query: bool) -> np.ndarray:
    """Distances to the pivots, with the component that makes squared lengths equal ``length``.

    A query's is 0 instead, so that it does not change the query's inner products.
    """
    squares = (vectors**2).sum(1)
    more = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(length - squares, 0))
    far = np.sqrt(np.maximum(length - (pivots**2).sum(1), 0))
    between = vectors @ pivots.T + more[:, None] * far
    return np.sqrt(np.maximum((squares + more**2)[:, None] + length - 2 * between, 0))


def _stored_type(length: float) -> tuple[str, type]:
    """The smallest integers that hold every component of vectors up to this squared length."""
    return ("smallint", np.int16) if length < 2**30 else ("int", np.int32) if length < 2**60 else ("bigint", np.int64)


def _packed(rows: DataFrame, size: int, total: int, pivots: np.ndarray, length: float, query: bool) -> DataFrame:
    """Blocks of about ``size`` rows; candidates with the ranges of their groups' distances to the pivots."""
    blocks, width = max(1, math.ceil(total / size)), pivots.shape[1]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, values in zip(*(batch.column(i) for i in range(3))):
                found = ids.values.to_numpy()
                vectors, ranges = values.values.flatten().to_numpy().reshape(-1, width), b""
                if not query:
                    table = _distances(vectors.astype(float), pivots, length, False)
                    nearest = table.argmin(1) if len(pivots) else np.zeros(len(found), int)
                    order = np.lexsort((found, table.min(1, initial=np.inf), nearest))
                    found, vectors, table = found[order], vectors[order], table[order]
                    starts = np.arange(0, len(found), _GROUP)
                    ranges = np.stack([np.minimum.reduceat(table, starts), np.maximum.reduceat(table, starts)]).tobytes()
                yield pa.record_batch(
                    [[block.as_py()], [found.tobytes()], [vectors.tobytes()], [ranges]],
                    pa.schema([("block", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("ranges", pa.binary())]),
                )

    grouped = (
        rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .groupBy("block")
        .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
        .select("block", F.col("rows.id").alias("ids"), F.col("rows.vector").alias("vectors"))
    )
    return written(grouped.mapInArrow(each, BLOCK), "vectors")


def top_inner_products(
    vectors: DataFrame, queries: Column, k: int = 5, pivots: int = 16, query_block: int = 4096, block: int = 4096
) -> DataFrame:
    """The ``k`` best other rows for each row that ``queries`` selects: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and an integer array ``vector``; rows with a null in either take no part,
    and shorter vectors count as ending in zeros. A row never matches rows of its own vec_id. Ranks
    count from 1, equal scores by smaller vec_id; with fewer than ``k`` candidates all are returned.
    The result is exact. ``pivots`` vectors reach the driver.

    Queries are sent to every block of candidates. Blocks hold about ``block`` rows, and more in large
    tables, so that there are at most 128 of them up to 2**25 rows.
    """
    rows = vectors.filter("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long").alias("id"), "vector", queries.alias("asks"))
    facts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    width = max(1, facts["width"] or 1)
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat(F.col("vector"), zeros))
    length = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0] or 0.0
    chosen = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(pivots).collect()]
    table = np.array(chosen, float).reshape(-1, width)

    stored, kind = _stored_type(length)
    rows = rows.withColumn("vector", F.col("vector").cast(f"array<{stored}>"))
    block = max(block, min(math.ceil(facts["rows"] / 128), 2**18))
    blocks = max(1, math.ceil(facts["rows"] / block))
    candidates = _packed(rows, block, facts["rows"], table, length, False).withColumn("query_block", F.lit(-1))
    asking = _packed(rows.filter("asks"), query_block, facts["queries"], table, length, True).withColumnRenamed("block", "query_block")
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # A block's candidates come before the queries that meet them.
    meetings = candidates.unionByName(asking).repartition(blocks, "block").sortWithinPartitions("block", "query_block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: OrderedDict[int, _Best] = OrderedDict()  # goes on from block to block, to stop earlier
        now, group = None, None
        for batch in batches:
            for row in batch.to_pylist():
                ids, found = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], kind).reshape(-1, width)
                key = row["query_block"]
                if key < 0:
                    now, group = row["block"], _Candidates(ids, found, row["ranges"], length)
                elif now == row["block"]:  # else no candidate is in the block
                    if key not in best:
                        best[key] = _Best(ids, k)
                        if len(best) > 256:
                            yield best.popitem(last=False)[1].rows()
                    best[key].meet(found, _distances(found.astype(float), table, length, True), group)
        for found in best.values():
            yield found.rows()

    found = meetings.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _Candidates:
    """A block of candidates, and for each of its groups the least and largest distance to every pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, ranges: bytes, length: float):
        # Products of floats are exact, and much faster, while all sums stay below their precision.
        self.vectors = vectors.astype(np.float32 if length < 2**23 else float if length < 2**51 else np.int64)
        self.ids, self.length = ids, length
        self.near, self.far = np.frombuffer(ranges, float).reshape(2, math.ceil(len(ids) / _GROUP), -1)

    def bounds(self, squares: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """For each query and group, a score that no candidate of the group exceeds."""
        apart = np.zeros((len(distances), len(self.near)))
        for pivot, own in enumerate(distances.T[:, :, None]):
            np.maximum(apart, self.near[:, pivot] - own, out=apart)
            np.maximum(apart, own - self.far[:, pivot], out=apart)
        reach = (squares + self.length)[:, None]
        return (reach - apart**2) / 2 + 1e-9 * reach + 1  # more than rounding can take away


class _Best:
    """The best candidates so far for each query of a block, in order."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.scores, self.names = np.full((len(ids), k), _LOW), np.zeros((len(ids), k), np.int64)

    def meet(self, queries: np.ndarray, distances: np.ndarray, group: _Candidates) -> None:
        bounds = group.bounds((queries.astype(float) ** 2).sum(1), distances)
        queries = queries.astype(group.vectors.dtype)
        for i in np.argsort(-bounds.max(0)):
            asking = np.flatnonzero(bounds[:, i] >= self.scores[:, -1])
            if len(asking):
                part = slice(i * _GROUP, (i + 1) * _GROUP)
                self._take(asking, queries[asking] @ group.vectors[part].T, group.ids[part])

    def _take(self, asking: np.ndarray, scores: np.ndarray, names: np.ndarray) -> None:
        """Merge in a group's ``scores``, a row for each of the queries ``asking``."""
        shared = np.flatnonzero(np.isin(names, self.ids))
        own, which = np.nonzero(self.ids[asking][:, None] == names[shared])
        scores[own, shared[which]] = _LOW
        least = self.scores[asking, -1]
        if scores.shape[1] > self.k and (least == _LOW).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k].astype(np.int64))
        row, column = np.nonzero(scores >= least.astype(scores.dtype)[:, None])
        of, found, named = asking[row], scores[row, column].astype(np.int64), names[column]
        better = (found > self.scores[of, -1]) | (found == self.scores[of, -1]) & (named < self.names[of, -1])
        better &= found > _LOW
        of, found, named = of[better], found[better], named[better]
        if not len(of):
            return
        changed = np.unique(of)
        of = np.concatenate([np.repeat(changed, self.k), of])
        found = np.concatenate([self.scores[changed].ravel(), found])
        named = np.concatenate([self.names[changed].ravel(), named])
        order = np.lexsort((named, -found, of))
        top = order[np.searchsorted(of[order], changed)[:, None] + np.arange(self.k)]
        self.scores[changed], self.names[changed] = found[top], named[top]

    def rows(self) -> pa.RecordBatch:
        some = self.scores > _LOW
        return pa.record_batch([np.repeat(self.ids, some.sum(1)), self.names[some], self.scores[some]], ["query_id", "vec_id", "score"])
