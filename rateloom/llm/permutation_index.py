"""Nearest neighbours by the order in which vectors see a set of pivots.

Vectors that lie close together rank the pivots alike. Each vector is
represented by its nearest pivots in order and posted in the inverted file
of each. A query reads the files of its own nearest pivots, which add up to
the footrule distance of the two orders; the closest part of the vectors is
reranked by the exact inner product.

Copies of a vector are indexed once and share its pivots and score, so that
they never take the place of other vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
NEAREST = 48  # pivots in a vector's representation
RERANKED = 0.25  # part of the vectors compared exactly
LEAST_RERANKED = 512
SLOT_ROWS = 16_384  # vectors indexed together, about


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class PermutationIndex:
    """Inverted files of the pivots over the distinct vectors of one slot.

    Vectors get one more component that makes them equally long, so that the
    largest inner product is the smallest angle; a query's is zero.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        vectors = np.ascontiguousarray(vectors) + 0.0  # no negative zeros: equal vectors have equal bytes
        _, first, of = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        self.vectors, self.pivots, self.longest = vectors[first], pivots, longest
        # the ids of each distinct vector, ascending, end to end
        self.ids = ids[np.lexsort((ids, of))]
        self.ids_begin = np.append(0, np.cumsum(np.bincount(of)))
        self.depth = min(NEAREST, len(pivots))
        near = self._nearest(self.vectors, lengthen=True)
        by_pivot = np.argsort(near.ravel(), kind="stable")
        self.posting = by_pivot // self.depth
        self.weight = self.depth - by_pivot % self.depth
        self.begin = np.searchsorted(near.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def _nearest(self, vectors: np.ndarray, lengthen: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0)) if lengthen else np.zeros(len(vectors))
        return np.argsort(-(np.column_stack([vectors, rest]) @ self.pivots.T), axis=1, kind="stable")[:, :self.depth]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its ``k`` best vectors other than itself, and their scores."""
        n = len(self.vectors)
        wanted = max(int(RERANKED * n), LEAST_RERANKED, k + 1)
        for query_id, query, near in zip(query_ids, queries, self._nearest(queries, lengthen=False)):
            spans = [slice(self.begin[p], self.begin[p + 1]) for p in near]
            shared = np.concatenate([np.minimum(self.weight[s], self.depth - i) for i, s in enumerate(spans)])
            # the footrule distance is a constant less twice this sum
            closeness = np.bincount(np.concatenate([self.posting[s] for s in spans]), shared, n)
            at = np.argpartition(-closeness, wanted)[:wanted] if wanted < n else np.arange(n)
            scores = self.vectors[at] @ query
            if len(at) > k + 1:  # one of them may be the query alone
                at = at[scores >= np.partition(scores, -k - 1)[-k - 1]]
            # summed row by row: a product of matrices may round copies in other slots differently
            scores = (self.vectors[at] * query).sum(1)
            ids = [self.ids[a:min(b, a + k + 1)] for a, b in zip(self.ids_begin[at], self.ids_begin[at + 1])]
            scores, ids = np.repeat(scores, [len(i) for i in ids]), np.concatenate(ids)
            scores, ids = scores[ids != query_id], ids[ids != query_id]
            best = np.lexsort((ids, -scores))[:k]
            yield query_id, ids[best], scores[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries among its rows. A query is never its own neighbour, and equal
    scores go to the smaller id. Vectors that are null, zero, hold null or
    non-finite components or are not as long as most take no part. Returns
    ``query_id, rank, vec_id, score``; no usable vectors give no rows.

    Vectors are dealt out to slots of bounded size and every query visits
    each slot, so that no hot region of the space fills a task.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("square"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    result = "query_id long, vec_id long, score double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, longest = most["size"], float(most["square"]) ** 0.5
    rows = rows.where(F.size("v") == size)
    # drawn by a hash of the vector itself, so that copies count once
    drawn = F.xxhash64("v")
    last = rows.select(drawn.alias("drawn")).distinct().orderBy("drawn").limit(PIVOTS).agg(F.max("drawn")).first()[0]
    pivots = np.array(sorted(r["v"] for r in rows.where(drawn <= last).select("v").distinct().collect()))
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest**2 - (pivots**2).sum(1), 0))])

    slots = -(-most["n"] // SLOT_ROWS)
    indexed = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(slots)).cast("int").alias("slot"), F.lit(0).alias("asking"), "vec_id", "v")
    asking = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"), F.lit(1).alias("asking"), "vec_id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, held, index = None, [], None
        for batch in batches:
            slot_of = batch.column("slot").to_numpy()
            asks = batch.column("asking").to_numpy()
            ids = batch.column("vec_id").cast(pa.int64()).to_numpy()
            values = batch.column("v").flatten().to_numpy().reshape(-1, size)
            edges = np.flatnonzero((np.diff(slot_of) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(ids)]):
                if a == b:
                    continue
                if slot_of[a] != slot:
                    slot, held, index = slot_of[a], [], None
                if not asks[a]:
                    held.append((ids[a:b].copy(), values[a:b].copy()))
                    continue
                if not held:
                    continue
                if index is None:
                    index = PermutationIndex(*(np.concatenate(x) for x in zip(*held)), pivots, longest)
                found = list(index.search(ids[a:b], values[a:b], k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[1] for f in found]), pa.int64()), pa.array(np.concatenate([f[2] for f in found]))],
                    ["query_id", "vec_id", "score"])

    found = indexed.unionByName(asking).repartition(slots, "slot").sortWithinPartitions("slot", "asking").mapInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
