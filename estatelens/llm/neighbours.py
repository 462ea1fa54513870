"""Nearest vectors by collision-counting hashing.

Vectors are dealt to shards. In each shard every random projection is kept as
a sorted array; a query opens a window around its own value in each of them
and widens the windows step by step (virtual rehashing). A vector that falls
into enough windows is verified by its true distance. The windows stop growing
when the k-th nearest verified vector lies within the radius they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.common import read_table, saved

SHARD_VECTORS = 25_000
PROJECTIONS = 64
#: Collisions out of ``PROJECTIONS`` that lead to verification. A vector at the current radius
#: collides with probability 0.683 each time and so reaches this number with probability 0.97.
COLLISIONS = 37
#: Growth of the radius from one round to the next.
GROWTH = 1.25


class CollisionIndex:
    """Sorted projections of a shard's vectors; equal vectors are one entry with their smallest ids."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, seed: int = 42):
        order = np.lexsort((rows, ids))
        _, first, entry = np.unique(vectors[order], axis=0, return_index=True, return_inverse=True)
        self.vectors = vectors[order][first]
        by_entry = np.argsort(entry.ravel(), kind="stable")
        starts = np.searchsorted(entry.ravel()[by_entry], np.arange(len(first) + 1))
        # One more than k, as a query leaves itself out.
        self.members = [order[by_entry[a : min(b, a + k + 1)]] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        self.ids, self.rows, self.k = ids, rows, k
        axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        self.axes = axes
        projected = (self.vectors @ axes).T
        order = np.argsort(projected, axis=1)
        values = np.take_along_axis(projected, order, axis=1)
        # All arrays in one, each moved to a range of its own, so that one search serves all.
        self.spread = float(values[:, -1].max() - values[:, 0].min()) + 1.0
        self.shift = np.arange(PROJECTIONS) * 4 * self.spread
        self.values, self.order = (values + self.shift[:, None]).ravel(), order.ravel()
        self.first_radius = max(float(values.std()) / 16, 1e-9)

    def search(self, query: np.ndarray, row: int) -> list[tuple[float, int]]:
        """Distance and id of the k nearest found, ties by id, without the row itself."""
        at = query @ self.axes + self.shift
        hits = np.zeros(len(self.vectors), np.int16)
        checked = np.zeros(len(self.vectors), bool)
        low = high = np.searchsorted(self.values, at)
        radius = self.first_radius
        best: list[tuple[float, int]] = []
        while True:
            reach = min(radius, 1.5 * self.spread)
            a, b = np.searchsorted(self.values, at - reach), np.searchsorted(self.values, at + reach, "right")
            for start, end in zip(np.r_[a, high].tolist(), np.r_[low, b].tolist(), strict=True):
                hits[self.order[start:end]] += 1
            low, high = a, b
            new = np.flatnonzero((hits >= COLLISIONS) & ~checked)
            if len(new):
                checked[new] = True
                distances = np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))
                if len(new) > self.k:
                    keep = distances <= np.partition(distances, self.k)[self.k]
                    new, distances = new[keep], distances[keep]
                best += [(d, int(self.ids[m])) for d, e in zip(distances.tolist(), new, strict=True) for m in self.members[e] if self.rows[m] != row]
                best = sorted(best)[: self.k]
            if (len(best) == self.k and best[-1][0] <= radius) or checked.all():
                return best
            radius *= GROWTH


def _search_shards(k: int):
    """Index the vectors of each shard, then answer the queries that follow them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, index, parts = None, None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in (0, 1, 2)], axis=1)
            rows, ids = batch.column(3).to_numpy(), batch.column(4).to_numpy(zero_copy_only=False)
            cuts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                dim, number, is_query = keys[a].tolist()
                vectors = batch.column(5).slice(a, b - a).flatten().to_numpy().astype(np.float64).reshape(b - a, dim)
                if not is_query:
                    if shard != (dim, number):
                        shard, index, parts = (dim, number), None, []
                    parts.append((vectors, ids[a:b], rows[a:b]))
                elif shard == (dim, number):
                    index = index or CollisionIndex(*(np.concatenate(p) for p in zip(*parts, strict=True)), k)
                    found = [(rows[a + i], ids[a + i], other, d) for i, v in enumerate(vectors) for d, other in index.search(v, rows[a + i])]
                    if found:
                        yield pa.record_batch([pa.array(c) for c in zip(*found, strict=True)], ["query_row", "query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k nearest rows of each row that meets the condition ``queries``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller vec_id. A vector that is NULL, zero or has a NULL or non-finite
    component, or a row without vec_id, takes no part; vectors are compared with those of the same
    length. A query is every row but itself away from its repeated copies,
    and repeated query rows are answered one by one.
    """
    sound = "vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    rows = saved(vectors.where(sound).select("vec_id", "embedding", F.size("embedding").alias("dim"), F.monotonically_increasing_id().alias("row")))
    shards = rows.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).cast("int").alias("shards"))
    placed = rows.join(F.broadcast(shards), "dim")
    columns = ["dim", "shard", "is_query", "row", "vec_id", "embedding"]
    stored = placed.withColumns({"shard": F.pmod(F.xxhash64("row"), "shards").cast("int"), "is_query": F.lit(0)})
    asked = placed.where(queries).withColumns({"shard": F.explode(F.sequence(F.lit(0), F.col("shards") - 1)), "is_query": F.lit(1)})
    dealt = stored.select(columns).unionByName(asked.select(columns)).repartition("dim", "shard").sortWithinPartitions("dim", "shard", "is_query")
    found = dealt.mapInArrow(_search_shards(k), "query_row long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 100."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")
