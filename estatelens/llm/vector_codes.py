"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so codes and codebooks are the same at any
partitioning. The nearest entry is found by way of grid cells: a part falls in a
coarse cell, and an entry can only be nearest to something in that cell if its
least distance to the cell's box is no more than the smallest greatest distance
of any entry. Which entries pass is worked out once a cell and kept; only those
are compared with the part itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import read_table, saved

#: Components are counted in steps of 1/4096.
STEPS = 4096
#: Components beyond this size count as this size, so that squared distances stay whole numbers of 64 bits.
LARGEST = 8192.0
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Width of a cell in steps, as a power of two.
CELL_BITS = 8
#: Cells that a task remembers of one part; beyond them it starts anew.
MEMORY = 1 << 16

Codebooks = list[np.ndarray]


def on_grid(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Replace a vector column by ``grid``, its components as whole steps (little-endian 32-bit integers).

    Rows without a vector, or with a NULL or non-finite component, are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [c for c in vectors.columns if c != vector]
    whole = vectors.filter(F.col(vector).isNotNull() & finite).select(*others, F.col(vector).cast("array<double>").alias("grid"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("grid")
            steps = np.floor(np.clip(lists.flatten().to_numpy(zero_copy_only=False), -LARGEST, LARGEST) * STEPS)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]) * 4
            data = pa.py_buffer(steps.astype("<i4").tobytes())
            grid = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype("<i4").tobytes()), data])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], grid], names=[*others, "grid"])

    return whole.mapInArrow(convert, whole.drop("grid").withColumn("grid", F.lit(b"")).schema)


def _parts(grids: pa.Array, dims: int) -> list[np.ndarray]:
    """Cut vectors into equal parts; short ones are filled up with zeros."""
    width = -(-dims // PARTS)
    lengths = np.fromiter((len(g) // 4 for g in grids.to_pylist()), np.int64, len(grids))
    matrix = np.zeros((len(grids), width * PARTS), np.int64)
    matrix[np.arange(width * PARTS) < lengths[:, None]] = np.frombuffer(b"".join(grids.to_pylist()), "<i4")
    return np.split(matrix, PARTS, axis=1)


class NearestEntry:
    """Finds the nearest entry of one codebook, remembering which entries each cell needs."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        # Odd multipliers mix a cell's coordinates into one key; cells are compared in full after a match.
        self.mix = np.random.default_rng(7).integers(1, 1 << 62, entries.shape[1], dtype=np.int64) | 1
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.int64)
        self.cells = np.empty((0, self.entries.shape[1]), np.int64)
        self.useful = np.empty((0, len(self.entries)), bool)

    def _learn(self, keys: np.ndarray, cells: np.ndarray) -> None:
        low = (cells << CELL_BITS)[:, None, :]
        high = low + (1 << CELL_BITS) - 1
        outside = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        across = np.maximum(np.abs(low - self.entries), np.abs(high - self.entries))
        least, most = (outside ** 2).sum(2), (across ** 2).sum(2)
        useful = least <= most.min(1, keepdims=True)
        order = np.argsort(np.concatenate([self.keys, keys]), kind="stable")
        self.keys = np.concatenate([self.keys, keys])[order]
        self.cells = np.concatenate([self.cells, cells])[order]
        self.useful = np.concatenate([self.useful, useful])[order]

    def __call__(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (ties: the lower) and its squared distance, for each row."""
        cells = rows >> CELL_BITS
        keys = (cells * self.mix).sum(1)
        distinct, first = np.unique(keys, return_index=True)
        if len(self.keys) + len(distinct) > MEMORY:
            self._forget()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        self._learn(distinct[new], cells[first[new]])
        at = np.searchsorted(self.keys, keys)
        # Another cell with the same key: compare those rows with every entry.
        candidates = self.useful[at] | (self.cells[at] != cells).any(1, keepdims=True)
        number = np.zeros(len(rows), np.int64)
        distance = np.full(len(rows), np.iinfo(np.int64).max)
        for i, entry in enumerate(self.entries):
            some = np.flatnonzero(candidates[:, i])
            d = ((rows[some] - entry) ** 2).sum(1)
            nearer = d < distance[some]
            number[some[nearer]], distance[some[nearer]] = i, d[nearer]
        return number, distance


def _first_codebooks(grids: DataFrame, key: str, dims: int) -> Codebooks:
    first = grids.orderBy(F.col(key).asc_nulls_last(), "grid").limit(ENTRIES).select("grid").collect()
    return _parts(pa.array([bytes(r["grid"]) for r in first], pa.binary()), dims) if first else []


def train_codebooks(grids: DataFrame, dims: int, key: str) -> Codebooks:
    """One codebook for each part, by six rounds of assigning all parts and averaging.

    They start as the parts of the 16 smallest keys. A round adds up its parts
    where they are; only the sums of each entry reach the driver.
    """
    codebooks = _first_codebooks(grids, key, dims)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(c) for c in codebooks]
        totals = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for batch in batches:
            for find, total, rows in zip(nearest, totals, _parts(batch.column("grid"), dims)):
                number, _ = find(rows)
                for axis, values in enumerate([*rows.T, np.ones(len(rows))]):
                    total[:, axis] += np.bincount(number, values, len(total)).astype(np.int64)
        for part, total in enumerate(totals):
            entry, axis = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, part, np.int32)), pa.array(entry.astype(np.int32)),
                 pa.array(axis.astype(np.int32)), pa.array(total.ravel())], names=["part", "entry", "axis", "total"])

    for _ in range(ROUNDS if codebooks else 0):
        found = grids.select("grid").mapInArrow(sums, "part int, entry int, axis int, total long")
        totals = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for r in found.groupBy("part", "entry", "axis").agg(F.sum("total").alias("total")).collect():
            totals[r["part"]][r["entry"], r["axis"]] = r["total"]
        codebooks = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), c) for t, c in zip(totals, codebooks)]
    return codebooks


def encode(grids: DataFrame, dims: int, codebooks: Codebooks) -> DataFrame:
    """Replace ``grid`` by ``code`` (two hex digits for each part) and ``error`` (its squared distance from the entries)."""
    others = [c for c in grids.columns if c != "grid"]
    digits = np.array([f"{i:02x}" for i in range(ENTRIES)])

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(c) for c in codebooks]
        for batch in batches:
            found = [find(rows) for find, rows in zip(nearest, _parts(batch.column("grid"), dims))]
            code = ["".join(row) for row in digits[np.stack([n for n, _ in found], 1)]] if batch.num_rows else []
            error = sum(d for _, d in found)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array(code, pa.string()), pa.array(error, pa.int64())],
                names=[*others, "code", "error"])

    schema = grids.drop("grid").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema
    return grids.mapInArrow(codes, schema)


def fingerprint(codebooks: Codebooks) -> str:
    """SHA-256 of all components of all entries in order, joined by commas."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all ``embeddings``, with each vector's error and the error of all vectors of its label.

    Vectors of different lengths are filled up with zeros to the longest;
    repeated rows count each time, and rows without an id come last where the
    order of ids matters. An empty table gives no rows.
    """
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "label", "embedding")
    grids = saved(on_grid(vectors))
    dims = (grids.agg(F.max(F.octet_length("grid"))).first()[0] or 0) // 4
    codebooks = train_codebooks(grids, dims, "vec_id")
    coded = saved(encode(grids, dims, codebooks))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(fingerprint(codebooks)).alias("codebooks_sha256"), "label")
