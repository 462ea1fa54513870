"""Vector codes against plain distances to every entry. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from estatelens.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, error string, grid int, part int"


def _plain(rows: list[tuple]) -> dict[int, tuple]:
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    matrix = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 4096).astype(np.int64)
    parts = np.split(matrix, 8, axis=1)
    books = [p[:16].copy() for p in parts]

    def nearest(part, book):
        distance = ((part[:, None] - book) ** 2).sum(2)
        return distance.argmin(1), distance.min(1)

    for _ in range(6):
        for part, book in zip(parts, books):
            number, _ = nearest(part, book)
            for i in set(number.tolist()):
                book[i] = part[number == i].sum(0) // (number == i).sum()
    found = [nearest(p, b) for p, b in zip(parts, books)]
    error = sum(d for _, d in found)
    by_label: dict = {}
    for row, e in zip(kept, error):
        by_label[row[2]] = by_label.get(row[2], 0) + int(e)
    name = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return {r[0]: ("".join(f"{n[i]:02x}" for n, _ in found), int(error[i]), by_label[r[2]], name) for i, r in enumerate(kept)}


def _vectors(n: int, dims: int = 24) -> list[tuple]:
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (6, dims))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.05, dims)).tolist(), i % 4 or None) for i in range(n)]
    rows += [(n + 1, rows[0][1], 1), (n + 2, rows[0][1], 1), (n + 3, [0.0] * dims, 2), (n + 4, [-1e-9] * dims, None)]
    return rows + [(n + 5, None, 1), (n + 6, [None, *[0.5] * (dims - 1)], 1), (n + 7, [math.nan] * dims, 1), (n + 8, [math.inf] * dims, 1)]


def _codes(spark, tmp_path, rows):
    wide = [(*r, "x", "y", 1, 2) for r in rows]
    spark.createDataFrame(wide, VECTORS).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    return vector_codes.embedding_codes(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("n", [400, 3])
def test_codes_equal_plain_distances(spark, tmp_path, n):
    rows = _vectors(n)
    got = _codes(spark, tmp_path, rows)
    assert {r["vec_id"]: tuple(r)[1:5] for r in got} == _plain(rows)


def test_repeated_rows_count_each_time(spark, tmp_path):
    rows = _vectors(20)
    got = _codes(spark, tmp_path, [*rows, rows[19]])
    assert sum(r["vec_id"] == 19 for r in got) == 2


def test_short_and_huge_vectors_are_coded(spark, tmp_path):
    got = _codes(spark, tmp_path, [(1, [0.5, 0.25], 1), (2, [0.5] * 11, 1), (3, [], 1), (4, [3e38] * 11, 1)])
    assert {r["vec_id"]: r["error"] for r in got} == {1: 0, 2: 0, 3: 0, 4: 0}


def test_no_vectors_give_no_codes(spark, tmp_path):
    assert _codes(spark, tmp_path, []) == []


def test_a_full_memory_changes_nothing(monkeypatch):
    rng = np.random.default_rng(2)
    rows, book = rng.integers(-3000, 3000, (500, 3)), rng.integers(-3000, 3000, (16, 3))
    monkeypatch.setattr(vector_codes, "MEMORY", 40)
    find = vector_codes.NearestEntry(book)
    for some in np.array_split(rows, 30):
        distance = ((some[:, None] - book) ** 2).sum(2)
        number, least = find(some)
        assert (number == distance.argmin(1)).all() and (least == distance.min(1)).all()
