"""The Merkle manifest against a plain tree. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from estatelens.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, n long, position string, digest int"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node of a tree, and what stands before and after each leaf on its way up."""
    ways, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            start = i // 16 * 16
            way.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 16])))
        at = [i // 16 for i in at]
        nodes = [_digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def _plain(leaves: list[tuple]) -> list[tuple]:
    """Expected rows of (tree, id, digest, found)."""
    trees = defaultdict(list)
    for leaf in leaves:
        trees[leaf[0]].append(leaf)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    for name in names:
        trees[name].sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    climbed = {t: _climb([r[2] for r in trees[t]]) for t in names}
    root, upper = _climb([climbed[t][0] for t in names])
    rows = []
    for name, over in zip(names, upper):
        top, ways = climbed[name]
        for place, ((_, key, digest, found), way) in enumerate(zip(trees[name], ways)):
            for before, after in way + over:
                found = _digest(before + found + after)
            proof = _digest("".join(b + a for b, a in way + over))
            rows.append((name, key, place, digest, top, root, proof, found, found == root))
    return rows


def _leaves(ids: list[int | None], trees: list[str | None], seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for key in ids:
        digest = _digest(str((key, rng.random())))
        rows.append((rng.choice(trees), key, digest, digest if rng.random() < 0.7 else _digest(digest)))
    return rows


def _same(spark, leaves: list[tuple]) -> None:
    frame = spark.createDataFrame(leaves, "tree string, id long, digest string, found string").repartition(5)
    got = [tuple(r) for r in manifest.manifest(frame).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, _plain(leaves)))


def test_manifest_of_dense_ids_equals_a_plain_tree(spark):
    # One tree holds most leaves and has three levels, others have one level or a single leaf.
    leaves = _leaves(list(range(900)), ["a"] * 8 + ["b"])
    _same(spark, leaves + _leaves([5000], ["Å"]) + _leaves([1], [None]) + _leaves([7, 8], [""]))


def test_manifest_of_far_apart_negative_repeated_and_missing_ids(spark):
    ids = [-(1 << 63), (1 << 63) - 1, -64, -1, 0, 63, 64, 1 << 40, None, None, 12, 12, 12, 13]
    leaves = _leaves(ids * 2, ["x", None], seed=3)
    _same(spark, leaves + leaves[:3])


def test_a_single_leaf_is_the_root(spark):
    _same(spark, _leaves([3], ["only"]))


def test_no_leaves_give_no_rows(spark):
    frame = spark.createDataFrame([], "tree string, id long, digest string, found string")
    assert manifest.manifest(frame).collect() == []


def test_document_manifest_finds_changed_texts(spark, tmp_path):
    # Texts of 6, 12, 29 and 31 are lower-cased before the check; only two of them have capitals.
    rows = [(6, "s", "en", 3, "Ab", "t", 1, "p", 2), (12, None, None, None, None, "t", 1, "p", 2), (29, "s", "é", 0, "", *[None] * 4),
            (31, "s", "en", 4, "É Zé", *[None] * 4), (13, "s", "en", 9, "Plain text", *[None] * 4)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    for values in rows:
        fields = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values[:5])
        assert got[values[0]]["leaf"] == _digest(fields)
    assert {i for i, r in got.items() if not r["verified"]} == {6, 31}


def test_an_empty_document_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert manifest.document_manifest(spark, str(tmp_path)).collect() == []
