"""Language identification on held-out texts. The languages are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from estatelens.llm import language

LETTERS = {"aa": "abcdeiou", "bb": "aeikmnoz", "cc": "абвгдежз"}


def _text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(words))


def _documents(n: int) -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(n):
        lang = rng.choice(["aa", "aa", "aa", "bb", "cc"])
        rows.append((i, _text(rng, lang, rng.randint(5, 60)), lang, "x", 0.5, "row"))
    return rows


def _written(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score double, row string") \
        .repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_held_out_texts_get_their_language(spark, tmp_path):
    rows = _documents(400)
    odd = [(900, None, "aa", *[None] * 3), (901, "", "bb", *[None] * 3), (902, "12 :-) 34\n", None, *[None] * 3), rows[0]]
    got = language.document_languages(spark, _written(spark, tmp_path, rows + odd)).collect()
    assert len(got) == len(rows) + len(odd)
    truth = {r[0]: r[2] for r in rows}
    for lang in LETTERS:
        held_out = [r for r in got if r["held_out"] and truth.get(r["doc_id"]) == lang]
        assert np.mean([r["lang_pred"] == lang for r in held_out]) > 0.9
    assert {(r["lang_pred"], r["score"], r["trusted"]) for r in got if r["doc_id"] >= 900} == {("und", 0.0, False)}
    assert all(0 <= r["score"] <= 1 for r in got)


def test_nothing_learnt_and_nothing_to_do(spark, tmp_path):
    unlabelled = [(1, "some words", None, None, None, None)]
    assert language.document_languages(spark, _written(spark, tmp_path / "a", unlabelled)).first()["lang_pred"] == "und"
    assert language.document_languages(spark, _written(spark, tmp_path / "b", [])).collect() == []


def test_other_columns_pass_through(spark):
    texts = spark.createDataFrame([("a b", 1, [1, 2])], "text string, `row.score` int, score array<int>")
    model = language.LanguageModel([], np.zeros((1 << language.BUCKET_BITS, 0), np.float32), np.zeros(0))
    row = language.identify(texts, model).select(F.col("row")).first()["row"]
    assert row["row.score"] == 1 and row["score"] == [1, 2]


def test_subwords_do_not_depend_on_pieces(monkeypatch):
    text = "Één  woord, 2nd word—x " * 50
    whole = np.sort(np.concatenate(list(language.subwords(text))))
    plain = sum(max(len(w) + 2 - n + 1, 0) for w in "één woord nd word x".split() for n in language.LENGTHS) * 50
    assert len(whole) == plain
    monkeypatch.setattr(language, "PIECE", 7)
    assert (np.sort(np.concatenate(list(language.subwords(text)))) == whole).all()
