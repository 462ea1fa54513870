"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its subwords: runs of two to four
letters, word edges included, hashed into a fixed table. A linear softmax on that
average gives the language. The model learns from labelled texts by stochastic
gradient descent; texts that it did not learn from then set how sure a score must
be read, and from which score on a prediction is trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import in_fold, read_table

LENGTHS = (2, 3, 4)
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 10
RATE = 20.0
BATCH = 64
#: Labelled texts that the model learns from, about so many of each language.
TEXTS_PER_LANGUAGE = 500
#: Share of right answers that trusted predictions must reach on texts kept out of the learning.
PRECISION = 0.99
#: Code points that are hashed at a time; a long text is worked through in such pieces.
PIECE = 1 << 18
UNKNOWN = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def subwords(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all subwords of a text, repeats included, piece by piece; none without letters."""
    text = f" {text.lower()} "
    for start in range(0, len(text), PIECE):
        piece = text[start:start + PIECE + max(LENGTHS) - 1]
        letters = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        letters = np.where(_is_letter()[letters], letters, 0)
        inside = letters > 0
        for length in LENGTHS:
            n = min(len(letters) - length + 1, PIECE)
            if n <= 0:
                continue
            key = np.full(n, length, np.uint64)
            for k in range(length):
                key = (key ^ letters[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            # An edge may only stand first or last, next to a letter.
            whole = inside[1:1 + n].copy() if length > 2 else inside[:n] | inside[1:1 + n]
            for k in range(2, length - 1):
                whole &= inside[k:k + n]
            yield (key[whole] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Scores of each language for each bucket: the embeddings already times the softmax weights."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    trusted_from: float = 0.0

    def probabilities(self, text: str | None) -> np.ndarray | None:
        """Calibrated probability of each language; None for a text without letters."""
        total, n = np.zeros(len(self.languages)), 0
        for found in subwords(text or ""):
            total += self.scores[found].sum(0, dtype=np.float64)
            n += len(found)
        return _softmax((total / n + self.bias) / self.temperature) if n and self.languages else None


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _examples(texts: DataFrame, per_language: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[str]]:
    """Subword shares of about ``per_language`` texts of each language, chosen by a hash of the text."""
    known = texts.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    chosen = known.join(F.broadcast(counts), "lang").filter(draw * F.col("_n") < per_language).select("text", "lang")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, parts = [], []
            for text in batch.column("text"):
                count = np.zeros(1 << BUCKET_BITS, np.int64)
                for found in subwords(text.as_py()):
                    count += np.bincount(found, minlength=len(count))
                bucket = np.flatnonzero(count)
                buckets.append(bucket.astype("<i4").tobytes())
                parts.append((count[bucket] / max(count.sum(), 1)).astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(buckets, pa.binary()), pa.array(parts, pa.binary())],
                                             names=["lang", "bucket", "share"])

    table = chosen.mapInArrow(shares, "lang string, bucket binary, share binary").filter(F.octet_length("bucket") > 0)
    rows = sorted(table.collect(), key=lambda r: (r["lang"], bytes(r["bucket"]), bytes(r["share"])))
    return [(np.frombuffer(r["bucket"], "<i4"), np.frombuffer(r["share"], "<f4")) for r in rows], [r["lang"] for r in rows]


def _descend(examples: list, labels: np.ndarray, n_languages: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Learn the embeddings and the softmax; returns scores by bucket, and the bias.

    Each time a text is seen only with some of its subwords, so that the model
    also learns to tell short texts.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)) / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, n_languages)), np.zeros(n_languages)
    steps = EPOCHS * -(-len(examples) // BATCH)
    for step in range(steps):
        if step % (steps // EPOCHS) == 0:
            order = rng.permutation(len(examples))
        chosen = order[np.arange(step * BATCH, (step + 1) * BATCH) % len(order)]
        sizes = np.array([len(examples[i][0]) for i in chosen])
        of = np.repeat(np.arange(len(chosen)), sizes)
        bucket = np.concatenate([examples[i][0] for i in chosen])
        share = np.concatenate([examples[i][1] for i in chosen]).astype(float)
        seen = np.maximum(sizes.astype(float) ** -rng.random(len(chosen)), 8 / sizes)
        kept = rng.random(len(share)) < seen[of]
        of, bucket, share = of[kept], bucket[kept], share[kept]
        share /= np.maximum(np.bincount(of, share, len(chosen)), 1e-9)[of]
        hidden = np.stack([np.bincount(of, share * embeddings[bucket, d], len(chosen)) for d in range(DIMENSIONS)], 1)
        slope = _softmax(hidden @ weights + bias)
        slope[np.arange(len(chosen)), labels[chosen]] -= 1
        slope *= (1 - step / steps) / len(chosen)
        back = slope @ weights.T
        weights -= RATE * hidden.T @ slope
        bias -= slope.sum(0)
        np.subtract.at(embeddings, bucket, RATE * share[:, None] * back[of])
    return (embeddings @ weights).astype(np.float32), bias


def train_language_model(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, seed: int = 42) -> LanguageModel:
    """Learn languages from ``text`` and ``lang``; rows without either are passed over.

    A fifth of the chosen texts only calibrates: it sets the temperature that
    makes scores fit how often they are right, and the least score at which
    99% of the predictions are right.
    """
    examples, names = _examples(texts, per_language)
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    labels = np.searchsorted(languages, names)
    aside = np.random.default_rng(seed).random(len(labels)) < 0.2
    learnt = np.flatnonzero(~aside) if (~aside).any() else np.arange(len(labels))
    scores, bias = _descend([examples[i] for i in learnt], labels[learnt], len(languages), seed)
    checks = np.flatnonzero(aside) if aside.any() else learnt
    logits = np.stack([examples[i][1] @ scores[examples[i][0]] + bias for i in checks])
    truth = labels[checks]

    # As if one more text had been wrong: a model without a mistake is not certain for that.
    target = np.full(logits.shape, 1 / (len(truth) + 2) / max(len(languages) - 1, 1))
    target[np.arange(len(truth)), truth] = (len(truth) + 1) / (len(truth) + 2)

    def loss(temperature: float) -> float:
        return -(target * np.log(_softmax(logits / temperature) + 1e-300)).sum(1).mean()

    temperature = float(min(np.geomspace(0.05, 20, 61), key=loss))
    top = _softmax(logits / temperature).max(1)
    falling = np.argsort(-top, kind="stable")
    right = (logits.argmax(1) == truth)[falling].cumsum() / np.arange(1, len(truth) + 1)
    enough = np.flatnonzero(right >= PRECISION)
    return LanguageModel(languages, scores, bias, temperature, float(top[falling[enough[-1]]]) if len(enough) else 1.0)


def identify(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``trusted``, whether the score is high enough to rely on.

    ``text`` is read whole. A NULL text, one without letters, and every text
    where nothing could be learnt get ``und``, score 0 and not trusted. Other
    columns pass through untouched.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in texts.columns if c != "text"]).alias("row")
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.probabilities(text.as_py()) for text in batch.column("text")]
            names = [UNKNOWN if p is None else model.languages[int(p.argmax())] for p in found]
            score = np.array([0.0 if p is None else float(p.max()) for p in found])
            known = np.array([p is not None for p in found], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(score), pa.array(known & (score >= model.trusted_from))],
                names=["row", "lang_pred", "score", "trusted"])

    rows = texts.select(others, F.col("text").cast("string").alias("text"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("trusted")).schema
    return rows.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every text of ``documents``; a third of them is held out of the learning."""
    documents = read_table(spark, tables, "documents").withColumn("held_out", in_fold("doc_id", 3, 1))
    model = train_language_model(documents.filter(~F.col("held_out")))
    found = identify(documents.select("doc_id", "held_out", "text"), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "trusted")
