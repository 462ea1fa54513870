"""Document quality from labelled lines.

A linear-chain conditional random field marks each line of a text as content or
boilerplate; the share of words in content lines decides whether the document
stays. Plain counts of words, symbols and repetition come beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import read_table

#: Labelled documents of each class that the line model learns from at most, chosen by hash.
MAX_EXAMPLES = 2_000
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MIN_CONTENT_SHARE = 0.5

_SYMBOLS = b"#*$%&|<>"
_UPPER, _DIGITS = bytes(range(65, 91)), b"0123456789"
_SPACE = b" \t\n\r\x0b\x0c"
_NOT_CHARACTERS = _SPACE + bytes(range(128, 192))  # white space and the later bytes of a character
_WORD_TAIL = re.compile(rb"[^\w\s.,;:?'\")\x80-\xff](?=\s|$)")
FEATURES = 12


def line_features(line: bytes, seen: bool) -> list[float]:
    """What the line model knows of a line; ``seen`` if an equal line came before it in its text."""
    words = line.split()
    n, size = len(words), max(1, len(line))
    if not n:
        return [1.0, 1.0] + [0.0] * (FEATURES - 2)
    tails = len(_WORD_TAIL.findall(line))
    return [
        1.0,
        0.0,
        (size - len(line.translate(None, _SYMBOLS))) / size,
        (size - len(line.translate(None, _UPPER))) / size,
        (size - len(line.translate(None, _DIGITS))) / size,
        tails / n,
        min(1.0, words.count(b"|") / n * 2),
        float(words[-1][-1:] in b".!?"),
        float(seen),
        1.0 - len(set(words)) / n,
        float(n < 4),
        min(1.0, n / 100),
    ]


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and number of words of every line of a text."""
    seen: set[bytes] = set()
    rows, words = [], []
    for line in text.split(b"\n"):
        rows.append(line_features(line, line in seen))
        words.append(len(line.split()))
        seen.add(line)
    return np.array(rows), np.array(words)


@dataclass
class LineModel:
    """Weights of a linear-chain random field over two labels, 1 for content and 0 for boilerplate."""

    weights: np.ndarray  # features x labels
    moves: np.ndarray  # label x next label

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines (Viterbi); ties go to content."""
        scores = (features @ self.weights).tolist()
        (bb, bc), (cb, cc) = self.moves.tolist()
        bad, good = scores[0]
        back = []
        for next_bad, next_good in scores[1:]:
            to_bad, to_good = good + cb >= bad + bb, good + cc >= bad + bc
            back.append((to_bad, to_good))
            bad, good = max(bad + bb, good + cb) + next_bad, max(bad + bc, good + cc) + next_good
        label = int(good >= bad)
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return np.array(labels[::-1])


def fit_line_model(texts: list[np.ndarray], labels: list[int], rounds: int = 150, rate: float = 0.3) -> LineModel:
    """Maximise the likelihood of the lines' labels by gradient steps of the forward-backward sums.

    All lines of a text carry the text's label. Classes weigh the same. All
    texts advance together, line by line.
    """
    order = np.argsort([-len(t) for t in texts], kind="stable")
    texts, gold = [texts[i] for i in order], np.array(labels)[order]
    share = np.where(gold == 1, 0.5 / max(1, (gold == 1).sum()), 0.5 / max(1, (gold == 0).sum()))
    sizes = np.array([len(t) for t in texts])
    share = share / sizes
    active = [int((sizes > t).sum()) for t in range(sizes[0])]
    steps = [np.stack([x[t] for x in texts[:n]]) for t, n in enumerate(active)]
    weights, moves = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    scale = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(rounds):
        scores = [x @ weights for x in steps]
        forward = [scores[0]]
        for n, s in zip(active[1:], scores[1:], strict=True):
            forward.append(np.logaddexp.reduce(forward[-1][:n, :, None] + moves, axis=1) + s)
        slopes = [-1e-3 * weights, -1e-3 * moves]
        backward = np.zeros((active[-1], 2))
        for t in range(len(steps) - 1, -1, -1):
            n = active[t]
            full = np.zeros((n, 2))
            full[: len(backward)] = backward
            joint = forward[t] + full
            total = np.logaddexp.reduce(joint, axis=1, keepdims=True)
            miss = (np.arange(2) == gold[:n, None]) - np.exp(joint - total)
            slopes[0] += steps[t].T @ (miss * share[:n, None])
            if t:
                into = scores[t] + full
                pair = forward[t - 1][:n, :, None] + moves + into[:, None, :]
                chance = np.exp(pair - total[:, :, None])
                own = np.zeros((n, 2, 2))
                own[np.arange(n), gold[:n], gold[:n]] = 1
                slopes[1] += ((own - chance) * share[:n, None, None]).sum(axis=0)
                backward = np.logaddexp.reduce(moves + into[:, None, :], axis=2)
        for value, slope, past in zip((weights, moves), slopes, scale, strict=True):
            past += slope**2
            value += rate * slope / np.sqrt(past)
    return LineModel(weights, moves)


def fit_from_labels(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> LineModel | None:
    """Learn from labelled documents: ``quality`` 1 marks content, 0 boilerplate.

    NULL ids and labels are left out; of several labels of a document the lower
    one counts. Without examples of both classes there is no model.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sizes = dict(known.groupBy("quality").count().collect())
    if len(sizes) < 2:
        return None
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    wanted = F.lit(False)
    for label, n in sizes.items():
        wanted |= (F.col("quality") == label) & (chance < int(min(1.0, max_examples / n) * (1 << 20)))
    chosen = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(known.where(wanted)), "doc_id")
    rows = chosen.groupBy("doc_id").agg(F.first("text").alias("text"), F.first("quality").alias("quality")).where("text is not null").orderBy("doc_id")
    found = rows.select("text", "quality").toArrow().to_pydict()
    return fit_line_model([text_features(t)[0] for t in found["text"]], found["quality"]) if found["text"] else None


def text_counts(text: bytes) -> dict[str, int]:
    """Words, characters in words, symbols, repeated lines with words, and words in repeated three-word windows."""
    words = text.split()
    n = len(words)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    names: dict[bytes, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, n)
    repeated = 0
    if n > 3 and len(names) < n:
        pairs = np.unique(ids[:-1] * len(names) + ids[1:], return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(names) + ids[2:], return_inverse=True, return_counts=True)
        again = np.pad(times[window] > 1, 2)
        repeated = int((again[2:] | again[1:-1] | again[:-2]).sum())
    return {
        "n_words": n,
        "word_chars": len(text.translate(None, _NOT_CHARACTERS)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
    }


def judge_text(text: bytes | None, model: LineModel | None) -> dict:
    """Counts, ``base_failed``, ``content_share`` (of words) and ``kept`` for one text."""
    text = text or b""
    found = text_counts(text)
    n = found["n_words"]
    failed = n < MIN_WORDS or found["n_repeat_words"] > MAX_REPEATED_SHARE * n
    share = 1.0 if n else 0.0
    if model and n:
        features, words = text_features(text)
        share = float((model.decode(features) * words).sum() / n)
    return found | {"base_failed": failed, "content_share": share, "kept": not failed and share >= MIN_CONTENT_SHARE}


_RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean"


def judge_documents(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """``doc_id`` and the judgement of each text. NULL and empty texts have no words and fail."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = [judge_text(t.as_py(), shared.value) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), *(pa.array([r[c] for r in rows]) for c in rows[0])], ["doc_id", *rows[0]])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(judge, f"doc_id long, {_RESULT}")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``documents`` stay, learnt from the quality marks in ``labels``, with the counts behind it."""
    docs = read_table(spark, folder, "documents")
    return judge_documents(docs, fit_from_labels(docs, read_table(spark, folder, "labels")))
