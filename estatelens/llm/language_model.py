"""Language-model scores from a log-frequency Bloom filter.

The filter holds quantised counts of single tokens and token pairs: an n-gram
of level j is entered once for each level 1 to j, and its count is read back by
probing the levels in turn until one is missing. The filter consists of blocks,
whose number grows with the n-grams, so that every n-gram of a corpus of any
size is entered. A small filter is broadcast. A larger one stays spread over the
cluster: the texts' n-grams are sent to its parts once, packed, to be entered and
looked up there. Smoothed probabilities come from probes alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import in_fold, read_table, saved

#: Bits of a filter block, and the entries it is made for: about a third of its bits are then set.
BLOCK_BITS, BLOCK_ENTRIES = 1 << 20, 1 << 17
#: The least number of blocks, as a power of two.
LEAST_BLOCKS = 8
#: Filters up to this number of blocks (64 MB) are broadcast.
BROADCAST_BLOCKS = 512
PROBES = 3
MAX_LEVELS = 60
#: Estimated count of an n-gram by the levels at which it is found.
LEVEL_COUNTS = np.r_[0.0, 1.0, 1.5 * 2.0 ** np.arange(1, MAX_LEVELS)]
#: Bytes of text whose n-grams are sent together to a filter that is not broadcast.
PACK_BYTES = 1 << 23
#: A part of such a filter takes about as many n-grams as so many packs of texts have.
PART_PACKS = 2
#: Last bits of a hash that such a filter does without: the rest tells n-grams apart far better than its probes do.
UNSENT_BITS = np.uint64(20)
FOUND = "n_tokens bigint, score double, n_known bigint, logs double, rare array<bigint>"
#: Share of the pair model in a probability; the single-token model has the rest.
PAIR_SHARE = 0.3
#: The most frequent tokens, whose counts are broadcast; the others' are joined.
FREQUENT = 1 << 16
#: The mark after each text's last word; no word contains a line end.
END = xxhash.xxh3_64_intdigest(b"\n")
_AT_ONCE = 1 << 18
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of texts and the number of tokens of each, some texts at a time."""
    hashes, sizes, total = [], [], 0
    for text in texts:
        words = (text.as_py() or b"").lower().split()
        part = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        hashes += [part, np.array([END], np.uint64)]
        sizes.append(len(words) + 1)
        total += len(words) + 1
        if total >= _AT_ONCE:
            yield np.concatenate(hashes), np.array(sizes)
            hashes, sizes, total = [], [], 0
    if sizes:
        yield np.concatenate(hashes), np.array(sizes)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; every text follows an end mark."""
    return _mix(np.r_[np.uint64(END), tokens[:-1]] * _PAIR + tokens)


def ngram_counts(texts: DataFrame, pairs: bool) -> DataFrame:
    """``hash`` and ``n`` of all tokens, or all token pairs, of a table with one binary text column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _ in _tokens(batch.column(0)):
                values, n = np.unique(_pairs(tokens) if pairs else tokens, return_counts=True)
                yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(n)], ["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _places(hashes: np.ndarray, level: int, probe: int) -> np.ndarray:
    """Bit of an n-gram's entry within its block, which the hash's top bits name."""
    salt = ((1 + probe) * 0xBF58476D1CE4E5B9 + level * 0x94D049BB133111EB) % 2**64
    return (_mix(hashes + np.uint64(salt)) & np.uint64(BLOCK_BITS - 1)).astype(np.int64)


def _fill(bits: np.ndarray, starts: np.ndarray, hashes: np.ndarray, levels: np.ndarray) -> None:
    """Enter n-grams once for each of their levels; their blocks start at ``starts``."""
    for level in range(1, int(levels.max(initial=0)) + 1):
        rows = np.flatnonzero(levels >= level)
        for probe in range(PROBES):
            at = _places(hashes[rows], level, probe)
            np.bitwise_or.at(bits, starts[rows] + (at >> 3), (1 << (at & 7)).astype(np.uint8))


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill the blocks that a task's n-grams (``block``, ``hash``, ``level``, sorted by block) belong to."""
    current, bits = None, np.zeros(0, np.uint8)
    for batch in batches:
        names, hashes, levels = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy()
        for name in np.unique(names).tolist():
            if name != current:
                if current is not None:
                    yield pa.record_batch([pa.array([current]), pa.array([bits.tobytes()])], ["block", "bits"])
                current, bits = name, np.zeros(BLOCK_BITS // 8, np.uint8)
            own = np.flatnonzero(names == name)
            _fill(bits, np.zeros(len(own), np.int64), hashes[own], levels[own])
    if current is not None:
        yield pa.record_batch([pa.array([current]), pa.array([bits.tobytes()])], ["block", "bits"])


def _probe(bits: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Levels of n-grams by repeated membership probes, 0 if not entered; their blocks start at ``starts``."""
    out = np.zeros(len(hashes), np.uint8)
    rows = np.arange(len(hashes))
    for level in range(1, MAX_LEVELS + 1):
        for probe in range(PROBES):
            at = _places(hashes[rows], level, probe)
            rows = rows[(bits[starts[rows] + (at >> 3)] >> (at & 7).astype(np.uint8)) & 1 == 1]
        if not len(rows):
            break
        out[rows] = level
    return out


@dataclass
class CountModel:
    """Probabilities from quantised n-gram counts: level j stands for ``2**(j-1)`` up to twice that."""

    tokens: int
    distinct: int

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Estimated counts; 0 for what is not entered."""
        raise NotImplementedError

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the one before it.

        The pair model is interpolated with the smoothed single-token model,
        which stands alone after a token that is not entered.
        """
        single = self.counts(tokens)
        context = np.r_[self.counts(np.array([END], np.uint64)), single[:-1]]
        alone = (single + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        pairs = np.minimum(self.counts(_pairs(tokens)), np.minimum(context, single))
        share = np.where(context > 0, PAIR_SHARE, 0.0)
        return np.log10(share * pairs / np.maximum(context, 1.0) + (1 - share) * alone)


@dataclass
class CountFilter(CountModel):
    """Counts from a whole filter of ``2**power`` blocks."""

    bits: np.ndarray
    power: int

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        return LEVEL_COUNTS[_probe(self.bits, (hashes >> np.uint64(64 - self.power)).astype(np.int64) * (BLOCK_BITS // 8), hashes)]


@dataclass
class FoundCounts(CountModel):
    """Counts that were looked up before, by the sorted first bits of the hashes."""

    hashes: np.ndarray
    found: np.ndarray

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes >> UNSENT_BITS
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.found[at], 0.0)


def fit_filter(texts: DataFrame, singles: DataFrame) -> tuple[DataFrame, int]:
    """The blocks (``block``, ``bits``) of a filter with all tokens and pairs of a corpus, and their number as a power of two.

    ``singles`` are the corpus's token counts.
    """
    level = F.least(F.floor(F.log2("n") + 1e-9) + 1, F.lit(MAX_LEVELS)).cast("int")
    entered = saved(singles.unionByName(ngram_counts(texts, pairs=True)).select("hash", level.alias("level")))
    entries = entered.agg(F.sum("level")).first()[0] or 0
    power = max(LEAST_BLOCKS, (-(-entries // BLOCK_ENTRIES) - 1).bit_length())
    named = entered.select(F.shiftrightunsigned("hash", 64 - power).alias("block"), "hash", "level")
    return saved(named.repartition("block").sortWithinPartitions("block").mapInArrow(_enter, "block long, bits binary")), power


def _whole_filter(blocks: DataFrame, power: int, tokens: int, distinct: int) -> CountFilter:
    filled = blocks.toArrow()
    bits = np.zeros((1 << power, BLOCK_BITS // 8), np.uint8)
    for block, data in zip(filled["block"].to_pylist(), filled["bits"], strict=True):
        bits[block] = np.frombuffer(data.as_buffer(), np.uint8)
    return CountFilter(tokens, distinct, bits.ravel(), power)


def _exact_counts(tokens: np.ndarray, sizes: np.ndarray, logs: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> pa.StructArray:
    """Per text (``FOUND``): tokens, the sum of the model's ``logs``, and the exact sums over frequent tokens, with the other tokens' hashes."""
    names, counts = frequent
    starts, signed = np.r_[0, np.cumsum(sizes)[:-1]], tokens.view(np.int64)
    at = np.minimum(np.searchsorted(names, signed), max(0, len(names) - 1))
    found = names[at] == signed if len(names) else np.zeros(len(tokens), bool)
    exact = np.where(found, np.log10(counts[at] + 0.5), 0.0) if len(names) else np.zeros(len(tokens))
    known = np.add.reduceat(found.astype(np.int64), starts)
    rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes - known)].astype(np.int32)), pa.array(signed[~found]))
    columns = [pa.array(sizes), pa.array(np.add.reduceat(logs, starts)), pa.array(known), pa.array(np.add.reduceat(exact, starts)), rare]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "score", "n_known", "logs", "rare"])


def _scores(texts: DataFrame, model: CountFilter, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc`` and ``found`` of texts (``doc``, ``training``, binary ``text``) by a filter that is broadcast."""
    shared = texts.sparkSession.sparkContext.broadcast((model, frequent))

    def score(texts: pa.Array) -> pa.Array:
        model, frequent = shared.value
        return pa.concat_arrays([_exact_counts(tokens, sizes, model.log_probabilities(tokens), frequent) for tokens, sizes in _tokens(texts)])

    return texts.select("doc", F.arrow_udf(score, FOUND)("text").alias("found"))


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbered, compressed packs of about ``PACK_BYTES`` of text, with the other columns."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PACK_BYTES, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch.slice(start, end - start))
            yield pa.record_batch([pa.array([number]), pa.array([out.getvalue().to_pybytes()])], ["pack", "texts"])
            number += 1


def _unpacked(pack: pa.Scalar) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a pack, their token hashes, the number of tokens of each, and the first bits of all n-grams to look up for them."""
    rows = pa.ipc.open_stream(pack.as_buffer()).read_all()
    tokens, sizes = (np.concatenate(parts) for parts in zip(*_tokens(rows["text"]), strict=True))
    return rows, tokens, sizes, np.r_[np.uint64(END), tokens, _pairs(tokens)] >> UNSENT_BITS


def _squeezed(numbers: np.ndarray) -> bytes:
    """Numbers as one zstandard frame for each of their bytes: the high bytes of small numbers take next to nothing."""
    pack = zstandard.ZstdCompressor(level=1)
    return b"".join(pack.compress(plane.tobytes()) for plane in numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)


def _unsqueezed(data: pa.Scalar, dtype: type) -> np.ndarray:
    planes = zstandard.ZstdDecompressor().stream_reader(data.as_buffer(), read_across_frames=True).read()
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype)[:, 0]


def _spread_scores(texts: DataFrame, tokens: int, distinct: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """As ``_scores``, by a filter that is never in one place.

    Each pack of texts sends its distinct n-grams, with their counts in training
    texts, to the part of the filter that their first bits name. There they are
    entered, and every pack gets the levels of its own n-grams back, in order.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    packs = saved(texts.mapInArrow(_packs, "pack long, texts binary"))
    power = max(1, (packs.count() // PART_PACKS).bit_length())
    bits_left = 64 - int(UNSENT_BITS) - power

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, pack in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, _, sizes, ngrams = _unpacked(pack)
                learned = np.repeat(rows["training"].to_numpy().astype(float), sizes)
                hashes, which = np.unique(ngrams, return_inverse=True)
                n = np.bincount(which, np.r_[0.0, learned, learned]).astype(np.uint32)
                parts, starts = np.unique(hashes >> np.uint64(bits_left), return_index=True)
                steps = [_squeezed(np.diff(own, prepend=np.uint64(0))) for own in np.split(hashes, starts[1:])]
                counts = [_squeezed(own) for own in np.split(n, starts[1:])]
                yield pa.record_batch([pa.array(parts.astype(np.int64)), pa.array([number] * len(parts)), pa.array(steps), pa.array(counts)],
                                      ["part", "pack", "steps", "n"])

    def look_up(sent: pa.Table) -> pa.Table:
        own = [np.cumsum(_unsqueezed(steps, np.uint64), dtype=np.uint64) for steps in sent["steps"]]
        hashes, which = np.unique(np.concatenate(own), return_inverse=True)
        n = np.bincount(which, np.concatenate([_unsqueezed(n, np.uint32) for n in sent["n"]]))
        levels = np.where(n > 0, np.minimum(np.floor(np.log2(np.maximum(n, 1)) + 1e-9) + 1, MAX_LEVELS), 0).astype(np.int64)
        blocks = max(0, LEAST_BLOCKS - power, (-(-int(levels.sum()) // BLOCK_ENTRIES) - 1).bit_length())
        starts = (hashes >> np.uint64(bits_left - blocks)).astype(np.int64) % (1 << blocks) * (BLOCK_BITS // 8)
        bits = np.zeros((BLOCK_BITS // 8) << blocks, np.uint8)
        _fill(bits, starts, hashes, levels)
        found = np.split(_probe(bits, starts, hashes)[which], np.cumsum([len(x) for x in own])[:-1])
        return pa.table({"part": sent["part"], "pack": sent["pack"], "levels": pa.array([_squeezed(x) for x in found])})

    def score(packs: pa.Table, found: pa.Table) -> pa.Table:
        rows, hashes, sizes, ngrams = _unpacked(packs["texts"][0])
        levels = np.concatenate([_unsqueezed(x, np.uint8) for x in found.sort_by("part")["levels"]])
        logs = FoundCounts(tokens, distinct, np.unique(ngrams), LEVEL_COUNTS[levels]).log_probabilities(hashes)
        return pa.table({"doc": rows["doc"], "found": _exact_counts(hashes, sizes, logs, shared.value)})

    sent = packs.mapInArrow(send, "part long, pack long, steps binary, n binary")
    found = sent.groupBy("part").applyInArrow(look_up, "part long, pack long, levels binary")
    schema = texts.select("doc", F.lit(None).cast(f"struct<{FOUND}>").alias("found")).schema
    return packs.groupBy("pack").cogroup(found.groupBy("pack")).applyInArrow(score, schema)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Each row of ``docs``, without its text, as struct ``doc`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows for which ``training`` holds. Tokens are the
    words, A-Z lower-cased, and an end mark; a NULL or empty text is only the
    mark. ``base_score`` is the exact single-token model. Without training
    rows all tokens are unknown.
    """
    texts = docs.where(training).select(F.col("text").cast("binary").alias("text"))
    singles = saved(ngram_counts(texts, pairs=False))
    tokens, distinct = singles.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = singles.orderBy(F.desc("n"), "hash").limit(FREQUENT).toArrow().sort_by("hash")
    frequent = frequent["hash"].to_numpy(), frequent["n"].to_numpy()
    doc = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    rows = docs.select(doc, F.coalesce(training, F.lit(False)).alias("training"), F.col("text").cast("binary").alias("text"))
    # A corpus has at most as many token pairs as tokens.
    if tokens > BROADCAST_BLOCKS * BLOCK_ENTRIES:
        scored = _spread_scores(rows, tokens, distinct, frequent)
    else:
        scored = _scores(rows, _whole_filter(*fit_filter(texts, singles), tokens, distinct), frequent)
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("found.rare").alias("hash")).join(singles, "hash", "left")
    sums = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs")
    )
    total = float(np.log10(tokens + 0.5 * (distinct + 1)))
    zero = F.lit(0)
    scored = scored.select("doc", "row", *(f"found.{c}" for c in ("n_tokens", "score", "n_known", "logs")))
    return scored.join(sums, "row", "left").select(
        "doc",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", zero) - F.col("n_tokens") * total).alias("base_score"),
        "score",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every text of ``documents`` under a model of four fifths of them; ``held_out`` marks the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 1)
    scored = score_texts(docs, ~held_out)
    return scored.select("doc.doc_id", in_fold("doc.doc_id", 5, 1).alias("held_out"), *scored.columns[1:])
