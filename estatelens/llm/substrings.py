"""Removal of passages that repeat anywhere in a corpus.

A window is a fixed number of consecutive words of one document. Windows are
counted exactly, by super-k-mers: the minimiser of a window is the smallest
hash of its short word runs, consecutive windows with the same minimiser
travel as one packed string to that minimiser's bucket, and sorting the
bucket's windows counts them. Equal windows have equal minimisers, so they
always meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.common import read_table, saved

#: log2 of the bits of the broadcast filter over repeated minimisers: 16 MB at any corpus size.
FILTER_BITS = 27
#: Most windows in one packed string, so that a bit mask can name them.
RUN_WINDOWS = 32
#: Packed strings that a task gathers before it counts equal ones and sends them on.
COMBINED_BYTES = 32 << 20
_RUNS = "array<struct<start:int,bucket:bigint,packed:binary>>"


def _sliding(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """Minimum or maximum of every ``span`` consecutive values."""
    size = 1
    while 2 * size <= span:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = span - size
    return pick(values[:-rest], values[rest:]) if rest else values


def _minimisers(words: list[bytes], window: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the smallest one in each window."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    runs = np.zeros(n, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    return runs, _sliding(np.minimum, runs, window - width + 1)


def _chosen(text: bytes | None, window: int, width: int) -> np.ndarray:
    """The hash at every place of a text that is the minimiser of some window."""
    words = (text or b"").split()
    if len(words) < window:
        return np.empty(0, np.uint64)
    runs, least = _minimisers(words, window, width)
    span = window - width + 1
    around = np.pad(least, span - 1)
    return runs[_sliding(np.maximum, around, span) == runs]


def _repeated_minimisers(texts: DataFrame, window: int, width: int) -> np.ndarray:
    """A Bloom filter, with two probes, of the minimisers that occur at two or more places.

    It only spares unique text the journey: a needless bit costs
    traffic, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_chosen(t.as_py(), window, width) for t in batch.column(0)]
            values, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(n)], ["hash", "n"])

    counts = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    mask = F.lit((1 << FILTER_BITS) - 1)
    slot = F.explode(F.array(F.shiftrightunsigned("hash", 64 - FILTER_BITS), F.col("hash").bitwiseAND(mask)))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = (
        counts.where("n > 1")
        .select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _packed_runs(text: bytes | None, repeated: np.ndarray, window: int, width: int) -> list[dict]:
    """Super-k-mers of a text whose minimiser may repeat."""
    words = (text or b"").split()
    if len(words) < window:
        return []
    _, least = _minimisers(words, window, width)
    slots = least >> np.uint64(64 - FILTER_BITS), least & np.uint64((1 << FILTER_BITS) - 1)
    first, second = (repeated[s >> np.uint64(6)] >> (s & np.uint64(63)) for s in slots)
    maybe = first & second & np.uint64(1)
    if not maybe.any():
        return []
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    ends = np.r_[starts[1:], len(least)]
    return [
        {"start": at, "bucket": int(least[a].view(np.int64)), "packed": b" ".join(words[at : min(at + RUN_WINDOWS, b) + window - 1])}
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
        if maybe[a]
        for at in range(a, b, RUN_WINDOWS)
    ]


def _repeated_windows(runs: DataFrame, window: int) -> DataFrame:
    """Which windows of each distinct packed string occur more than once in the corpus.

    Equal strings are counted before they travel, so of a passage that a third
    of all documents share, each task sends one row to the bucket. The windows
    of a bucket are sorted on disk if need be, never held in memory together.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) > COMBINED_BYTES:
                yield from counted(waiting)
                waiting = []
        if waiting:
            yield from counted(waiting)

    def counted(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(batches).group_by(["bucket", "packed"]).aggregate([([], "count_all")])
        return sums.rename_columns(["bucket", "packed", "copies"]).to_batches(max_chunksize=10_000)

    combined = runs.select("bucket", "packed").mapInArrow(combine, "bucket long, packed binary, copies long")
    strings = combined.repartition("bucket").groupBy("bucket", "packed").agg(F.sum("copies").alias("copies"))
    words = F.split(F.col("packed").cast("string"), " ")
    places = F.expr(f"posexplode(transform(sequence(1, size(words) - {window - 1}), i -> slice(words, i, {window})))").alias("at", "window")
    windows = (
        strings.select("bucket", F.xxhash64("packed").alias("string"), "copies", words.alias("words"))
        .select("bucket", "string", "copies", places)
        .select("bucket", "string", "copies", "at", F.xxhash64("window").alias("h1"), F.xxhash64(F.lit(7), "window").alias("h2"))
    )
    total = F.sum("copies").over(Window.partitionBy("bucket", "h1", "h2"))
    return (
        windows.withColumn("total", total)
        .where("total > 1")
        .groupBy("bucket", "string")
        .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("windows"))
    )


def _without(texts: pa.Array, found: pa.Array, window: pa.Array) -> pa.Array:
    """Texts without the words that repeated windows cover, and how many those are."""
    out = []
    for text, runs, size in zip(texts, found.to_pylist(), window.to_pylist(), strict=True):
        words = text.as_py().split()
        edges = np.zeros(len(words) + 1, np.int64)
        for run in runs:
            at = run["start"] + np.flatnonzero((run["windows"] >> np.arange(RUN_WINDOWS)) & 1)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + size, -1)
        keep = np.cumsum(edges[:-1]) == 0
        out.append({"text": b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k).decode(), "removed": int((~keep).sum())})
    return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.int64())]))


def mark_repeated_passages(docs: DataFrame, window: int = 35, width: int = 8) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with ``text`` (string) and ``removed`` (long).

    ``text`` lacks every word that lies in a window whose word sequence also
    starts anywhere else, in the same document or another. Windows are judged
    on the input: all copies of a passage go. A text from which nothing is
    removed comes back unchanged, NULL included; otherwise the kept words are
    joined by one space. Texts shorter than a window stay as they are.
    """
    if not 0 < width <= window:
        raise ValueError("width must be between 1 and the window size")
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_minimisers(texts, window, width))

    @F.arrow_udf(_RUNS)
    def runs_of(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("bucket", pa.int64()), ("packed", pa.binary())]))
        return pa.array([_packed_runs(t.as_py(), repeated.value, window, width) for t in column], kind)

    marked = saved(
        docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).withColumn(
            "runs", runs_of(F.col("doc.text").cast("binary"))
        )
    )
    unique = marked.where(F.size("runs") == 0).select("doc", F.col("doc.text").alias("text"), F.lit(0).cast("long").alias("removed"))
    shared = marked.where(F.size("runs") > 0)
    runs = shared.select("row", F.explode("runs").alias("run")).select("row", "run.*")
    found = (
        runs.select("row", "start", "bucket", F.xxhash64("packed").alias("string"))
        .join(_repeated_windows(runs, window), ["bucket", "string"])
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    )
    cut = F.arrow_udf(_without, "text string, removed bigint")(F.col("doc.text").cast("binary"), F.col("found"), F.lit(window))
    joined = shared.select("row", "doc").join(found, "row", "left")
    kept = joined.where("found is null").select("doc", F.col("doc.text").alias("text"), F.lit(0).cast("long").alias("removed"))
    changed = joined.where("found is not null").select("doc", cut.alias("cut")).select("doc", "cut.text", "cut.removed")
    return unique.unionByName(kept).unionByName(changed)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; ``n_chars`` follows the text where the table has it."""
    marked = mark_repeated_passages(docs, window)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("removed") > 0, F.length("text")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
    return marked.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that repeated passages of 35 words or more cover, and a hash of what is left.

    ``kept_sha256`` is taken over the kept words joined by one space.
    """
    marked = mark_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    joined = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    kept = marked.select("doc.doc_id", "removed", joined.alias("kept"))
    left = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.translate("kept", " ", "")) + 1)
    return kept.select(
        "doc_id",
        (left + F.col("removed")).cast("long").alias("n_words"),
        F.col("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
