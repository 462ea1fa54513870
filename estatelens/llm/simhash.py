"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of all word
shingles of a text. Texts whose fingerprints differ in few bits are linked.
Links are found by multi-index hashing, never by comparing all pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.common import read_table, saved
from estatelens.llm.components import connected_components

HASH_SEED = 42
_VOTES_AT_ONCE = 65_536


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of one UTF-8 text as an unsigned integer.

    A-Z is lower-cased. Shingles are runs of ``shingle_words`` words, repeats
    included; a shorter text is one shingle, a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + _VOTES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle_words: int):
    """The fingerprint of a text column as a signed long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return fingerprints(text.cast("binary"))


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints at ``max_bits`` (up to 2) or fewer differing bits.

    Each fingerprint has two segments of 32 bits. For either segment the ball
    of radius 1 is enumerated, the other segment as it is; the fingerprint is
    entered in the table under all these addresses. Two fingerprints at
    distance 2 or less share an address, whichever segments their differing
    bits lie in. An address holds at most 65 distinct fingerprints, so no
    bucket can grow with the data; each entry is matched with the smallest
    one at its address and their complete distance is verified. Any two
    entries of an address are within 2 bits of each other, so these links
    connect all of them.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    flipped = F.expr("explode(concat(array(0L), transform(sequence(0, 63), bit -> shiftleft(1L, bit))))")
    entries = prints.select("fp", flipped.alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("address"))
    if max_bits == 1:  # a link is a fingerprint that stands at another's address
        found = entries.where("fp <> address").join(prints.select(F.col("fp").alias("address")), "address")
        return found.select(F.col("fp").alias("a"), F.col("address").alias("b"))
    first = F.min("fp").over(Window.partitionBy("address"))
    found = entries.select(F.col("fp").alias("a"), first.alias("b")).where("a <> b")
    return found.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def link_fingerprints(rows: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component``, the smallest fingerprint reachable over links, to rows with a fingerprint ``fp``."""
    roots = connected_components(near_fingerprints(rows.select("fp").distinct(), max_bits))
    return rows.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("root", "fp")).drop("root")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row of a table of texts.

    ``component_id`` is the smallest doc_id reachable over links. NULL and empty texts
    have fingerprint zero and are linked like any other; repeated rows each
    come back; a component whose ids are all NULL has a NULL id.
    """
    prints = saved(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")))
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = link_fingerprints(least, max_bits)
    ids = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = linked.join(ids, "component").select("fp", "component_id")
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(by_print, "fp").select("doc_id", hexed.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one row of each group of linked documents: the one with the smallest doc_id.

    Columns stay as they are. Of repeated rows with that id one stays; NULL
    ids count as the largest.
    """
    marked = saved(
        docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), fingerprint_column(F.col("text"), shingle_words).alias("fp"))
    )
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id"), "row")
    first = marked.groupBy("fp").agg(F.min(order).alias("first"))
    kept = link_fingerprints(first, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    return marked.join(kept.select(F.col("first.row").alias("row")), "row", "left_semi").select("doc.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 3-word shingles, links at up to 2 bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
