"""Packing documents into batches of similar length.

Dynamic programming over the corpus-wide length histogram chooses the bucket
boundaries with the least padding; inside each bucket, batches are filled up to
a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import read_table, running_total, word_count
from estatelens.workspace import cut_lineage

BUCKETS = 16
TOKEN_BUDGET = 65_536
#: Lengths are exact up to this number and rounded up to as many steps per doubling above it.
STEPS = 128


def length_edge(length):
    """The bin of a length column: the smallest listed length that holds it.

    There are at most ``STEPS`` bins for each doubling, so the histogram has a
    few thousand rows whatever the documents are.
    """
    step = F.expr(f"shiftleft(1L, greatest(0, cast(floor(log2(greatest({length}, 1) / {STEPS})) as int)))")
    return F.ceil(F.col(length) / step) * step


def optimal_edges(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bucket boundaries that pad ``counts`` rows of sorted ``lengths`` least.

    Ties go to the smaller boundary; fewer lengths than buckets get one bucket each.
    """
    rows = np.r_[0, np.cumsum(counts)].astype(float)
    n = len(lengths)
    best = np.r_[0.0, np.full(n, np.inf)]  # padded tokens of the first i lengths
    cuts = []
    earlier = np.arange(n + 1)[None, :] < np.arange(1, n + 1)[:, None]
    size = np.where(earlier, (rows[1:, None] - rows[None, :]) * lengths[:, None], np.inf)
    for _ in range(min(buckets, n)):
        cost = best[None, :] + size
        cuts.append(np.argmin(cost, axis=1))
        best = np.r_[np.inf, np.min(cost, axis=1)]
    edges, at = [], n
    for cut in reversed(cuts):
        edges.append(int(lengths[at - 1]))
        at = int(cut[at - 1])
    return edges[::-1]


def pack_documents(docs: DataFrame, length: str, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET, seed: int = 42) -> DataFrame:
    """Add ``padded_length`` and ``batch`` to documents with a length column.

    A batch holds documents of one bucket, in shuffled order, and has
    ``padded_length`` times its rows tokens, within the budget; a document
    above the budget is a batch by itself. A NULL length counts as 0. The same
    rows give the same batches.
    """
    size = F.coalesce(length, F.lit(0)).cast("long")
    lengths = docs.select(F.struct(*(size.alias(c) if c == length else c for c in docs.columns)).alias("doc"), size.alias("size"))
    lengths = cut_lineage(lengths.withColumns({"bin": length_edge("size"), "key": F.xxhash64(F.lit(seed), "doc")}))
    histogram = lengths.groupBy("bin").count().orderBy("bin").toPandas()
    if histogram.empty:
        return lengths.select("doc.*", F.col("bin").alias("padded_length"), F.lit("").alias("batch"))
    edges = optimal_edges(histogram["bin"].to_numpy(), histogram["count"].to_numpy(), buckets)
    edge = F.element_at(F.filter(F.array(*(F.lit(e) for e in edges)), lambda e: e >= F.col("bin")), 1)
    placed = running_total(lengths.withColumns({"padded_length": edge.cast("long"), "one": F.lit(1)}), "padded_length", "key", "one", "place")
    rows = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("padded_length", F.lit(1))))
    batch = F.concat_ws("-", "padded_length", F.floor(F.col("place") / rows))
    return placed.withColumn("batch", batch).select("doc.*", "padded_length", "batch")


def document_batches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``padded_length`` and ``batch`` of each document.

    A text's length is its number of words and one end mark; NULL and empty
    texts have the end mark only. Repeated rows are packed one by one.
    """
    return pack_documents(docs.select("doc_id", (word_count() + 1).alias("n_tokens")), "n_tokens")


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Length buckets and batches for all of ``documents``."""
    return document_batches(read_table(spark, folder, "documents"))
