"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.workspace import cut_lineage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node each node knows.

    With ``larger`` every node moves its larger neighbours, otherwise itself
    and its smaller neighbours.
    """
    if larger:
        known = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        known = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = known.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = known.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every linked node but the roots.

    ``edges`` has two long columns ``a`` and ``b``. Large-star and small-star
    steps alternate until nothing moves, which takes a logarithmic number of
    rounds. Only counts and checksums reach the driver; each round is
    checkpointed.
    """
    edges = cut_lineage(edges.where("a <> b").select("a", "b").distinct())
    seen = None
    while True:
        state = edges.agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"), F.max(F.expr("a < b")).alias("up")
        ).first()
        if state == seen or not state["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = cut_lineage(_stars(_stars(edges, larger=True), larger=False))
