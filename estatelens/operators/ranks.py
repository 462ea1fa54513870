"""Running totals and exact quantiles inside groups of any size.

A window over a whole group would send a busy district to one task. Here each
group is cut into slices of the value's range; slices are totalled first, and
only a slice is ever sorted in one task. Repeated values are one row.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.workspace import cut_lineage

SLICES = 256


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``number``, each row's place from 0 when the whole table is sorted by ``order``.

    All tasks take part in the sort; only the row counts of its partitions
    are summed in one place.
    """
    # monotonically_increasing_id holds the partition above bit 33 and the row within it below.
    placed = cut_lineage(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    number = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    starts = sizes.select("_part", before.alias("_before"))
    return placed.join(F.broadcast(starts), "_part").select(*rows.columns, number.alias("number"))


def running_totals(counts: DataFrame, keys: list[str], value: str, amounts: list[str]) -> DataFrame:
    """Add ``upto_<amount>`` and ``all_<amount>`` to rows that are distinct in ``keys`` and ``value``.

    The first is the sum over the group's rows up to and including this value,
    the second the group's total. NULL keys form groups of their own.
    """
    edges = counts.agg(F.percentile_approx(value, [i / SLICES for i in range(1, SLICES)])).first()[0] or [0.0]
    splits = [-math.inf, *sorted({e for e in edges if math.isfinite(e)} or {0.0}), math.inf]
    sliced = Bucketizer(splits=splits, inputCol=value, outputCol="_slice", handleInvalid="keep").transform(counts)
    # Structs with NULL fields are equal to each other, unlike the fields themselves.
    sliced = sliced.withColumn("_group", F.struct(*keys))
    group = Window.partitionBy("_group")
    totals = sliced.groupBy("_group", "_slice").agg(*[F.sum(a).alias(f"_{a}") for a in amounts]).select(
        "_group", "_slice",
        *[(F.sum(f"_{a}").over(group.orderBy("_slice")) - F.col(f"_{a}")).alias(f"_before_{a}") for a in amounts],
        *[F.sum(f"_{a}").over(group).alias(f"all_{a}") for a in amounts],
    )
    within = Window.partitionBy("_group", "_slice").orderBy(value)
    return sliced.join(totals, ["_group", "_slice"]).select(
        *counts.columns,
        *[(F.col(f"_before_{a}") + F.sum(a).over(within)).alias(f"upto_{a}") for a in amounts],
        *[f"all_{a}" for a in amounts],
    )


def grouped_quantiles(rows: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    """Per group: ``n`` non-NULL values and the array ``quantiles``, linearly interpolated and exact."""
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, keys, value, ["n"])

    def at(rank):
        return F.max(F.when((F.col("upto_n") > rank) & (F.col("upto_n") - F.col("n") <= rank), F.col(value)))

    found = []
    for q in qs:
        h = (F.col("all_n") - 1) * F.lit(float(q))
        low, high = at(F.floor(h)), at(F.ceil(h))
        found.append(low + F.max(h - F.floor(h)) * (high - low))
    return ranked.groupBy(*keys).agg(F.max("all_n").alias("n"), F.array(*found).alias("quantiles"))
