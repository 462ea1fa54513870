"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.workspace import shared_root

#: A word is a run of characters other than ASCII white space, as in ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage: later steps read files that outlive any executor,
    and what was computed once (row numbers, hashes) stays the same.
    """
    path = f"{shared_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: str = "text"):
    """Number of words of a text column as long; NULL texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def in_fold(doc_id: str, folds: int, fold: int):
    """Whether crc32 of the id's decimal text falls in one fold; NULL ids count as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == fold


def running_total(df: DataFrame, group: str, order: str, amount: str, into: str, slices: int = 1024) -> DataFrame:
    """Add the sum of ``amount`` over the earlier rows of the same group, in the order of a hash.

    ``order`` is a uniformly spread 64-bit hash. Each group is cut into slices
    of that hash, every slice is summed by itself and shifted by the total of
    the slices before it, so that no task holds a whole group.
    """
    part = F.shiftrightunsigned(F.col(order), 44) % (1 << 20)
    df = df.withColumn("_slice", (part / ((1 << 20) // slices)).cast("int"))
    totals = df.groupBy(group, "_slice").agg(F.sum(amount).alias("_in_slice"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col(group).alias("_group"),
        F.col("_slice").alias("_of"),
        F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0)).alias("_shift"),
    )
    within = Window.partitionBy(group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of")))
        .withColumn(into, F.col("_within") + F.col("_shift"))
        .drop("_slice", "_within", "_group", "_of", "_shift")
    )
