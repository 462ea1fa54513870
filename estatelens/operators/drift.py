"""How far pricing requests have moved from the rows that the price model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.ranks import running_totals
from estatelens.schema import CATEGORICAL_FEATURES, NUMERICAL_FEATURES


def _value_counts(rows: DataFrame, into: str) -> DataFrame:
    """Rows per feature and value; numbers and texts in columns of their own."""
    none = F.lit(None)
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), none.cast("string").alias("text"))
              for c in NUMERICAL_FEATURES]
    values += [F.struct(F.lit(c).alias("feature"), none.cast("double").alias("number"), F.col(c).alias("text"))
               for c in CATEGORICAL_FEATURES]
    return rows.select(F.inline(F.array(*values))).groupBy("feature", "number", "text").agg(F.count(F.lit(1)).alias(into))


def request_drift(requests: DataFrame, learnt: DataFrame) -> DataFrame:
    """Per model feature: share of requests without it, drift from 0 to 1, and share of unknown values.

    Drift is the greatest gap between the two cumulative distributions for
    numbers, and half the summed differences of the values' shares for texts.
    A figure is NULL if a side it needs has no values.
    """
    counts = (
        _value_counts(requests, "asked").unionByName(_value_counts(learnt, "known"), allowMissingColumns=True)
        .groupBy("feature", "number", "text")
        .agg(F.coalesce(F.sum("asked"), F.lit(0)).alias("asked"), F.coalesce(F.sum("known"), F.lit(0)).alias("known"))
    )
    missing = F.col("number").isNull() & F.col("text").isNull()
    totals = counts.groupBy("feature").agg(
        F.try_divide(100.0 * F.sum(F.when(missing, F.col("asked")).otherwise(0)), F.sum("asked")).alias("missing_pct"),
        F.sum(F.when(~missing, F.col("asked"))).alias("all_asked"),
        F.sum(F.when(~missing, F.col("known"))).alias("all_known"),
    )

    def gap(asked: str, known: str):
        return F.abs(F.try_divide(F.col(asked), F.col("all_asked")) - F.try_divide(F.col(known), F.col("all_known")))

    numbers = running_totals(counts.filter("number IS NOT NULL"), ["feature"], "number", ["asked", "known"])
    numbers = numbers.groupBy("feature").agg(F.max(gap("upto_asked", "upto_known")).alias("drift"), F.lit(None).cast("double").alias("unseen_pct"))
    unseen = F.sum(F.when(F.col("known") == 0, F.col("asked")).otherwise(0))
    texts = counts.filter("text IS NOT NULL").join(F.broadcast(totals), "feature").groupBy("feature").agg(
        (F.sum(gap("asked", "known")) / 2).alias("drift"),
        F.when(F.max("all_known") > 0, F.try_divide(100.0 * unseen, F.max("all_asked"))).alias("unseen_pct"))
    features = requests.sparkSession.createDataFrame([(c,) for c in NUMERICAL_FEATURES + CATEGORICAL_FEATURES], "feature STRING")
    return features.join(totals, "feature", "left").join(numbers.unionByName(texts), "feature", "left").select(
        "feature", "missing_pct", "drift", "unseen_pct")
