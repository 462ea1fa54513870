"""One-pass, bounded-memory estimates for very large listing tables.

These answer the same questions as the exact reports with sketches whose
size does not grow with the data: HyperLogLog for distinct counts, a
frequent-items sketch for the busiest locations and a quantile sketch for
percentiles. Each is a partial aggregate merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.numeric import safe_ratio
from estatelens.operators.quantiles import SKETCH_ACCURACY

# Size of the HyperLogLog sketches used for distinct counts: 2^14 buckets,
# a relative standard error of about 0.8%.
HLL_LG_K = 14


def approx_unique_locations(valid: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact row count and sketched distinct locations and property types.

    HyperLogLog sketches (NULLs ignored) merge across tasks in fixed
    memory; the same input always gives the same estimate.
    """
    return valid.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("location", lg_k)).alias("unique_locations_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("property_type", lg_k)).alias("property_types_est"),
    )


def approx_top_locations(valid: DataFrame, top_n: int = 15, max_items: int = 100_000) -> DataFrame:
    """Busiest locations with estimated listing counts from a frequent-items sketch.

    The sketch tracks at most ``max_items`` items per task whatever the
    number of distinct locations; its count error is a small fraction of
    the rows (well under 0.1% at this size). NULL is tracked as a location
    of its own.
    """
    sketch = valid.select(
        F.expr(f"approx_top_k(location, {int(top_n)}, {int(max_items)})").alias("top")
    )
    return (
        sketch.select(F.inline("top"))
        .select(F.col("item").alias("location"), F.col("count").cast("bigint").alias("listings_est"))
        .orderBy(F.desc("listings_est"), F.asc_nulls_first("location"))
        .limit(top_n)
    )


def approx_price_per_sqft_bounds(modelling: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """n and sketched 1st and 99th percentiles of price per sqft (values that occur)."""
    r = safe_ratio(F.col("price"), F.col("area_sqft"))
    vals = modelling.select(r.alias("v")).filter(F.col("v").isNotNull())
    return vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.01, 0.99], accuracy).alias("q"),
    ).select("n", F.col("q")[0].alias("p01_est"), F.col("q")[1].alias("p99_est"))


def approx_luxury_threshold(spark: SparkSession, trimmed: DataFrame, q: float = 0.8,
                            accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Sketched 80th percentile of price per sqft and the share of rows at or above it."""
    vals = trimmed.select(F.col("price_per_sqft").alias("v")).filter(F.col("v").isNotNull())
    row = vals.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", q, accuracy).alias("t")).first()
    n, thr = int(row["n"]), row["t"]
    share = None
    if n > 0:
        share = vals.agg(F.avg((F.col("v") >= F.lit(thr)).cast("double"))).first()[0]
    return spark.createDataFrame([(n, thr, share)], "n BIGINT, threshold_est DOUBLE, luxury_share DOUBLE")
