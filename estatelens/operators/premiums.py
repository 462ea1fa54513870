"""What each value of a feature does to the price of otherwise equal homes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.ridge import category_sums, ridge_totals
from estatelens.schema import CATEGORICAL_FEATURES, LABEL

FEATURES = [*CATEGORICAL_FEATURES, "month"]
# Directions of the equations that carry less than this part of the strongest one are undetermined.
UNDETERMINED = 1e-10
PREMIUMS = "feature string, value string, versions long, price_ratio double"


def like_for_like_premiums(versions: DataFrame) -> DataFrame:
    """One row per feature and value: its rows, and its price per sqft relative to the feature's most frequent value.

    ``versions`` are complete model rows with ``scraped_at``; repeated deliveries
    of a version count once. The log of the price per sqft is a sum of one effect
    per value, fitted by least squares. A ratio is NULL where the rows leave it open, as
    for a location whose homes share nothing with the others.
    """
    once = versions.groupBy("listing_id", "scraped_at").agg(F.first(F.struct(LABEL, "area_sqft", *CATEGORICAL_FEATURES)).alias("home"))
    ratio = F.log(F.expm1(f"home.{LABEL}") / F.col("home.area_sqft"))
    rows = once.select(*[f"home.{c}" for c in CATEGORICAL_FEATURES], F.date_format("scraped_at", "yyyy-MM").alias("month"), ratio.alias(LABEL))
    totals = ridge_totals(rows, 1, [], FEATURES)
    spark = versions.sparkSession
    if not totals.fold_sizes[0]:
        return spark.createDataFrame([], PREMIUMS)

    equations = totals.remaining_equations()
    left, right = equations[:-1, :-1], equations[:-1, -1]
    sizes, directions = np.linalg.eigh(left)
    strong = sizes > UNDETERMINED * max(sizes.max(), 1.0)
    open_ = directions[:, ~strong]
    weights = directions[:, strong] @ ((directions[:, strong].T @ right) / sizes[strong])

    def ratios(effects: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """exp(effect), NaN where the effect changes along a direction that the rows leave open."""
        return np.where(np.abs(shares @ open_).max(axis=1, initial=0) < 1e-6, np.exp(effects), np.nan)

    found = []
    counts = np.diag(totals.products[0])
    for feature in (f for f in FEATURES if f != totals.wide):
        own = [(i + 1, value) for i, (f, value) in enumerate(totals.indicators) if f == feature]
        if own:
            base = max(own, key=lambda item: counts[item[0]])[0]  # the first of equals, as values are sorted
            at = [i for i, _ in own]
            unit = np.eye(len(weights))
            values = ratios(weights[at] - weights[base], unit[at] - unit[base])
            found += [(feature, v, int(round(counts[i])), None if np.isnan(r) else float(r)) for (i, v), r in zip(own, values)]

    width = totals.products.shape[1]
    base = totals.by_category.orderBy(F.desc(F.col("sums")[0]["columns"][0]), "category").limit(1).toArrow().to_batches()
    base = category_sums(base[0], 1, width)[0, 0]

    def wide_ratios(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = category_sums(batch, 1, width)[:, 0]
            means = sums / sums[:, :1] - base / base[0]
            values = ratios(means[:, -1] - means[:, :-1] @ weights, means[:, :-1])
            yield pa.RecordBatch.from_arrays([batch.column("category"), pa.array(np.rint(sums[:, 0]).astype("int64")),
                                              pa.array(values, mask=np.isnan(values))], ["value", "versions", "price_ratio"])

    wide = totals.by_category.mapInArrow(wide_ratios, "value string, versions long, price_ratio double")
    return wide.select(F.lit(totals.wide).alias("feature"), "*").unionByName(spark.createDataFrame(found, PREMIUMS))
