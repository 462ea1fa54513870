"""Pricing whole tables of requests (or listings) with a saved model.

The saved model adds its terms to each row and looks up the address's in its
table of coefficients, a join that Spark broadcasts while the table is small.
The one registry row that supplies the error band is
a fixed-size lookup turned into literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numeric import request_bedroom_bucket, safe_ratio
from estatelens.operators.ridge import RidgeModel
from estatelens.operators.trees import TreeModels
from estatelens.schema import CATEGORICAL_FEATURES, FORM_AREA_SQFT, FORM_BATHROOMS, FORM_BEDROOMS, NUMERICAL_FEATURES

FEATURES = NUMERICAL_FEATURES + CATEGORICAL_FEATURES


def request_features(requests: DataFrame, key: str = "request_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """The model's eight inputs for each request, and whether it is within the form's limits.

    ``is_luxury`` defaults to 0; the bedroom bucket is the label at
    min(bedrooms, 5), NULL for NULL or negative counts. Text is passed
    through unchanged. Out-of-range requests are kept, flagged by
    ``in_range``.
    """
    in_range = (
        F.col("bedrooms").between(*FORM_BEDROOMS)
        & F.col("bathrooms").between(*FORM_BATHROOMS)
        & F.col("area_sqft").between(*FORM_AREA_SQFT)
    )
    lux = F.coalesce(F.col("is_luxury").cast("int"), F.lit(0)) if "is_luxury" in requests.columns else F.lit(0)
    return requests.select(
        key, *keep,
        F.col("area_sqft").cast("double").alias("area_sqft"),
        F.col("bedrooms").cast("bigint").alias("bedrooms"),
        F.col("bathrooms").cast("bigint").alias("bathrooms"),
        lux.cast("int").alias("is_luxury"),
        "location", "property_type", "furnished",
        request_bedroom_bucket(F.col("bedrooms").cast("bigint")).alias("bedroom_bucket"),
        F.coalesce(in_range, F.lit(False)).alias("in_range"),
    )


def predict_log_price(features: DataFrame, model: RidgeModel | TreeModels) -> DataFrame:
    """Apply the saved pipeline; ``predicted_log_price`` is NULL when any input is missing."""
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(features)
    drop = [c for c in scored.columns if c not in features.columns and c != "prediction"]
    return scored.drop(*drop).withColumn(
        "predicted_log_price", F.when(complete, F.col("prediction")).cast("double")
    ).drop("prediction")


def predict_price(features: DataFrame, model: RidgeModel | TreeModels) -> DataFrame:
    """Add the model's log output and the price in currency, exp(x) - 1 with no bias correction."""
    return predict_log_price(features, model).withColumn(
        "predicted_price_aed", F.expm1(F.col("predicted_log_price")))


def pick_registry_row(registry: DataFrame, model_id: int | None = None):
    """The registry row of ``model_id``, or of the most recently trained model."""
    if model_id is not None:
        return registry.filter(F.col("model_id") == model_id).first()
    return registry.orderBy(F.desc("trained_at"), F.desc("model_id")).first()


def with_price_band(scored: DataFrame, model_id: int | None, mae: float | None) -> DataFrame:
    """Add ``model_id``, ``mae_aed``, ``low_aed`` and ``high_aed`` around the prediction.

    The band is plus or minus the model's test MAE, or 10% of the
    prediction when the MAE is unknown; the low end never goes below zero.
    """
    p = F.col("predicted_price_aed")
    mae_c = F.coalesce(F.lit(mae).cast("double"), p * 0.1)
    return scored.withColumns({
        "model_id": F.lit(model_id).cast("bigint"),
        "mae_aed": mae_c,
        "low_aed": F.when(p.isNotNull(), F.greatest(F.lit(0.0), p - mae_c)),
        "high_aed": F.when(p.isNotNull(), p + mae_c),
    })


def with_implied_price_per_sqft(scored: DataFrame, name: str = "implied_price_per_sqft") -> DataFrame:
    """Predicted price per requested square foot; NULL for a zero or missing area."""
    return scored.withColumn(name, safe_ratio(F.col("predicted_price_aed"), F.col("area_sqft")))


REQUEST_FEATURES_SQL = """
SELECT request_id, area_sqft, bedrooms, bathrooms, CAST(coalesce(is_luxury, 0) AS INTEGER) AS is_luxury,
       location, property_type, furnished,
       CASE WHEN bedrooms >= 0 THEN ['Studio', '1BR', '2BR', '3BR', '4BR', '5BR+'][least(bedrooms, 5) + 1] END
         AS bedroom_bucket,
       coalesce(bedrooms BETWEEN 0 AND 7 AND bathrooms BETWEEN 1 AND 8 AND area_sqft BETWEEN 200 AND 30000, false)
         AS in_range
FROM price_requests
"""
