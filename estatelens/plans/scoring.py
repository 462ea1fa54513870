"""Scoring runs: a table of pricing requests priced with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import scoring
from estatelens.operators.filters import MAX_PRICE, MIN_PRICE
from estatelens.operators.models import holdout_metrics
from estatelens.operators.versions import with_listing_as_of
from estatelens.sources.models import load_model
from estatelens.sources.tables import read_table, write_table

SCORED_COLUMNS = ["request_id", "bedroom_bucket", "is_luxury", "in_range", "predicted_price_aed", "mae_aed",
                  "low_aed", "high_aed", "price_per_sqft", "model_id"]


class NoSavedModel(RuntimeError):
    """Raised when a scoring run finds no saved model to load."""


def load_saved_model(spark: SparkSession, model_path: str):
    """Load the saved price model, or stop with a message saying none was saved."""
    model = load_model(spark, model_path)
    if model is None:
        raise NoSavedModel(f"no saved price model at {model_path}; train and save one before scoring")
    return model


def score_request_table(spark: SparkSession, requests: DataFrame, model_path: str, registry: DataFrame,
                        out_path: str, model_id: int | None = None) -> DataFrame:
    """Price every request with the saved model, attach the error band, write and return the table.

    The band's MAE comes from the registry row of ``model_id`` (default:
    the most recently trained model).
    """
    model = load_saved_model(spark, model_path)
    reg = scoring.pick_registry_row(registry, model_id)
    scored = scoring.with_implied_price_per_sqft(
        scoring.with_price_band(scoring.predict_price(scoring.request_features(requests), model),
                                reg["model_id"], reg["test_mae_aed"]),
        name="price_per_sqft")
    write_table(scored.select(SCORED_COLUMNS), out_path)
    return read_table(spark, out_path)


def evaluate_on_sales(spark: SparkSession, sales: DataFrame, clean: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Compare registered sale prices with the asking price before the sale and with the model's price.

    Sales outside the modelling price range are transfers or errors and are
    left out. Writes the compared sales and, beside them, the model's errors
    over all sales that it can price.
    """
    model = load_saved_model(spark, model_path)
    real = sales.filter((F.col("sold_price") > MIN_PRICE) & (F.col("sold_price") < MAX_PRICE))
    listed = with_listing_as_of(real.select("sale_id", "listing_id", "sold_at", "sold_price"), clean, "sold_at")
    features = scoring.request_features(listed, key="sale_id", keep=("listing_id", "sold_at", "sold_price", "price"))
    write_table(scoring.predict_price(features, model).select(
        "sale_id", "listing_id", "sold_at", "sold_price", F.col("price").alias("asking_price"),
        (F.col("sold_price") - F.col("price")).alias("asking_gap_aed"), "predicted_price_aed",
        (F.col("sold_price") - F.col("predicted_price_aed")).alias("residual_aed")), f"{out_dir}/sales")
    compared = read_table(spark, f"{out_dir}/sales")
    priced = compared.filter("predicted_price_aed IS NOT NULL").select(
        F.log1p("sold_price").alias("sold"), F.log1p("predicted_price_aed").alias("predicted"))
    write_table(holdout_metrics(priced, "sold", "predicted").withColumnRenamed("n_test", "sales"), f"{out_dir}/errors")
    return compared
