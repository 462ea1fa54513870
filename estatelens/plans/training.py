"""Model-ready rows, the stored training table, and the training entry point.

``prepare_model_rows`` runs the feature steps in their required order and
returns complete rows with the split flag and CV fold. The training table
stores them once, with the label and the encoded feature arrays, so every
model, tuning and diagnostic job starts from the same rows without
re-parsing raw text. Writing it also cuts the lineage of the feature plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import features as fe
from estatelens.operators.filters import modelling_dataset
from estatelens.operators.models import (
    ModelResult,
    best_model,
    comparison_frame,
    evaluate_model,
    feature_importance,
    format_params,
    grid_search,
    fit_model,
    holdout_metrics,
    residuals,
)
from estatelens.plans.profile import stage_counts
from estatelens.schema import CATEGORICAL_FEATURES, MODEL_ORDER, NUMERICAL_FEATURES
from estatelens.sources.models import metadata_frame, save_model, write_metadata
from estatelens.sources.tables import read_table, write_table


@dataclass
class ModelRows:
    """Complete model rows with split and fold, and the statistics that made them."""

    rows: DataFrame
    bounds: tuple[float | None, float | None]
    luxury_threshold: float | None


def prepare_model_rows(clean: DataFrame, seed: int = fe.SPLIT_SEED, leak_free: bool = False,
                       keep: tuple[str, ...] = ()) -> ModelRows:
    """Modelling dataset -> trim -> bucket and luxury flag -> complete cases -> split.

    Nothing stands between the filters and the scan, so the price and area
    bounds are pushed into it. With ``leak_free`` the luxury flag is left out
    (it is derived from the price) and the trim bounds are fitted on the
    training side of the split only.
    """
    modelling = modelling_dataset(clean, keep=keep)
    if leak_free:
        fit_side = modelling.filter(~fe.split_flag(seed))
        bounds = fe.price_per_sqft_bounds(fit_side)
    else:
        bounds = fe.price_per_sqft_bounds(modelling)
    trimmed = fe.percentile_trim(modelling, bounds)
    bucketed = fe.with_bedroom_bucket(trimmed)
    if leak_free:
        thr = None
        featured = bucketed.withColumn("is_luxury", F.lit(0).cast("int"))
    else:
        thr = fe.luxury_threshold(trimmed)
        featured = fe.with_luxury_flag(bucketed, thr)
    complete = fe.complete_cases(featured, keep)
    return ModelRows(fe.train_test_split(complete, seed), bounds, thr)


def build_training_table(spark: SparkSession, raw: DataFrame, clean: DataFrame, out_dir: str,
                         seed: int = fe.SPLIT_SEED, leak_free: bool = False) -> None:
    """Write the model-ready table, its feature names and the stage row counts.

    The scaling and category slots of the stored feature arrays are fitted on the
    training rows; model jobs refit their own inside each CV fold.
    """
    prepared = prepare_model_rows(clean, seed, leak_free)
    numeric = NUMERICAL_FEATURES if not leak_free else NUMERICAL_FEATURES[:3]
    train, _ = split_sides(prepared.rows)
    scaled = fe.PopulationScaler(inputCols=numeric).fit(train).transform(prepared.rows)
    slots = fe.category_slots(train)
    table = fe.feature_arrays(scaled, slots, numeric)
    write_table(table.select(*fe.COMPLETE_COLUMNS, "is_test", "fold", "size", "indices", "values"), f"{out_dir}/training_table")
    write_table(fe.feature_names(slots, numeric), f"{out_dir}/feature_names")
    counts = stage_counts(raw, clean, prepared.bounds)
    write_table(spark.createDataFrame(list(counts.items()), "stage STRING, row_count BIGINT").coalesce(1), f"{out_dir}/stage_counts")


def read_training_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "training table")


def split_sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of a model-ready table."""
    return rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))


@dataclass
class TrainingRun:
    metadata: DataFrame
    comparison: DataFrame
    model_path: str


def train_price_model(spark: SparkSession, rows: DataFrame, out_dir: str, folds: int = 5,
                      tune_grid_points: list[int] | None = None, models: list[str] | None = None,
                      select_by_cv: bool = False, numeric: list[str] | None = None,
                      comparison: DataFrame | None = None) -> TrainingRun:
    """Compare the three regressors, tune the winner, refit, evaluate and save.

    Writes the comparison table, the fitted model (overwriting), its
    metadata file and, for tree models, the feature importances. The winner
    is the model with the greatest test R2, as in the modelling method;
    ``select_by_cv`` picks by the lowest CV error instead. A comparison
    already computed for the same rows can be passed in to skip that step.
    """
    numeric = numeric if numeric is not None else NUMERICAL_FEATURES
    train, test = split_sides(rows)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if comparison is None:
            results: list[ModelResult] = [
                evaluate_model(name, train, test, folds, numeric)
                for name in (models or MODEL_ORDER)
            ]
            comparison = comparison_frame(spark, results)
        write_table(comparison, f"{out_dir}/model_comparison")
        comparison = read_table(spark, f"{out_dir}/model_comparison")
        if select_by_cv:
            winner = comparison.orderBy("cv_rmse_log_mean").first()["model_name"]
        else:
            winner = best_model(comparison).first()["model_name"]
        tuned = grid_search(winner, train, folds, grid_points=tune_grid_points, numeric=numeric)
        model = tuned.model
        metrics = holdout_metrics(model.transform(test)).first()
    finally:
        train.unpersist()
        test.unpersist()
    model_path = f"{out_dir}/model"
    save_model(model, model_path)
    meta = metadata_frame(spark, winner, format_params(tuned.best_params), metrics["r2_log"], metrics["rmse_aed"],
                          metrics["mae_aed"], numeric, CATEGORICAL_FEATURES)
    write_metadata(meta, model_path)
    write_table(residuals(model.transform(test)), f"{out_dir}/residuals")
    importance = feature_importance(model)
    if importance:
        spark.createDataFrame(importance, "rank INT, feature STRING, importance DOUBLE") \
            .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/feature_importance")
    return TrainingRun(meta, comparison, model_path)


def fit_ridge(train: DataFrame, alpha: float = 1.0):
    """Ridge pipeline (preprocessing and regressor) fitted on the training rows."""
    return fit_model("Ridge Regression", train, params={"model__alpha": alpha})
