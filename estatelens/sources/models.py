"""Saving and loading fitted price models and their metadata.

A model is one folder: the equation of a ridge model with its table of
coefficients, or the tables of a forest or of boosted trees. Its metadata is a
one-record JSON table in a folder next to it, ``<model>_meta``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.numeric import round_half_even
from estatelens.operators.features import CategorySlots
from estatelens.operators.ridge import NumericTerm, RidgeModel
from estatelens.operators.trees import TreeModels
from estatelens.schema import METADATA_SCHEMA
from estatelens.workspace import path_exists


def save_model(model: RidgeModel | TreeModels, path: str) -> None:
    """Save the fitted unit, replacing any model already in the folder."""
    if isinstance(model, TreeModels):
        _save_trees(model, path)
    else:
        _save_ridge(model, path)


def load_model(spark: SparkSession, path: str) -> RidgeModel | TreeModels | None:
    """Load a saved model; a folder without one gives None rather than an error."""
    if path_exists(spark, f"{path}/ensemble"):
        return _load_trees(spark, path)
    if path_exists(spark, f"{path}/equation"):
        return _load_ridge(spark, path)
    return None


EQUATION = ("categorical array<string>, intercept double, wide string, "
            "numeric array<struct<feature: string, mean: double, deviation: double, coefficient: double>>, "
            "narrow map<string, map<string, double>>")


def _save_ridge(model: RidgeModel, path: str) -> None:
    model.effects.write.mode("overwrite").parquet(f"{path}/effects")
    numeric = [(t.feature, t.mean, t.deviation, t.coefficient) for t in model.numeric]
    row = (model.categorical, model.intercept, model.wide, numeric, model.narrow)
    model.effects.sparkSession.createDataFrame([row], EQUATION).coalesce(1).write.mode("overwrite").parquet(f"{path}/equation")


def _load_ridge(spark: SparkSession, path: str) -> RidgeModel:
    row = spark.read.schema(EQUATION).parquet(f"{path}/equation").first()
    return RidgeModel(row["categorical"], row["intercept"], [NumericTerm(*t) for t in row["numeric"]], row["narrow"], row["wide"],
                      spark.read.schema("category string, coefficient double").parquet(f"{path}/effects"))


def _save_trees(model: TreeModels, path: str) -> None:
    spark = model.subtrees.sparkSession
    for name, table in {"categories": model.slots.table, "subtrees": model.subtrees,
                        **{f"splits-{i}": splits for i, splits in enumerate(model.levels)}}.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")
    row = (model.numeric, list(model.slots.counts), list(model.slots.counts.values()), model.start, model.trees, model.forest, len(model.levels))
    spark.createDataFrame([row], "numeric array<string>, categorical array<string>, counts array<int>, start array<double>, "
                                 "trees int, forest boolean, levels int").coalesce(1).write.mode("overwrite").json(f"{path}/ensemble")


def _load_trees(spark: SparkSession, path: str) -> TreeModels:
    row = spark.read.json(f"{path}/ensemble").first()
    slots = CategorySlots(spark.read.parquet(f"{path}/categories"), dict(zip(row["categorical"], row["counts"])))
    levels = [spark.read.parquet(f"{path}/splits-{i}") for i in range(row["levels"])]
    return TreeModels(row["numeric"], slots, row["start"], row["trees"], row["forest"], levels, spark.read.parquet(f"{path}/subtrees"))


def metadata_path(model_path: str) -> str:
    return f"{model_path.rstrip('/')}_meta"


def metadata_frame(spark: SparkSession, model_name: str, best_params: str, r2: float | None,
                   rmse: float | None, mae: float | None, numerical: list[str],
                   categorical: list[str]) -> DataFrame:
    """The metadata record: R2 to 4 decimals, errors to whole AED, halves to even."""
    raw = spark.createDataFrame(
        [(model_name, best_params, r2, rmse, mae, list(numerical), list(categorical))], METADATA_SCHEMA)
    return raw.select(
        "model_name", "best_params",
        round_half_even(F.col("test_r2"), 4).alias("test_r2"),
        round_half_even(F.col("test_rmse_aed"), 0).alias("test_rmse_aed"),
        round_half_even(F.col("test_mae_aed"), 0).alias("test_mae_aed"),
        "numerical_features", "categorical_features",
    )


def write_metadata(meta: DataFrame, model_path: str) -> None:
    """Write the metadata record as JSON next to the model, replacing the old one."""
    meta.coalesce(1).write.mode("overwrite").json(metadata_path(model_path))


def read_metadata(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the metadata record; an absent file gives an empty table, not an error."""
    path = metadata_path(model_path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], METADATA_SCHEMA)
    return spark.read.schema(METADATA_SCHEMA).json(path)
