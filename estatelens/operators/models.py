"""Price regressors, cross-validation, tuning and diagnostics.

Ridge models of all folds and penalties come from one reading of the training
rows (:mod:`estatelens.operators.ridge`); scaling and category lists are those of
each fold's own training rows. Forests and boosted trees read category codes
(:mod:`estatelens.operators.trees`), and the models of all folds grow together.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.features import feature_names
from estatelens.operators.ranks import numbered
from estatelens.operators.ridge import RidgeModel, ridge_totals
from estatelens.operators.trees import TreeModels, TreeSetting, grow_boosted, grow_forests
from estatelens.schema import CATEGORICAL_FEATURES, LABEL, MODEL_ORDER, NUMERICAL_FEATURES

SEED = 42
RIDGE, FOREST, BOOSTING = MODEL_ORDER
#: The grid that each model is tuned over.
GRIDS = {
    RIDGE: {"model__alpha": (0.01, 0.1, 1.0, 10.0, 100.0)},
    FOREST: {"model__max_depth": (None, 10, 20), "model__min_samples_leaf": (1, 2, 5), "model__n_estimators": (100, 200, 300)},
    BOOSTING: {"model__learning_rate": (0.05, 0.1, 0.2), "model__max_depth": (3, 4, 5), "model__n_estimators": (100, 200, 300),
               "model__subsample": (0.8, 1.0)},
}
#: What each model is compared with, before tuning.
SETTINGS = {
    RIDGE: {"model__alpha": 1.0},
    FOREST: {"model__max_depth": None, "model__min_samples_leaf": 1, "model__n_estimators": 100},
    BOOSTING: {"model__learning_rate": 0.1, "model__max_depth": 3, "model__n_estimators": 200, "model__subsample": 1.0},
}


def grow_trees(name: str, params: dict, train: DataFrame, held_out: list[int | None], numeric: list[str] | None = None) -> TreeModels:
    """Grow a forest or boosted trees with the given parameters, one model for each fold to leave out (None: none)."""
    if name == FOREST:
        settings = [TreeSetting(k, params["model__min_samples_leaf"], params["model__max_depth"]) for k in held_out]
        return grow_forests(train, settings, params["model__n_estimators"], SEED, numeric)
    return grow_boosted(train, [TreeSetting(k) for k in held_out], params["model__n_estimators"], params["model__learning_rate"],
                        params["model__max_depth"], params["model__subsample"], SEED, numeric)


def fit_model(name: str, train: DataFrame, numeric: list[str] | None = None, params: dict | None = None):
    """Fit one of the compared models on all given rows; its ``transform`` adds ``prediction``."""
    if name not in MODEL_ORDER:
        raise ValueError(f"unknown model {name!r}")
    params = params or SETTINGS[name]
    if name == RIDGE:
        return ridge_totals(train, 1, numeric).model(params["model__alpha"])
    return grow_trees(name, params, train, [None], numeric)


# -- evaluation ------------------------------------------------------------------

def r2(y: Column, p: Column) -> Column:
    """Share of the label's variance that predictions explain; NULL when the labels are constant."""
    return F.lit(1.0) - F.try_divide(F.sum((y - p) * (y - p)), F.var_pop(y) * F.count(F.lit(1)))


def holdout_metrics(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Test RMSE and MAE in currency (after exp(x) - 1) and R2 in log space.

    One aggregation over the scored test rows; R2 is NULL when the test
    labels are constant.
    """
    y, p = F.col(label), F.col(prediction)
    err = F.expm1(y) - F.expm1(p)
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse_aed"),
        F.avg(F.abs(err)).alias("mae_aed"),
        r2(y, p).alias("r2_log"),
    )


def tree_fold_errors(models: TreeModels, train: DataFrame, trees: int | None = None, depth: int | None = None) -> list[float]:
    """Per-fold mean squared log error, each row predicted by the model of its own ``fold``."""
    scored = models.transform(train, F.col("fold"), trees, depth)
    errors = scored.groupBy("fold").agg(F.avg((F.col("prediction") - F.col(LABEL)) ** 2).alias("mse"))
    return [r["mse"] for r in errors.orderBy("fold").collect()]


@dataclass
class ModelResult:
    """One compared model: CV errors on training rows and test-set quality."""

    name: str
    cv_rmse_log: list[float]
    model: RidgeModel | TreeModels
    metrics: dict = field(default_factory=dict)

    @property
    def cv_mean(self) -> float:
        return float(np.mean(self.cv_rmse_log))

    @property
    def cv_std(self) -> float:
        return float(np.std(self.cv_rmse_log))


def evaluate_model(name: str, train: DataFrame, test: DataFrame, folds: int = 5, numeric: list[str] | None = None,
                   fitted: RidgeModel | TreeModels | None = None) -> ModelResult:
    """Cross-validate on training rows, fit on all of them, score the test rows.

    ``fitted`` is a model already fitted on all the training rows with the
    same settings, to reuse instead of fitting again.
    """
    if name == RIDGE:
        totals, alpha = ridge_totals(train, folds, numeric), SETTINGS[RIDGE]["model__alpha"]
        cv = np.sqrt(totals.errors([alpha])[:, 0]).tolist() if folds > 1 else []
        fitted = fitted if fitted is not None else totals.model(alpha)
    else:
        cv = np.sqrt(tree_fold_errors(grow_trees(name, SETTINGS[name], train, list(range(folds)), numeric), train)).tolist()
    model = fitted if fitted is not None else fit_model(name, train, numeric)
    metrics = holdout_metrics(model.transform(test)).first().asDict()
    return ModelResult(name, cv, model, metrics)


def comparison_frame(spark, results: list[ModelResult]) -> DataFrame:
    """One row per model in comparison order: CV log RMSE mean and spread, test metrics."""
    rows = [(r.name, r.cv_mean if r.cv_rmse_log else None, r.cv_std if r.cv_rmse_log else None,
             r.metrics.get("rmse_aed"), r.metrics.get("mae_aed"), r.metrics.get("r2_log")) for r in results]
    return spark.createDataFrame(
        rows, "model_name STRING, cv_rmse_log_mean DOUBLE, cv_rmse_log_std DOUBLE, test_rmse_aed DOUBLE, "
              "test_mae_aed DOUBLE, test_r2 DOUBLE")


def best_model(comparison: DataFrame) -> DataFrame:
    """The model with the greatest test R2; the earlier model wins a tie, NULL never wins."""
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model_name"))
    return (
        comparison.filter(F.col("test_r2").isNotNull())
        .orderBy(F.desc("test_r2"), order)
        .limit(1)
        .select("model_name", "test_r2")
    )


# -- tuning --------------------------------------------------------------------------

def parameter_grid(name: str) -> list[dict]:
    """Every point of a model's search grid."""
    return [dict(zip(GRIDS[name], values)) for values in product(*GRIDS[name].values())]


def format_params(params: dict) -> str:
    """Parameters as the method's text form, e.g. "{'model__alpha': 1.0}"."""
    return "{" + ", ".join(f"'{k}': {v!r}" for k, v in params.items()) + "}"


@dataclass
class GridResult:
    name: str
    best_params: dict
    best_index: int
    cv_mse: list[float]
    model: RidgeModel | TreeModels

    @property
    def best_cv_rmse(self) -> float:
        return float(np.sqrt(self.cv_mse[self.best_index]))


def _tree_grid_errors(name: str, points: list[dict], train: DataFrame, folds: int, numeric: list[str] | None) -> list[float]:
    """Mean CV error of each grid point.

    Points that differ only in how many trees count share their trees, and in
    a forest so do points that differ in depth: a shallower tree is the top of
    the deep one. The largest is grown once and read in part.
    """
    read_in_part = {"model__n_estimators"} | ({"model__max_depth"} if name == FOREST else set())
    errors: dict[int, float] = {}
    groups: dict[tuple, list[int]] = {}
    for i, point in enumerate(points):
        groups.setdefault(tuple(v for k, v in point.items() if k not in read_in_part), []).append(i)
    for members in groups.values():
        largest = dict(points[members[0]]) | {"model__n_estimators": max(points[i]["model__n_estimators"] for i in members)}
        if name == FOREST:
            largest["model__max_depth"] = None
        grown = grow_trees(name, largest, train, list(range(folds)), numeric)
        for i in members:
            depth = points[i]["model__max_depth"] if name == FOREST else None
            errors[i] = float(np.mean(tree_fold_errors(grown, train, points[i]["model__n_estimators"], depth)))
    return [errors[i] for i in range(len(points))]


def grid_search(name: str, train: DataFrame, folds: int = 5, grid_points: list[int] | None = None,
                numeric: list[str] | None = None) -> GridResult:
    """Five-fold search of a model's grid by lowest mean log MSE, refit on all training rows.

    ``grid_points`` selects a subset of the grid by index (all by default).
    """
    points = parameter_grid(name)
    if grid_points is not None:
        points = [points[i] for i in grid_points]
    if name == RIDGE:
        totals, alphas = ridge_totals(train, folds, numeric), [p["model__alpha"] for p in points]
        errors = np.nanmean(totals.errors(alphas), axis=0).tolist()
        best = int(np.argmin(errors))
        return GridResult(name, points[best], best, errors, totals.model(alphas[best]))
    errors = _tree_grid_errors(name, points, train, folds, numeric)
    best = int(np.argmin(errors))
    return GridResult(name, points[best], best, errors, fit_model(name, train, numeric, points[best]))


# -- diagnostics ---------------------------------------------------------------------

def residuals(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Per test row: actual and predicted price in currency and their difference.

    ``axis_max_aed`` (the largest actual or predicted price over all rows)
    comes from one aggregate joined back as a single broadcast row.
    """
    scored = predictions.select(
        "listing_id",
        F.expm1(F.col(label)).alias("actual_aed"),
        F.expm1(F.col(prediction)).alias("predicted_aed"),
    ).withColumn("residual_aed", F.col("actual_aed") - F.col("predicted_aed"))
    top = scored.agg(F.max(F.greatest("actual_aed", "predicted_aed")).alias("axis_max_aed"))
    return scored.crossJoin(F.broadcast(top))


def feature_importance(model: RidgeModel | TreeModels, top: int = 20) -> list[tuple[int, str, float]]:
    """Top encoded features by their share of the error that splits on them removed; none for a linear model."""
    if not isinstance(model, TreeModels):
        return []
    named = model.importances().join(feature_names(model.slots, model.numeric), "position")
    rows = named.orderBy(F.desc("importance"), "position").limit(top).collect()
    return [(rank + 1, r["feature"], r["importance"]) for rank, r in enumerate(rows)]


def permutation_importance(model: RidgeModel | TreeModels, test: DataFrame, repeats: int = 5, seed: int = SEED) -> DataFrame:
    """How much test R2 a model loses when one feature's values are dealt out anew among the test rows.

    Works for every model. Each repeat numbers the rows in a random order; row i
    then takes the values of the i-th row of that order, one feature at a time.
    Random orders are hashes of the rows, so the same rows and seed give the same result.
    """
    features = [*NUMERICAL_FEATURES, *CATEGORICAL_FEATURES]
    rows = test.select("listing_id", *features, LABEL)

    def shuffled(repeat: int) -> DataFrame:
        return numbered(rows.withColumn("_order", F.xxhash64(F.lit(seed), F.lit(repeat), *rows.columns)), "_order")

    own = shuffled(0).drop("_order")
    variants = []
    for repeat in range(1, repeats + 1):
        dealt = shuffled(repeat).select("number", F.struct(*features).alias("dealt"))
        options = [F.struct(F.lit(f).alias("feature"), *[(F.col("dealt")[c] if c == f else F.col(c)).alias(c) for c in features])
                   for f in features]
        variants.append(own.join(dealt, "number").select(F.lit(repeat).alias("repeat"), LABEL, F.inline(F.array(*options))))
    every = variants[0]
    for more in variants[1:]:
        every = every.unionByName(more)

    base = model.transform(rows).agg(r2(F.col(LABEL), F.col("prediction"))).first()[0]
    lost = F.lit(base).cast("double") - F.col("r2")
    scores = model.transform(every).groupBy("feature", "repeat").agg(r2(F.col(LABEL), F.col("prediction")).alias("r2"))
    return scores.groupBy("feature").agg(
        F.lit(base).cast("double").alias("base_r2"), F.avg(lost).alias("importance_mean"), F.stddev_pop(lost).alias("importance_std"))
