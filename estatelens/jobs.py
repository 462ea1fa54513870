"""Runnable jobs over a folder of delivered tables.

Each function takes a SparkSession and the folder that holds the delivered
Parquet tables (``raw_listings``, ``feed_listings``, ``price_requests``,
``model_registry``) and returns a DataFrame. Jobs that publish tables,
models or stream state write them under the session's shared checkpoint
folder (see :mod:`estatelens.workspace`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions import cleaning
from estatelens.operators import (
    approx,
    comparables,
    drift,
    durations,
    features,
    filters,
    models,
    premiums,
    profiling,
    quality,
    reports,
    ridge,
    scoring,
    versions,
)
from estatelens.plans import profile as profile_plan
from estatelens.plans import releases as release_plan
from estatelens.plans import reports as report_plan
from estatelens.plans import sources as sources_plan
from estatelens.plans import scoring as scoring_plan
from estatelens.plans import training
from estatelens.schema import (
    CATEGORICAL_FEATURES,
    CLEAN_COLUMNS,
    FEED_HEADER_MAP,
    LISTING_COLUMNS,
    MODEL_ORDER,
    NUMERICAL_FEATURES,
    RAW_HEADER_MAP,
)
from estatelens.sources import listings as listing_sources
from estatelens.sources import models as model_io
from estatelens.sources.listings import clean_listings, load_raw_listings
from estatelens.sources.tables import read_source_table, read_table, write_table
from estatelens.workspace import build_once, folder_state, job_dir, path_exists, published_dir

log = logging.getLogger("estatelens")


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered raw listing snapshots, missing-value tokens as NULL."""
    return load_raw_listings(spark, f"{tables_dir.rstrip('/')}/raw_listings.parquet")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean listings table (typed, one row per raw row).

    Raw text is parsed once per session and source folder into a typed
    Parquet table; every report, profile and model job then reads that
    table, with its filters and columns pushed into the scan.
    """
    return _clean_table(spark, tables_dir).select(CLEAN_COLUMNS)


def _clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, ingest_clean_table(spark, tables_dir), "clean listings table")


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.valid_listings(clean(spark, tables_dir))


def modelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.modelling_dataset(clean(spark, tables_dir))


# -- market reports -----------------------------------------------------------

def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.market_overview(valid(spark, tables_dir))


def price_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_by_location(valid(spark, tables_dir), top_n=15)


def price_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_by_type(valid(spark, tables_dir))


def price_by_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_by_bedrooms(clean(spark, tables_dir))


def furnished_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.furnished_premium(clean(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_outliers(valid(spark, tables_dir))


def top_locations_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_locations_by_price(valid(spark, tables_dir), top_n=20)


def category_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_domains(valid(spark, tables_dir), top_locations=50)


# -- profiling -----------------------------------------------------------------

def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_values(modelling(spark, tables_dir))


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histogram(modelling(spark, tables_dir), "price")


def log_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histogram(modelling(spark, tables_dir), F.log1p(F.col("price")))


def price_skewness(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = modelling(spark, tables_dir)
    return profiling.skewness_stats(m, {"price": F.col("price"), "log_price": F.log1p(F.col("price"))})


def area_price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.area_price_correlation(modelling(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.correlation_matrix(modelling(spark, tables_dir))


def price_per_sqft_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.price_per_sqft_bounds(spark, modelling(spark, tables_dir))


def outlier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.outlier_share(spark, modelling(spark, tables_dir))


def seeded_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = modelling(spark, tables_dir).select("listing_id", "area_sqft", "price")
    return profiling.seeded_sample(m, size=5000, seed=42).withColumn("log_price", F.log1p("price"))


# -- cleaning and projections ---------------------------------------------------

def _delivered_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_listings exactly as delivered (text untouched)."""
    return read_source_table(spark, tables_dir, "raw_listings")


def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_sources.standardize_columns(_delivered_raw(spark, tables_dir), RAW_HEADER_MAP, ("listing_id",))


def _cleaned_column(spark: SparkSession, tables_dir: str, raw_col: str, raw_name: str, out: str, fn) -> DataFrame:
    raw = _delivered_raw(spark, tables_dir)
    return raw.select("listing_id", F.col(raw_col).alias(raw_name), fn(F.col(raw_col)).alias(out))


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned_column(spark, tables_dir, "price", "price_raw", "price", cleaning.clean_price)


def clean_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned_column(spark, tables_dir, "size_sqft", "area_raw", "area_sqft", cleaning.clean_area)


def clean_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned_column(spark, tables_dir, "bedroom", "bedroom_raw", "bedrooms", cleaning.clean_bedrooms)


def clean_bathrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned_column(spark, tables_dir, "bathroom", "bathroom_raw", "bathrooms", cleaning.clean_bathrooms)


def valid_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid(spark, tables_dir).select(LISTING_COLUMNS)


def for_sale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.for_sale_listings(clean(spark, tables_dir)).select(LISTING_COLUMNS)


def modelling_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling(spark, tables_dir)


def quarantine_bad_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table and the clean table; return the quarantined rows."""
    out = job_dir(spark, tables_dir, "quarantine")
    raw = _delivered_raw(spark, tables_dir)
    write_table(quality.quarantine_bad_listings(raw), f"{out}/quarantined_listings")
    ingest_clean_table(spark, tables_dir)
    return read_table(spark, f"{out}/quarantined_listings")


def duplicate_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_delivery_check(_delivered_raw(spark, tables_dir))


# -- features ------------------------------------------------------------------------

def log_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.with_log_price(modelling(spark, tables_dir)).select("listing_id", "price", "log_price")


def price_per_sqft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.with_price_per_sqft(modelling(spark, tables_dir)).select(
        "listing_id", "price", "area_sqft", "price_per_sqft")


def percentile_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.percentile_trim(modelling(spark, tables_dir))


def bedroom_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.with_bedroom_bucket(percentile_trim(spark, tables_dir)).select(
        "listing_id", "bedrooms", "bedroom_bucket")


def luxury_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.with_luxury_flag(percentile_trim(spark, tables_dir)).select(
        "listing_id", "price_per_sqft", "luxury_threshold", "is_luxury")


def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.prepare_model_rows(clean(spark, tables_dir)).rows


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_rows(spark, tables_dir).select(features.COMPLETE_COLUMNS)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_rows(spark, tables_dir).select("listing_id", "is_test")


def _training_dir(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the model-ready table of the delivered files, built on first use."""
    state = folder_state(spark, f"{tables_dir.rstrip('/')}/raw_listings.parquet")
    return build_once(spark, job_dir(spark, tables_dir, "training", state),
                      lambda tmp: training.build_training_table(spark, _delivered_raw(spark, tables_dir), clean(spark, tables_dir), tmp),
                      marker="stage_counts/_SUCCESS")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored model-ready table of this session."""
    return training.read_training_rows(spark, f"{_training_dir(spark, tables_dir)}/training_table")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    train, _ = training.split_sides(rows)
    return features.PopulationScaler().fit(train).transform(rows).select(
        "listing_id", "is_test", "area_sqft_z", "bedrooms_z", "bathrooms_z", "is_luxury_z")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    train, _ = training.split_sides(rows)
    return features.slots_by_feature(rows, features.category_slots(train), ["listing_id", "is_test"])


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's sparse model input, with all feature names beside it.

    The names are one row that grows with the distinct addresses; to read them
    for a large market, use the ``feature_names`` table that is stored with
    the training table.
    """
    rows = training_rows(spark, tables_dir)
    names = read_table(spark, f"{_training_dir(spark, tables_dir)}/feature_names").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "feature"))), lambda x: x["feature"])
        .alias("feature_names"))
    return rows.select("listing_id", "is_test", "size", "indices", "values").crossJoin(names)


def training_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(spark, tables_dir).select("listing_id", "is_test", "log_price", "size", "indices", "values")


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts at each preparation stage, counted in one pass."""
    return profile_plan.table_profile(spark, _delivered_raw(spark, tables_dir), clean(spark, tables_dir))


# -- models ----------------------------------------------------------------------------

def _sides(spark: SparkSession, tables_dir: str):
    return training.split_sides(training_rows(spark, tables_dir))


def _published(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where models of the files delivered so far are kept for this and later sessions; new files make new models."""
    state = folder_state(spark, f"{tables_dir.rstrip('/')}/raw_listings.parquet")
    return published_dir(spark, tables_dir, "models", state, *parts)


def ridge_model_path(spark: SparkSession, tables_dir: str) -> str:
    """The saved ridge model of the delivered files with its metadata, fitted on the training rows on first use."""
    def fit_and_save(tmp: str) -> None:
        train, test = _sides(spark, tables_dir)
        model = training.fit_ridge(train)
        m = models.holdout_metrics(model.transform(test)).first()
        model_io.save_model(model, f"{tmp}/model")
        model_io.write_metadata(model_io.metadata_frame(
            spark, models.RIDGE, models.format_params(models.SETTINGS[models.RIDGE]), m["r2_log"], m["rmse_aed"], m["mae_aed"],
            NUMERICAL_FEATURES, CATEGORICAL_FEATURES), f"{tmp}/model")

    path = _published(spark, tables_dir, "ridge_equation")
    return f"{build_once(spark, path, fit_and_save, marker='model_meta/_SUCCESS')}/model"


def ridge_model(spark: SparkSession, tables_dir: str):
    return model_io.load_model(spark, ridge_model_path(spark, tables_dir))


def ridge_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge coefficients; the split used for fitting is written as a table."""
    model = ridge_model(spark, tables_dir)
    write_table(training_rows(spark, tables_dir).select("listing_id", "is_test"), f"{job_dir(spark, tables_dir, 'ridge')}/split")
    return model.terms()


def fitted_model(spark: SparkSession, tables_dir: str, name: str):
    """A compared model fitted on all training rows, saved once for each delivery and reused."""
    if name == models.RIDGE:
        return ridge_model(spark, tables_dir)

    def fit_and_save(tmp: str) -> None:
        train, _ = _sides(spark, tables_dir)
        model_io.save_model(models.fit_model(name, train), tmp)

    path = _published(spark, tables_dir, "fitted", name.lower().replace(" ", "_"))
    return model_io.load_model(spark, build_once(spark, path, fit_and_save, marker="ensemble/_SUCCESS"))


def _test_predictions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    _, test = _sides(spark, tables_dir)
    model = fitted_model(spark, tables_dir, name)
    return model.transform(test).select("listing_id", "log_price", F.col("prediction").alias("predicted_log_price"))


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_predictions(spark, tables_dir, "Random Forest")


def gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_predictions(spark, tables_dir, "Gradient Boosting")


def cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-fold log RMSE of the ridge model, with scaling and categories of the other folds only."""
    train, _ = _sides(spark, tables_dir)
    totals = ridge.ridge_totals(train, features.N_FOLDS)
    errors = totals.errors([models.SETTINGS[models.RIDGE]["model__alpha"]])[:, 0]
    sizes = totals.fold_sizes
    rows = [(models.RIDGE, k, sum(sizes) - n, n, float(e) ** 0.5 if n else None) for k, (n, e) in enumerate(zip(sizes, errors))]
    return spark.createDataFrame(rows, "model_name STRING, fold INT, n_fit BIGINT, n_held_out BIGINT, rmse_log DOUBLE")


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, test = _sides(spark, tables_dir)
    metrics = models.holdout_metrics(ridge_model(spark, tables_dir).transform(test))
    return metrics.select(F.lit("Ridge Regression").alias("model_name"), "n_test", "rmse_aed", "mae_aed", "r2_log")


def _comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build(tmp: str) -> None:
        train, test = _sides(spark, tables_dir)
        results = [models.evaluate_model(n, train, test, features.N_FOLDS, fitted=fitted_model(spark, tables_dir, n))
                   for n in MODEL_ORDER]
        write_table(models.comparison_frame(spark, results), tmp)

    return read_table(spark, build_once(spark, _published(spark, tables_dir, "comparison"), build))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model_name"))
    return _comparison(spark, tables_dir).orderBy(order)


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.best_model(_comparison(spark, tables_dir))


def grid_search(spark: SparkSession, tables_dir: str, model: str = "Ridge Regression") -> DataFrame:
    """Tune a model over its whole grid by 5-fold CV log MSE; refit on all training rows."""
    train, test = _sides(spark, tables_dir)
    result = models.grid_search(model, train, features.N_FOLDS)
    metrics = models.holdout_metrics(result.model.transform(test)).first()
    return spark.createDataFrame(
        [(model, models.format_params(result.best_params), result.best_cv_rmse, metrics["rmse_aed"],
          metrics["mae_aed"], metrics["r2_log"], len(result.cv_mse))],
        "model_name STRING, best_params STRING, cv_rmse_log DOUBLE, test_rmse_aed DOUBLE, test_mae_aed DOUBLE, "
        "test_r2 DOUBLE, grid_points INT")


def _ridge_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, test = _sides(spark, tables_dir)
    return ridge_model(spark, tables_dir).transform(test)


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.residuals(_ridge_test_predictions(spark, tables_dir))


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histogram(residuals(spark, tables_dir), "residual_aed")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = fitted_model(spark, tables_dir, "Random Forest")
    return spark.createDataFrame(models.feature_importance(model), "rank INT, feature STRING, importance DOUBLE")


def permutation_importance(spark: SparkSession, tables_dir: str, name: str = models.RIDGE, repeats: int = 5) -> DataFrame:
    """How much the model's test R2 rests on each feature."""
    _, test = _sides(spark, tables_dir)
    return models.permutation_importance(fitted_model(spark, tables_dir, name), test, repeats)


def releases_path(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the monthly releases of the delivered files, replayed on first use; later sessions find it too."""
    return build_once(spark, _published(spark, tables_dir, "releases"),
                      lambda tmp: release_plan.release_monthly(spark, _clean_table(spark, tables_dir), tmp), marker="releases/_SUCCESS")


def monthly_model_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's candidate model against the one in service, and which were released."""
    return read_table(spark, f"{releases_path(spark, tables_dir)}/releases")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the fitted ridge unit before saving and after reloading it."""
    train, test = _sides(spark, tables_dir)
    model = training.fit_ridge(train)
    path = job_dir(spark, tables_dir, "roundtrip", "model")
    model_io.save_model(model, path)
    reloaded = model_io.load_model(spark, path)
    before = model.transform(test).select(*test.columns, F.col("prediction").alias("predicted_before"))
    after = reloaded.transform(before)
    return after.select("listing_id", "predicted_before", F.col("prediction").alias("predicted_after"))


def model_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metadata that was written next to the ridge model."""
    return model_io.read_metadata(spark, ridge_model_path(spark, tables_dir))


def _price_model(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the tuned price model of the delivered files, trained on first use."""
    def build(tmp: str) -> None:
        training.train_price_model(spark, training_rows(spark, tables_dir), tmp, comparison=_comparison(spark, tables_dir))

    return build_once(spark, _published(spark, tables_dir, "price_model"), build, marker="residuals/_SUCCESS")


def train_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the three regressors, tune the winner, and save it with its metadata and test residuals."""
    return model_io.read_metadata(spark, f"{_price_model(spark, tables_dir)}/model")


def tuned_model_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual, predicted and residual price of the tuned price model per test row."""
    winner = train_price_model(spark, tables_dir).first()["model_name"]
    rows = read_table(spark, f"{_price_model(spark, tables_dir)}/residuals")
    return rows.select("listing_id", F.lit(winner).alias("model_name"), "actual_aed", "predicted_aed", "residual_aed")


def leak_free_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge training without the luxury flag: trim bounds from training rows, penalty by CV error."""
    out = job_dir(spark, tables_dir, "leak_free", folder_state(spark, f"{tables_dir.rstrip('/')}/raw_listings.parquet"))
    if not path_exists(spark, f"{out}/training_table/_SUCCESS"):
        training.build_training_table(spark, _delivered_raw(spark, tables_dir), clean(spark, tables_dir), out, leak_free=True)
    rows = training.read_training_rows(spark, f"{out}/training_table").drop("is_luxury")
    run = training.train_price_model(spark, rows, out, models=["Ridge Regression"], select_by_cv=True, numeric=NUMERICAL_FEATURES[:3])
    return model_io.read_metadata(spark, run.model_path)


# -- scoring ---------------------------------------------------------------------------

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source_table(spark, tables_dir, "price_requests")


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.request_features(_requests(spark, tables_dir))


def predict_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = ridge_model(spark, tables_dir)
    return scoring.predict_price(request_features(spark, tables_dir), model).select(
        "request_id", "predicted_log_price", "predicted_price_aed")


def _registry_row(spark: SparkSession, tables_dir: str, model_id: int | None = None):
    return scoring.pick_registry_row(read_source_table(spark, tables_dir, "model_registry"), model_id)


def price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = _registry_row(spark, tables_dir)
    scored = scoring.with_price_band(predict_price(spark, tables_dir), reg["model_id"], reg["test_mae_aed"])
    mae = F.when(F.col("predicted_price_aed").isNotNull(), F.col("mae_aed")).alias("mae_aed")
    return scored.select("request_id", "model_id", "predicted_price_aed", mae, "low_aed", "high_aed")


def implied_price_per_sqft(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = ridge_model(spark, tables_dir)
    scored = scoring.predict_price(request_features(spark, tables_dir), model)
    return scoring.with_implied_price_per_sqft(scored).select(
        "request_id", "area_sqft", "predicted_price_aed", "implied_price_per_sqft")


def batch_price_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every request with the saved model and write the scored table."""
    return scoring_plan.score_request_table(
        spark, _requests(spark, tables_dir), ridge_model_path(spark, tables_dir),
        read_source_table(spark, tables_dir, "model_registry"),
        job_dir(spark, tables_dir, "batch_scoring", "scored_requests"))


# -- listing versions and sources --------------------------------------------------------

def merge_listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all listing versions that are new since the last merge into the current table."""
    store = versions.ListingVersionStore(spark, job_dir(spark, tables_dir, "listing_versions"))
    store.merge(clean(spark, tables_dir))
    return store.current()


def score_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price every current listing with the saved model beside its asking price."""
    out = job_dir(spark, tables_dir, "valued_listings")
    current = merge_listing_versions(spark, tables_dir)
    model = ridge_model(spark, tables_dir)
    feats = scoring.request_features(current.drop("is_luxury"), key="listing_id", keep=("purpose", "price"))
    scored = scoring.predict_price(feats, model).withColumn(
        "gap_aed", F.col("price") - F.col("predicted_price_aed"))
    write_table(scored.select("listing_id", "purpose", "price", "bedroom_bucket", "predicted_price_aed", "gap_aed"),
                f"{out}/valued_listings")
    return read_table(spark, f"{out}/valued_listings")


def ingest_feed_with_header_map(spark: SparkSession, tables_dir: str,
                                header_map: dict[str, str] | None = None) -> DataFrame:
    """The second portal's export in the clean schema; logs the standard columns it lacks."""
    header_map = header_map or FEED_HEADER_MAP
    feed = read_source_table(spark, tables_dir, "feed_listings")
    absent = listing_sources.absent_standard_columns(feed, header_map)
    if absent:
        log.info("feed_listings has no source for: %s", ", ".join(absent))
    return listing_sources.feed_listings_clean(feed, header_map)


def combine_listing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both listing sources in one clean table, written once and returned."""
    out = job_dir(spark, tables_dir, "combined")
    combined = sources_plan.combine_sources(clean(spark, tables_dir), ingest_feed_with_header_map(spark, tables_dir))
    write_table(combined, f"{out}/all_listings")
    return read_table(spark, f"{out}/all_listings")


# -- approximate statistics -----------------------------------------------------------------

def approx_unique_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_locations(valid(spark, tables_dir))


def approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_locations(valid(spark, tables_dir), top_n=15)


def approx_price_per_sqft_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_price_per_sqft_bounds(modelling(spark, tables_dir))


def approx_luxury_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_luxury_threshold(spark, percentile_trim(spark, tables_dir))


# -- entry points ----------------------------------------------------------------------------

def ingest_clean_table(spark: SparkSession, tables_dir: str) -> str:
    """Clean raw_listings into the clean listings table; returns its path.

    The table's name follows from the delivered files, so it is built once for
    each delivery: new files make a new table, and rows already handed out
    stay readable. It holds the clean listing columns and, last,
    ``ingested_at`` (when the row's drop file arrived).
    """
    source = f"{tables_dir.rstrip('/')}/raw_listings.parquet"
    path = job_dir(spark, tables_dir, "clean_listings", folder_state(spark, source))

    def build(target: str) -> None:
        rows = clean_listings(raw_listings(spark, tables_dir), passthrough=("listing_id", "scraped_at", "ingested_at"))
        write_table(rows.select(*CLEAN_COLUMNS, "ingested_at"), target)

    return build_once(spark, path, build)


def market_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = ingest_clean_table(spark, tables_dir)
    return report_plan.refresh_market_reports(spark, table, job_dir(spark, tables_dir, "reports"))


def eda_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = ingest_clean_table(spark, tables_dir)
    return profile_plan.eda_profile_report(spark, _delivered_raw(spark, tables_dir), table,
                                           job_dir(spark, tables_dir, "profile"))


def adhoc_sql(spark: SparkSession, tables_dir: str,
              statement: str = "SELECT property_type, count(*) AS listings, round(avg(price), 0) AS avg_price_aed "
                               "FROM properties WHERE price > 0 GROUP BY property_type "
                               "ORDER BY listings DESC, property_type") -> DataFrame:
    table = ingest_clean_table(spark, tables_dir)
    return report_plan.run_sql(spark, table, statement)


# -- listing history ----------------------------------------------------------------------

def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.listing_price_changes(clean(spark, tables_dir))


def location_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.location_price_trend(valid(spark, tables_dir))


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the periods of every listing, to recompute reports as of a past date."""
    path = f"{job_dir(spark, tables_dir, 'listing_history')}/history"
    write_table(versions.listing_history(clean(spark, tables_dir)), path)
    return read_table(spark, path)


# -- comparisons of requests, sales and sources ---------------------------------------------

def _current(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return versions.latest_versions(clean(spark, tables_dir), list(columns) or versions.VALUE_COLUMNS)


def comparable_price_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparables.comparable_price_estimate(
        _requests(spark, tables_dir),
        _current(spark, tables_dir, "price", "area_sqft", "bedrooms", "location", "property_type", "purpose"))


def rental_yield_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparables.rental_yields(_current(spark, tables_dir, "price", "area_sqft", "location", "property_type", "purpose"))


def feed_overlap_report(spark: SparkSession, tables_dir: str, area_tolerance: float = 10.0) -> DataFrame:
    feed = ingest_feed_with_header_map(spark, tables_dir)
    return comparables.feed_overlap(
        feed, _current(spark, tables_dir, "area_sqft", "bedrooms", "location", "property_type"), area_tolerance)


def request_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.request_drift(request_features(spark, tables_dir), complete_cases(spark, tables_dir))


def realised_price_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the saved price model, and asking prices, against registered sales."""
    return scoring_plan.evaluate_on_sales(
        spark, read_source_table(spark, tables_dir, "sold_prices"), clean(spark, tables_dir),
        ridge_model_path(spark, tables_dir), job_dir(spark, tables_dir, "realised_prices"))


def time_to_sale_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How quickly homes sell in each location, counting those still unsold."""
    return durations.time_to_sale(filters.for_sale_listings(_current(spark, tables_dir, "location", "purpose")),
                                  read_source_table(spark, tables_dir, "sold_prices"), clean(spark, tables_dir))


def like_for_like_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What location, type, furnishing, size class and month do to the price per sqft of otherwise equal homes."""
    return premiums.like_for_like_premiums(
        training.prepare_model_rows(clean(spark, tables_dir), keep=("scraped_at",)).rows)
