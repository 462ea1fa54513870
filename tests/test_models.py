"""Ridge against its closed form, tree-model properties, scoring and model files."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.operators import features, models, scoring
from estatelens.plans import training
from estatelens.sources import models as model_io


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up complete model rows for the test.
    rng = np.random.default_rng(3)
    locs = ["Alpha", "beta ", "Gamma", "Delta"]
    data = []
    for i in range(400):
        area = float(rng.integers(300, 4000))
        beds = int(rng.integers(0, 6))
        baths = beds + int(rng.integers(1, 3))
        lux = int(rng.random() < 0.2)
        loc = locs[i % 4]
        ptype = ["Villa", "Apartment"][i % 2]
        furn = ["Furnished", "Unfurnished", "Semi-Furnished"][i % 3]
        bucket = ["Studio", "1BR", "2BR", "3BR", "4BR", "5BR+"][beds]
        y = 12 + 0.0004 * area + 0.1 * beds + 0.3 * lux + 0.2 * (i % 4) + rng.normal(0, 0.05)
        data.append((i, area, beds, baths, lux, loc, ptype, furn, bucket, float(y)))
    df = spark.createDataFrame(data, "listing_id bigint, area_sqft double, bedrooms bigint, bathrooms bigint, "
                                     "is_luxury int, location string, property_type string, furnished string, "
                                     "bedroom_bucket string, log_price double")
    return features.train_test_split(df).cache()


def test_split_is_seeded_and_partition_free(spark, rows):
    a = {r.listing_id: r.is_test for r in rows.collect()}
    b = {r.listing_id: r.is_test for r in features.train_test_split(rows.drop("is_test", "fold").repartition(7))
         .collect()}
    c = {r.listing_id: r.is_test for r in features.train_test_split(rows.drop("is_test", "fold"), seed=7).collect()}
    assert a == b and a != c
    share = np.mean(list(a.values()))
    assert 0.1 < share < 0.3


def test_one_hot_unseen_category_gets_no_slot(spark):
    train = spark.createDataFrame([("a",), ("b",)], "location string")
    pre = features.preprocessing_pipeline([], ["location"]).fit(train)
    assert features.feature_layout(pre).names == ["location_a", "location_b"]
    test = spark.createDataFrame([("a",), ("b",), ("z",)], "location string")
    dense = [r.features.toArray().tolist() for r in pre.transform(test).collect()]
    assert dense == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_category_slots_by_code_point(spark):
    # Made-up values; the last one sorts after the one before it by code point but not in UTF-16.
    places = ["b", "B", "a ", "a", "\uffee", "\U0001f3e0"]
    train = spark.createDataFrame([(p, "x" if i else None) for i, p in enumerate(places * 3)], "location string, kind string")
    slots = features.category_slots(train.repartition(5), ["location", "kind"])
    assert slots.counts == {"location": 6, "kind": 1}
    rows = spark.createDataFrame([(1.5, "a ", "x"), (2.5, "new", None), (3.5, "\U0001f3e0", "x"), (3.5, "\U0001f3e0", "x")],
                                 "area_z double, location string, kind string")
    got = sorted((r["values"], r.indices, r.size) for r in features.feature_arrays(rows, slots, ["area"]).collect())
    assert got == [([1.5, 1.0, 1.0], [0, 1 + 2, 7], 8), ([2.5], [0], 8), ([3.5, 1.0, 1.0], [0, 1 + 5, 7], 8), ([3.5, 1.0, 1.0], [0, 1 + 5, 7], 8)]
    names = [r.feature for r in features.feature_names(slots, ["area"]).orderBy("position").collect()]
    assert names == ["area", *(f"location_{p}" for p in sorted(places)), "kind_x"]
    by_feature = {(r.feature, r.category): (r.slot, r.n_categories) for r in features.slots_by_feature(rows, slots, []).collect()}
    assert by_feature["location", "new"] == (None, 6) and by_feature["kind", "x"] == (0, 1)


@pytest.mark.parametrize("alpha", [0.1, 1.0, 10.0])
def test_ridge_matches_closed_form(spark, rows, alpha):
    train = rows.filter(~F.col("is_test"))
    model = training.fit_ridge(train, alpha)
    encoded = features.preprocessing_pipeline().fit(train).transform(train).select("features", "log_price").collect()
    X, y = np.array([r.features.toArray() for r in encoded]), np.array([r.log_price for r in encoded])
    xm, ym = X.mean(axis=0), y.mean()
    Xc, yc = X - xm, y - ym
    w = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ yc)
    b = ym - xm @ w
    terms = [tuple(r) for r in model.terms().orderBy("position").collect()]
    assert terms[0][1] == "intercept" and abs(terms[0][2] - b) < 1e-6
    np.testing.assert_allclose([t[2] for t in terms[1:]], w, atol=1e-6)


def test_holdout_metrics_and_roundtrip(spark, rows, tmp_path):
    train, test = training.split_sides(rows)
    model = training.fit_ridge(train)
    m = models.holdout_metrics(model.transform(test)).first()
    assert m.rmse_aed >= m.mae_aed and m.r2_log > 0.5
    path = str(tmp_path / "model")
    assert model_io.load_model(spark, path) is None
    model_io.save_model(model, path)
    model_io.save_model(model, path)
    again = model_io.load_model(spark, path)
    a = [r.prediction for r in model.transform(test).collect()]
    b = [r.prediction for r in again.transform(test).collect()]
    assert a == b


def test_metadata_roundtrip(spark, tmp_path):
    path = str(tmp_path / "m")
    assert model_io.read_metadata(spark, path).count() == 0
    meta = model_io.metadata_frame(spark, "Ridge Regression", "{'model__alpha': 1.0}", 0.123456, 10.5, 11.5,
                                   ["area_sqft"], ["location"])
    model_io.write_metadata(meta, path)
    row = model_io.read_metadata(spark, path).first()
    assert (row.test_r2, row.test_rmse_aed, row.test_mae_aed) == (0.1235, 10.0, 12.0)


def test_tree_models_are_sane(spark, rows):
    train, test = training.split_sides(rows)
    lo, hi = [float(v) for v in train.agg(F.min("log_price"), F.max("log_price")).first()]
    forest = models.fit_model(models.FOREST, train, params=models.SETTINGS[models.FOREST] | {"model__n_estimators": 10})
    preds = [r.prediction for r in forest.transform(test).collect()]
    assert all(lo <= p <= hi for p in preds)
    imp = models.feature_importance(forest)
    assert imp and all(imp[i][2] >= imp[i + 1][2] for i in range(len(imp) - 1))
    assert sum(x[2] for x in imp) <= 1 + 1e-9
    boost = models.fit_model(models.BOOSTING, train, params=models.SETTINGS[models.BOOSTING] | {"model__n_estimators": 30})
    r2 = models.holdout_metrics(boost.transform(test)).first().r2_log
    assert r2 > 0.5
    assert models.feature_importance(training.fit_ridge(train)) == []


@pytest.mark.parametrize("name", [models.FOREST, models.BOOSTING])
def test_every_point_of_a_tree_grid_is_scored(rows, monkeypatch, name):
    small = {k: v[:2] for k, v in models.GRIDS[name].items()} | {"model__n_estimators": (2, 4)}
    monkeypatch.setitem(models.GRIDS, name, small)
    train, test = training.split_sides(rows)
    found = models.grid_search(name, train)
    points = models.parameter_grid(name)
    assert len(found.cv_mse) == len(points) == 2 ** len(small) and found.best_params == points[found.best_index]
    assert found.cv_mse[found.best_index] == min(found.cv_mse)
    # One point by itself: trees grown with its own settings only.
    i = len(points) - 2
    alone = models.tree_fold_errors(models.grow_trees(name, points[i], train, list(range(5))), train)
    assert np.mean(alone) == pytest.approx(found.cv_mse[i])
    assert found.model.transform(test).filter("prediction IS NULL").isEmpty()


def test_saved_trees_predict_the_same(spark, rows, tmp_path):
    train, test = training.split_sides(rows)
    for name in (models.FOREST, models.BOOSTING):
        model = models.fit_model(name, train, params=models.SETTINGS[name] | {"model__n_estimators": 3})
        model_io.save_model(model, f"{tmp_path}/{name}")
        again = model_io.load_model(spark, f"{tmp_path}/{name}")
        assert again.transform(test).exceptAll(model.transform(test)).isEmpty()


def test_best_model_tie_goes_to_earlier(spark):
    comp = spark.createDataFrame([("Gradient Boosting", 0.9), ("Random Forest", 0.9), ("Ridge Regression", None)],
                                 "model_name string, test_r2 double")
    assert models.best_model(comp).first().model_name == "Random Forest"


def test_scoring_band_and_nulls(spark, rows):
    train, _ = training.split_sides(rows)
    model = training.fit_ridge(train)
    # Made-up pricing requests for the test.
    req = spark.createDataFrame(
        [(1, 1200.0, 2, 2, None, "Alpha", "Villa", "Furnished"),
         (2, 0.0, 7, 9, 1, "Nowhere", "Villa", "furnished"),
         (3, None, 2, 2, 0, "Alpha", "Villa", "Furnished"),
         (4, 900.0, -1, 1, 0, "Alpha", "Villa", "Furnished")],
        "request_id bigint, area_sqft double, bedrooms bigint, bathrooms bigint, is_luxury int, location string, "
        "property_type string, furnished string")
    feats = scoring.request_features(req)
    f = {r.request_id: r for r in feats.collect()}
    assert f[1].is_luxury == 0 and f[1].bedroom_bucket == "2BR" and f[1].in_range
    assert f[2].bedroom_bucket == "5BR+" and not f[2].in_range and f[4].bedroom_bucket is None
    scored = scoring.with_price_band(scoring.predict_price(feats, model), 9, None)
    s = {r.request_id: r for r in scored.collect()}
    assert s[1].predicted_price_aed > 0 and s[2].predicted_price_aed > 0  # unseen location still scores
    assert s[3].predicted_price_aed is None and s[4].predicted_price_aed is None and s[3].low_aed is None
    assert abs(s[1].mae_aed - 0.1 * s[1].predicted_price_aed) < 1e-6
    assert s[1].low_aed <= s[1].predicted_price_aed <= s[1].high_aed
    band = scoring.with_price_band(spark.createDataFrame([(200_000.0,)], "predicted_price_aed double"), 1, 271_880.0)
    b = band.first()
    assert (b.low_aed, b.high_aed) == (0.0, 471_880.0)
    band2 = scoring.with_price_band(spark.createDataFrame([(200_000.0,)], "predicted_price_aed double"), 1, None)
    b2 = band2.first()
    assert abs(b2.low_aed - 180_000.0) < 1e-6 and abs(b2.high_aed - 220_000.0) < 1e-6


def test_training_run_saves_model_and_metadata(spark, rows, tmp_path):
    out = str(tmp_path / "run")
    run = training.train_price_model(spark, rows, out, models=["Ridge Regression"])
    meta = run.metadata.first()
    assert meta.model_name == "Ridge Regression" and meta.best_params.startswith("{'model__alpha': ")
    assert meta.test_rmse_aed >= meta.test_mae_aed and meta.test_r2 > 0.5
    assert meta.numerical_features == ["area_sqft", "bedrooms", "bathrooms", "is_luxury"]
    again = model_io.load_model(spark, run.model_path)
    assert again is not None and model_io.read_metadata(spark, run.model_path).count() == 1
    leak_free = training.train_price_model(spark, rows.drop("is_luxury"), str(tmp_path / "lf"),
                                           models=["Ridge Regression"], select_by_cv=True,
                                           numeric=["area_sqft", "bedrooms", "bathrooms"])
    assert leak_free.metadata.first().numerical_features == ["area_sqft", "bedrooms", "bathrooms"]


def test_scaler_uses_population_deviation_and_one_for_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    scaled = features.PopulationScaler(inputCols=["a", "b"]).fit(df).transform(df).collect()
    assert [(r.a_z, r.b_z) for r in scaled] == [(-1.0, 0.0), (1.0, 0.0)]


def test_scoring_stops_without_a_saved_model(spark, tmp_path):
    from estatelens.plans.scoring import NoSavedModel, load_saved_model
    with pytest.raises(NoSavedModel, match="no saved price model"):
        load_saved_model(spark, str(tmp_path / "empty"))
