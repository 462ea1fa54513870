"""Ridge by elimination against plain least squares on encoded rows, fold by fold."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.operators.ridge import ridge_totals
from estatelens.sources.models import load_model, save_model

ALPHAS = [0.01, 1.0, 100.0]


@pytest.fixture(scope="module")
def listings():
    """Made-up training rows: a third share one address, some addresses stand in one fold only, values repeat and are missing."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        place = "Tower" if i % 3 == 0 else None if i == 4 else f"Street {i % 70}"
        area, beds = float(rng.integers(300, 9000)), int(rng.integers(0, 5))
        kind = ["Villa", "Flat", "villa", None][int(rng.integers(0, 4))]
        rows.append((i % 4, area, beds, 7, place, kind, 12 + area / 3000 + 0.1 * beds + (i % 70) / 50 + rng.normal(0, 0.1)))
    return rows + rows[:20]


@pytest.fixture(scope="module")
def totals(spark, listings):
    odd = [(0, None, 1, 7, "Tower", "Flat", 12.0), (1, 900.0, 1, 7, "Only here", "Tent", None)]
    df = spark.createDataFrame(listings + odd, "fold int, area double, beds int, same int, place string, kind string, log_price double")
    return ridge_totals(df.repartition(6), 4, ["area", "beds", "same"], ["kind", "place"])


def plain_fit(rows, alpha):
    """Closed form on standardised numbers and indicators; returns a function from rows to predictions."""
    numbers = np.array([r[1:4] for r in rows], float)
    mean, sd = numbers.mean(axis=0), numbers.std(axis=0)
    sd[sd == 0] = 1
    names = [(at, v) for at in (5, 4) for v in sorted({r[at] for r in rows if r[at] is not None})]

    def encode(some):
        return np.hstack([(np.array([r[1:4] for r in some], float) - mean) / sd, [[float(r[at] == v) for at, v in names] for r in some]])

    x, y = encode(rows), np.array([r[6] for r in rows])
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return w, lambda some: y.mean() + (encode(some) - x.mean(axis=0)) @ w


def test_errors_of_all_folds_and_penalties(totals, listings):
    assert totals.fold_sizes == [sum(r[0] == k for r in listings) for k in range(4)]
    found = totals.errors(ALPHAS)
    for k in range(4):
        held_out = [r for r in listings if r[0] == k]
        for j, alpha in enumerate(ALPHAS):
            _, predict = plain_fit([r for r in listings if r[0] != k], alpha)
            assert found[k, j] == pytest.approx(np.mean((predict(held_out) - [r[6] for r in held_out]) ** 2), rel=1e-6)


def test_terms_and_predictions(spark, totals, listings, tmp_path):
    w, predict = plain_fit(listings, 1.0)
    model = totals.model(1.0)
    assert model.wide == "place"
    terms = model.terms().orderBy("position").collect()
    assert [t.position for t in terms] == list(range(-1, len(w)))
    assert [t.term for t in terms[:7]] == ["intercept", "area", "beds", "same", "kind_Flat", "kind_Villa", "kind_villa"]
    np.testing.assert_allclose([t.coefficient for t in terms[1:]], w, atol=1e-8)

    save_model(model, f"{tmp_path}/model")
    new = [(0, 1000.0, 2, 7, "Nowhere", None, 0.0), (0, 1000.0, 2, 7, "Tower", "Villa", 0.0)]
    # The extra columns are named like parts of the model.
    asked = spark.createDataFrame(new + [(0, None, 2, 7, "Tower", "Villa", 0.0)],
                                  "fold int, area double, beds int, same int, place string, kind string, log_price double") \
        .withColumns({"category": F.lit("x"), "coefficient": F.lit(9.0)})
    scored = load_model(spark, f"{tmp_path}/model").transform(asked)
    assert scored.columns == [*asked.columns, "prediction"]
    by_row = {(r.area, r.place): r.prediction for r in scored.collect()}
    np.testing.assert_allclose([by_row[r[1], r[4]] for r in new], predict(new))
    assert by_row[None, "Tower"] is None


def test_no_rows_is_an_error(spark):
    empty = spark.createDataFrame([], "area double, place string, kind string, log_price double")
    with pytest.raises(ValueError, match="no complete rows"):
        ridge_totals(empty, 1, ["area"], ["place", "kind"]).model(1.0)
