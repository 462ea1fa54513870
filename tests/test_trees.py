"""Trees against a plain builder that tries every split of every node. All listings are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.operators import trees
from estatelens.operators.trees import TreeSetting

SCHEMA = ("listing_id long, area_sqft double, bedrooms long, bathrooms long, is_luxury int, location string, property_type string, "
          "furnished string, bedroom_bucket string, log_price double, fold int, is_test boolean")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    data = []
    for i in range(300):
        place, kind, beds = int(rng.integers(0, 9)), int(rng.integers(0, 3)), int(rng.integers(0, 4))
        area = float(rng.integers(5, 40) * 50)
        # Prices in eighths, so that sums are exact.
        price = round(8 * (10 + area / 500 + beds / 4 + place % 3 + rng.normal(0, 0.5))) / 8
        data.append((i, area, beds, 1 + beds // 2, int(area > 1500), f"place {place}", f"kind {kind}", "yes" if i % 3 else "no",
                     f"{beds}BR", price, i % 5, i % 7 == 0))
    return spark.createDataFrame(data + data[:20], SCHEMA).repartition(4).cache()


def _plain_tree(x, n_numeric, weight, total, depth=None):
    """A function of one row, from a builder that splits one node at a time."""
    size, label = weight.sum(), total.sum()
    best = (-np.inf, None, None, None)
    if depth != 0 and len(np.unique(total / weight)) > 1:
        for j in range(x.shape[1]):
            values = np.unique(x[:, j])
            for i, v in enumerate(values):
                chosen = x[:, j] <= v if j < n_numeric else x[:, j] == v
                if chosen.all():
                    continue
                w, s = weight[chosen].sum(), total[chosen].sum()
                score = s * s / w + (label - s) * (label - s) / (size - w)
                if score > best[0]:
                    best = (score, j, (v + values[i + 1]) / 2 if j < n_numeric else v, chosen if j >= n_numeric else ~chosen)
    if best[1] is None:
        return lambda row: label / size
    _, j, at, second = best
    below = None if depth is None else depth - 1
    parts = [_plain_tree(x[s], n_numeric, weight[s], total[s], below) for s in (~second, second)]
    return lambda row: parts[int(row[j] > at if j < n_numeric else row[j] == at)](row)


def test_deep_trees_count_few_rows_anew(monkeypatch):
    # Each split takes one category out, so the tree has nearly as many levels as rows.
    n, counted = 500, []
    split = trees._CellTable.split
    monkeypatch.setattr(trees._CellTable, "split", lambda self, listed, rows, moving: counted.append(len(moving)) or split(self, listed, rows, moving))
    x, label = np.arange(n, dtype=float)[:, None], np.floor(1.02 ** np.arange(n) * 64)
    grown = trees.grow_tree(x, 0, np.ones(n), label)
    assert trees.tree_values(grown, x, 0)[0].tolist() == label.tolist()
    assert len(counted) > 100 and sum(counted) <= n * np.log2(n)


@pytest.mark.parametrize("depth", [None, 3])
def test_a_tree_equals_the_plain_builder(depth):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(0, 30, 250), rng.integers(0, 5, 250), rng.integers(0, 12, 250), rng.integers(0, 3, 250)]).astype(float)
    weight = rng.integers(1, 4, 250).astype(float)
    total = weight * rng.integers(-40, 40, 250) / 8
    grown = trees.grow_tree(x, 2, weight, total, max_depth=depth)
    plain = _plain_tree(x, 2, weight, total, depth)
    np.testing.assert_allclose(trees.tree_values(grown, x, 2)[0], [plain(r) for r in x], atol=1e-9)
    # A deep tree read to a depth is the tree grown to that depth.
    if depth:
        deep = trees.tree_values(trees.grow_tree(x, 2, weight, total), x, 2, (depth, None))
        np.testing.assert_array_equal(deep[0], trees.tree_values(grown, x, 2)[0])


def _predictions(fitted, rows, **options):
    return {r["listing_id"]: r["prediction"] for r in fitted.transform(rows, **options).collect()}


def test_forests_are_the_same_whether_spark_or_one_task_splits(rows):
    train, test = rows.filter(~F.col("is_test")), rows.filter("is_test")
    whole = trees.grow_forests(train, trees=4)
    split = trees.grow_forests(train.repartition(7), trees=4, task_rows=90)
    assert not whole.levels and len(split.levels) > 1
    for options in ({}, {"trees": 2}, {"depth": 1}, {"depth": 6}):
        one, other = _predictions(whole, test, **options), _predictions(split, test, **options)
        assert one == pytest.approx(other, abs=1e-8)
    low, high = train.agg(F.min("log_price"), F.max("log_price")).first()
    assert all(low <= p <= high for p in one.values())
    gains = [sorted((r["position"], r["importance"]) for r in m.importances().collect()) for m in (whole, split)]
    assert sum(v for _, v in gains[0]) == pytest.approx(1)
    assert dict(gains[0]) == pytest.approx(dict(gains[1]), abs=1e-6)


def test_a_model_does_not_learn_from_its_held_out_fold(rows):
    settings = [TreeSetting(held_out=2), TreeSetting()]
    both = trees.grow_forests(rows, settings, trees=3)
    # Other prices in the fold, with the same mean over all rows.
    change = F.when(F.col("fold") != 2, 0.0).when(F.col("listing_id") % 2 == 0, 3.0).otherwise(-3.0)
    other = trees.grow_forests(rows.withColumn("log_price", F.col("log_price") + change), settings, trees=3)
    first = _predictions(both, rows, model=F.lit(0))
    assert first == pytest.approx(_predictions(other, rows, model=F.lit(0)), abs=1e-8)
    assert _predictions(both.only(0), rows) == first
    assert _predictions(both, rows) != first and _predictions(other, rows) != _predictions(both, rows)


def test_boosting_starts_at_the_mean_and_never_gets_worse(rows):
    model = trees.grow_boosted(rows, stages=12)
    mean = rows.agg(F.avg("log_price")).first()[0]
    assert model.start[-1] == pytest.approx(mean, abs=1e-8)
    errors = [model.transform(rows, trees=k).agg(F.avg((F.col("prediction") - F.col("log_price")) ** 2)).first()[0] for k in (1, 2, 5, 12)]
    assert errors == sorted(errors, reverse=True) and errors[-1] < errors[0] / 2


@pytest.mark.parametrize("subsample", [1.0, 0.8])
def test_boosting_over_all_tasks(rows, subsample):
    settings = [TreeSetting(held_out=0), TreeSetting()]
    small = trees.grow_boosted(rows, settings, stages=3, subsample=subsample)
    large = trees.grow_boosted(rows, settings, stages=3, subsample=subsample, task_rows=10)
    for model in (0, 1):
        one, other = _predictions(small, rows, model=F.lit(model)), _predictions(large, rows, model=F.lit(model))
        assert one == pytest.approx(other, abs=1e-8 if subsample == 1 else 0.5)


def test_missing_and_unseen_values(spark, rows):
    odd = spark.createDataFrame([(1, None, 1, 1, 0, "place 1", "kind 1", "yes", "1BR", 1.0, 0, True),
                                 (2, 900.0, 1, 1, 0, "nowhere", "kind 1", "yes", "1BR", 1.0, 0, True),
                                 (3, 900.0, 1, 1, 0, None, "kind 1", "yes", "1BR", 1.0, 0, True)], SCHEMA)
    for model in (trees.grow_forests(rows, trees=2), trees.grow_boosted(rows, stages=2)):
        got = _predictions(model, odd)
        assert got[1] is None and got[3] is None and got[2] is not None
