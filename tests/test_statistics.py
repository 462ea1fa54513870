"""Exact quantiles, histograms, skewness, correlations and sampling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from estatelens.operators import profiling, quantiles


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.lognormal(8, 1, 3000), np.repeat([5.0, 7.0], 200)])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double").repartition(5)
    qs = [0.0, 0.01, 0.2, 0.5, 0.8, 0.99, 1.0]
    n, got = quantiles.exact_quantiles(df, "x", qs)
    assert n == len(vals)
    np.testing.assert_allclose(got, np.quantile(vals, qs), rtol=0, atol=1e-9)


def test_exact_quantiles_of_mostly_equal_values(spark):
    vals = np.concatenate([np.full(20_000, 7.0), np.arange(5000, dtype=float)[::-1], [1e12, -1e12]])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    qs = [0.0, 0.0001, 0.3, 0.8001, 0.99, 1.0]
    np.testing.assert_allclose(quantiles.exact_quantiles(df, "x", qs)[1], np.quantile(vals, qs))


def test_exact_quantiles_when_the_sketch_is_far_off(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 2)
    vals = np.arange(5000, dtype=float)[::-1]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    np.testing.assert_allclose(quantiles.exact_quantiles(df, "x", [0.8, 0.01])[1], np.quantile(vals, [0.8, 0.01]))


def test_quantiles_of_empty_and_small_inputs(spark):
    empty = spark.createDataFrame([], "x double")
    assert quantiles.exact_quantiles(empty, "x", [0.5]) == (0, [None])
    one = spark.createDataFrame([(3.0,)], "x double")
    assert quantiles.exact_quantiles(one, "x", [0.01, 0.99]) == (1, [3.0, 3.0])
    five = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 8.0, 30.0]], "x double")
    assert abs(quantiles.exact_quantiles(five, "x", [0.8])[1][0] - 12.4) < 1e-12


def test_skewness_rules(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 8.0, 30.0]], "x double")
    row = profiling.skewness_stats(df, {"x": F.col("x")}).first()
    assert abs(row.skewness - 1.97591) < 1e-5 and row.recommend_log
    const = spark.createDataFrame([(5.0,)] * 4, "x double")
    assert profiling.skewness_stats(const, {"x": F.col("x")}).first().skewness == 0.0
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert profiling.skewness_stats(two, {"x": F.col("x")}).first().skewness is None


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 3.0, 1.0), (2.0, 2.0, 3.0, 2.0), (3.0, 3.0, 3.0, 3.0),
                                (9.0, None, 3.0, 4.0)], "price double, area_sqft double, bedrooms double, "
                                                          "bathrooms double")
    m = {(r.col_a, r.col_b): (r.n_pairs, r.r) for r in profiling.correlation_matrix(df).collect()}
    assert len(m) == 16
    assert m[("price", "area_sqft")] == (3, 1.0) or abs(m[("price", "area_sqft")][1] - 1.0) < 1e-12
    assert m[("bedrooms", "bedrooms")][1] is None and m[("price", "bedrooms")][1] is None
    assert m[("price", "price")] == (4, 1.0)
    assert m[("area_sqft", "bathrooms")] == m[("bathrooms", "area_sqft")]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 2.0, 80.0, None]], "x double")
    h = profiling.histogram(df, "x").collect()
    assert len(h) == 80 and sum(r["count"] for r in h) == 4
    assert h[-1]["count"] == 1 and h[0]["count"] == 1 and h[1]["count"] == 1
    const = spark.createDataFrame([(5.0,)] * 3, "x double")
    hc = profiling.histogram(const, "x").collect()
    assert hc[0].bin_low == 4.5 and abs(hc[-1].bin_high - 5.5) < 1e-12 and sum(r["count"] for r in hc) == 3


def test_missing_value_shares(spark):
    rows = [(1.0, None, None, None, None, None, None)] + [(1.0, 2.0, 1, 1, "a", "b", "c")] * 24999
    df = spark.createDataFrame(rows, "price double, area_sqft double, bedrooms bigint, bathrooms bigint, "
                                     "location string, property_type string, furnished string")
    assert profiling.missing_values(df).collect() == []  # 0.004% rounds to 0
    rows2 = [(1.0, None, 1, 1, "a", "b", None)] + [(1.0, 2.0, 1, 1, "a", "b", "c")] * 7
    got = [(r.column_name, r.pct_missing) for r in profiling.missing_values(spark.createDataFrame(
        rows2, df.schema)).collect()]
    assert got == [("area_sqft", 12.5), ("furnished", 12.5)]


def test_seeded_sample_is_exact_and_repeatable(spark):
    rows = [(i % 700, float(i)) for i in range(3000)] + [(5, 5.0)] * 50  # repeated rows
    df = spark.createDataFrame(rows, "listing_id bigint, price double")
    a = sorted(map(tuple, profiling.seeded_sample(df.repartition(3), 1000, 42).collect()))
    b = sorted(map(tuple, profiling.seeded_sample(df.repartition(11), 1000, 42).collect()))
    c = sorted(map(tuple, profiling.seeded_sample(df, 1000, 43).collect()))
    assert len(a) == 1000 and a == b and a != c
    pool = {}
    for r in rows:
        pool[r] = pool.get(r, 0) + 1
    for r in set(a):
        assert a.count(r) <= pool[r]
    assert profiling.seeded_sample(df, 10_000, 42).count() == len(rows)


def test_more_quantiles_take_no_more_scans(spark):
    df = spark.createDataFrame([(float(i % 997) ** 2,) for i in range(20_000)], "x double")
    scans = []
    for qs in ([0.5], [0.01, 0.2, 0.5, 0.8, 0.99]):
        group = f"quantiles-{len(qs)}"
        spark.sparkContext.setJobGroup(group, "")
        quantiles.exact_quantiles(df, "x", qs)
        scans.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert scans[0] == scans[1]
