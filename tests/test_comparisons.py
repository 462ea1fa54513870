"""Comparable prices, rental yields, overlap of sources, drift, history and realised prices, against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens import jobs
from estatelens.operators import comparables, drift, ranks, versions

LISTING = ("listing_id BIGINT, scraped_at TIMESTAMP, price DOUBLE, area_sqft DOUBLE, bedrooms BIGINT, bathrooms BIGINT, "
           "location STRING, property_type STRING, furnished STRING, purpose STRING")
DAY = [dt.datetime(2026, 1, d) for d in range(1, 10)]


def _close(a, b):
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def current(spark, sf001):
    return versions.latest_versions(jobs.clean(spark, sf001)).collect()


def test_grouped_quantiles_with_ties_and_null_groups(spark):
    rng = np.random.default_rng(7)
    groups = {"a": rng.normal(size=3001).round(2), None: np.full(500, 4.0), "b": np.array([1.0, 2.0])}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("b", None), ("c", None)]
    got = {r.k: r for r in ranks.grouped_quantiles(spark.createDataFrame(rows, "k STRING, v DOUBLE"), ["k"], "v", [0, 0.25, 0.5, 1]).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].n == len(values)
        assert np.allclose(got[k].quantiles, np.quantile(values, [0, 0.25, 0.5, 1]))


def test_grouped_quantiles_of_nothing(spark):
    assert ranks.grouped_quantiles(spark.createDataFrame([], "k STRING, v DOUBLE"), ["k"], "v", [0.5]).count() == 0


def test_comparable_prices_equal_a_plain_search(spark, sf001, current):
    offers = defaultdict(list)
    for r in current:
        if (r.purpose and re.search("sale|buy", r.purpose, re.I) and r.price and 100_000 < r.price < 100_000_000
                and r.area_sqft and 100 < r.area_sqft < 50_000 and None not in (r.bedrooms, r.location, r.property_type)):
            offers[r.location, r.property_type, r.bedrooms].append(r.price / r.area_sqft)
    got = {r.request_id: r for r in jobs.comparable_price_estimate(spark, sf001).collect()}
    requests = spark.read.parquet(f"{sf001}/price_requests.parquet").collect()
    assert len(got) == len(requests)
    assert any(r.comparables > 1 for r in got.values())
    for r in requests:
        ratios = offers.get((r.location, r.property_type, r.bedrooms), [])
        row = got[r.request_id]
        assert row.comparables == len(ratios)
        priced = ratios and r.area_sqft and r.area_sqft > 0
        want = [q * r.area_sqft for q in np.quantile(ratios, [0.25, 0.5, 0.75])] if priced else [None] * 3
        assert all(map(_close, (row.low_aed, row.estimate_aed, row.high_aed), want))


def test_rental_yields_equal_plain_medians(spark, sf001, current):
    sides = defaultdict(lambda: ([], []))
    for r in current:
        if r.price and r.price > 0 and r.area_sqft and r.area_sqft > 0 and r.purpose:
            if re.search("sale|buy", r.purpose, re.I):
                sides[r.location, r.property_type][0].append(r.price / r.area_sqft)
            elif re.search("rent", r.purpose, re.I):
                sides[r.location, r.property_type][1].append(r.price / r.area_sqft)
    want = {k: v for k, v in sides.items() if v[0] and v[1]}
    got = jobs.rental_yield_report(spark, sf001).collect()
    assert want and {(r.location, r.property_type) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        sale, rent = want[r.location, r.property_type]
        assert (r.sale_listings, r.rent_listings) == (len(sale), len(rent))
        assert _close(r.gross_yield_pct, 100 * np.median(rent) / np.median(sale))


def test_overlap_crosses_band_edges_and_ignores_spacing(spark):
    # Made-up listings for the test.
    def listing(i, area, location="Palm Cove", beds=2):
        return (i, DAY[0], 1e6, area, beds, 2, location, "Villa", None, None)

    current = spark.createDataFrame([listing(1, 1010.0), listing(2, 990.0, " palm  COVE\t"), listing(3, 1010.5), listing(4, 1000.0, beds=3),
                                     listing(5, None), listing(6, 1000.0, "-"), listing(7, 990.0)], LISTING)
    feed = spark.createDataFrame([listing(10, 1000.0), listing(11, 1021.0), listing(12, 1000.0, "-"), listing(13, 1020.0, None)], LISTING)
    got = {r.feed_id: tuple(r)[1:] for r in comparables.feed_overlap(feed, current).collect()}
    assert got == {10: (3, 1, 10.0)}
    wider = {r.feed_id: tuple(r)[1:] for r in comparables.feed_overlap(feed, current, 11.0).collect()}
    assert wider == {10: (4, 1, 10.0), 11: (2, 3, -10.5)}


def test_overlap_equals_a_plain_search(spark, sf001, current):
    def key(r):
        texts = [" ".join((t or "").lower().split()) for t in (r.location, r.property_type)]
        return None if {"", "-"} & set(texts) or r.bedrooms is None or r.area_sqft is None else (*texts, r.bedrooms)

    stock = defaultdict(list)
    for r in current:
        stock[key(r)].append(r)
    want = {}
    for f in jobs.ingest_feed_with_header_map(spark, sf001).collect():
        near = [(abs(r.area_sqft - f.area_sqft), r.listing_id, r.area_sqft - f.area_sqft)
                for r in stock[key(f)] if abs(r.area_sqft - f.area_sqft) <= 10] if key(f) else []
        if near:
            want[f.listing_id] = (len(near), *min(near)[1:])
    assert want == {r.feed_id: tuple(r)[1:] for r in jobs.feed_overlap_report(spark, sf001).collect()}


def test_drift_of_requests(spark):
    schema = ("area_sqft DOUBLE, bedrooms BIGINT, bathrooms BIGINT, is_luxury INT, location STRING, property_type STRING, "
              "furnished STRING, bedroom_bucket STRING")
    # Made-up feature rows for the test.
    asked = [(100.0, 1, 1, 0, "A", "V", None, "1BR"), (300.0, 1, 1, 0, "B", "V", None, "1BR"), (None, 1, 1, 1, "C", "V", None, "1BR"), (300.0, 1, 1, 0, None, "V", None, "1BR")]
    known = [(100.0, 1, 2, 0, "A", "V", "F", "1BR"), (200.0, 1, 2, 0, "B", "V", "F", "1BR")]
    frame = spark.createDataFrame
    got = {r.feature: tuple(r)[1:] for r in drift.request_drift(frame(asked, schema), frame(known, schema)).collect()}
    assert len(got) == 8
    assert got["area_sqft"] == (25.0, pytest.approx(2 / 3), None)
    assert got["bathrooms"] == (0.0, 1.0, None) and got["bedrooms"] == (0.0, 0.0, None) and got["is_luxury"] == (0.0, 0.25, None)
    assert got["location"] == (25.0, pytest.approx(1 / 3), pytest.approx(100 / 3))
    assert got["furnished"] == (100.0, None, None)
    empty = drift.request_drift(frame([], schema), frame(known, schema)).collect()
    assert len(empty) == 8 and all(tuple(r)[1:] == (None, None, None) for r in empty)


def test_history_periods(spark, sf001, current):
    def seen(day, price):
        return (1, DAY[day], price, 10.0, 1, 1, "A", "V", None, "S")

    # Made-up scrapes for the test: a repeated delivery, and a price that returns after a change.
    rows = [seen(4, 5.0), seen(0, 5.0), seen(1, 5.0), seen(1, 5.0), seen(2, None), seen(3, None)]
    got = versions.listing_history(spark.createDataFrame(rows, LISTING)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.versions, r.price) for r in got] == [
        (DAY[0], DAY[2], 2, 5.0), (DAY[2], DAY[4], 2, None), (DAY[4], None, 1, 5.0)]
    history = jobs.listing_history(spark, sf001).collect()
    last = {r.listing_id: [r[c] for c in versions.VALUE_COLUMNS] for r in history if r.valid_to is None}
    assert last == {r.listing_id: [r[c] for c in versions.VALUE_COLUMNS] for r in current}
    count = Counter()
    for r in history:
        count[r.listing_id] += r.versions
    assert count == {r.listing_id: r.version_count for r in current}


def test_sales_meet_the_listing_as_last_seen_before(spark, sf001):
    sales = [r for r in spark.read.parquet(f"{sf001}/sold_prices.parquet").collect() if r.sold_price and 1e5 < r.sold_price < 1e8]
    seen = defaultdict(dict)
    for r in jobs.clean(spark, sf001).collect():
        seen[r.listing_id][r.scraped_at] = r.price
    got = {r.sale_id: r for r in jobs.realised_price_evaluation(spark, sf001).collect()}
    assert set(got) == {r.sale_id for r in sales}
    for r in sales:
        earlier = [t for t in seen[r.listing_id] if t <= r.sold_at]
        asking = seen[r.listing_id][max(earlier)] if earlier else None
        assert got[r.sale_id].asking_price == asking
        assert _close(got[r.sale_id].asking_gap_aed, None if asking is None else r.sold_price - asking)
    assert any(r.residual_aed is not None for r in got.values())


def test_residuals_agree_with_the_saved_metadata(spark, sf001):
    rows = jobs.tuned_model_residuals(spark, sf001).toPandas()
    saved = jobs.train_price_model(spark, sf001).first()
    assert not rows.isna().any().any() and set(rows.model_name) == {saved.model_name}
    assert round(float((rows.residual_aed**2).mean() ** 0.5)) == saved.test_rmse_aed
    assert round(float(rows.residual_aed.abs().mean())) == saved.test_mae_aed
    tested = jobs.training_rows(spark, sf001).filter("is_test").select("listing_id").toPandas()
    assert sorted(rows.listing_id) == sorted(tested.listing_id)


def test_model_rows_push_their_bounds_into_the_scan(spark, sf001, capsys):
    for rows in (jobs.complete_cases(spark, sf001), jobs.train_test_split(spark, sf001)):
        rows.explain("formatted")
        plan = capsys.readouterr().out
        assert "GreaterThan(price,100000.0)" in plan and "LessThan(area_sqft,50000.0)" in plan


def test_new_files_make_a_new_model(spark, sf001, tmp_path):
    folder = str(tmp_path / "tables")
    listings = spark.read.parquet(f"{sf001}/raw_listings.parquet")
    listings.write.parquet(f"{folder}/raw_listings.parquet")
    before = jobs.ridge_regression(spark, folder).count()
    # The same listings at places made up for the test.
    moved = listings.withColumn("address", F.concat("address", F.lit(" II"))).withColumn("listing_id", F.col("listing_id") + 10**9)
    moved.write.mode("append").parquet(f"{folder}/raw_listings.parquet")
    terms = {r.term for r in jobs.ridge_regression(spark, folder).collect()}
    names = jobs.feature_vector(spark, folder).first().feature_names
    assert len(terms) > before and terms == {"intercept", *names}
