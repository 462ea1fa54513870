"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import numpy as np

from estatelens import jobs
from estatelens.operators import features, filters, reports
from tests.sql_check import duck


def _rank_window(values: np.ndarray, est: float, lo_q: float, hi_q: float) -> bool:
    v = np.sort(values)
    n = len(v)
    ranks = np.nonzero(v == est)[0] + 1
    return ranks.size > 0 and ranks.max() >= math.floor(lo_q * n) and ranks.min() <= math.ceil(hi_q * n)


def test_percentile_sketches_meet_rank_error(spark, sf01):
    ratios = duck(sf01, f"{filters.MODELLING_SQL} SELECT price / area_sqft AS r FROM modelling")["r"].to_numpy()
    row = jobs.approx_price_per_sqft_bounds(spark, sf01).first()
    assert row.n == len(ratios)
    assert _rank_window(ratios, row.p01_est, 0.009, 0.011)
    assert _rank_window(ratios, row.p99_est, 0.989, 0.991)
    trimmed = duck(sf01, f"{features.PERCENTILE_TRIM_SQL}")["price_per_sqft"].to_numpy()
    lux = jobs.approx_luxury_threshold(spark, sf01).first()
    assert lux.n == len(trimmed) and _rank_window(trimmed, lux.threshold_est, 0.799, 0.801)
    assert abs(lux.luxury_share - np.mean(trimmed >= lux.threshold_est)) < 1e-12


def test_distinct_count_sketch_within_five_percent(spark, sf01):
    exact = duck(sf01, reports.MARKET_OVERVIEW_SQL).iloc[0]
    est = jobs.approx_unique_locations(spark, sf01).first()
    assert est.total_listings == exact.total_listings
    assert abs(est.unique_locations_est - exact.unique_locations) <= max(1, 0.05 * exact.unique_locations)
    assert abs(est.property_types_est - exact.property_types) <= max(1, 0.05 * exact.property_types)


def test_busiest_locations_within_error(spark, sf01):
    counts = duck(sf01, reports.PRICE_BY_LOCATION_SQL.replace("LIMIT 15", ""))
    exact = dict(zip(counts["location"].where(counts["location"].notna(), None), counts["listings"]))
    n = int(counts["listings"].sum())
    eps = 0.001 * n
    kth = sorted(exact.values(), reverse=True)[14]
    got = {r.location: r.listings_est for r in jobs.approx_top_locations(spark, sf01).collect()}
    assert len(got) <= 15
    for loc, est in got.items():
        assert abs(est - exact[loc]) <= eps and exact[loc] >= kth - 2 * eps
    for loc, c in exact.items():
        if c > kth + 2 * eps:
            assert loc in got
