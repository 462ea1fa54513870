"""Time to sale, like-for-like premiums, permutation importance and monthly releases, against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens import jobs
from estatelens.operators import durations, models, premiums, versions
from estatelens.plans import releases, training


def test_time_to_sale_equals_a_plain_product(spark, sf001):
    got = {r.location: r for r in jobs.time_to_sale_report(spark, sf001).collect()}
    current = [r for r in versions.latest_versions(jobs.clean(spark, sf001)).collect()
               if r.purpose and any(word in r.purpose.lower() for word in ("sale", "buy"))]
    sales = spark.read.parquet(f"{sf001}/sold_prices.parquet").collect()
    end = max([r.sold_at for r in sales] + [jobs.clean(spark, sf001).agg(F.max("scraped_at")).first()[0]])
    sold_at = defaultdict(list)
    for r in sales:
        sold_at[r.listing_id].append(r.sold_at)
    homes = defaultdict(list)
    for r in current:
        first = min((t for t in sold_at[r.listing_id] if t >= r.first_scraped_at), default=None)
        homes[r.location].append(((first or end) - r.first_scraped_at, first is not None))
    assert set(got) == set(homes) and any(r.sold for r in got.values())
    for location, lasted in homes.items():
        row = got[location]
        assert (row.listings, row.sold) == (len(lasted), sum(sold for _, sold in lasted))
        for days in (30, 60, 90):
            limit, unsold = dt.timedelta(days=days), 1.0
            for t in {t for t, sold in lasted if sold and t <= limit}:
                unsold *= 1 - sum(sold and d == t for d, sold in lasted) / sum(d >= t for d, _ in lasted)
            known = all(sold for _, sold in lasted) or max(d for d, _ in lasted) >= limit
            assert row[f"sold_{days}d_pct"] == (pytest.approx(100 * (1 - unsold)) if known else None)


def test_time_to_sale_without_sales_or_offers(spark):
    offers = spark.createDataFrame([(1, "Hill", dt.datetime(2026, 1, 1)), (2, None, dt.datetime(2026, 2, 20))],
                                   "listing_id long, location string, first_scraped_at timestamp")
    sales = spark.createDataFrame([], "listing_id long, sold_at timestamp")
    scrapes = spark.createDataFrame([(dt.datetime(2026, 3, 10),)], "scraped_at timestamp")
    got = {tuple(r) for r in durations.time_to_sale(offers, sales, scrapes).collect()}
    assert got == {("Hill", 1, 0, 0.0, 0.0, None), (None, 1, 0, None, None, None)}
    assert durations.time_to_sale(offers.limit(0), sales, scrapes.limit(0)).count() == 0


def test_premiums_equal_least_squares_and_leave_open_what_is_open(spark):
    # Made-up homes; those of the island were all seen in a month without other locations.
    rng = np.random.default_rng(2)
    homes = []
    for i in range(400):
        island = i % 40 == 0
        month = 9 if island else int(rng.integers(1, 4))
        place = f"Island {i % 3}" if island else f"Street {i % 11}"
        homes.append((i, dt.datetime(2026, month, 5), float(rng.uniform(11, 14)), float(rng.integers(300, 5000)), place,
                      ["Flat", "Villa"][int(rng.integers(0, 2))], ["yes", "no"][int(rng.integers(0, 2))], ["1BR", "2BR", "Studio"][int(rng.integers(0, 3))]))
    df = spark.createDataFrame(homes + homes[:50], "listing_id long, scraped_at timestamp, log_price double, area_sqft double, "
                                                   "location string, property_type string, furnished string, bedroom_bucket string")
    got = {(r.feature, r.value): r for r in premiums.like_for_like_premiums(df).collect()}

    rows = [dict(zip(premiums.FEATURES, (*h[4:], h[1].strftime("%Y-%m")))) for h in homes]
    values = [(f, v) for f in premiums.FEATURES for v in sorted({r[f] for r in rows})]
    x = np.array([[float(r[f] == v) for f, v in values] for r in rows])
    effects = np.linalg.pinv(x) @ np.log([np.expm1(h[2]) / h[3] for h in homes])
    assert set(got) == set(values)
    for i, (f, v) in enumerate(values):
        own = [(-x[:, j].sum(), w, j) for j, (g, w) in enumerate(values) if g == f]
        contrast = np.zeros(len(values))
        contrast[i] += 1
        contrast[min(own)[2]] -= 1
        determined = np.allclose(np.linalg.pinv(x) @ x @ contrast, contrast, atol=1e-8)
        assert got[f, v].versions == x[:, i].sum()
        assert got[f, v].price_ratio == (pytest.approx(np.exp(contrast @ effects)) if determined else None)
    assert got["month", "2026-09"].price_ratio is None and got["location", "Island 0"].price_ratio is None
    assert premiums.like_for_like_premiums(df.limit(0)).count() == 0


def test_permutation_importance(spark):
    # Made-up homes whose price follows their area alone; all are furnished alike.
    rng = np.random.default_rng(4)
    rows = [(i, float(a), int(rng.integers(0, 4)), 2, 0, f"Street {i % 5}", "Flat", "yes", "1BR", float(12 + a / 1000))
            for i, a in enumerate(rng.integers(300, 4000, 300))]
    df = spark.createDataFrame(rows, "listing_id long, area_sqft double, bedrooms int, bathrooms int, is_luxury int, location string, "
                                     "property_type string, furnished string, bedroom_bucket string, log_price double")
    model = training.fit_ridge(df)
    first = {r.feature: r for r in models.permutation_importance(model, df, repeats=3).collect()}
    again = {r.feature: r for r in models.permutation_importance(model, df.repartition(7), repeats=3).collect()}
    assert len(first) == 8 and len({r.base_r2 for r in first.values()}) == 1
    # With independent values in place of its own, the model errs by twice the variance.
    assert first["area_sqft"].importance_mean == pytest.approx(2, abs=0.3) and first["area_sqft"].importance_std > 0
    for f, r in first.items():
        assert again[f].importance_mean == pytest.approx(r.importance_mean, abs=1e-9)
        assert f == "area_sqft" or abs(r.importance_mean) < 0.01
    assert abs(first["furnished"].importance_mean) < 1e-12


def test_monthly_releases(spark, sf001):
    rows = jobs.monthly_model_release(spark, sf001).orderBy("month").collect()
    path = jobs.releases_path(spark, sf001)
    assert rows[0].released and rows[0].in_service_month is None
    serving = None
    for r in rows:
        assert r.in_service_month == serving
        assert r.released == (serving is None or r.candidate_r2 > r.in_service_r2)
        serving = r.month if r.released else serving

    last = rows[-1]
    raw = jobs.read_table(spark, jobs.ingest_clean_table(spark, sf001))
    before = raw.filter(F.col("ingested_at") < F.lit(last.month))
    new = raw.filter(F.col("ingested_at") >= F.lit(last.month)).join(before, "listing_id", "left_anti")
    train, test = training.prepare_model_rows(before).rows, training.prepare_model_rows(new).rows
    assert (last.training_rows, last.test_rows) == (train.count(), test.count())
    assert models.holdout_metrics(training.fit_ridge(train).transform(test)).first().r2_log == pytest.approx(last.candidate_r2)
    in_service = releases.model_in_service(spark, path)
    expected = last.candidate_r2 if last.released else last.in_service_r2
    assert models.holdout_metrics(in_service.transform(test)).first().r2_log == pytest.approx(expected)
