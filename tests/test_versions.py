"""The current-listings upsert: batch-size invariance, replays and late versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from estatelens.operators import versions
from estatelens.sources.listings import clean_listings, load_raw_listings


def _rows(df):
    return sorted(tuple(r) for r in df.select(versions.CURRENT_COLUMNS).collect())


def _merge(spark, clean, root, days):
    """Merge in slices of so many arrival days, oldest first."""
    store = versions.ListingVersionStore(spark, root)
    first, last = clean.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    while first <= last:
        end = first + dt.timedelta(days=days)
        store.upsert(clean.filter((F.col("ingested_at") >= first) & (F.col("ingested_at") < end)), first.isoformat().replace(":", ""))
        first = end
    return store


def test_any_batch_size_gives_the_one_pass_table(spark, sf001, tmp_path):
    raw = load_raw_listings(spark, f"{sf001}/raw_listings.parquet")
    clean = clean_listings(raw, passthrough=("listing_id", "scraped_at", "ingested_at")).cache()
    want = _rows(versions.latest_versions(clean))
    assert _rows(_merge(spark, clean, str(tmp_path / "monthly"), 30).current()) == want
    whole = _merge(spark, clean, str(tmp_path / "whole"), 1000)
    assert _rows(whole.current()) == want
    # Merging the same rows again changes nothing.
    assert whole.merge(clean) is False
    assert _rows(whole.current()) == want


def test_merging_a_table_that_has_grown(spark, sf001, tmp_path):
    raw = load_raw_listings(spark, f"{sf001}/raw_listings.parquet")
    clean = clean_listings(raw, passthrough=("listing_id", "scraped_at", "ingested_at")).cache()
    middle = clean.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    # The first delivery lacks the later days and a third of the earlier days' rows.
    early = clean.filter((F.col("ingested_at") < middle) & (F.col("listing_id") % 3 != 0))
    store = versions.ListingVersionStore(spark, str(tmp_path / "grown"))
    assert store.merge(early)
    assert _rows(store.current()) == _rows(versions.latest_versions(early))
    assert store.merge(clean)
    assert _rows(store.current()) == _rows(versions.latest_versions(clean))


def test_late_older_version_never_replaces_newer(spark, tmp_path):
    # Made-up listing versions for the test.
    schema = ("listing_id BIGINT, scraped_at TIMESTAMP, price DOUBLE, area_sqft DOUBLE, bedrooms BIGINT, "
              "bathrooms BIGINT, location STRING, property_type STRING, furnished STRING, purpose STRING")
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 5)
    new = spark.createDataFrame([(1, t2, 900.0, 10.0, 1, 1, "A", "V", "F", "S")] * 2, schema)
    old = spark.createDataFrame([(1, t1, 1000.0, 10.0, 1, 1, "A", "V", "F", "S")], schema)
    store = versions.ListingVersionStore(spark, str(tmp_path / "s"))
    store.upsert(new, "b1")
    store.upsert(old, "b2")
    store.upsert(new, "b3")  # the same version delivered again later
    row = store.current().first()
    assert (row.price, row.scraped_at, row.first_scraped_at, row.version_count) == (900.0, t2, t1, 2)


def test_price_changes_follow_scrape_order(spark):
    schema = "listing_id BIGINT, scraped_at TIMESTAMP, price DOUBLE"
    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    # Made-up scrapes for the test: a repeated copy and a listing seen once.
    df = spark.createDataFrame([(1, t[2], 80.0), (1, t[0], 100.0), (1, t[0], 100.0), (2, t[1], 5.0)], schema)
    rows = versions.listing_price_changes(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.version_count, r.first_price, r.latest_price, r.price_change) == (2, 100.0, 80.0, -20.0)
    assert abs(r.change_share + 0.2) < 1e-12


def test_latest_versions_are_sent_to_their_listing_once(spark):
    seen = spark.createDataFrame([(1, dt.datetime(2024, 1, d), f"place {d}") for d in (1, 2, 2)], "listing_id long, scraped_at timestamp, location string")
    latest = versions.latest_versions(seen, ["location"])
    assert [tuple(r) for r in latest.select("location", "version_count").collect()] == [("place 2", 2)]
    plan = latest.drop("version_count")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
