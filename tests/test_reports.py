"""Market reports and the clean table agree with DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from estatelens import jobs
from estatelens.functions import cleaning
from estatelens.operators import features, filters, profiling, quality, reports, scoring, versions
from estatelens.plans import sources
from estatelens.sources import listings
from tests.sql_check import assert_same

REPORTS = [
    (jobs.market_overview, reports.MARKET_OVERVIEW_SQL, True),
    (jobs.price_by_location, reports.PRICE_BY_LOCATION_SQL, True),
    (jobs.price_by_type, reports.PRICE_BY_TYPE_SQL, True),
    (jobs.price_by_bedrooms, reports.PRICE_BY_BEDROOMS_SQL, True),
    (jobs.furnished_premium, reports.FURNISHED_PREMIUM_SQL, True),
    (jobs.price_outliers, reports.PRICE_OUTLIERS_SQL, True),
    (jobs.top_locations_by_price, reports.TOP_LOCATIONS_BY_PRICE_SQL, True),
    (jobs.category_domains, reports.CATEGORY_DOMAINS_SQL, True),
    (jobs.valid_listings, filters.VALID_LISTINGS_SQL, False),
    (jobs.for_sale_listings, filters.FOR_SALE_LISTINGS_SQL, False),
    (jobs.standardize_columns, cleaning.STANDARDIZE_COLUMNS_SQL, False),
    (jobs.clean_price, cleaning.CLEAN_PRICE_SQL, False),
    (jobs.clean_area, cleaning.CLEAN_AREA_SQL, False),
    (jobs.clean_bedrooms, cleaning.CLEAN_BEDROOMS_SQL, False),
    (jobs.clean_bathrooms, cleaning.CLEAN_BATHROOMS_SQL, False),
    (jobs.quarantine_bad_listings, quality.QUARANTINE_BAD_LISTINGS_SQL, False),
    (jobs.duplicate_delivery_check, quality.DUPLICATE_DELIVERY_CHECK_SQL, True),
    (jobs.log_price, features.LOG_PRICE_SQL, False),
    (jobs.price_per_sqft, features.PRICE_PER_SQFT_SQL, False),
    (jobs.percentile_trim, features.PERCENTILE_TRIM_SQL, False),
    (jobs.bedroom_bucket, features.BEDROOM_BUCKET_SQL, False),
    (jobs.luxury_flag, features.LUXURY_FLAG_SQL, False),
    (jobs.complete_cases, features.COMPLETE_CASES_SQL, False),
    (jobs.train_test_split, features.TRAIN_TEST_SPLIT_SQL, False),
    (jobs.standard_scale, features.STANDARD_SCALE_SQL, False),
    (jobs.one_hot_encode, features.ONE_HOT_ENCODE_SQL, False),
    (jobs.merge_listing_versions, versions.MERGE_LISTING_VERSIONS_SQL, False),
    (jobs.ingest_feed_with_header_map, listings.INGEST_FEED_SQL, False),
    (jobs.request_features, scoring.REQUEST_FEATURES_SQL, False),
    (jobs.listing_price_changes, versions.LISTING_PRICE_CHANGES_SQL, True),
    (jobs.combine_listing_sources, sources.COMBINE_LISTING_SOURCES_SQL, False),
    (jobs.location_price_trend, reports.LOCATION_PRICE_TREND_SQL, True),
    (jobs.modelling, filters.MODELLING_DATASET_SQL, False),
    (jobs.missing_values, profiling.MISSING_VALUES_SQL, True),
    (jobs.price_histogram, profiling.PRICE_HISTOGRAM_SQL, True),
    (jobs.log_price_histogram, profiling.LOG_PRICE_HISTOGRAM_SQL, True),
    (jobs.price_skewness, profiling.PRICE_SKEWNESS_SQL, True),
    (jobs.area_price_correlation, profiling.AREA_PRICE_CORRELATION_SQL, True),
    (jobs.correlation_matrix, profiling.CORRELATION_MATRIX_SQL, True),
    (jobs.price_per_sqft_bounds, profiling.PRICE_PER_SQFT_BOUNDS_SQL, True),
    (jobs.outlier_share, profiling.OUTLIER_SHARE_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=[j.__name__ for j, _, _ in REPORTS])
def test_matches_sql(spark, data_root, folder, job, sql, ordered):
    """Same rows as the SQL statement, on regular tables and on tables with nulls and repeats."""
    tables = str(data_root / folder)
    assert_same(job(spark, tables), tables, sql, ordered=ordered, rel=1e-9)


def test_entry_point_manifests(spark, sf001):
    reports_written = {r.report: r.rows for r in jobs.market_report_refresh(spark, sf001).collect()}
    assert list(reports_written) == ["market_overview", "price_by_location", "price_by_type", "price_by_bedrooms",
                                     "furnished_premium", "price_outliers"]
    assert reports_written["market_overview"] == 1 and reports_written["price_by_location"] <= 15
    assert reports_written["price_outliers"] <= 20
    n = jobs.modelling_dataset(spark, sf001).count()
    profile = {r.result: r.rows for r in jobs.eda_profile_report(spark, sf001).collect()}
    assert profile["table_profile"] == 6 and profile["price_histogram"] == 80
    assert profile["log_price_histogram"] == 80 and profile["price_skewness"] == 2
    assert profile["correlation_matrix"] == 16 and profile["seeded_sample"] == min(5000, n)
    assert profile["missing_values"] == jobs.missing_values(spark, sf001).count()
    stages = {r.stage: r.row_count for r in jobs.table_profile(spark, sf001).collect()}
    assert stages["modelling"] == n and stages["complete"] == jobs.complete_cases(spark, sf001).count()


def test_adhoc_sql_on_the_clean_table(spark, sf001):
    from estatelens.plans.reports import run_sql
    table = jobs.ingest_clean_table(spark, sf001)
    got = run_sql(spark, table, "SELECT count(*) AS n FROM properties WHERE bedrooms >= :beds", {"beds": 3}).first()
    want = jobs.clean(spark, sf001).filter("bedrooms >= 3").count()
    assert got.n == want
    with pytest.raises(FileNotFoundError, match="clean listings table"):
        run_sql(spark, "/tmp/no-such-clean-table", "SELECT 1")
