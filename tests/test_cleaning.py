"""Cleaning rules, filters and report edge cases on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens.functions import cleaning
from estatelens.functions.numeric import bedroom_bucket, request_bedroom_bucket
from estatelens.operators import filters, reports
from estatelens.sources.listings import absent_standard_columns, clean_listings, standardize_columns


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_price(spark):
    got = _one(spark, ["1,800,000", "1e6", "-3", "AED 5", "12d", "nan", "", "inf", " 12\t", "1 2", None,
                       "N/A", "1.8e6", ".5", "0", "1e999"], cleaning.clean_price)
    assert got == [1800000.0, 1e6, -3.0, None, None, None, None, None, 12.0, None, None,
                   None, 1.8e6, 0.5, 0.0, None]


def test_clean_area(spark):
    got = _one(spark, ["1,208 sqft", "950", "1,208.5 sqft", "0 sqft", "1,208 SQFT", "90 sqm", "1208 sq ft",
                       "N/A"], cleaning.clean_area)
    assert got == [1208.0, 950.0, 1208.5, 0.0, None, None, None, None]


def test_clean_bedrooms(spark):
    got = _one(spark, ["3 beds", "STUDIO", "Studio + 1", "7+", "2-3 beds", "٣ beds", "none", "-", "12 beds",
                       "99999999999999999999 beds", None, "NaN"], cleaning.clean_bedrooms)
    assert got == [3, 0, 0, 7, 2, 3, None, None, 12, None, None, None]


def test_clean_bathrooms(spark):
    got = _one(spark, ["2 baths", "2.5 baths", "Studio", "1 bath", None], cleaning.clean_bathrooms)
    assert got == [2, 2, None, 1, None]


def test_bedroom_buckets(spark):
    vals = [0, 4, 5, 100, 101, -1, None, 1, 3]
    assert _one(spark, vals, bedroom_bucket, "bigint") == ["Studio", "4BR", "5BR+", "5BR+", None, None, None,
                                                            "1BR", "3BR"]
    assert _one(spark, [7, 101, -1, None, 0], request_bedroom_bucket, "bigint") == [
        "5BR+", "5BR+", None, None, "Studio"]


def _listings(spark, rows):
    # Made-up listing rows for the test.
    schema = "listing_id BIGINT, price DOUBLE, area_sqft DOUBLE, bedrooms BIGINT, bathrooms BIGINT, " \
             "location STRING, property_type STRING, furnished STRING, purpose STRING"
    return spark.createDataFrame(rows, schema)


def test_for_sale_rule(spark):
    df = _listings(spark, [(i, 1e6, 900.0, 2, 2, "A", "Villa", "Furnished", p)
                           for i, p in enumerate(["For Sale", "BUY", "resale", "for-rent", None, "Rental"])])
    kept = sorted(r.listing_id for r in filters.for_sale_listings(df).collect())
    assert kept == [0, 1, 2]
    assert filters.for_sale_listings(df.drop("purpose")).count() == 6


def test_modelling_bounds_are_strict(spark):
    rows = [(1, 100_000.0, 900.0, 2, 2, "A", "Villa", "F", "For Sale"),
            (2, 100_000_000.0, 900.0, 2, 2, "A", "Villa", "F", "For Sale"),
            (3, 500_000.0, 100.0, 2, 2, "A", "Villa", "F", "For Sale"),
            (4, 500_000.0, 50_000.0, 2, 2, "A", "Villa", "F", "For Sale"),
            (5, 500_000.0, 900.0, None, 2, "A", "Villa", "F", "For Sale"),
            (6, 500_000.0, 900.0, 2, None, None, None, None, "For Sale")]
    got = [r.listing_id for r in filters.modelling_dataset(_listings(spark, rows)).collect()]
    assert got == [6]
    with pytest.raises(ValueError, match="furnished"):
        filters.modelling_dataset(_listings(spark, rows).drop("furnished"))


def test_reports_null_location_is_a_group_not_a_distinct_value(spark):
    rows = [(1, 1e6, 1000.0, 1, 1, None, "Villa", "F", "x"), (2, 2e6, 1000.0, 1, 1, None, "Villa", "F", "x"),
            (3, 3e6, 1000.0, 1, 1, "B", "villa ", "F", "x"), (4, 0.0, 1000.0, 1, 1, "C", "Villa", "F", "x")]
    valid = filters.valid_listings(_listings(spark, rows))
    ov = reports.market_overview(valid).first()
    assert (ov.total_listings, ov.unique_locations, ov.property_types) == (3, 1, 2)
    top = reports.price_by_location(valid, 15).collect()
    assert [(r.location, r.listings) for r in top] == [(None, 2), ("B", 1)]


def test_overview_of_empty_input(spark):
    ov = reports.market_overview(filters.valid_listings(_listings(spark, []))).first()
    assert ov.total_listings == 0 and ov.unique_locations == 0 and ov.avg_price_aed is None


def test_bedroom_and_furnishing_reports_need_no_area(spark):
    rows = [(1, 1e6, None, 2, 1, "A", "Villa", "Furnished", "x"), (2, 3e6, 100.0, 2, 1, "A", "Villa", "furnished", "x")]
    df = _listings(spark, rows)
    assert [(r.bedrooms, r.listings) for r in reports.price_by_bedrooms(df).collect()] == [(2, 2)]
    assert [r.furnished for r in reports.furnished_premium(df).collect()] == ["furnished", "Furnished"]


def test_outlier_edges(spark):
    rows = [(1, 200_000.0, 1000.0, 1, 1, "A", "V", "F", "x"),        # ratio 200: not an outlier
            (2, 199_600.0, 1000.0, 1, 1, "A", "V", "F", "x"),        # 199.6: outlier shown as 200
            (3, 10_000_000.0, 1000.0, 1, 1, "A", "V", "F", "x"),     # 10,000: not an outlier
            (4, 10_000_001.0, 1000.0, 1, 1, "A", "V", "F", "x")]
    got = [(r.listing_id, r.price_per_sqft) for r in reports.price_outliers(_listings(spark, rows)).collect()]
    assert got == [(2, 200.0), (4, 10000.0)]


def test_standardize_and_clean_any_header_layout(spark):
    # Made-up raw rows: one header already standard, one missing.
    raw = spark.createDataFrame([("7", "1,000,000", "1,000 sqft", "Studio", "Marina  Crest ")],
                                "listing_id STRING, price STRING, size_sqft STRING, bedroom STRING, address STRING")
    std = standardize_columns(raw)
    assert std.columns == ["listing_id", "price", "area_sqft", "bedrooms", "location"]
    assert absent_standard_columns(raw) == ["bathrooms", "property_type", "furnished", "purpose"]
    row = clean_listings(raw, passthrough=("listing_id",)).first()
    assert (row.listing_id, row.price, row.area_sqft, row.bedrooms, row.location) == (
        7, 1e6, 1000.0, 0, "Marina  Crest ")


def test_csv_reader_keeps_text_and_nulls_tokens(spark, tmp_path):
    # Made-up listing file for the test: quoted commas, doubled quotes, a line
    # break inside a field, edge white space, a missing-value token and an empty field.
    path = tmp_path / "drop.csv"
    path.write_text(
        'listing_id,price,address,furnishing\n'
        '1,"1,800,000","Tower ""A"", Marina",  Furnished \n'
        '2,N/A,"Line one\nline two",\n'
        '3,NA,,"n/a "\n',
        encoding="utf-8",
    )
    from estatelens.sources.listings import read_listing_csv
    rows = sorted(read_listing_csv(spark, str(path)).collect())
    assert [tuple(r) for r in rows] == [
        ("1", "1,800,000", 'Tower "A", Marina', "  Furnished "),
        ("2", None, "Line one\nline two", None),
        ("3", None, None, "n/a "),
    ]
    with pytest.raises(FileNotFoundError, match="missing-folder"):
        read_listing_csv(spark, str(tmp_path / "missing-folder"))
