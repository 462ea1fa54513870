"""What current listings say about each other: comparable prices, rental yields, overlap of two portals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.filters import in_modelling_range, is_for_sale, valid_listings
from estatelens.operators.ranks import grouped_quantiles

COMPARABLE_KEYS = ["location", "property_type", "bedrooms"]


def comparable_price_estimate(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Price each request from the listings for sale with its location, type and bedrooms.

    The estimate is the comparables' median price per square foot times the
    requested area, with the quartiles as low and high end. All three are NULL
    without comparables or without a positive area.
    """
    ratio = (F.col("price") / F.col("area_sqft")).alias("ratio")
    offers = current.filter(in_modelling_range() & is_for_sale()).select(*COMPARABLE_KEYS, ratio)
    prices = grouped_quantiles(offers.na.drop(subset=COMPARABLE_KEYS), COMPARABLE_KEYS, "ratio", [0.25, 0.5, 0.75])
    area = F.when(F.col("area_sqft") > 0, F.col("area_sqft"))
    return requests.join(prices, COMPARABLE_KEYS, "left").select(
        "request_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("comparables"),
        *[(F.col("quantiles")[i] * area).alias(name) for i, name in enumerate(["low_aed", "estimate_aed", "high_aed"])],
    )


def rental_yields(current: DataFrame) -> DataFrame:
    """Gross yearly rent as a percentage of the sale price, per location and property type.

    Compares the median rent and the median sale price per square foot, where
    a group has listings of both kinds. NULL locations and types are groups too.
    """
    sale = F.coalesce(is_for_sale(), F.lit(False))
    offers = valid_listings(current).filter(sale | F.lower("purpose").contains("rent")).select(
        "location", "property_type", sale.alias("sale"), (F.col("price") / F.col("area_sqft")).alias("ratio"))
    medians = grouped_quantiles(offers, ["location", "property_type", "sale"], "ratio", [0.5])

    def side(wanted: Column, column: Column) -> Column:
        return F.max(F.when(wanted, column))

    both = medians.groupBy("location", "property_type").agg(
        side(F.col("sale"), F.col("n")).alias("sale_listings"),
        side(~F.col("sale"), F.col("n")).alias("rent_listings"),
        side(F.col("sale"), F.col("quantiles")[0]).alias("sale_price_per_sqft"),
        side(~F.col("sale"), F.col("quantiles")[0]).alias("rent_per_sqft"),
    )
    return both.filter("sale_listings > 0 AND rent_listings > 0").withColumn(
        "gross_yield_pct", 100 * F.col("rent_per_sqft") / F.col("sale_price_per_sqft"))


def _plain(text: str) -> Column:
    """Text without differences of letter case and white space; NULL for blank text and '-'."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
    return F.when(~plain.isin("", "-"), plain).alias(text)


def feed_overlap(feed: DataFrame, current: DataFrame, area_tolerance: float = 10.0) -> DataFrame:
    """Listings of another portal that match current listings in location, type, bedrooms and nearly in area.

    Both sides are first reduced to their distinct areas per location, type and
    bedrooms. Only those are compared, band by band, so a busy district makes
    as many pairs as it has different areas, however many listings share them.
    """
    keys = ["location", "property_type", "bedrooms"]
    match = [_plain("location"), _plain("property_type"), "bedrooms", "area_sqft"]
    # Wider than the tolerance, so that matching areas lie in the same or in neighbouring bands.
    band = F.rint(F.col("area_sqft") / (2 * area_tolerance + 1))
    wanted = feed.select(F.col("listing_id").alias("feed_id"), *match).na.drop()
    offered = (
        current.select("listing_id", *match).na.drop().groupBy(*keys, "area_sqft")
        .agg(F.count(F.lit(1)).alias("n"), F.min("listing_id").alias("listing_id"))
        .select(*keys, band.alias("band"), F.col("area_sqft").alias("offered_sqft"), "n", "listing_id")
    )
    areas = wanted.select(*keys, "area_sqft").distinct().withColumn(
        "band", F.explode(F.array_distinct(F.array(band - 1, band, band + 1))))
    diff = F.col("offered_sqft") - F.col("area_sqft")
    found = (
        areas.join(offered, [*keys, "band"]).filter(F.abs(diff) <= area_tolerance)
        .groupBy(*keys, "area_sqft")
        .agg(F.sum("n").alias("matches"),
             F.min(F.struct(F.abs(diff).alias("away"), "listing_id", diff.alias("diff"))).alias("nearest"))
    )
    return wanted.join(found, [*keys, "area_sqft"]).select(
        "feed_id", "matches", "nearest.listing_id", F.col("nearest.diff").alias("area_diff_sqft"))
