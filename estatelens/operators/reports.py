"""Market reports over the clean listings table.

Each report is one Catalyst plan: scan, partial aggregate, shuffle on the
group key, final aggregate, then a sort or a top-k. Partial aggregation
collapses a hot location before the shuffle, so a district holding a large
share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numeric import round_half_up, safe_ratio, utc_date
from estatelens.operators.filters import CLEAN_SQL

# Price per square foot outside (LOW, HIGH) marks a likely data error.
OUTLIER_LOW = 200.0
OUTLIER_HIGH = 10_000.0


def _ratio() -> F.Column:
    return safe_ratio(F.col("price"), F.col("area_sqft"))


def market_overview(valid: DataFrame) -> DataFrame:
    """One row: listing, location and type counts and price and area statistics."""
    return valid.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_distinct("location").alias("unique_locations"),
        F.count_distinct("property_type").alias("property_types"),
        round_half_up(F.min("price")).alias("min_price_aed"),
        round_half_up(F.max("price")).alias("max_price_aed"),
        round_half_up(F.avg("price")).alias("avg_price_aed"),
        round_half_up(F.avg("area_sqft")).alias("avg_area_sqft"),
    )


def location_stats(valid: DataFrame) -> DataFrame:
    """Per location: listings, mean price and mean of per-row price per sqft."""
    return valid.groupBy("location").agg(
        F.count(F.lit(1)).alias("listings"),
        round_half_up(F.avg("price")).alias("avg_price_aed"),
        round_half_up(F.avg(_ratio())).alias("avg_price_per_sqft"),
    )


def price_by_location(valid: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` busiest locations by listing count; ties by location, NULL first."""
    return (
        location_stats(valid)
        .orderBy(F.desc("listings"), F.asc_nulls_first("location"))
        .limit(top_n)
    )


def price_by_type(valid: DataFrame) -> DataFrame:
    """Per property type: listings, mean price, mean area, mean price per sqft; dearest first."""
    return (
        valid.groupBy("property_type")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            round_half_up(F.avg("price")).alias("avg_price_aed"),
            round_half_up(F.avg("area_sqft")).alias("avg_area_sqft"),
            round_half_up(F.avg(_ratio())).alias("avg_price_per_sqft"),
        )
        .orderBy(F.desc("avg_price_aed"), F.asc_nulls_first("property_type"))
    )


def price_by_bedrooms(clean: DataFrame) -> DataFrame:
    """Per bedroom count (priced rows; area not required): listings and price range."""
    return (
        clean.filter((F.col("price") > 0) & F.col("bedrooms").isNotNull())
        .groupBy("bedrooms")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            round_half_up(F.avg("price")).alias("avg_price_aed"),
            round_half_up(F.min("price")).alias("min_price_aed"),
            round_half_up(F.max("price")).alias("max_price_aed"),
        )
        .orderBy("bedrooms")
    )


def furnished_premium(clean: DataFrame) -> DataFrame:
    """Per furnishing state (priced rows): listings and mean price, dearest first."""
    return (
        clean.filter((F.col("price") > 0) & F.col("furnished").isNotNull())
        .groupBy("furnished")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            round_half_up(F.avg("price")).alias("avg_price_aed"),
        )
        .orderBy(F.desc("avg_price_aed"), F.asc("furnished"))
    )


def price_outliers(valid: DataFrame, limit: int = 20) -> DataFrame:
    """Listings with an implausible price per sqft, the first ``limit`` by rounded ratio.

    Low outliers sort first, so high ones show only when there are few low ones.
    """
    ratio = _ratio()
    return (
        valid.filter((ratio < OUTLIER_LOW) | (ratio > OUTLIER_HIGH))
        .select(
            "listing_id", "location", "property_type", "bedrooms", "area_sqft", "price",
            round_half_up(ratio).alias("price_per_sqft"),
        )
        .orderBy("price_per_sqft", "listing_id", "price", "area_sqft", F.asc_nulls_first("bedrooms"),
                 F.asc_nulls_first("location"), F.asc_nulls_first("property_type"))
        .limit(limit)
    )


def top_locations_by_price(valid: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` busiest locations re-sorted by mean price, cheapest first."""
    return price_by_location(valid, top_n).orderBy(F.asc("avg_price_aed"), F.asc_nulls_first("location"))


def category_domains(valid: DataFrame, top_locations: int = 50) -> DataFrame:
    """Choice lists for the pricing form: busiest locations and all property types.

    The location limit applies before NULL is dropped, so fewer than
    ``top_locations`` may remain.
    """
    locations = (
        price_by_location(valid, top_locations)
        .filter(F.col("location").isNotNull())
        .select(F.lit("location").alias("dimension"), F.col("location").alias("value"))
    )
    types = (
        valid.filter(F.col("property_type").isNotNull())
        .select(F.lit("property_type").alias("dimension"), F.col("property_type").alias("value"))
        .distinct()
    )
    return locations.unionByName(types).orderBy("dimension", "value")


_VALID_SQL = f"{CLEAN_SQL}, valid AS (SELECT * FROM clean WHERE price > 0 AND area_sqft > 0)"

MARKET_OVERVIEW_SQL = f"""{_VALID_SQL}
SELECT count(*) AS total_listings, count(DISTINCT location) AS unique_locations,
       count(DISTINCT property_type) AS property_types,
       round(min(price), 0) AS min_price_aed, round(max(price), 0) AS max_price_aed,
       round(avg(price), 0) AS avg_price_aed, round(avg(area_sqft), 0) AS avg_area_sqft
FROM valid
"""

_LOCATION_STATS_SQL = """
SELECT location, count(*) AS listings, round(avg(price), 0) AS avg_price_aed,
       round(avg(price / area_sqft), 0) AS avg_price_per_sqft
FROM valid GROUP BY location
"""

PRICE_BY_LOCATION_SQL = f"""{_VALID_SQL}
{_LOCATION_STATS_SQL}
ORDER BY listings DESC, location ASC NULLS FIRST LIMIT 15
"""

PRICE_BY_TYPE_SQL = f"""{_VALID_SQL}
SELECT property_type, count(*) AS listings, round(avg(price), 0) AS avg_price_aed,
       round(avg(area_sqft), 0) AS avg_area_sqft, round(avg(price / area_sqft), 0) AS avg_price_per_sqft
FROM valid GROUP BY property_type
ORDER BY avg_price_aed DESC, property_type ASC NULLS FIRST
"""

PRICE_BY_BEDROOMS_SQL = f"""{CLEAN_SQL}
SELECT bedrooms, count(*) AS listings, round(avg(price), 0) AS avg_price_aed,
       round(min(price), 0) AS min_price_aed, round(max(price), 0) AS max_price_aed
FROM clean WHERE price > 0 AND bedrooms IS NOT NULL
GROUP BY bedrooms ORDER BY bedrooms
"""

FURNISHED_PREMIUM_SQL = f"""{CLEAN_SQL}
SELECT furnished, count(*) AS listings, round(avg(price), 0) AS avg_price_aed
FROM clean WHERE price > 0 AND furnished IS NOT NULL
GROUP BY furnished ORDER BY avg_price_aed DESC, furnished ASC
"""

PRICE_OUTLIERS_SQL = f"""{_VALID_SQL}
SELECT listing_id, location, property_type, bedrooms, area_sqft, price,
       round(price / area_sqft, 0) AS price_per_sqft
FROM valid WHERE price / area_sqft < 200 OR price / area_sqft > 10000
ORDER BY price_per_sqft, listing_id, price, area_sqft, bedrooms NULLS FIRST,
         location NULLS FIRST, property_type NULLS FIRST
LIMIT 20
"""

TOP_LOCATIONS_BY_PRICE_SQL = f"""{_VALID_SQL},
top AS ({_LOCATION_STATS_SQL} ORDER BY listings DESC, location ASC NULLS FIRST LIMIT 20)
SELECT * FROM top ORDER BY avg_price_aed ASC, location ASC NULLS FIRST
"""

CATEGORY_DOMAINS_SQL = f"""{_VALID_SQL},
top AS ({_LOCATION_STATS_SQL} ORDER BY listings DESC, location ASC NULLS FIRST LIMIT 50)
SELECT * FROM (
  SELECT 'location' AS dimension, location AS value FROM top WHERE location IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'property_type' AS dimension, property_type AS value FROM valid WHERE property_type IS NOT NULL
) ORDER BY dimension, value
"""


def location_price_trend(valid: DataFrame) -> DataFrame:
    """Per location and scrape month: listings and mean asking price (valid listings).

    One aggregation on (location, month) with a map-side partial step;
    ordered by location (NULL first) and month.
    """
    month = F.trunc(utc_date(F.col("scraped_at")), "month").alias("month")
    return (
        valid.groupBy("location", month)
        .agg(
            F.count(F.lit(1)).alias("listings"),
            round_half_up(F.avg("price")).alias("avg_price_aed"),
            round_half_up(F.avg(_ratio())).alias("avg_price_per_sqft"),
        )
        .orderBy(F.asc_nulls_first("location"), "month")
    )


LOCATION_PRICE_TREND_SQL = f"""{_VALID_SQL}
SELECT location, CAST(date_trunc('month', CAST(scraped_at AS DATE)) AS DATE) AS month, count(*) AS listings,
       round(avg(price), 0) AS avg_price_aed, round(avg(price / area_sqft), 0) AS avg_price_per_sqft
FROM valid GROUP BY ALL ORDER BY location ASC NULLS FIRST, month
"""
