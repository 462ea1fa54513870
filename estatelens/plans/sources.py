"""Combining the scraper's drops and the second portal's export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.cleaning import CLEAN_LISTINGS_SQL
from estatelens.schema import CLEAN_COLUMNS, CLEAN_TYPES
from estatelens.sources.listings import INGEST_FEED_SQL


def combine_sources(scraped: DataFrame, feed: DataFrame) -> DataFrame:
    """One clean listings table from both sources, tagged with ``source``.

    A union by column name: columns one source lacks are NULL there.
    Nothing is matched across sources, so the row count is the sum of both.
    """
    def conform(df: DataFrame, name: str) -> DataFrame:
        cols = [F.lit(name).alias("source")]
        for c in CLEAN_COLUMNS:
            cols.append(F.col(c) if c in df.columns else F.lit(None).cast(CLEAN_TYPES[c]).alias(c))
        return df.select(cols)

    return conform(scraped, "raw_listings").unionByName(conform(feed, "feed_listings"))


COMBINE_LISTING_SOURCES_SQL = f"""
SELECT 'raw_listings' AS source, listing_id, scraped_at, price, area_sqft, bedrooms, bathrooms, location,
       property_type, furnished, purpose
FROM ({CLEAN_LISTINGS_SQL})
UNION ALL
SELECT 'feed_listings', listing_id, NULL, price, area_sqft, bedrooms, NULL, location, property_type, NULL, purpose
FROM ({INGEST_FEED_SQL})
"""
