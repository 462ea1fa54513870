"""Row filters that define the report base and the modelling dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.cleaning import CLEAN_LISTINGS_SQL
from estatelens.schema import MODELLING_COLUMNS

# Plausible ranges of the modelling dataset (AED and square feet, strict).
MIN_PRICE = 100_000.0
MAX_PRICE = 100_000_000.0
MIN_AREA = 100.0
MAX_AREA = 50_000.0


def is_valid(price: str = "price", area: str = "area_sqft") -> Column:
    """Positive price and positive area; NULL in either is not valid.

    Left unwrapped (NULL rather than false for missing values) so that
    Parquet scans receive it as pushed filters.
    """
    return (F.col(price) > 0) & (F.col(area) > 0)


def valid_listings(clean: DataFrame) -> DataFrame:
    """Clean listings with a positive price and area: the base of the market reports.

    Rentals are included; purpose is not looked at.
    """
    return clean.filter(is_valid())


def is_for_sale(purpose: str = "purpose") -> Column:
    """Purpose mentions 'sale' or 'buy' in any ASCII letter case; NULL is not for sale."""
    text = F.lower(F.col(purpose))
    return text.contains("sale") | text.contains("buy")


def for_sale_listings(clean: DataFrame) -> DataFrame:
    """Listings offered for sale; every row when the table has no purpose column."""
    if "purpose" not in clean.columns:
        return clean
    return clean.filter(is_for_sale())


def in_modelling_range(
    min_price: float = MIN_PRICE,
    max_price: float = MAX_PRICE,
    min_area: float = MIN_AREA,
    max_area: float = MAX_AREA,
) -> Column:
    """Strict price and area bounds and a known bedroom count."""
    return (
        (F.col("price") > min_price) & (F.col("price") < max_price)
        & (F.col("area_sqft") > min_area) & (F.col("area_sqft") < max_area)
        & F.col("bedrooms").isNotNull()
    )


def modelling_dataset(
    clean: DataFrame,
    min_price: float = MIN_PRICE,
    max_price: float = MAX_PRICE,
    min_area: float = MIN_AREA,
    max_area: float = MAX_AREA,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """For-sale listings in plausible price and size ranges with a known bedroom count.

    Raises ValueError naming any standard column the clean table lacks
    (purpose is optional: without it every row counts as for sale). Columns to
    ``keep`` come after the standard ones.
    """
    missing = [c for c in MODELLING_COLUMNS if c not in clean.columns]
    if missing:
        raise ValueError(f"clean listings table lacks column(s): {', '.join(missing)}")
    cond = in_modelling_range(min_price, max_price, min_area, max_area)
    if "purpose" in clean.columns:
        cond = cond & is_for_sale()
    return clean.filter(cond).select(*MODELLING_COLUMNS, *keep)


CLEAN_SQL = f"WITH clean AS ({CLEAN_LISTINGS_SQL})"

VALID_LISTINGS_SQL = f"""{CLEAN_SQL}
SELECT listing_id, price, area_sqft, bedrooms, bathrooms, location, property_type, furnished, purpose
FROM clean WHERE price > 0 AND area_sqft > 0
"""

FOR_SALE_LISTINGS_SQL = f"""{CLEAN_SQL}
SELECT listing_id, price, area_sqft, bedrooms, bathrooms, location, property_type, furnished, purpose
FROM clean WHERE purpose ILIKE '%sale%' OR purpose ILIKE '%buy%'
"""

MODELLING_WHERE_SQL = """price > 100000 AND price < 100000000 AND area_sqft > 100 AND area_sqft < 50000
  AND bedrooms IS NOT NULL AND (purpose ILIKE '%sale%' OR purpose ILIKE '%buy%')"""

MODELLING_SQL = f"""{CLEAN_SQL},
modelling AS (
  SELECT listing_id, price, area_sqft, bedrooms, bathrooms, location, property_type, furnished
  FROM clean WHERE {MODELLING_WHERE_SQL}
)"""

MODELLING_DATASET_SQL = f"{MODELLING_SQL}\nSELECT * FROM modelling"
