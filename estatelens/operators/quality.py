"""Delivery checks: quarantined rows and repeated rows per drop file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.cleaning import (
    area_sql,
    bedrooms_sql,
    clean_area,
    clean_bedrooms,
    clean_price,
    missing_sql,
    null_if_missing,
    price_sql,
)
from estatelens.schema import RAW_COLUMNS


def quarantine_bad_listings(raw: DataFrame) -> DataFrame:
    """Raw rows whose price, area or bedroom text is present but does not parse.

    ``raw`` is the delivered table with its original text. A field counts as
    present when it is neither NULL nor a missing-value token. ``reasons``
    lists the failed fields, sorted. Rows that parse, or whose fields are
    simply missing, are not quarantined; repeated rows appear each time.
    """
    checks = [
        ("area", "size_sqft", clean_area),
        ("bedrooms", "bedroom", clean_bedrooms),
        ("price", "price", clean_price),
    ]
    failed = [
        F.when(null_if_missing(F.col(col)).isNotNull() & parse(F.col(col)).isNull(), F.lit(reason))
        for reason, col, parse in checks
    ]
    reasons = F.filter(F.array(*failed), lambda x: x.isNotNull())
    return (
        raw.select(
            "listing_id", "source_file",
            F.col("price").alias("price_raw"), F.col("size_sqft").alias("area_raw"),
            F.col("bedroom").alias("bedroom_raw"), reasons.alias("reasons"),
        )
        .filter(F.size("reasons") > 0)
    )


def duplicate_delivery_check(raw: DataFrame) -> DataFrame:
    """Per drop file: rows, distinct rows, repeated rows and distinct listings.

    Distinct rows compare all delivered columns exactly, NULL equal to
    NULL. Exact repeats are collapsed by a first aggregation (with a
    map-side partial step, so a large file or a much-repeated row is
    combined before the shuffle), then summed per file.
    """
    cols = [c for c in RAW_COLUMNS if c in raw.columns]
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("source_file")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("listing_id").alias("listings"),
        )
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .select("source_file", "rows", "distinct_rows", "repeated_rows", "listings")
        .orderBy(F.desc("repeated_rows"), "source_file")
    )


DUPLICATE_DELIVERY_CHECK_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM raw_listings GROUP BY ALL)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, count(DISTINCT listing_id) AS listings
FROM d GROUP BY source_file ORDER BY repeated_rows DESC, source_file
"""

QUARANTINE_BAD_LISTINGS_SQL = f"""
WITH c AS (
  SELECT listing_id, source_file, price AS price_raw, size_sqft AS area_raw, bedroom AS bedroom_raw,
         list_filter([
           CASE WHEN {missing_sql('size_sqft')} IS NOT NULL AND {area_sql('size_sqft')} IS NULL THEN 'area' END,
           CASE WHEN {missing_sql('bedroom')} IS NOT NULL AND {bedrooms_sql('bedroom')} IS NULL THEN 'bedrooms' END,
           CASE WHEN {missing_sql('price')} IS NOT NULL AND {price_sql('price')} IS NULL THEN 'price' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM raw_listings
)
SELECT * FROM c WHERE len(reasons) > 0
"""
