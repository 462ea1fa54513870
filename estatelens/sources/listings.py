"""Reading listing drops and producing the typed clean listings table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.cleaning import (
    CLEAN_LISTINGS_SQL,
    area_sql,
    bedrooms_sql,
    clean_area,
    clean_bathrooms,
    clean_bedrooms,
    clean_price,
    missing_sql,
    null_if_missing,
    price_sql,
)
from estatelens.schema import CLEAN_TYPES, RAW_HEADER_MAP, STANDARD_COLUMNS
from estatelens.sources.tables import require_path, write_table


def read_listing_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read headed, comma-separated listing files into an all-text table.

    Quoted fields may hold commas, doubled quotes and line breaks. Values are
    kept byte for byte, except that a field equal to a missing-value token is
    NULL. Without a ``schema`` every column is text under its header name.
    ``multi_line`` can be turned off for files without line breaks inside
    fields, which lets Spark split large files across tasks.
    A path that does not exist raises FileNotFoundError naming it.
    """
    require_path(spark, path, "listing files")
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select([null_if_missing(F.col(c)).cast("string").alias(c) for c in df.columns])


def null_missing_text(df: DataFrame) -> DataFrame:
    """Apply the missing-value tokens to every text column of a table."""
    return df.select([
        null_if_missing(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def standardize_columns(
    df: DataFrame,
    header_map: dict[str, str] | None = None,
    passthrough: tuple[str, ...] = ("listing_id",),
) -> DataFrame:
    """Rename raw headers to standard names and keep the standard columns present.

    ``header_map`` maps each standard column to its raw header; headers match
    exactly, and a column already under its standard name passes through.
    Standard columns whose header is absent are left out, not created.
    ``passthrough`` columns come first, then the standard columns in map order.
    """
    header_map = header_map or RAW_HEADER_MAP
    present = set(df.columns)
    cols: list[Column] = [F.col(c) for c in passthrough if c in present]
    for std, raw in header_map.items():
        if raw in present:
            cols.append(F.col(f"`{raw}`").alias(std))
        elif std in present:
            cols.append(F.col(std))
    return df.select(cols)


def absent_standard_columns(df: DataFrame, header_map: dict[str, str] | None = None) -> list[str]:
    """Standard columns that :func:`standardize_columns` would leave out."""
    header_map = header_map or RAW_HEADER_MAP
    present = set(df.columns)
    return [s for s in STANDARD_COLUMNS if not (header_map.get(s) in present or s in present)]


_CLEANERS = {
    "price": clean_price,
    "area_sqft": clean_area,
    "bedrooms": clean_bedrooms,
    "bathrooms": clean_bathrooms,
}


def clean_standardized(df: DataFrame) -> DataFrame:
    """Type a standardised table: parse numbers and counts, NULL the missing tokens.

    Works on whichever standard columns are present; other columns are cast
    to their clean types when they arrive as text.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in _CLEANERS:
            expr = _CLEANERS[f.name](c.cast("string"))
        elif f.name in CLEAN_TYPES and isinstance(f.dataType, T.StringType):
            target = CLEAN_TYPES[f.name]
            expr = null_if_missing(c)
            if not isinstance(target, T.StringType):
                expr = expr.try_cast(target)
        else:
            expr = c
        out.append(expr.alias(f.name))
    return df.select(out)


def clean_listings(
    raw: DataFrame,
    header_map: dict[str, str] | None = None,
    passthrough: tuple[str, ...] = ("listing_id", "scraped_at"),
) -> DataFrame:
    """Raw listing rows to the typed clean listings schema (one row per raw row)."""
    return clean_standardized(standardize_columns(raw, header_map, passthrough))


def load_raw_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read raw listing snapshots stored as Parquet, with missing tokens as NULL."""
    require_path(spark, path, "raw listings")
    return null_missing_text(spark.read.parquet(path))


@dataclass(frozen=True)
class IngestReport:
    """What an ingest run wrote."""

    table_path: str
    rows: int
    columns: list[str]
    absent: list[str]


def ingest_listings(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    header_map: dict[str, str] | None = None,
    source_format: str = "csv",
    multi_line: bool = True,
) -> IngestReport:
    """Load raw listing files into the clean listings table, replacing it.

    Reads headed CSV (or Parquet) drops as text, renames and cleans the
    columns, and overwrites ``table_path`` as Parquet. The row count is
    gathered while writing, so the data is read once. Running it again over
    the same files gives the same table.
    """
    if source_format == "csv":
        raw = read_listing_csv(spark, source_path, multi_line=multi_line)
    else:
        raw = load_raw_listings(spark, source_path)
    absent = absent_standard_columns(raw, header_map)
    clean = clean_listings(raw, header_map)
    obs = Observation("ingest")
    write_table(clean.observe(obs, F.count(F.lit(1)).alias("rows")), table_path)
    return IngestReport(table_path, int(obs.get["rows"]), clean.columns, absent)


def feed_listings_clean(feed: DataFrame, header_map: dict[str, str], id_column: str = "feed_id") -> DataFrame:
    """A second portal's export in the clean listings schema, via a caller's header map.

    The portal's own id becomes ``listing_id``; standard columns without a
    source header are left out. Cleaning is that of the scraper's drops.
    """
    renamed = feed.withColumnRenamed(id_column, "listing_id") if id_column != "listing_id" else feed
    return clean_standardized(standardize_columns(null_missing_text(renamed), header_map, ("listing_id",)))


INGEST_FEED_SQL = f"""
SELECT feed_id AS listing_id, {price_sql('sale_price')} AS price, {area_sql('area_in_sqft')} AS area_sqft,
       {bedrooms_sql('beds')} AS bedrooms, {missing_sql('neighborhood')} AS location,
       {missing_sql('type')} AS property_type, {missing_sql('rent_or_buy')} AS purpose
FROM feed_listings
"""

# Ingesting the drop files gives exactly the clean rows of the delivered table.
INGEST_LISTINGS_SQL = CLEAN_LISTINGS_SQL
