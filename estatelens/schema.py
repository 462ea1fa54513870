"""Column names, schemas and fixed vocabularies of the listing data."""

from __future__ import annotations

from pyspark.sql import types as T

# Standard listing column -> header used by the scraper's CSV drops.
# Order matters: standardised tables keep the standard columns in this order.
RAW_HEADER_MAP: dict[str, str] = {
    "price": "price",
    "area_sqft": "size_sqft",
    "bedrooms": "bedroom",
    "bathrooms": "bathroom",
    "location": "address",
    "property_type": "propert_type",
    "furnished": "furnishing",
    "purpose": "purpose",
}

# Standard listing column -> header of the second portal's export.
FEED_HEADER_MAP: dict[str, str] = {
    "price": "sale_price",
    "area_sqft": "area_in_sqft",
    "bedrooms": "beds",
    "location": "neighborhood",
    "property_type": "type",
    "purpose": "rent_or_buy",
}

STANDARD_COLUMNS: list[str] = list(RAW_HEADER_MAP)

# Field values that mean "missing" when listing files are read (the usual
# CSV missing-value tokens).
MISSING_TOKENS: list[str] = [
    "", "N/A", "NA", "NULL", "null", "NaN", "nan", "None", "n/a", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "-1.#IND", "-1.#QNAN",
]

# The raw drop file layout: every column arrives as text.
RAW_COLUMNS: list[str] = [
    "listing_id", "scraped_at", "ingested_at", "source_file", "price",
    "size_sqft", "bedroom", "bathroom", "address", "propert_type",
    "furnishing", "purpose",
]
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Typed clean listing columns.
CLEAN_TYPES: dict[str, T.DataType] = {
    "listing_id": T.LongType(),
    "scraped_at": T.TimestampType(),
    "price": T.DoubleType(),
    "area_sqft": T.DoubleType(),
    "bedrooms": T.LongType(),
    "bathrooms": T.LongType(),
    "location": T.StringType(),
    "property_type": T.StringType(),
    "furnished": T.StringType(),
    "purpose": T.StringType(),
}
CLEAN_COLUMNS: list[str] = list(CLEAN_TYPES)
LISTING_COLUMNS: list[str] = [c for c in CLEAN_COLUMNS if c != "scraped_at"]
MODELLING_COLUMNS: list[str] = [
    "listing_id", "price", "area_sqft", "bedrooms", "bathrooms",
    "location", "property_type", "furnished",
]

# Model features.
NUMERICAL_FEATURES: list[str] = ["area_sqft", "bedrooms", "bathrooms", "is_luxury"]
CATEGORICAL_FEATURES: list[str] = ["location", "property_type", "furnished", "bedroom_bucket"]
LABEL = "log_price"

# Bedroom bucket labels, smallest first; index i holds homes with i bedrooms
# and the last one holds five or more.
BEDROOM_LABELS: list[str] = ["Studio", "1BR", "2BR", "3BR", "4BR", "5BR+"]

# Pricing form limits (inclusive).
FORM_BEDROOMS = (0, 7)
FORM_BATHROOMS = (1, 8)
FORM_AREA_SQFT = (200.0, 30000.0)

# Model names in comparison order; an earlier model wins a tie.
MODEL_ORDER: list[str] = ["Ridge Regression", "Random Forest", "Gradient Boosting"]

METADATA_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("best_params", T.StringType()),
    T.StructField("test_r2", T.DoubleType()),
    T.StructField("test_rmse_aed", T.DoubleType()),
    T.StructField("test_mae_aed", T.DoubleType()),
    T.StructField("numerical_features", T.ArrayType(T.StringType())),
    T.StructField("categorical_features", T.ArrayType(T.StringType())),
])


def type_name(dt: T.DataType) -> str:
    """SQL name of a Spark type as used in profiles, e.g. DOUBLE or BIGINT."""
    return dt.simpleString().upper()
