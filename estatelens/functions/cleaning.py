"""Column expressions that turn raw listing text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python per row. Each takes and returns a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.schema import MISSING_TOKENS

# An optionally signed decimal with optional fraction and optional exponent,
# ASCII digits only ("1800000", "-1", "1.8e6", ".5"). Everything else is not a
# plain number: currency words, trailing letters, nan, inf, inner spaces.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space. Stripped from both ends of numeric text.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Arabic-Indic digits zero to nine and their ASCII equivalents.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
ASCII_DIGITS = "0123456789"


def null_if_missing(c: Column) -> Column:
    """NULL when the value equals a missing-value token exactly, else the value."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def strip_edges(c: Column) -> Column:
    """Remove white space of any kind at both ends."""
    return F.trim(c, F.lit(WHITE_SPACE))


def remove_text(c: Column, text: str) -> Column:
    """Remove every occurrence of a literal text (no pattern matching)."""
    return F.replace(c, F.lit(text), F.lit(""))


def plain_number(text: Column) -> Column:
    """DOUBLE of a plain decimal or exponent number, NULL for anything else.

    Overflowing exponents, which would give infinity, are NULL as well.
    """
    value = F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def first_digit_run(text: Column) -> Column:
    """BIGINT of the first maximal run of ASCII or Arabic-Indic digits.

    NULL when there is no run or the run does not fit a BIGINT.
    """
    ascii_text = F.translate(text, ARABIC_INDIC_DIGITS, ASCII_DIGITS)
    run = F.regexp_extract(ascii_text, "[0-9]+", 0)
    return F.when(run != "", run.try_cast("bigint"))


def clean_price(raw: Column) -> Column:
    """Price text such as '1,800,000' to DOUBLE; commas removed, edges stripped."""
    return plain_number(strip_edges(remove_text(null_if_missing(raw), ",")))


def clean_area(raw: Column) -> Column:
    """Area text such as '1,208 sqft' to square feet; only lower-case 'sqft' is removed."""
    text = remove_text(remove_text(null_if_missing(raw), ","), "sqft")
    return plain_number(strip_edges(text))


def clean_bedrooms(raw: Column) -> Column:
    """Bedroom text to a count: anything mentioning 'studio' is 0, else the first digit run."""
    text = null_if_missing(raw)
    return (
        F.when(text.isNull(), F.lit(None).cast("bigint"))
        .when(F.lower(text).contains("studio"), F.lit(0).cast("bigint"))
        .otherwise(first_digit_run(text))
    )


def clean_bathrooms(raw: Column) -> Column:
    """Bathroom text to a count: the first digit run, with no studio rule."""
    return first_digit_run(null_if_missing(raw))


# The same cleaning written as DuckDB SQL over the raw_listings table, used as
# an independent statement of the rules in tests.
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing_sql(c: str) -> str:
    """DuckDB: NULL for a missing-value token."""
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"


def _number_sql(text: str) -> str:
    v = (f"TRY_CAST(CASE WHEN regexp_full_match({text}, "
         f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN {text} END AS DOUBLE)")
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


def _digits_sql(text: str) -> str:
    run = f"regexp_extract(translate({text}, '{ARABIC_INDIC_DIGITS}', '{ASCII_DIGITS}'), '[0-9]+', 0)"
    return f"TRY_CAST(NULLIF({run}, '') AS BIGINT)"


def price_sql(c: str) -> str:
    return _number_sql(_strip_sql(f"replace({missing_sql(c)}, ',', '')"))


def area_sql(c: str) -> str:
    return _number_sql(_strip_sql(f"replace(replace({missing_sql(c)}, ',', ''), 'sqft', '')"))


def bedrooms_sql(c: str) -> str:
    t = missing_sql(c)
    return (f"CASE WHEN {t} IS NULL THEN NULL WHEN contains(lower({t}), 'studio') THEN CAST(0 AS BIGINT) "
            f"ELSE {_digits_sql(t)} END")


def bathrooms_sql(c: str) -> str:
    return _digits_sql(missing_sql(c))


CLEAN_LISTINGS_SQL = f"""
SELECT listing_id,
       scraped_at,
       {price_sql('price')} AS price,
       {area_sql('size_sqft')} AS area_sqft,
       {bedrooms_sql('bedroom')} AS bedrooms,
       {bathrooms_sql('bathroom')} AS bathrooms,
       {missing_sql('address')} AS location,
       {missing_sql('propert_type')} AS property_type,
       {missing_sql('furnishing')} AS furnished,
       {missing_sql('purpose')} AS purpose
FROM raw_listings
"""

STANDARDIZE_COLUMNS_SQL = """
SELECT listing_id, price, size_sqft AS area_sqft, bedroom AS bedrooms, bathroom AS bathrooms,
       address AS location, propert_type AS property_type, furnishing AS furnished, purpose
FROM raw_listings
"""

CLEAN_PRICE_SQL = f"SELECT listing_id, price AS price_raw, {price_sql('price')} AS price FROM raw_listings"
CLEAN_AREA_SQL = f"SELECT listing_id, size_sqft AS area_raw, {area_sql('size_sqft')} AS area_sqft FROM raw_listings"
CLEAN_BEDROOMS_SQL = (f"SELECT listing_id, bedroom AS bedroom_raw, {bedrooms_sql('bedroom')} AS bedrooms "
                      f"FROM raw_listings")
CLEAN_BATHROOMS_SQL = (f"SELECT listing_id, bathroom AS bathroom_raw, {bathrooms_sql('bathroom')} AS bathrooms "
                       f"FROM raw_listings")
