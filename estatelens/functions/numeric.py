"""Numeric and categorical column expressions shared by reports and features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.schema import BEDROOM_LABELS


def safe_ratio(num: Column, den: Column) -> Column:
    """True division; NULL for a zero or NULL divisor instead of an error."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(c: Column, scale: int = 0) -> Column:
    """Round halves away from zero, as SQL report rounding does."""
    return F.round(c, scale).cast("double")


def round_half_even(c: Column, scale: int = 0) -> Column:
    """Round halves to even, as Python and pandas rounding do."""
    return F.bround(c, scale).cast("double")


def bedroom_bucket(bedrooms: Column) -> Column:
    """Right-closed bins on -1, 0, 1, 2, 3, 4, 100 labelled Studio .. 5BR+.

    Counts above 100, and -1 or below, fall outside every bin and give NULL.
    """
    expr = F.when(bedrooms.isNull() | (bedrooms <= -1) | (bedrooms > 100), F.lit(None).cast("string"))
    for i, label in enumerate(BEDROOM_LABELS[:-1]):
        expr = expr.when(bedrooms <= i, F.lit(label))
    return expr.otherwise(F.lit(BEDROOM_LABELS[-1]))


def request_bedroom_bucket(bedrooms: Column) -> Column:
    """Bucket for a pricing request: the label at min(bedrooms, 5), no upper limit.

    NULL for NULL or negative counts.
    """
    labels = F.array(*[F.lit(x) for x in BEDROOM_LABELS])
    idx = (F.least(bedrooms, F.lit(len(BEDROOM_LABELS) - 1)) + 1).cast("int")
    return F.when(bedrooms >= 0, F.element_at(labels, idx))


def hash_fraction(seed: int, key: Column, salt: str = "") -> Column:
    """A uniform-like number in [0, 1) that depends only on the seed and the key.

    Uses the first 8 hex digits of md5('<seed><salt>:<key>'), so the value is
    the same at any partitioning and in any engine that has md5.
    """
    text = F.concat(F.lit(f"{seed}{salt}:"), key.cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return head / F.lit(float(2 ** 32))


def hash_fraction_sql(seed: int, key: str, salt: str = "") -> str:
    """DuckDB form of :func:`hash_fraction`."""
    return (f"CAST(('0x' || substr(md5('{seed}{salt}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT)"
            f" / 4294967296.0")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
