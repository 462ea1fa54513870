"""Built-in Spark column expressions used across the jobs."""

from estatelens.functions.cleaning import (
    clean_area,
    clean_bathrooms,
    clean_bedrooms,
    clean_price,
    null_if_missing,
)
from estatelens.functions.numeric import (
    bedroom_bucket,
    hash_fraction,
    request_bedroom_bucket,
    round_half_even,
    round_half_up,
    safe_ratio,
)

__all__ = [
    "bedroom_bucket",
    "clean_area",
    "clean_bathrooms",
    "clean_bedrooms",
    "clean_price",
    "hash_fraction",
    "null_if_missing",
    "request_bedroom_bucket",
    "round_half_even",
    "round_half_up",
    "safe_ratio",
]
