"""Column expressions: cleaning, typing, hashing. Each returns a ``Column``."""

from baobab.functions.text import (
    WHITESPACE,
    blank_to_null,
    canonical_country,
    capitalize_first,
    full_name,
    is_missing,
    lower_trim,
    parse_amount,
    safe_int,
    snake_code,
    trim_ws,
    upper_trim,
)
from baobab.functions.dates import (
    FRESHNESS_FORMATS,
    TIMESTAMP_FORMATS,
    parse_timestamp,
)
from baobab.functions.hashing import hash_key, hash_text

__all__ = [
    "WHITESPACE",
    "blank_to_null",
    "canonical_country",
    "capitalize_first",
    "full_name",
    "is_missing",
    "lower_trim",
    "parse_amount",
    "safe_int",
    "snake_code",
    "trim_ws",
    "upper_trim",
    "FRESHNESS_FORMATS",
    "TIMESTAMP_FORMATS",
    "parse_timestamp",
    "hash_key",
    "hash_text",
]
