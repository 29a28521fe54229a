"""Deterministic, order-sensitive, NULL-safe hash keys for the Data Vault."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

# Separator between hashed values (the ASCII unit separator) and the text
# standing for NULL, so (NULL, 'a'), ('a', NULL) and ('', 'a') all differ.
SEPARATOR = "\u001f"
NULL_TOKEN = "\\N"


def hash_text(c: Column, data_type=None) -> Column:
    """The text form a value takes inside a hash: dates yyyy-MM-dd, times yyyy-MM-dd HH:mm:ss."""
    if isinstance(data_type, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def hash_key(*cols: Column, types=None) -> Column:
    """Lower-case hex MD5 of the values joined by U+001F, NULL written as '\\N'.

    ``types`` optionally gives the Spark type of each column so dates and
    times hash in their canonical text form.
    """
    types = types or [None] * len(cols)
    parts = [hash_text(c, t) for c, t in zip(cols, types)]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
