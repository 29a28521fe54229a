"""Parsing of mixed-format, zone-less date and time text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from baobab.functions.text import trim_ws

# Accepted layouts, tried in this order; the first that reads the whole
# trimmed text as a real calendar time wins. Slashes are day-first, dashes are
# ISO (year first) or month-first.
TIMESTAMP_FORMATS = (
    "yyyy-M-d H:m:s",
    "yyyy-M-d",
    "d/M/yyyy H:m:s",
    "d/M/yyyy H:m",
    "d/M/yyyy",
    "M-d-yyyy H:m:s",
    "M-d-yyyy H:m",
    "M-d-yyyy",
)

# The two layouts with seconds that the freshness check reads.
FRESHNESS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm:ss")


def parse_timestamp(c: Column | str, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Zone-less time (``timestamp_ntz``) from the first matching format, else NULL.

    Impossible dates such as ``31/02/2024``, French month names and ISO text
    with a ``T`` give NULL. Text is read as UTC and turned into a wall-clock time
    by its distance from 1970, so the session time zone has no effect: hours that
    daylight saving skips or repeats are kept as written.
    """
    t = F.concat(trim_ws(c), F.lit(" Z"))
    instant = F.coalesce(*[F.try_to_timestamp(t, F.lit(f"{f} X")) for f in formats])
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(instant))
