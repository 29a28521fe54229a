"""Text cleaning and tolerant typing of raw string columns.

Raw extracts keep every value as text. These helpers type it without ever
failing a job: a value that does not parse becomes NULL, and the raw text
stays available for the quality checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped at both ends of every raw value: space, tab, CR, LF and
# the no-break space that spreadsheets like to insert.
WHITESPACE = " \t\r\n\u00a0"

# Country spellings folded to one canonical name; keys are the trimmed,
# lower-cased input. Anything else keeps its trimmed spelling.
COUNTRY_SYNONYMS = {
    "ci": "Côte d'Ivoire",
    "cote d'ivoire": "Côte d'Ivoire",
    "côte d'ivoire": "Côte d'Ivoire",
    "sn": "Sénégal",
    "senegal": "Sénégal",
    "sénégal": "Sénégal",
    "fr": "France",
    "france": "France",
    "ml": "Mali",
    "mali": "Mali",
}

_INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim spaces, tabs, CR, LF and no-break spaces at both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def lower_trim(c: Column | str) -> Column:
    return F.lower(trim_ws(c))


def upper_trim(c: Column | str) -> Column:
    return F.upper(trim_ws(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with the empty string turned into NULL."""
    return F.nullif(trim_ws(c), F.lit(""))


def safe_int(c: Column | str) -> Column:
    """Trimmed text as bigint when it is an optional '-' and ASCII digits, else NULL.

    ``'12.5'``, ``'2.0'``, ``'deux'`` and ``''`` give NULL; ``'-1'`` and ``'0'``
    are kept. Values beyond 64 bits give NULL instead of failing.
    """
    t = trim_ws(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("long"))


def is_integer_text(c: Column | str) -> Column:
    """True when the trimmed text is an optional '-' and ASCII digits."""
    return F.coalesce(trim_ws(c).rlike(_INTEGER_TEXT), F.lit(False))


def parse_amount(c: Column | str) -> Column:
    """Integer value of the text before the first plain space.

    ``'12500 XOF'`` is 12500 and ``'12 500 XOF'`` is 12 (the grouping space ends
    the number), while ``'12500XOF'`` and ``''`` are NULL.
    """
    return safe_int(F.split_part(trim_ws(c), F.lit(" "), F.lit(1)))


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest.

    Unlike ``initcap`` only the very first letter is raised, so
    ``'jean-PAUL marie'`` becomes ``'Jean-paul marie'``.
    """
    t = trim_ws(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(t.substr(F.lit(2), F.length(t))))


def snake_code(c: Column | str) -> Column:
    """Trimmed lower text with each space replaced by '_': 'Mobile Money' -> 'mobile_money'."""
    return F.replace(lower_trim(c), F.lit(" "), F.lit("_"))


def canonical_country(c: Column | str, synonyms: dict[str, str] | None = None) -> Column:
    """Fold known country spellings (case-blind) to one name; keep others trimmed."""
    synonyms = COUNTRY_SYNONYMS if synonyms is None else synonyms
    t = trim_ws(c)
    key = F.lower(t)
    by_target: dict[str, list[str]] = {}
    for k, v in synonyms.items():
        by_target.setdefault(v, []).append(k)
    expr = None
    for target, keys in by_target.items():
        cond = key.isin(*keys)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return t if expr is None else expr.otherwise(t)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def is_missing(c: Column | str) -> Column:
    """True when the raw value is NULL, blank or 'nan' in any case.

    A value that is present but unparsable is not missing; the quarantine
    check reports those instead.
    """
    x = _col(c)
    return x.isNull() | lower_trim(x).isin("", "nan")
