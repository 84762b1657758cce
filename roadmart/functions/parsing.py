"""Strict parsers that return null for malformed input instead of raising.

Spark's casts alone are too lenient: they accept '1d' and '0x1p3' as numbers and '2018' as a timestamp.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadmart.functions.text import to_string_or_empty, starts_and_ends_in_range, strip
from roadmart.functions.times import to_utc_ntz

NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))"
)
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def _extract_trimmed(text: Column, pattern: str) -> Column:
    """Return the trimmed string if it fully matches the pattern, otherwise an empty string."""
    return F.regexp_extract(
        text, rf"^{PADDING_PATTERN}({pattern}){PADDING_PATTERN}\z", 1
    )


def coerce_numeric(field: Column) -> Column:
    """Parse decimal notation, scientific notation or an infinity literal as a double. The result is never NaN."""
    text = to_string_or_empty(field)
    # For strings that start and end with a digit, hexadecimal is the only format the cast would wrongly accept.
    safe_to_cast = (
        starts_and_ends_in_range(text, "0", "9")
        & ~text.startswith("0x")
        & ~text.startswith("0X")
    )
    return (
        F.when(safe_to_cast, text)
        .otherwise(_extract_trimmed(text, NUMBER_PATTERN))
        .try_cast("double")
    )


def coerce_timestamp(field: Column, time_format: str | None = None) -> Column:
    """Parse a `timestamp_ntz` using a Spark datetime pattern (default 'yyyy-MM-dd[ T]HH:mm:ss'); null if invalid."""
    text = to_string_or_empty(field)
    if time_format is None:
        return _extract_trimmed(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")
    # Only zone-aware timestamps can be parsed without raising. Parse as UTC to avoid daylight-saving gaps.
    return to_utc_ntz(
        F.try_to_timestamp(F.concat(strip(text), F.lit("Z")), F.lit(f"{time_format}X"))
    )


def time_range_prefilter(
    field: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Build a coarse predicate for Parquet pushdown that keeps every ISO timestamp within the optional bounds.

    ISO strings sort by date. Strings that do not start with a digit may be padded, so they are kept too.
    """
    text = field.cast("string")
    in_date_range = F.lit(True)
    if start is not None:
        in_date_range &= text >= f"{start.date()}"
    if end is not None:
        in_date_range &= text < f"{end.date()}~"
    return in_date_range | (text < "0") | (text > "9~")
