"""String cleaning and label formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in source files. A token must match the entire field.
NULL_TOKENS = (
    "",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_token(text: Column) -> Column:
    """Replace empty strings and null tokens with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def starts_and_ends_in_range(text: Column, low: str, high: str) -> Column:
    """Check whether a string starts and ends with ASCII characters between `low` and `high`, inclusive.

    This two-byte comparison lets nearly all source fields skip a regex that is ten times more expensive.
    """
    exclusive_high = chr(ord(high) + 1)
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return (
        (text >= low)
        & (text < exclusive_high)
        & last_byte.between(F.lit(low.encode()), F.lit(high.encode()))
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only ASCII spaces."""
    return F.when(starts_and_ends_in_range(text, "!", "~"), text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def to_string_or_empty(field: Column) -> Column:
    """Cast a field to string, replacing null with an empty string."""
    return F.coalesce(field.cast("string"), F.lit(""))


def clean_text(field: Column) -> Column:
    """Replace null tokens with null and trim other values. Tokens are matched first, so ' NA ' becomes 'NA'."""
    text = to_string_or_empty(field)
    return F.when(~text.isin(*NULL_TOKENS), strip(text))


def title(text: Column) -> Column:
    """Uppercase each letter not preceded by a letter: 'on/off rain' becomes 'On/Off Rain'."""

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.substr(token, F.lit(2))
        )
        return F.when(token.rlike(r"^\p{L}"), capitalized).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def readable_label(dotted_id: Column) -> Column:
    """Return a dotted ID's second-to-last segment with underscores replaced by spaces, or null if it has no dot."""
    return F.translate(F.try_element_at(F.split(dotted_id, r"\."), F.lit(-2)), "_", " ")
