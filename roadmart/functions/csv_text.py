"""CSV parsing expressions for files whose column order may differ.

Spark's CSV reader applies one schema to all files by position, so it cannot read such files together.
Fields may be quoted, with embedded quotes escaped by doubling. Multiline fields are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
NON_BLANK_LINE_PATTERN = r"[ \t]*+[^\r\n]++"
CSV_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'


def extract_non_blank_lines(text: Column) -> Column:
    """Split text into lines, dropping a leading byte-order mark and lines that are empty or only spaces and tabs."""
    without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(without_bom, F.lit(NON_BLANK_LINE_PATTERN), 0)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Only lines that contain a quote need the field regex."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape embedded quotes if the field is quoted."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def column_names(header: Column) -> Column:
    """Return the column names in a header line, or an empty array if the line is null."""
    return F.coalesce(
        F.transform(split_fields(header), unquote), F.array().cast("array<string>")
    )


def find_field_index(header_fields: Column, name: str) -> Column:
    """Return the zero-based index of the first header field matching `name`, quoted or not, or null if absent."""
    positions = [
        F.nullif(F.array_position(header_fields, variant), F.lit(0))
        for variant in (name, f'"{name}"')
    ]
    return F.least(*positions).cast("int") - 1


def format_missing_columns(
    header_columns: Column, required_columns: Sequence[str]
) -> Column:
    """Return the required columns missing from a header as a sorted, comma-separated string."""
    return F.array_join(
        F.sort_array(F.array_except(F.lit(list(required_columns)), header_columns)),
        ", ",
    )


def format_extra_columns(
    header_columns: Column, required_columns: Sequence[str]
) -> Column:
    """Return a header's distinct extra columns as a sorted, comma-separated string."""
    return F.concat_ws(
        ", ",
        F.sort_array(F.array_except(header_columns, F.lit(list(required_columns)))),
    )
