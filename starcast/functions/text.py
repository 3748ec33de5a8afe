"""Column expressions for strict parsing of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A{_NUMBER_PATTERN}\z"
_SCIENTIFIC_PATTERN = rf"\A{_NUMBER_PATTERN}(?:[eE][+-]?[0-9]++)?\z"
# The lookbehind keeps matching linear on long runs of interior whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_BLANK_PATTERN = r"(?U)\A\s*+\z"

# One CSV field and its trailing comma: either quoted, with "" escaping a quote, or unquoted.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def plain_decimal(text: Column) -> Column:
    """Parse a decimal as a double; null if invalid. Spaces, exponents and ``NaN`` are rejected."""
    return regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double")


def parse_scientific(text: Column) -> Column:
    """Parse like :func:`plain_decimal`, but also accept scientific notation."""
    return regexp_extract(text, _SCIENTIFIC_PATTERN, 0).try_cast("double")


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or only whitespace."""
    return text.rlike(_BLANK_PATTERN)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields, or return null if its quoting is malformed.

    ``from_csv`` pads or truncates a line to a fixed schema, which hides a wrong field count.
    """
    terminated = concat(line, lit(","))
    parsed_fields = transform(
        regexp_extract_all(terminated, lit(_CSV_FIELD_PATTERN)), _unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})++\z"), parsed_fields
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
