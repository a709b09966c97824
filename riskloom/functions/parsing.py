"""Strict parsers for raw strings. Malformed values become null instead of failing the job."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"

# Spark's casts also accept values such as "2025-1-5", "NaN" or "12d", so validate the format first.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DIGITS_PATTERN = r"\A[0-9]++\z"

# A CSV field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _split_date_format(date_format: str) -> list[str]:
    """Validate a date format and split it into alternating separators and fields."""
    parts = re.split("(yyyy|MM|dd)", date_format)
    if sorted(parts[1::2]) != ["MM", "dd", "yyyy"] or not re.fullmatch(
        r"[-/., _]*", "".join(parts[::2])
    ):
        raise ValueError(
            f"A date format has yyyy, MM and dd once each, and separators; {date_format!r} does not"
        )
    return parts


def _convert_date_format(text: Column, old_format: str, new_format: str) -> Column:
    """Rewrite a string from ``old_format`` to ``new_format``; null unless it matches ``old_format`` exactly."""
    pattern, replacement = "", ""
    for i, (old, new) in enumerate(
        zip(_split_date_format(old_format), _split_date_format(new_format))
    ):
        pattern += f"(?<{old}>[0-9]{{{len(old)}}})" if i % 2 else re.escape(old)
        replacement += f"${{{new}}}" if i % 2 else new
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.regexp_replace(text, pattern, replacement)
    )


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a valid calendar date that exactly matches a format such as ``yyyy-MM-dd`` or ``dd/MM/yyyy``."""
    iso = (
        text
        if date_format == ISO_DATE
        else _convert_date_format(text, date_format, ISO_DATE)
    )
    return F.when(iso.rlike(_ISO_DATE_PATTERN), iso.try_cast("date"))


def reformat_date(text: Column, old_format: str, new_format: str) -> Column:
    """Convert valid date strings to ``new_format``, leaving unparseable values unchanged."""
    return F.when(parse_date(text, old_format).isNull(), text).otherwise(
        _convert_date_format(text, old_format, new_format)
    )


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e999 into NaN.
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        F.nanvl(text.try_cast("double") % math.inf, F.lit(None)),
    )


def parse_id(text: Column) -> Column:
    """Parse a digits-only id that fits in a ``bigint``."""
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def split_csv_line(line: Column, n_fields: int) -> Column:
    """Split a CSV line into fields, preserving quotes; null unless it has exactly ``n_fields`` well-formed fields.

    ``from_csv`` silently repairs stray and unclosed quotes, which would let corrupt records through.
    """
    well_formed = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    return F.when(
        well_formed,
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
        ),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field. Empty fields become null."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
