"""Strict parsers for string columns. Invalid values become null instead of raising an error."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_replace,
    replace,
    substring,
    try_to_date,
    when,
)

_ASCII_WHITE_SPACE = " \t\n\r\f\v"

# Spark's casts also accept strings such as "1d", "NaN" or "2026", so validate the format first.
_NUMBER_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]{_TIME_PATTERN})?\z"
_YEAR_FIRST_DATE_PATTERN = rf"^{_YEAR_PATTERN}/\d\d?/\d\d?\z"
_MONTH_FIRST_DATE_PATTERN = rf"^(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z"


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) <= sys.float_info.max


def strip(text: Column) -> Column:
    return btrim(text, lit(_ASCII_WHITE_SPACE))


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    text = strip(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN), when(is_finite(number), number))


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a date formatted as yyyy-MM-dd (with an optional time), yyyy/M/d or M/d/yyyy.

    ``extra_formats`` are Spark datetime patterns. They are tried first, so ``d/M/yyyy``
    overrides the month-first default.
    """
    text = strip(text)
    iso_text = (
        when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, len("yyyy-MM-dd")))
        .when(text.rlike(_YEAR_FIRST_DATE_PATTERN), replace(text, lit("/"), lit("-")))
        .when(
            text.rlike(_MONTH_FIRST_DATE_PATTERN),
            regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2"),
        )
    )
    extra_format_dates = [try_to_date(text, pattern) for pattern in extra_formats]
    return coalesce(*extra_format_dates, iso_text.try_cast("date"))
