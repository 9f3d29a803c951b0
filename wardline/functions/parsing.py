"""Strict parsing of raw strings into typed values. Invalid input yields null instead of raising.

Spark's casts are too lenient for this data: they accept ``1987`` and ``2004-06-11 approx`` as dates, and they drop
a UTC offset without applying it. Each value is therefore validated against an accepted format before it is cast.
Timestamps are stored in UTC as ``timestamp_ntz``, which keeps results independent of the session time zone.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    lower,
    octet_length,
    right,
    substring,
    substring_index,
    trim,
    when,
)

# Null marker used in the source data.
NULL_TEXT = "NA"

# Accepted formats. Year 0000 is rejected because it is not a valid calendar year.
_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = rf"\A{_DAY_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A{_DAY_PATTERN}(?:T\d\d:\d\d(?::\d\d)?Z| \d\d:\d\d:\d\d)\z"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DAY_PATTERN}[T ]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?(?:Z|{_UTC_OFFSET_PATTERN})?\z"
_INTEGER_PATTERN = r"\A-?\d{1,12}\z"
_NUMBER_PATTERN = r"\A-?\d{1,12}(?:\.\d{1,2})?\z"
_LENGTH_BOUNDS = {
    "integer": (1, 13),
    "number": (1, 16),
    "date": (10, 10),
    "timestamp": (17, 20),
}

MONEY = "decimal(18,2)"


def clean_text(text: Column, null_text: str = NULL_TEXT) -> Column:
    """Convert empty strings and exact matches of ``null_text`` to null, leaving other values unchanged."""
    return when(~text.isin("", null_text), text)


def resembles_null_text(text: Column, null_text: str = NULL_TEXT) -> Column:
    """Check whether the text equals ``null_text``, ignoring case and surrounding spaces."""
    trimmed = trim(text)
    return (octet_length(trimmed) == len(null_text.encode())) & (
        lower(trimmed) == null_text.lower()
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date formatted as ``2020-01-10``."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """A real UTC time written ``2020-01-10T08:00Z``, ``2020-01-10T08:00:00Z`` or ``2020-01-10 08:00:00``."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        substring_index(text, "Z", 1).try_cast("timestamp_ntz"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp to UTC. Seconds (up to six decimals) and a zone like ``Z`` or ``+05:30`` are optional."""
    has_offset = substring(text, -6, 1).isin("+", "-")
    local_time = when(has_offset, left(text, length(text) - 6)).otherwise(
        substring_index(text, "Z", 1)
    )
    offset = (
        when(has_offset, right(text, lit(6)))
        .otherwise("00:00")
        .try_cast("interval hour to minute")
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        local_time.try_cast("timestamp_ntz") - offset,
    )


def parse_integer(text: Column) -> Column:
    """Parse an integer with an optional minus sign and up to twelve digits."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal with an optional minus sign, up to twelve integer digits and up to two decimal places."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(MONEY))


PARSERS: dict[str, Callable[[Column], Column]] = {
    "integer": parse_integer,
    "number": parse_number,
    "date": parse_date,
    "timestamp": parse_timestamp,
    "text": clean_text,
}

# Timestamp formats that a study can be configured to accept.
TimestampFormat = Literal["strict", "iso"]
TIME_PARSERS: dict[TimestampFormat, Callable[[Column], Column]] = {
    "strict": parse_timestamp,
    "iso": parse_iso_timestamp,
}


def narrowest_type(
    text: Column, among: Sequence[str] = ("integer", "number", "date", "timestamp")
) -> Column:
    """Infer the type of a non-null string as the first in ``among`` that parses it, falling back to ``text``."""
    # Every format starts with a minus or a digit. Checking that and the length first skips the regexes for most values.
    inferred = when(~text.between("-", ":"), "text")
    for name in among:
        inferred = inferred.when(
            octet_length(text).between(*_LENGTH_BOUNDS[name])
            & PARSERS[name](text).isNotNull(),
            name,
        )
    return inferred.otherwise("text")
