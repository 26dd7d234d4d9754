"""UTF-8 decoding and strict parsing of numbers, dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    rtrim,
    when,
)
from pyspark.sql.types import DecimalType

_BLANK = r"\A[ \t\r\n]*\z"
_JSON_INTEGER = r"\A-?(?:0|[1-9]\d*)\z"
_JSON_NUMBER = r"\A-?(0|[1-9]\d*)(?:\.(\d+))?(?:[eE]([+-]?\d+))?\z"
_ISO_DATE = r"\A\d{4}-\d\d-\d\d\z"
_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8. Invalid sequences become U+FFFD, so a malformed payload cannot fail the job."""
    return make_valid_utf8(payload.cast("string"))


def encode_utf8(text: Column) -> Column:
    return text.cast("binary")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(_BLANK)


def parse_number(text: Column) -> Column:
    """Parse a JSON number to the nearest double, returning null for any other string."""
    return when(text.rlike(_JSON_NUMBER), text.try_cast("double"))


def decimal_places(text: Column) -> Column:
    """Return the decimal scale a JSON number requires (0 for ``3.0`` or ``1e2``), or null for any other string."""
    integer_part, fraction, exponent = (
        regexp_extract(text, _JSON_NUMBER, group) for group in (1, 2, 3)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    scale = (
        length(digits)
        - length(integer_part)
        - coalesce(exponent.try_cast("double"), lit(0))
    )
    return when(text.rlike(_JSON_INTEGER), 0).when(
        text.rlike(_JSON_NUMBER),
        when(digits == "", 0).otherwise(greatest(scale, lit(0))),
    )


def parse_exact_decimal(text: Column, target: DecimalType) -> Column:
    """Parse a JSON number as a decimal, returning null if it would be rounded or overflow."""
    return when(decimal_places(text) <= target.scale, text.try_cast(target))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset, returning null for other formats and invalid times."""
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))
