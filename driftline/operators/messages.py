"""Convert raw records to messages: decode, parse once, explode arrays, and reject invalid items.

A record's text is *blank*, *well-formed* (one JSON object, or an array of only objects) or
*malformed*. An object with a non-null key is a *message*.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    try_parse_json,
    when,
)

from driftline.functions.text import decode_utf8, is_blank
from driftline.functions.variants import as_json_number, as_text, text_at
from driftline.plans.layout import Layout

MALFORMED = "malformed"
NO_KEY = "no_key"

# Only objects can be cast to a struct. Other array elements become nulls, which sort first.
_OBJECTS_OF_DOCUMENT = """
    CASE
        WHEN try_cast(document AS struct<>) IS NOT NULL THEN array(document)
        WHEN array_size(try_cast(document AS array<struct<>>)) = 0
            OR get(sort_array(try_cast(document AS array<struct<>>)), 0) IS NOT NULL
        THEN try_cast(document AS array<variant>)
    END
"""

# A whole number that exceeds 64 bits and is written with a fractional part, like 1234567890123456789012.0.
_LONG_FRACTION = r"(?<![\d.])\d{19,}+\.0++(?![\deE])"
# An integer too long for a variant, which would round it to a double.
_LONG_INTEGER_PATTERN = r"(?<![\d.eE+-])-?[1-9]\d{38,}+(?![.eE]|\s*+:)"
# The JSON-escaped prefix that marks a string as encoding such an integer.
_INTEGER_MARKER = r"\u0000integer:"


def decode_records(records: DataFrame) -> DataFrame:
    """Replace the binary ``payload`` with its decoded ``text``. Already decoded DataFrames pass through."""
    if "payload" not in records.columns:
        return records
    return records.withColumn("text", decode_utf8(col("payload"))).drop("payload")


def parse_records(records: DataFrame, *, for_typing: bool = False) -> DataFrame:
    """Add ``objects``, holding each record's JSON objects as variants, or null if it is blank or malformed.

    Integers with more than 38 digits are parsed as strings because no numeric type holds them exactly.
    Jobs that depend on value types pass ``for_typing`` to parse them as doubles instead. That also applies
    to numbers beyond 64 bits that end in ``.0``, which a variant would otherwise treat as integers.
    """
    text = (
        _mark_long_fractions(col("text"))
        if for_typing
        else _quote_long_integers(col("text"))
    )
    parsed_df = decode_records(records).withColumn("document", try_parse_json(text))
    return parsed_df.withColumn("objects", expr(_OBJECTS_OF_DOCUMENT)).drop("document")


def nullify_parsed_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``text`` to null in well-formed records, halving their size. Blank and malformed records keep it."""
    return parsed_df.withColumn("text", when(col("objects").isNull(), col("text")))


def nullify_accepted_text(parsed_df: DataFrame, key: str = Layout.key) -> DataFrame:
    """Like :func:`nullify_parsed_text`, but also keep ``text`` if any object in the record is missing the key."""
    has_missing_key = exists("objects", lambda item: text_at(item, key).isNull())
    return parsed_df.withColumn(
        "text", when(col("objects").isNull() | has_missing_key, col("text"))
    )


def explode_objects(parsed_df: DataFrame) -> DataFrame:
    """Return one row per object, with the object as ``message`` and its zero-based ``position`` in the record."""
    # An inner explode would make Catalyst push a filter down to the scan, parsing each record twice.
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (objects)", "posexplode_outer(objects) AS (position, message)"
    )
    return exploded_df.filter("position IS NOT NULL")


def explode_messages(
    parsed_df: DataFrame, key: str = Layout.key, *, for_typing: bool = False
) -> DataFrame:
    """Return one row per object that has a key, with the key as a string in ``message_key``.

    An integer key equals the string of its digits. Records parsed with ``for_typing`` must still have
    their ``text``, which is reparsed to recover rounded keys.
    """
    keyed_df = explode_objects(parsed_df).withColumn(
        "message_key", text_at(col("message"), key)
    )
    keyed_df = keyed_df.filter("message_key IS NOT NULL")
    if not for_typing:
        return keyed_df
    is_rounded = col("message_key").rlike(r"E\d\d|Infinity")
    document = when(is_rounded, try_parse_json(_quote_long_integers(col("text"))))
    exact_message = expr(
        "coalesce(get(try_cast(document AS array<variant>), position), document)"
    )
    reparsed_df = keyed_df.withColumn("document", document)
    return reparsed_df.withColumn(
        "message_key", coalesce(text_at(exact_message, key), "message_key")
    ).drop("document")


def read_messages(
    records: DataFrame, key: str = Layout.key, *, for_typing: bool = False
) -> DataFrame:
    """Parse messages from records with a ``payload`` or ``text`` column. Other columns pass through."""
    return explode_messages(
        parse_records(records, for_typing=for_typing), key, for_typing=for_typing
    )


def mark_long_integers(records: DataFrame) -> DataFrame:
    """Mark long integers so :func:`extract_exact_text` and :func:`extract_number` preserve their digits and kind."""
    return decode_records(records).withColumn(
        "text", _quote_long_integers(col("text"), _INTEGER_MARKER)
    )


def extract_exact_text(value: Column) -> Column:
    """Return strings unquoted and other values as JSON text, preserving all digits of marked integers."""
    escaped_marker = re.escape(_INTEGER_MARKER)
    return regexp_replace(
        as_text(value), rf'\A{_INTEGER_MARKER}|"{escaped_marker}(-?\d++)"', "$1"
    )


def extract_number(value: Column) -> Column:
    """Return a JSON number or marked integer as a double, or null for any other value."""
    marked_digits = regexp_extract(as_text(value), rf"\A{_INTEGER_MARKER}(.+)", 1)
    return coalesce(as_json_number(value), marked_digits.try_cast("double"))


def read_objects(records: DataFrame, *, for_typing: bool = False) -> DataFrame:
    """Like :func:`read_messages`, but include objects without a key."""
    return explode_objects(parse_records(records, for_typing=for_typing))


def is_malformed() -> Column:
    """Check whether a row from :func:`parse_records` holds text that is neither blank nor well-formed."""
    return col("objects").isNull() & ~is_blank(col("text"))


def get_rejected_items(parsed_df: DataFrame, key: str = Layout.key) -> DataFrame:
    """Return the items that :func:`explode_messages` drops, with a rejection ``reason``.

    A malformed record produces one row with a null ``position``; each object without a key produces one
    row with its position. Blank records and empty arrays contain no data and are not reported.
    """
    missing_key_positions = transform(
        "objects", lambda item, position: when(text_at(item, key).isNull(), position)
    )
    positions = when(is_malformed(), array(lit(None).cast("int"))).otherwise(
        array_compact(missing_key_positions)
    )
    rejected_df = parsed_df.withColumn("position", explode(positions)).drop("objects")
    return rejected_df.withColumn(
        "reason", when(col("position").isNull(), MALFORMED).otherwise(NO_KEY)
    )


def _mark_long_fractions(text: Column) -> Column:
    marked = _replace_outside_strings(text, _LONG_FRACTION, "$2e0")
    return when(text.rlike(r"\.0(?<=\d{19}\.0)"), marked).otherwise(text)


def _quote_long_integers(text: Column, marker: str = "") -> Column:
    quoted = _replace_outside_strings(
        text, _LONG_INTEGER_PATTERN, '"' + marker.replace("\\", r"\\") + '$2"'
    )
    return when(text.rlike(r"\d{39}"), quoted).otherwise(text)


def _replace_outside_strings(
    text: Column, number_pattern: str, replacement: str
) -> Column:
    """Replace matching numbers outside JSON string literals. In the replacement, ``$2`` is the matched number."""
    return regexp_replace(
        text,
        rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{number_pattern})[^"])*+)({number_pattern})',
        "$1" + replacement,
    )
