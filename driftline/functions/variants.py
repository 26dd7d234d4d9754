"""Helpers for parsing variants, extracting their values and inspecting their types."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    get,
    lit,
    lower,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from driftline.functions.text import parse_number
from driftline.plans.names import Path
from driftline.plans.types import WIDENING_RULES, TypeFlags

NESTED_TYPES = (StructType, ArrayType, MapType)

# Random, so that input text cannot spoof the end-of-input marker.
_END_SENTINEL = str(secrets.randbits(62))


def parse_json_strict(text: Column) -> Column:
    """Parse JSON text as a variant, returning null if it is malformed or has trailing content."""
    # Spark's parser stops after the first value. Wrapping the text in an array forces it to read the whole input.
    values = elements(try_parse_json(concat(lit("["), text, lit(f",{_END_SENTINEL}]"))))
    return when(as_text(get(values, 1)) == _END_SENTINEL, get(values, 0))


def fields(value: Column) -> Column:
    """Return an object's members as a map from name to variant, or null for non-objects."""
    return value.try_cast("map<string,variant>")


def elements(value: Column) -> Column:
    """Return an array's elements as variants, or null for non-arrays."""
    return value.try_cast("array<variant>")


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def value_at(value: Column, path: Path, as_type: str = "variant") -> Column:
    """Return the value at a case-sensitive path, or null if the path does not exist."""
    if not any('"' in name for name in path):
        return try_variant_get(
            value, "$" + "".join(f'["{name}"]' for name in path), as_type
        )
    # Spark's path syntax cannot escape double quotes.
    extracted = aggregate(
        lit(list(path)),
        value,
        lambda parent, name: try_element_at(fields(parent), name),
    )
    return extracted.try_cast(as_type)


def text_at(value: Column, *path: str) -> Column:
    """Return the value at a path as a string, following the rules of :func:`as_text`."""
    return value_at(value, path, "string")


def as_text(value: Column) -> Column:
    """Cast a variant to a string. Strings are unquoted, JSON null becomes null, and other values become JSON text."""
    return value.cast("string")


def as_number(value: Column) -> Column:
    """Convert a number or numeric string to a double, returning null for anything else."""
    return parse_number(as_text(value))


def as_json_number(value: Column) -> Column:
    """Convert a JSON number to a double, returning null for anything else, including numeric strings."""
    return when(json_kind(type_name(value)) == "number", as_text(value).cast("double"))


def as_json_integer(value: Column) -> Column:
    """Convert a JSON integer of up to 38 digits to an exact decimal, returning null for anything else."""
    is_integer = type_flag(type_name(value), value).isin(
        int(TypeFlags.INTEGER), int(TypeFlags.BIG_INTEGER)
    )
    return when(is_integer, value.try_cast("decimal(38,0)"))


def type_name(value: Column) -> Column:
    """Return Spark's name for a variant's top-level type, such as ``OBJECT``, ``VOID`` or ``DECIMAL(3,1)``."""
    # Check for objects first because schema_of_variant would traverse all their nested values.
    return when(is_object(value), "OBJECT").otherwise(
        substring_index(schema_of_variant(value), "<", 1)
    )


def json_kind(name: Column) -> Column:
    """Map a :func:`type_name` to its JSON kind: null, object, array, string, boolean or number."""
    return (
        when(name.isin("STRING", "OBJECT", "BOOLEAN", "ARRAY"), lower(name))
        .when(name == "VOID", "null")
        .when(name.isNotNull(), "number")
    )


def type_flag(name: Column, value: Column | None = None) -> Column:
    """Map a :func:`type_name` to its :class:`TypeFlags` bit (0 for JSON null). Pass ``value`` to detect empty strings."""
    is_empty = lit(False) if value is None else as_text(value) == ""
    return (
        when(
            name == "STRING",
            when(is_empty, int(TypeFlags.EMPTY_STRING)).otherwise(
                int(TypeFlags.STRING)
            ),
        )
        .when(name == "OBJECT", int(TypeFlags.OBJECT))
        .when(name == "BIGINT", int(TypeFlags.INTEGER))
        .when(name == "BOOLEAN", int(TypeFlags.BOOLEAN))
        .when(name == "ARRAY", int(TypeFlags.ARRAY))
        .when(name == "VOID", 0)
        # Integers within 64 bits parse as BIGINT, so a shorter DECIMAL with scale 0 came from a literal like 3.0.
        .when(name.rlike(r"^DECIMAL\((19|[23]\d),0\)"), int(TypeFlags.BIG_INTEGER))
        .otherwise(int(TypeFlags.FRACTION))
    )


def type_flag_kind(flag: Column) -> Column:
    """Map a :func:`type_flag` to its JSON kind."""
    return (
        when(flag.isin(int(TypeFlags.STRING), int(TypeFlags.EMPTY_STRING)), "string")
        .when(flag == int(TypeFlags.OBJECT), "object")
        .when(flag == int(TypeFlags.ARRAY), "array")
        .when(flag == int(TypeFlags.BOOLEAN), "boolean")
        .when(flag == 0, "null")
        .otherwise("number")
    )


def widened_type(flags: Column) -> Column:
    """Apply the rules of :func:`~driftline.plans.types.widen_type` to a column of combined type flags."""
    significant_flags = flags.bitwiseAND(int(~TypeFlags.EMPTY_STRING))
    widened = when(significant_flags == 0, lit(None))
    for name, allowed_flags in WIDENING_RULES.items():
        widened = widened.when(
            significant_flags.bitwiseAND(int(~allowed_flags)) == 0, name
        )
    return widened.otherwise("string")
