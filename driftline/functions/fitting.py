"""Strict type conversion for storing values in typed columns without silent data loss."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    is_variant_null,
    lit,
    map_entries,
    map_values,
    raise_error,
    struct,
    to_variant_object,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from driftline.functions.text import (
    parse_date,
    parse_exact_decimal,
    parse_instant,
    parse_number,
)
from driftline.functions.variants import (
    NESTED_TYPES,
    as_text,
    elements,
    fields,
    is_object,
    type_flag,
    type_name,
    value_at,
)
from driftline.plans.names import to_member_name
from driftline.plans.types import WIDENING_RULES


def to_variant(column: Column, source: DataType) -> Column:
    """Convert a typed column to a variant. Structs and maps become objects; null stays SQL null."""
    if isinstance(source, VariantType):
        return column
    return (
        to_variant_object(column)
        if isinstance(source, NESTED_TYPES)
        else column.cast("variant")
    )


def fit(value: Column, target: DataType) -> Column:
    """Convert a variant to the target type, returning null if the conversion would lose data.

    This is stricter than a cast, which would turn 1.7 and ``true`` into the integer 1, accept any
    number as a timestamp, and drop object members that have no matching struct field.
    """
    converted = _try_cast_nested(value, target)
    return (
        when(_conforms_to_type(value, target, _try_cast_scalar), converted)
        if isinstance(target, NESTED_TYPES)
        else converted
    )


def fit_exactly(value: Column, target: DataType) -> Column:
    """Like :func:`fit`, but boolean and numeric targets only accept the JSON kinds they would be inferred from."""
    if isinstance(target, NESTED_TYPES):
        return when(
            _conforms_to_type(value, target, _try_cast_same_kind),
            cast_variant(value, target),
        )
    return _try_cast_same_kind(value, target)


def cast_variant(value: Column, target: DataType) -> Column:
    """Cast a variant that is already known to conform to the target type."""
    return value.try_cast(_with_member_names(target)).cast(target)


def cast_or_fail(value: Column, target: StructField) -> Column:
    """Convert a variant to a table column's type, failing the job on an incompatible value."""
    cast_error = raise_error(f"A value does not fit the column {target.name}")
    return coalesce(fit(value, target.dataType), when(value.isNotNull(), cast_error))


def convert(
    column: Column, source: DataType, target: DataType, exact_kinds: bool = False
) -> Column:
    """Convert a column of any type to the target type using :func:`fit` or :func:`fit_exactly`."""
    if source.simpleString() == target.simpleString():
        return column
    return (fit_exactly if exact_kinds else fit)(to_variant(column, source), target)


def _conforms_to_type(
    value: Column, target: DataType, cast_scalar: Callable[[Column, DataType], Column]
) -> Column:
    """Check whether a variant and all its nested values conform to the target type."""
    if isinstance(target, StructType):
        entries = map_entries(fields(value))
        member_names = [to_member_name(name) for name in target.names]
        no_extra_fields = forall(
            entries,
            lambda entry: entry.key.isin(*member_names) | is_variant_null(entry.value),
        )
        field_checks = (
            _conforms_to_type(_get_field(value, field), field.dataType, cast_scalar)
            for field in target
        )
        conforms = functools.reduce(operator.and_, field_checks, no_extra_fields)
    elif isinstance(target, ArrayType):
        conforms = forall(
            elements(value),
            lambda element: _conforms_to_type(element, target.elementType, cast_scalar),
        )
    elif isinstance(target, MapType):
        conforms = forall(
            map_values(fields(value)),
            lambda member: _conforms_to_type(member, target.valueType, cast_scalar),
        )
    else:
        conforms = cast_scalar(value, target).isNotNull()
    return value.isNull() | is_variant_null(value) | coalesce(conforms, lit(False))


def _get_field(value: Column, field: StructField) -> Column:
    return value_at(value, (to_member_name(field.name),))


def _with_member_names(target: DataType) -> DataType:
    if isinstance(target, StructType):
        return StructType(
            [
                StructField(
                    to_member_name(field.name), _with_member_names(field.dataType)
                )
                for field in target
            ]
        )
    return (
        ArrayType(_with_member_names(target.elementType))
        if isinstance(target, ArrayType)
        else target
    )


def _try_cast_nested(value: Column, target: DataType) -> Column:
    if isinstance(target, StructType):
        members = (
            _try_cast_nested(_get_field(value, field), field.dataType).alias(field.name)
            for field in target
        )
        return when(is_object(value), struct(*members))
    if isinstance(target, ArrayType):
        return transform(
            elements(value),
            lambda element: _try_cast_nested(element, target.elementType),
        )
    if isinstance(target, MapType):
        return transform_values(
            fields(value), lambda _, member: _try_cast_nested(member, target.valueType)
        ).cast(target)
    return _try_cast_scalar(value, target)


def _try_cast_same_kind(value: Column, target: DataType) -> Column:
    allowed_flags = WIDENING_RULES.get(target.simpleString().removesuffix("(38,0)"))
    if allowed_flags is None:
        return _try_cast_scalar(value, target)
    return when(
        type_flag(type_name(value)).bitwiseAND(int(allowed_flags)) != 0,
        value.try_cast(target),
    )


def _try_cast_scalar(value: Column, target: DataType) -> Column:
    if isinstance(target, VariantType):
        return value
    text = as_text(value)
    if isinstance(target, StringType):
        return text
    if isinstance(target, DecimalType):
        return parse_exact_decimal(text, target)
    if isinstance(target, IntegralType):
        return parse_exact_decimal(text, DecimalType(38, 0)).try_cast(target)
    if isinstance(target, FractionalType):
        return parse_number(text).cast(target)
    if isinstance(target, BooleanType):
        return when(text.isin("true", "false"), text == "true")
    if isinstance(target, TimestampType):
        return coalesce(
            parse_instant(text),
            when(type_name(value) == "TIMESTAMP", value.cast(target)),
        )
    if isinstance(target, DateType):
        return parse_date(text)
    return value.try_cast(target)
