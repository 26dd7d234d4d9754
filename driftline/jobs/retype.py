"""Convert variant columns to primitive types once their values have a stable type."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_variant_null, when
from pyspark.sql.types import LongType, TimestampType

from driftline.errors import TableStateError
from driftline.functions.fitting import fit
from driftline.functions.variants import as_number, as_text, type_name
from driftline.operators.stored import field_as_json, field_as_variant
from driftline.plans.layout import validate_choice
from driftline.plans.names import bookkeeping, fold, quoted
from driftline.sinks.catalog import CatalogTable

# Converter for each target type. Strings are unquoted, and numeric strings are accepted as numbers.
_TYPE_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda value: when(type_name(value) == "STRING", as_text(value)),
    "boolean": lambda value: when(type_name(value) == "BOOLEAN", value.cast("boolean")),
    "double": lambda value: when(
        F.abs(as_number(value)) < float("inf"), as_number(value)
    ),
    "bigint": lambda value: fit(value, LongType()),
    "timestamp": lambda value: fit(value, TimestampType()),
}


def rescued_column_name(name: str) -> str:
    """Return the name of the column that preserves the original text of values that failed conversion."""
    return bookkeeping(f"misfit_{fold(name)}")


def retype_columns(table: CatalogTable, target_types: Mapping[str, str]) -> list[str]:
    """Rewrite a table, casting the given variant or JSON text columns to primitive types. Return the changed columns.

    Nulls are always valid. Any other value that fails conversion becomes null, and its exact text is preserved in the
    same row (see :func:`rescued_column_name`). Already retyped columns are skipped. Pause writers during the rewrite.
    """
    df = table.read(table.closed_partitions())
    fields = {fold(field.name): field for field in df.schema}
    variant_cols: dict[str, Column] = {}
    updated_cols: dict[str, Column] = {}
    for name, new_type in target_types.items():
        validate_choice("type", new_type, _TYPE_CONVERTERS)
        if fold(name) not in fields:
            raise TableStateError(f"{table.name} has no column {name}")
        if rescued_column_name(name) not in fields:
            field, variant_col = fields[fold(name)], bookkeeping(
                f"value_{len(variant_cols)}"
            )
            variant_cols[variant_col] = field_as_variant(field)
            updated_cols[field.name] = converted = _TYPE_CONVERTERS[new_type](
                col(variant_col)
            )
            is_mismatch = (
                converted.isNull()
                & ~is_variant_null(variant_col)
                & col(quoted(field.name)).isNotNull()
            )
            updated_cols[rescued_column_name(name)] = when(
                is_mismatch, field_as_json(field)
            )
    if updated_cols:
        table.replace_whole(
            df.withColumns(variant_cols).withColumns(updated_cols).drop(*variant_cols)
        )
    return [name for name in updated_cols if name in df.columns]
