"""Read messages with a declared schema, avoiding a schema inference pass."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, is_variant_null, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
    VariantType,
)

from driftline.functions.fitting import fit
from driftline.functions.members import count_leaves
from driftline.functions.variants import as_json_integer, as_json_number, value_at
from driftline.operators.nested import iter_leaf_paths
from driftline.plans.columns import ColumnPlan, ColumnSource
from driftline.plans.layout import Layout
from driftline.plans.names import Path, column_name, quoted


def declared_columns(schema: StructType) -> dict[str, Column]:
    """Return the flattened columns of a nested schema as expressions on ``message``.

    String columns accept any value, serializing non-strings as JSON. Numeric columns accept only JSON numbers,
    and integer columns only JSON integers. Incompatible values become null.
    """
    return {
        column_name(path): _read_as(_message_value(path), _type_at(schema, path))
        for path in iter_leaf_paths(schema)
    }


def declared_plan(schema: StructType) -> ColumnPlan:
    return {column_name(path): [ColumnSource(path)] for path in iter_leaf_paths(schema)}


def with_declared_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the variant columns of a :func:`declared_plan` to their declared types, as in :func:`declared_columns`."""
    types = {
        column_name(path): _type_at(schema, path) for path in iter_leaf_paths(schema)
    }
    return df.withColumns(
        {
            name: _read_as(col(quoted(name)), data_type)
            for name, data_type in types.items()
        }
    )


def with_undeclared_count(
    messages: DataFrame, schema: StructType, layout: Layout = Layout()
) -> DataFrame:
    """Add ``undeclared``: the number of leaf fields per message that are neither declared nor explicitly dropped."""
    covered_paths = [
        path for path in iter_leaf_paths(schema) if path[0] not in layout.drop
    ] + [(name,) for name in layout.drop]
    return (
        messages.withColumns(
            {
                "everything": array("message"),
                "covered": array(*map(_message_value, covered_paths)),
            }
        )
        .withColumn("undeclared", count_leaves("everything") - count_leaves("covered"))
        .drop("everything", "covered")
    )


def _message_value(path: Path) -> Column:
    return value_at(col("message"), path)


def _type_at(schema: StructType, path: Path) -> DataType:
    return functools.reduce(lambda struct, name: struct[name].dataType, path, schema)


def _read_as(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    ):
        return as_json_integer(value).try_cast(data_type)
    if isinstance(data_type, (DoubleType, FloatType)):
        return as_json_number(value).cast(data_type)
    if isinstance(data_type, VariantType):
        return when(~is_variant_null(value), value)
    return fit(value, data_type)
