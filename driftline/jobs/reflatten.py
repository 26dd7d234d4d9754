"""Backfill existing rows after an attribute is added to the flatten list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    struct,
    to_variant_object,
    when,
)
from pyspark.sql.types import IntegerType, StructField, VariantType

from driftline.errors import TableStateError
from driftline.functions.fitting import cast_or_fail
from driftline.functions.members import count_leaves
from driftline.functions.variants import is_object
from driftline.operators.discovery import discover_feeds
from driftline.operators.flatten import project_columns
from driftline.operators.stored import field_as_variant
from driftline.plans.columns import plan_shared_columns
from driftline.plans.layout import Layout
from driftline.plans.names import bookkeeping, column_name, fold, quoted
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.table import find_missing_fields

MOVED = bookkeeping("moved")

_ROW = bookkeeping("row")


def reflatten(
    table: CatalogTable, attribute: str, keep_whole: tuple[str, ...] = ()
) -> list[str]:
    """Flatten an attribute stored in a single nested column, as if it had been flattened at load time.

    Each object's leaf values move to their own columns and the source is set to null; non-object values are
    unchanged. :data:`MOVED` records the number of leaves moved per row. Returns the target column names.
    """
    partitions = table.closed_partitions()
    source_field = next(
        (
            field
            for field in table.schema()
            if fold(field.name) == fold(column_name((attribute,)))
        ),
        None,
    )
    if source_field is None:
        raise TableStateError(
            f"{table.name} has no column for the attribute {attribute!r}"
        )

    def read_as_messages() -> DataFrame:
        value = col("value")
        parsed_df = table.read(partitions).select(
            struct("*").alias(_ROW), field_as_variant(source_field).alias("value")
        )
        message = when(
            is_object(value), to_variant_object(create_map(lit(attribute), value))
        )
        return parsed_df.select(_ROW, message.alias("message"))

    plan = plan_shared_columns(
        discover_feeds(
            read_as_messages(), Layout((attribute,), drop=(), keep_whole=keep_whole)
        )
    )
    required_fields = [
        *(StructField(name, VariantType()) for name in plan),
        StructField(MOVED, IntegerType()),
    ]
    schema = table.add_columns(find_missing_fields(required_fields, table.schema()))

    leaf_count = when(isnotnull("message"), count_leaves("array(message)"))
    flattened_df = project_columns(
        read_as_messages().withColumn(MOVED, leaf_count), plan, key=None
    )
    flattened_names = {fold(name): name for name in plan}

    def rewrite_column(field: StructField) -> Column:
        old_value = col(_ROW)[field.name]
        if field.name == source_field.name:
            return when(isnull(MOVED), old_value)
        if field.name == MOVED:
            return coalesce(MOVED, old_value, lit(0))
        if fold(field.name) in flattened_names:
            return coalesce(
                cast_or_fail(col(quoted(flattened_names[fold(field.name)])), field),
                old_value,
            )
        return old_value

    table.replace(
        partitions,
        flattened_df.select(
            *(rewrite_column(field).alias(field.name) for field in schema)
        ),
    )
    return list(plan)
