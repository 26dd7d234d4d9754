"""Appends with schema evolution, for DataFrames whose columns differ from the target table's."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from driftline.functions.fitting import convert, to_variant
from driftline.plans.layout import validate_choice
from driftline.plans.names import bookkeeping, fold, is_bookkeeping, quoted
from driftline.sinks.quarantine import TypeMismatchTable, Quarantine
from driftline.sinks.table import Batch, Table, get_current_schema, find_missing_fields

NEW_COLUMN_TYPES = ("variant", "inferred")
TYPE_MISMATCH_POLICIES = ("fail", "null")

TypeMismatchPolicy = str | Quarantine | TypeMismatchTable

# Optional struct column with source metadata for quarantined rows. It is never written to the target table.
ORIGIN_COLUMN = bookkeeping("origin")


def evolve_append(
    df: DataFrame,
    table: Table,
    batch: Batch | None = None,
    *,
    new_columns: str = "variant",
    new_types: Mapping[str, DataType] | None = None,
    exact_kinds: bool = False,
    on_misfit: TypeMismatchPolicy = "fail",
    known: StructType | None = None,
) -> list[str]:
    """Create the table or add any missing columns, then append ``df`` by column name.

    Names are matched case-insensitively, and new columns are upper-cased. Existing columns are never
    dropped, renamed or retyped. Table columns missing from ``df`` are left null.

    Args:
        batch: Batch identifier that makes the append idempotent, if the table supports it.
        new_columns: ``"variant"`` adds columns as variants, which accept any future value.
            ``"inferred"`` uses their types in ``df``.
        new_types: Per-column type overrides for new columns.
        exact_kinds, on_misfit: See :func:`cast_to_schema`.
        known: The table schema, if the caller has already fetched it. May be stale.

    Returns:
        The names of the columns that were missing from the table.
    """
    validate_choice("new_columns", new_columns, NEW_COLUMN_TYPES)
    if isinstance(on_misfit, str):
        validate_choice("on_misfit", on_misfit, TYPE_MISMATCH_POLICIES)

    source_fields = [field for field in df.schema if field.name != ORIGIN_COLUMN]
    schema = get_current_schema(table) if known is None else known
    new_fields = [
        _build_new_field(field, new_columns, new_types or {})
        for field in find_missing_fields(source_fields, schema)
    ]
    if not schema.fields:
        schema = table.create(StructType(new_fields)).schema()
    if missing_fields := find_missing_fields(new_fields, schema):
        schema = table.add_columns(missing_fields)

    cast_df = cast_to_schema(df, schema, on_misfit, batch, exact_kinds=exact_kinds)
    canonical_names = {fold(name): name for name in schema.names}
    target_names = [canonical_names[fold(field.name)] for field in source_fields]
    table.append(
        (
            cast_df
            if cast_df.columns == target_names
            else cast_df.drop(ORIGIN_COLUMN).toDF(*target_names)
        ),
        batch,
    )
    return [field.name for field in new_fields]


def cast_to_schema(
    df: DataFrame,
    schema: StructType,
    on_misfit: TypeMismatchPolicy,
    batch: Batch | None = None,
    *,
    exact_kinds: bool = False,
) -> DataFrame:
    """Cast the columns of ``df`` that appear in ``schema`` to their target types.

    Args:
        on_misfit: How to handle a value that cannot be cast. ``"fail"`` fails the write and ``"null"`` stores null.
            A ``TypeMismatchTable`` stores null and records the original value. A ``Quarantine`` diverts the whole row.
        exact_kinds: Disallow coercing other JSON types to numbers or booleans, even when the cast is lossless.
    """
    target_fields = {fold(field.name): field for field in schema}
    cast_exprs, mismatch_exprs = {}, {}
    for source in df.schema:
        target = target_fields.get(fold(source.name), source)
        if source.dataType != target.dataType:
            value = col(quoted(source.name))
            cast_exprs[source.name] = convert(
                value, source.dataType, target.dataType, exact_kinds
            )
            if not isinstance(target.dataType, (StringType, VariantType)):
                mismatch_exprs[target.name.upper()] = when(
                    cast_exprs[source.name].isNull(), to_variant(value, source.dataType)
                )
    if mismatch_exprs and on_misfit != "null":
        df = _handle_type_mismatches(df, mismatch_exprs, on_misfit, batch)
    return df.withColumns(cast_exprs) if cast_exprs else df


def _build_new_field(
    field: StructField, new_columns: str, new_types: Mapping[str, DataType]
) -> StructField:
    if is_bookkeeping(field.name):
        return StructField(field.name, field.dataType)
    default_type = field.dataType if new_columns == "inferred" else VariantType()
    return StructField(field.name.upper(), new_types.get(field.name, default_type))


def _handle_type_mismatches(
    df: DataFrame,
    mismatch_exprs: Mapping[str, Column],
    policy: TypeMismatchPolicy,
    batch: Batch | None,
) -> DataFrame:
    """Apply the type mismatch policy and return the rows to write. Side tables are written eagerly.

    ``mismatch_exprs`` maps each column name to its original value if the cast fails, and to null otherwise.
    """
    origin = (
        col(f"{ORIGIN_COLUMN}.*")
        if ORIGIN_COLUMN in df.columns
        else to_json(struct("*")).alias("text")
    )
    if isinstance(policy, TypeMismatchTable):
        cells = array(
            *(
                struct(lit(name).alias("column_name"), expr.alias("value"))
                for name, expr in mismatch_exprs.items()
            )
        )
        policy.keep(
            df.select(
                origin, inline(F.filter(cells, lambda cell: cell.value.isNotNull()))
            ),
            batch,
        )
        return df
    mismatched_columns = concat_ws(
        ",",
        *(
            when(mismatch_exprs[name].isNotNull(), name)
            for name in sorted(mismatch_exprs)
        ),
    )
    if isinstance(policy, Quarantine):
        annotated_df = df.select(origin, mismatched_columns.alias("misfits"))
        policy.keep_misfits(
            _filter_without_pushdown(annotated_df, col("misfits") != ""), batch
        )
        return _filter_without_pushdown(df, mismatched_columns == "")
    error_message = concat(
        lit("A value does not fit these columns: "), mismatched_columns
    )
    return _filter_without_pushdown(
        df, when(mismatched_columns == "", True).otherwise(raise_error(error_message))
    )


def _filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without predicate pushdown, which would flatten a message once per column reference.

    Spark does not push filters past a nondeterministic expression such as ``spark_partition_id()``.
    """
    filter_column = bookkeeping("kept")
    return (
        df.withColumn(filter_column, condition & (spark_partition_id() >= 0))
        .filter(filter_column)
        .drop(filter_column)
    )
