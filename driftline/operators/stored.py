"""Read and profile stored tables with evolving schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from driftline.functions.members import is_leaf, pointer_segment
from driftline.functions.text import decimal_places
from driftline.functions.variants import (
    as_json_number,
    as_text,
    elements,
    is_object,
    json_kind,
    parse_json_strict,
    type_name,
)
from driftline.operators.unnest import (
    NAME_COLUMNS,
    PATH_COLUMNS,
    unnest_remaining_levels,
    unnest,
)
from driftline.plans.names import (
    bookkeeping,
    fold,
    is_bookkeeping,
    quoted,
    sql_name,
    sql_string,
)


def get_data_fields(schema: StructType) -> list[StructField]:
    """Return the fields that hold message attributes, excluding metadata columns."""
    return [field for field in schema if not is_bookkeeping(field.name)]


def get_stored_column(rows: DataFrame, name: str) -> Column:
    """Resolve a column case-insensitively, or return a null variant if it is not in the schema yet."""
    resolved_name = next(
        (column for column in rows.columns if fold(column) == fold(name)), None
    )
    return (
        lit(None).cast("variant")
        if resolved_name is None
        else col(quoted(resolved_name))
    )


def get_text_column(rows: DataFrame, name: str) -> Column:
    """Return the result of :func:`get_stored_column` as unquoted text."""
    return as_text(get_stored_column(rows, name))


def get_text_columns(rows: DataFrame, *names: str) -> list[Column]:
    return [get_text_column(rows, name).alias(name) for name in names]


def get_lineage_columns(rows: DataFrame, **types: str) -> list[Column]:
    """Return metadata columns aliased to their base names, or typed nulls if the table has never been loaded."""
    return [
        (
            col(bookkeeping(name))
            if bookkeeping(name) in rows.columns
            else lit(None).cast(data_type)
        ).alias(name)
        for name, data_type in types.items()
    ]


def count_non_null_columns(rows: DataFrame) -> Column:
    """Count the non-null data columns in each row."""
    null_checks = ", ".join(
        f"{sql_name(field.name)} IS NULL" for field in get_data_fields(rows.schema)
    )
    return expr(f"size(array_remove(array(true, {null_checks}), true))")


def filled_by_column(rows: DataFrame, **by: Column) -> DataFrame:
    """Count non-null values per data column and optional group.

    Returns the grouping columns, ``column_name``, ``data_type``, the count as ``filled``, and ``table_rows``.
    """
    fields = get_data_fields(rows.schema)
    counts = ", ".join(f"count({sql_name(field.name)})" for field in fields)
    names = ", ".join(sql_string(field.name) for field in fields)
    types = ", ".join(sql_string(_type_family(field.dataType)) for field in fields)
    return (
        rows.groupBy(*(group_expr.alias(name) for name, group_expr in by.items()))
        .agg(expr(f"array({counts})").alias("filled"), count("*").alias("table_rows"))
        .selectExpr(
            "*", f"array({names}) AS column_name", f"array({types}) AS data_type"
        )
        .select(
            *by, inline(arrays_zip("column_name", "data_type", "filled")), "table_rows"
        )
    )


def compute_leaf_stats(rows: DataFrame, key: str) -> DataFrame:
    """Compute statistics per data column and leaf ``path``, a JSON Pointer that is empty for the column value itself.

    Returns the non-null row count (``filled``), those rows' minimum key (``first_id``) and the numeric sum (``total``).
    """
    columns_sql = ", ".join(
        sql_name(field.name) for field in get_data_fields(rows.schema)
    )
    row_variant = expr(f"to_variant_object(struct({columns_sql}))")
    messages_df = rows.select(
        get_text_column(rows, key).alias("key"), row_variant.alias("message")
    )
    value = col("value")
    leaves_df = unnest_remaining_levels(unnest(messages_df, ["key"])).filter(
        is_leaf(value)
    )
    stats_df = leaves_df.groupBy(*PATH_COLUMNS).agg(
        count("*").alias("filled"),
        F.min("key").alias("first_id"),
        F.sum(as_json_number(value)).alias("total"),
    )
    path = concat_ws(
        "", *(pointer_segment(col(name)) for name in NAME_COLUMNS[1:]), "deeper"
    )
    return stats_df.select(
        col(NAME_COLUMNS[0]).alias("column_name"),
        path.alias("path"),
        "filled",
        "first_id",
        "total",
    )


def count_json_kinds(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the JSON kinds in variant or JSON text columns. A ``uniform`` column could use a concrete type."""
    json_df = rows.select(
        *(field_as_json(rows.schema[name]).alias(name) for name in columns)
    )
    unpivoted_df = json_df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "text"
    )
    typed_df = unpivoted_df.withColumn(
        "value", parse_json_strict(col("text"))
    ).withColumn("type", type_name(col("value")))
    base_kind = json_kind(col("type"))
    kind = (
        when(isnull("text"), "missing")
        .when(isnull("value"), "invalid")
        .when(base_kind != "number", base_kind)
        .when(decimal_places(trim("text", lit(" \t\r\n"))) == 0, "integer")
        .otherwise("fraction")
    )
    counts_df = typed_df.groupBy("column_name", kind.alias("kind")).agg(
        count("*").alias("table_rows")
    )
    column_window = Window.partitionBy("column_name")
    num_kinds = count_if(~col("kind").isin("missing", "null")).over(column_window)
    return counts_df.withColumn(
        "uniform",
        (num_kinds == 1) & ~bool_or(col("kind") == "invalid").over(column_window),
    )


def explode_array_items(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Explode arrays in a variant or JSON text column into one ``item`` per object, deduplicating repeated loads."""
    deduplicated_df = (
        rows.select(quoted(key), field_as_json(rows.schema[column]).alias("text"))
        .dropna(subset="text")
        .distinct()
    )
    items_df = deduplicated_df.select(
        quoted(key), explode(elements(parse_json_strict(col("text")))).alias("item")
    )
    return items_df.filter(is_object(col("item")))


def field_as_variant(field: StructField) -> Column:
    """Return a variant or JSON text column as a variant. Invalid JSON becomes null."""
    column = col(quoted(field.name))
    return (
        column
        if isinstance(field.dataType, VariantType)
        else parse_json_strict(field_as_json(field))
    )


def field_as_json(field: StructField) -> Column:
    """Return a variant or JSON text column as JSON text."""
    column = col(quoted(field.name))
    return column if isinstance(field.dataType, StringType) else to_json(column)


def _type_family(data_type: DataType) -> str:
    # Objects that cannot be represented as structs are stored as maps.
    if isinstance(data_type, (StructType, MapType)):
        return "struct"
    return (
        data_type.typeName()
        if isinstance(data_type, (ArrayType, DecimalType))
        else data_type.simpleString()
    )
