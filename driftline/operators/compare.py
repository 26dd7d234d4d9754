"""Compare two tables by column position, for regression checks and reconciliation.

All comparisons count both sides in one aggregation instead of joining them. They are therefore null-safe,
and partial aggregation reduces a row that occurs millions of times to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import StructField, TimestampType

from driftline.functions.times import to_utc_ntz
from driftline.functions.variants import NESTED_TYPES
from driftline.operators.copies import group_rows
from driftline.plans.names import quoted

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def as_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving names and nulls. Timestamps use UTC and nested values become JSON."""
    return df.select(*(_as_string(field).alias(field.name) for field in df.schema))


def count_rows_per_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row of either side with ``left_copies`` and ``right_copies``, using the left column names."""
    combined_df = left.withColumn("is_left", lit(True)).union(
        right.withColumn("is_left", lit(False))
    )
    counts = count_if("is_left").alias("left_copies"), count_if(~col("is_left")).alias(
        "right_copies"
    )
    return group_rows(combined_df, left.columns, *counts).select(
        *map(quoted, left.columns), "left_copies", "right_copies"
    )


def missing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left`` that are not in ``right``."""
    return (
        count_rows_per_side(left, right)
        .filter(col("right_copies") == 0)
        .drop("left_copies", "right_copies")
    )


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the two sides, and the ``side`` with the higher count."""
    count_diff = col("left_copies") - col("right_copies")
    side = when(count_diff > 0, "left").otherwise("right")
    return (
        count_rows_per_side(left, right)
        .filter(count_diff != 0)
        .withColumn("side", side)
    )


def differing_cells(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the left and right values, as strings, for each key and column where they differ.

    Only keys with exactly one distinct row on each side are compared; for other keys the
    row matching is ambiguous.
    """
    columns = [name for name in left.columns if name != key]
    values = array(*map(quoted, columns))

    def get_unique_row(side: str) -> Column:
        on_side = col(f"{side}_copies") > 0
        return when(count_if(on_side) == 1, F.max(when(on_side, values))).alias(
            f"{side}_value"
        )

    counts_df = count_rows_per_side(as_strings(left), as_strings(right)).filter(
        col(quoted(key)).isNotNull()
    )
    return (
        counts_df.groupBy(quoted(key))
        .agg(get_unique_row("left"), get_unique_row("right"))
        .dropna(subset=["left_value", "right_value"])
        .withColumn("column_name", lit(columns))
        .select(
            quoted(key), inline(arrays_zip("column_name", "left_value", "right_value"))
        )
        .filter(~col("left_value").eqNullSafe(col("right_value")))
    )


def golden_check(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return a one-row summary of whether every actual row, cast to strings, appears in ``expected``."""
    totals_df = count_rows_per_side(as_strings(actual), expected).agg(
        coalesce(F.sum("left_copies"), lit(0)).alias("actual_rows"),
        coalesce(F.sum("right_copies"), lit(0)).alias("expected_rows"),
        count_if(col("right_copies") == 0).alias("unmatched"),
    )
    return totals_df.withColumn("passed", col("unmatched") == 0)


def reconcile_keys(archived: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the keys whose archived and loaded counts differ. Both inputs must contain only key columns."""
    counts_df = count_rows_per_side(archived, loaded).withColumnsRenamed(
        {"left_copies": "archived", "right_copies": "loaded"}
    )
    status = (
        when(col("loaded") == 0, "missing")
        .when(col("archived") == 0, "unsourced")
        .when(col("loaded") < col("archived"), "short")
        .otherwise("inflated")
    )
    return counts_df.filter(col("archived") != col("loaded")).withColumn(
        "status", status
    )


def _as_string(field: StructField) -> Column:
    column = col(quoted(field.name))
    if isinstance(field.dataType, NESTED_TYPES):
        return to_json(column, _JSON_OPTIONS)
    if isinstance(field.dataType, TimestampType):
        return to_utc_ntz(column).cast("string")
    return column.cast("string")
