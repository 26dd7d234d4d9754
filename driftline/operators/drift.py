"""Schema drift reports on the table columns that messages would populate under a layout, without loading any data.

Each message is flattened by its own structure, and only non-null values, called *cells*, are counted.
Within each message, array functions group the cells that map to the same column. One aggregation then counts identical
groups, so a report parses its stream once, collects nothing, and has the same query plan for any number of paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    format_string,
    is_variant_null,
    isnull,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_parse_json,
    upper,
    when,
    xxhash64,
)

from driftline.functions.members import (
    innermost_members,
    is_leaf,
    pointer_depth,
    pointer_flat_name,
    pointer_head,
)
from driftline.functions.times import DEFAULT_INTERVAL_SECONDS, window_start
from driftline.functions.variants import as_text, json_kind, type_name
from driftline.operators.unnest import unnest_remaining_levels, row_flat_name, unnest
from driftline.plans.layout import Layout
from driftline.plans.names import sql_string, to_pointer
from driftline.storage import materialize

_SORTED_KINDS = ("array", "boolean", "number", "object", "string")
_HOUR_SECONDS = 3600

_ATTRIBUTES = """
    transform(map_entries(try_cast(message AS map<string, variant>)), entry -> named_struct(
        'path', concat('/', replace(replace(entry.key, '~', '~0'), '/', '~1')), 'value', entry.value))
"""
# The 1-based start index of each run of sorted cells with the same column name, and the runs themselves.
_RUN_STARTS = """
    filter(sequence(1, array_size(cells) + 1), place ->
        NOT get(cells, place - 1).column_name <=> get(cells, place - 2).column_name)
"""
_RUNS = """
    transform(slice(starts, 2, array_size(starts)), (next, run) -> slice(cells, starts[run], next - starts[run]))
"""


def drift_by_batch(
    messages: DataFrame,
    layout: Layout,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Report the status (new, present or absent), fill rate and JSON types per batch and column seen so far."""
    batched_df = messages.withColumn(
        "batch_start", window_start("arrived_at", interval_seconds)
    )
    groups_df = _count_cell_groups(
        batched_df, ["batch_start"], layout.drop, layout.flatten
    )
    groups_df = groups_df.withColumn(
        "kinds", transform("cells", lambda cell: json_kind(cell.type_name))
    )
    kinds = concat_ws(
        ",",
        *(when(bool_or(array_contains("kinds", kind)), kind) for kind in _SORTED_KINDS),
    )
    present_df = materialize(
        groups_df.groupBy("batch_start", "column_name").agg(
            F.sum("count").alias("filled"), kinds.alias("kinds")
        )
    )
    # Every message populates the key column, so its count is the batch's message count.
    batches_df = present_df.filter(col("column_name") == layout.key_column).select(
        "batch_start",
        col("filled").alias("messages"),
        window_start("batch_start", _HOUR_SECONDS).alias("hour"),
    )
    # Join each column to every batch since its first appearance, using the hours that had traffic as the join key.
    hours = batches_df.agg(collect_set("hour")).scalar()
    expected_df = (
        present_df.groupBy("column_name")
        .agg(F.min("batch_start").alias("first_batch"))
        .withColumn("hours", hours)
        .select("column_name", "first_batch", explode("hours").alias("hour"))
        .join(batches_df, "hour")
        .filter(col("batch_start") >= col("first_batch"))
    )
    non_null_count = coalesce("filled", lit(0))
    is_first_batch = col("batch_start") == col("first_batch")
    return expected_df.join(present_df, ["batch_start", "column_name"], "left").select(
        "batch_start",
        "column_name",
        when(non_null_count == 0, "absent")
        .when(is_first_batch, "new")
        .otherwise("present")
        .alias("status"),
        non_null_count.alias("filled"),
        (non_null_count / col("messages")).alias("share"),
        "kinds",
    )


def colliding_paths(messages: DataFrame, layout: Layout) -> DataFrame:
    """Return the paths that map to the same column. ``clashes`` counts the messages that would lose a value."""
    collision_count = when(array_size("cells") > 1, col("count")).otherwise(0)
    path_counts_df = (
        _count_cell_groups(messages, [], layout.drop, layout.flatten)
        .select(
            "column_name",
            "count",
            collision_count.alias("clashing"),
            explode("cells.path").alias("path"),
        )
        .groupBy("path", "column_name")
        .agg(F.sum("count").alias("messages"), F.sum("clashing").alias("clashes"))
    )
    column_window = Window.partitionBy("column_name")
    is_case_collision = F.min(upper("path")).over(column_window) == F.max(
        upper("path")
    ).over(column_window)
    return (
        path_counts_df.withColumn("paths", count("*").over(column_window))
        .withColumn("cause", when(is_case_collision, "case").otherwise("flatten"))
        .filter(col("paths") > 1)
        .select("path", "column_name", "cause", "messages", "clashes")
    )


def column_cardinalities(
    messages: DataFrame, layout: Layout, relative_error: float = 0.02
) -> DataFrame:
    """Return each column's scalar value count and approximate distinct count (HyperLogLog++).

    This counts values, not rows: a message with ``userId`` and ``userid`` contributes two to their shared column.
    """
    value = col("value")
    value_type = col("type_name")
    leaves_df = unnest_remaining_levels(
        unnest(messages, enter=layout.flatten, skip=layout.drop)
    ).filter(is_leaf(value))
    text = as_text(value)
    # Normalize scientific notation so that 1e2 and 100 count as one value. Other numbers are already canonical.
    decimal_text = as_text(
        try_parse_json(format_string("%.18f", value.try_cast("double")))
    )
    is_lossless = decimal_text.try_cast("double") == text.try_cast("double")
    canonical = when((value_type == "DOUBLE") & is_lossless, decimal_text).otherwise(
        text
    )
    fingerprints_df = leaves_df.withColumn("type_name", type_name(value)).select(
        upper(row_flat_name()).alias("column_name"),
        when(value_type != "ARRAY", xxhash64(value_type == "STRING", canonical)).alias(
            "fingerprint"
        ),
    )
    counts_df = fingerprints_df.groupBy("column_name").agg(
        count("fingerprint").alias("filled"),
        approx_count_distinct("fingerprint", relative_error).alias("estimate"),
    )
    return counts_df.filter("filled > 0").selectExpr(
        "column_name", "filled", "least(estimate, filled) AS distinct_values"
    )


def diff_against_tables(
    messages: DataFrame, applications: DataFrame, table_columns: DataFrame
) -> DataFrame:
    """Compare each application's incoming columns to its table, marking them ``matched``, ``new`` or ``unfed``.

    The paths of a stream are counted once, regardless of how many applications read it.

    Args:
        messages: The messages of all streams, with their ``stream_name``.
        applications: ``app_name``, ``stream_name``, ``table_name`` and the raw comma-separated flatten list ``cols``.
        table_columns: ``table_name``, ``ordinal`` and ``column_name``.
    """
    flatten = regexp_extract_all(
        coalesce("cols", lit("")), lit(r"(?U)[^,\s](?:[^,]*[^,\s])?"), 0
    )
    consumers_df = applications.select(
        "app_name", "stream_name", flatten.alias("flatten")
    )

    def is_loaded(cell: Column) -> Column:
        is_flattened = array_contains("flatten", pointer_head(cell.path))
        return when(is_flattened, cell.type_name != "OBJECT").otherwise(
            pointer_depth(cell.path) == 1
        )

    groups_df = _count_cell_groups(messages, ["stream_name"], Layout.drop).join(
        consumers_df, "stream_name"
    )
    loaded_df = groups_df.filter(exists("cells", is_loaded))
    source_cols_df = loaded_df.groupBy("app_name", "column_name").agg(
        F.sum("count").alias("messages")
    )
    target_cols_df = (
        applications.join(
            table_columns.withColumnRenamed("column_name", "spelling"), "table_name"
        )
        .groupBy("app_name", upper("spelling").alias("column_name"))
        .agg(F.min(struct("ordinal", "spelling"))["spelling"].alias("table_spelling"))
    )
    status = (
        when(isnull("table_spelling"), "new")
        .when(isnull("messages"), "unfed")
        .otherwise("matched")
    )
    return source_cols_df.join(
        target_cols_df, ["app_name", "column_name"], "full"
    ).select(
        "app_name",
        "column_name",
        status.alias("status"),
        "table_spelling",
        coalesce("messages", lit(0)).alias("messages"),
    )


def _count_cell_groups(
    messages: DataFrame,
    group_cols: Sequence[str],
    drop: Sequence[str],
    flatten: Sequence[str] | None = None,
) -> DataFrame:
    """Count messages per ``column_name`` and distinct array of ``cells``, each a ``path`` and a ``type_name``.

    If ``flatten`` is None, each attribute is counted in both its unflattened and flattened forms.
    """

    def build_path_filter(names: Sequence[str]) -> str:
        return (
            f"own.path IN ({', '.join(sql_string(to_pointer((name,))) for name in names)})"
            if names
            else "false"
        )

    is_object = "try_cast(own.value AS struct<>) IS NOT NULL"
    keep_nested, should_flatten = (
        (is_object, "true")
        if flatten is None
        else (f"NOT {build_path_filter(flatten)}", build_path_filter(flatten))
    )
    members = concat(
        expr(f"filter(attributes, own -> {keep_nested})"),
        innermost_members(f"filter(attributes, own -> {should_flatten})"),
    )

    def to_cell(member: Column) -> Column:
        column = upper(pointer_flat_name(member.path)).alias("column_name")
        return struct(
            column,
            member.path.alias("path"),
            type_name(member.value).alias("type_name"),
        )

    cells = sort_array(
        transform(
            F.filter(members, lambda member: ~is_variant_null(member.value)), to_cell
        )
    )
    return (
        messages.selectExpr(
            *group_cols,
            f"filter({_ATTRIBUTES}, own -> NOT {build_path_filter(drop)}) AS attributes",
        )
        .select(*group_cols, cells.alias("cells"))
        .selectExpr("*", f"{_RUN_STARTS} AS starts")
        .selectExpr(*group_cols, f"explode({_RUNS}) AS cells")
        .groupBy(*group_cols, "cells")
        .count()
        .withColumn("column_name", col("cells")[0]["column_name"])
    )
