"""Profile the attribute paths of JSON objects, regardless of the layout used to load them.

Paths are never collected to the driver, so these reports also work on streams with too many paths for a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    size,
    when,
)

from driftline.functions.members import (
    has_leaves,
    is_leaf,
    pointer_depth,
    pointer_lineage,
)
from driftline.functions.times import DEFAULT_INTERVAL_SECONDS, window_start
from driftline.functions.variants import (
    as_text,
    elements,
    json_kind,
    type_name,
    widened_type,
)
from driftline.operators.unnest import (
    NAME_COLUMNS,
    PATH_COLUMNS,
    count_members,
    unnest_remaining_levels,
    row_flat_name,
    row_path,
    tally_kinds,
    unnest,
)
from driftline.plans.layout import Layout
from driftline.plans.types import TypeFlags
from driftline.storage import materialize

JSON_KINDS = ("object", "array", "string", "number", "boolean")


def explode_leaf_values(
    messages: DataFrame, passthrough_columns: Sequence[str], layout: Layout = Layout()
) -> DataFrame:
    """Return one row per leaf value. This long format needs no schema and supports arbitrary field names."""
    kind, value = col("kind"), col("value")
    return (
        unnest_remaining_levels(unnest(messages, passthrough_columns, skip=layout.drop))
        .filter(is_leaf(value))
        .withColumn("type_name", type_name(value))
        .withColumn("kind", json_kind(col("type_name")))
        .select(
            *passthrough_columns,
            row_path().alias("path"),
            row_flat_name().alias("column_name"),
            "kind",
            when(kind.isin("string", "boolean"), as_text(value)).alias("text_value"),
            when(kind == "number", as_text(value).cast("double")).alias("number_value"),
            when(kind == "array", array_size(elements(value))).alias("array_length"),
        )
    )


def infer_merged_schema(objects: DataFrame) -> DataFrame:
    """Infer one schema for all objects: each ``path`` with its widened ``data_type`` and non-null count (``filled``).

    As in any merged schema, descendants of a path that is not always an object are excluded, as are
    objects with no remaining members.
    """
    path_types_df = materialize(
        _aggregate_path_types(objects).fillna({"data_type": "string"})
    )
    leaf_paths_df = path_types_df.filter(col("data_type") != "struct").select("path")
    ancestors_df = leaf_paths_df.select(
        col("path").alias("leaf"), explode(pointer_lineage(col("path"))).alias("path")
    )
    excluded_leaves_df = (
        ancestors_df.filter(col("leaf") != col("path"))
        .join(leaf_paths_df, "path", "left_semi")
        .select("leaf")
    )
    schema_paths_df = (
        ancestors_df.join(excluded_leaves_df, "leaf", "left_anti")
        .select("path")
        .distinct()
    )
    return path_types_df.join(schema_paths_df, "path", "left_semi")


def detect_type_changes(
    objects: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """Find the batches in which a path's widened type differs from its previous type."""
    batched_df = objects.withColumn(
        "batch_start", window_start("arrived_at", interval_seconds)
    )
    path_types_df = _aggregate_path_types(batched_df, ["batch_start"]).filter(
        col("data_type").isNotNull()
    )
    # Each window partition has only one row per interval, regardless of data volume.
    previous_type = lag("data_type").over(
        Window.partitionBy("path").orderBy("batch_start")
    )
    changes_df = path_types_df.select(
        "batch_start",
        "path",
        previous_type.alias("old_type"),
        col("data_type").alias("new_type"),
    )
    return changes_df.filter(col("old_type") != col("new_type"))


def find_kind_conflicts(objects: DataFrame) -> DataFrame:
    """Find paths that hold more than one JSON kind, with a count per kind and the number of ``streams``."""
    kind_counts = [
        _sum_if(col("kind") == kind, "count").alias(f"n_{kind}") for kind in JSON_KINDS
    ]
    return (
        count_members(objects, ["stream_name"])
        .filter(col("kind") != "null")
        .groupBy("path")
        .agg(*kind_counts, size(collect_set("stream_name")).alias("streams"))
        .filter(sum((col(f"n_{kind}") > 0).cast("int") for kind in JSON_KINDS) > 1)
        .withColumn("blocks_flatten", col("n_object") > 0)
    )


def compute_kind_stats(objects: DataFrame) -> DataFrame:
    """Compute ``occurrences`` and the first and last arrival times per ``path`` and JSON ``kind``."""
    return merge_kind_stats(
        count_members(objects, span="arrived_at").withColumnRenamed(
            "count", "occurrences"
        )
    )


def merge_kind_stats(stats_df: DataFrame) -> DataFrame:
    """Merge rows from :func:`compute_kind_stats`, for example across batches."""
    return stats_df.groupBy("path", "kind").agg(
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def profile_attribute_widths(
    messages: DataFrame, by: Sequence[str] = (), layout: Layout = Layout()
) -> DataFrame:
    """Report the column count, maximum depth and density that flattening each top-level attribute would produce."""
    # Count each message once per attribute, on the attribute's first row. The rest of the attribute
    # only needs to be inspected if that row is not a leaf.
    is_first_attribute_row = col("opens") == 1
    should_count_message = is_first_attribute_row & (
        is_leaf(col("value")) | has_leaves(col("attribute"))
    )
    measures = count("*").alias("count"), count_if(should_count_message).alias(
        "messages"
    )
    kind_counts_df = tally_kinds(unnest(messages, by, skip=layout.drop), by, *measures)
    path_counts_df = kind_counts_df.groupBy(*by, *PATH_COLUMNS).agg(
        _sum_if(~col("seen").isin(0, int(TypeFlags.OBJECT)), "count").alias("leaves"),
        _sum_if(is_first_attribute_row, "messages").alias("messages"),
    )
    is_populated = col("leaves") > 0
    widths_df = path_counts_df.groupBy(
        *by, col(NAME_COLUMNS[0]).alias("attribute")
    ).agg(
        F.sum("messages").alias("messages"),
        count_if(is_populated).alias("leaf_paths"),
        F.max(when(is_populated, pointer_depth(row_path()))).alias("max_depth"),
        F.sum("leaves").alias("leaves"),
    )
    density = col("leaves") / (col("messages").cast("double") * col("leaf_paths"))
    return widths_df.filter(is_populated).withColumn("density", density)


def _aggregate_path_types(objects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        count_members(objects, by, with_types=True)
        .groupBy(*by, "path")
        .agg(
            bit_or("seen").alias("seen"),
            _sum_if(col("kind") != "null", "count").alias("filled"),
        )
        .select(*by, "path", widened_type(col("seen")).alias("data_type"), "filled")
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
