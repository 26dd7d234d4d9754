"""Infer the schema of a batch from a full scan of its data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat,
    expr,
    inline,
    is_variant_null,
    lit,
    posexplode,
    when,
)

from driftline.functions.members import (
    pointer_is_descendant,
    pointer_parent,
    self_and_descendants,
)
from driftline.functions.variants import type_flag, type_name, value_at
from driftline.operators.unnest import UNNEST_DEPTH, NAME_COLUMNS, unnest
from driftline.plans.columns import ColumnSource, select_column_sources
from driftline.plans.layout import Layout
from driftline.plans.names import Path, from_pointer, to_pointer
from driftline.plans.types import PathTypes, TypeFlags

_OBJECT_OR_OTHER = f"if(try_cast(value AS struct<>) IS NOT NULL, {TypeFlags.OBJECT:d}, {~TypeFlags.OBJECT:d})"


def discover_feeds(messages: DataFrame, layout: Layout) -> list[ColumnSource]:
    """Return the source paths in a batch that populate a column."""
    return select_column_sources(discover_paths(messages, layout), layout)


def discover_paths(
    messages: DataFrame, layout: Layout, *, with_types: bool = False
) -> PathTypes:
    """Return every path in the ``message`` column that has a non-null value, with its observed types.

    Paths are deduplicated within each task, so only the schema is shuffled and collected. Spark's
    built-in ``schema_of_variant_agg`` is not suitable: it merges names that differ in case and hides
    the nested fields of a path that is not always an object.

    Args:
        layout: Only its flattened attributes are traversed, stopping at its ``whole_paths``.
        with_types: Traverse all attributes and distinguish all types, not only objects from non-objects.
    """
    return discover_paths_by(messages, lit(0), layout, with_types=with_types).get(0, {})


def discover_paths_by(
    messages: DataFrame, group_col: Column, layout: Layout, *, with_types: bool = False
) -> dict[Hashable, PathTypes]:
    """Return the result of :func:`discover_paths` for each value of ``group_col``, without extra passes."""
    whole_paths = layout.whole_paths
    types_by_group: dict[Hashable, PathTypes] = defaultdict(
        lambda: defaultdict(lambda: TypeFlags(0))
    )

    def record_path(group_key: Hashable, path: Path, flags: TypeFlags) -> None:
        types_by_group[group_key][path] |= (
            flags & ~TypeFlags.OBJECT | TypeFlags.MAP
            if TypeFlags.OBJECT in flags and path in whole_paths
            else flags
        )
        for depth in range(1, len(path)):
            types_by_group[group_key][path[:depth]] |= TypeFlags.OBJECT

    messages = messages.select(group_col.alias("owner"), "message")
    values_df = unnest(
        messages,
        ["owner"],
        enter=None if with_types else layout.flatten,
        skip=layout.drop,
        whole=whole_paths,
    )
    parent_cols = {
        name: expr(f"nvl2({child}, {name}, NULL)")
        for name, child in zip(NAME_COLUMNS, [*NAME_COLUMNS[1:], "NULL"])
    }
    for group_key, *names, flags in _collect_type_flags(
        values_df, parent_cols, with_types
    ):
        if path := tuple(name for name in names if name is not None):
            record_path(group_key, path, TypeFlags(flags))

    # Objects at the unnest depth limit need a second pass, which reads them directly by path.
    object_paths = {
        path
        for paths in types_by_group.values()
        for path, flags in paths.items()
        if TypeFlags.OBJECT in flags
    }
    if roots := sorted(path for path in object_paths if len(path) == UNNEST_DEPTH):
        nested_df = _members_under_roots(messages, roots)
        if stop_pointers := [
            to_pointer(path) for path in whole_paths if len(path) > UNNEST_DEPTH
        ]:
            nested_df = nested_df.filter(
                ~pointer_is_descendant(col("path"), stop_pointers)
            )
        for group_key, pointer, flags in _collect_type_flags(
            nested_df, {"path": pointer_parent(col("path"))}, with_types
        ):
            record_path(group_key, from_pointer(pointer), TypeFlags(flags))
    return {group_key: dict(paths) for group_key, paths in types_by_group.items()}


def _members_under_roots(messages: DataFrame, roots: Sequence[Path]) -> DataFrame:
    root_values = array(*(value_at(col("message"), root) for root in roots))
    roots_df = messages.select(
        "owner", posexplode(root_values).alias("root", "value")
    ).filter("value IS NOT NULL")
    nested_df = roots_df.select("owner", "root", inline(self_and_descendants("value")))
    return nested_df.withColumn(
        "path", concat(lit([to_pointer(root) for root in roots])[col("root")], "path")
    )


def _collect_type_flags(
    values_df: DataFrame, parent_cols: Mapping[str, Column], with_types: bool
) -> list[Row]:
    """Collect the observed type flags per ``owner`` and path.

    ``parent_cols`` maps each path column to its value for the parent path. A null only shows that its parent
    is an object, so all null fields under one parent collapse into a single row.
    """
    value = col("value")
    if with_types:
        values_df = values_df.withColumn("type_name", type_name(value))
    is_null = is_variant_null(value)
    flags = type_flag(col("type_name"), value) if with_types else expr(_OBJECT_OR_OTHER)
    path_cols = (
        when(is_null, parent_col).otherwise(col(name))
        for name, parent_col in parent_cols.items()
    )
    return (
        values_df.groupBy("owner", *path_cols)
        .agg(bit_or(when(is_null, int(TypeFlags.OBJECT)).otherwise(flags)))
        .collect()
    )
