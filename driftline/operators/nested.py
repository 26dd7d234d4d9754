"""Flatten a batch that is already parsed into struct columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from driftline.errors import MissingKeyError
from driftline.operators.copies import self_join_by_key
from driftline.plans.columns import check_column_collisions
from driftline.plans.layout import Layout
from driftline.plans.names import Path, flat_name, quoted


def flatten_nested(df: DataFrame, layout: Layout, *, rejoin: bool = False) -> DataFrame:
    """Replace each listed struct column with one column per field, at any depth: ``a.b.c`` becomes ``a_b_c``.

    Arrays and maps are not expanded, and types and values are unchanged. Rows with a null key are
    dropped. The key comes first, then the passthrough columns, then the flattened ones.

    By default this is a single projection. With ``rejoin``, the passthrough and flattened columns are
    self-joined on the key instead, so k rows with the same key produce k^2 rows. This is only useful
    for reproducing tables that were loaded that way.
    """
    key = layout.key
    column_paths = resolve_nested_columns(df.schema, layout)
    flat_df = df.filter(col(quoted(key)).isNotNull()).select(
        *(
            col(".".join(map(quoted, path))).alias(name)
            for name, path in column_paths.items()
        )
    )
    flattened_columns = [
        name for name, path in column_paths.items() if path[0] in layout.flatten
    ]
    passthrough_columns = [
        name
        for name, path in column_paths.items()
        if path[0] not in (key, *layout.flatten)
    ]
    return (
        self_join_by_key(flat_df, [key], passthrough_columns, flattened_columns)
        if rejoin
        else flat_df
    )


def resolve_nested_columns(schema: StructType, layout: Layout) -> dict[str, Path]:
    """Map each output column of :func:`flatten_nested` to its path. Raises if names collide or the key is missing."""
    key = layout.key
    if key not in schema.names or isinstance(schema[key].dataType, StructType):
        raise MissingKeyError(
            f"The batch has no plain column {key!r} to use as the key"
        )

    non_key_fields = [
        field for field in schema if field.name != key and field.name not in layout.drop
    ]
    passthrough_columns = [
        field.name for field in non_key_fields if field.name not in layout.flatten
    ]
    leaf_paths = iter_leaf_paths(
        field for field in non_key_fields if field.name in layout.flatten
    )
    column_paths = [(name, (name,)) for name in (key, *passthrough_columns)] + [
        (flat_name(path), path) for path in leaf_paths
    ]
    check_column_collisions(column_paths)
    return dict(column_paths)


def iter_leaf_paths(fields: Iterable[StructField]) -> Iterator[Path]:
    """Yield the paths of all non-struct fields at or below the given fields, in schema order."""
    stack = [((field.name,), field.dataType) for field in fields][::-1]
    while stack:
        path, data_type = stack.pop()
        if isinstance(data_type, StructType):
            stack.extend(
                ((*path, field.name), field.dataType)
                for field in reversed(data_type.fields)
            )
        else:
            yield path
