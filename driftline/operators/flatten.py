"""Flattening raw messages into wide rows of variant columns, in one projection and no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, VariantType

from driftline.functions.times import BATCH_START
from driftline.functions.variants import value_at
from driftline.operators.discovery import discover_feeds
from driftline.plans.columns import (
    ColumnPlan,
    ColumnSource,
    has_ancestor_in,
    plan_columns,
)
from driftline.plans.layout import Layout
from driftline.plans.names import (
    Path,
    bookkeeping,
    column_name,
    is_bookkeeping,
    sql_name,
)

Tree = dict[str, "Tree"]

# Deeper paths are looked up one by one, as a struct type nested that far is slow to compile.
_MAX_STRUCT_DEPTH = 8
# Planning a field of a struct takes time in proportion to the whole struct, so many paths are cut in several casts.
_PATHS_PER_STRUCT = 256


def flatten_messages(messages: DataFrame, layout: Layout) -> DataFrame:
    """One row per message, with the columns that this batch needs. Runs one job to find them."""
    return project_columns(
        messages, plan_columns(discover_feeds(messages, layout), layout), layout.key
    )


def project_columns(
    messages: DataFrame, plan: ColumnPlan, key: str | None
) -> DataFrame:
    """Cut the ``message`` column into the columns of a plan. Bookkeeping columns pass through.

    The column of the attribute ``key`` is filled from ``message_key``, as a string. All others are
    variants, with SQL null for JSON null.
    """
    carry = [name for name in messages.columns if is_bookkeeping(name)]
    key_column = None if key is None else column_name((key,))
    paths = {
        feed.path
        for name, feeds in plan.items()
        if name != key_column
        for feed in feeds
    }

    # One cast to a struct visits each member once, which is far cheaper than a lookup per column.
    # A second cast renames its fields by position, as names may differ only in case.
    looked_up = sorted(
        path
        for path in paths
        if len(path) > _MAX_STRUCT_DEPTH or has_ancestor_in(path, paths)
    )
    source = {
        path: bookkeeping(f"part_{number}") for number, path in enumerate(looked_up)
    }
    cuts = [value_at(col("message"), path).alias(name) for path, name in source.items()]
    in_structs = sorted(paths.difference(looked_up))
    for start in range(0, len(in_structs), _PATHS_PER_STRUCT):
        tree = _build_path_tree(in_structs[start : start + _PATHS_PER_STRUCT])
        parts = bookkeeping(f"parts_{start}")
        source.update(_accessors(tree, parts))
        cuts.append(
            col("message")
            .try_cast(_tree_to_struct(tree))
            .cast(_tree_to_struct(tree, by_position=True))
            .alias(parts)
        )
    cut = messages.select("*", *cuts)

    columns = [
        "message_key" if name == key_column else _coalesce_feeds(feeds, source)
        for name, feeds in plan.items()
    ]
    return cut.selectExpr(
        *(f"{sql} AS {sql_name(name)}" for name, sql in zip(plan, columns)),
        *map(sql_name, carry),
    )


def _coalesce_feeds(feeds: list[ColumnSource], source: dict[Path, str]) -> str:
    candidates = []
    for feed in feeds:
        value = source[feed.path]
        conditions = [f"NOT is_variant_null({value})"]
        if feed.skips_objects:
            conditions.append(f"try_cast({value} AS struct<>) IS NULL")
        if feed.intervals is not None:
            starts = ", ".join(map(str, sorted(feed.intervals)))
            conditions.append(f"zeroifnull(unix_seconds({BATCH_START})) IN ({starts})")
        candidates.append(f"CASE WHEN {' AND '.join(conditions)} THEN {value} END")
    return f"coalesce({', '.join(candidates)})"


def _build_path_tree(paths: Iterable[Path]) -> Tree:
    root: Tree = {}
    for path in paths:
        node = root
        for name in path:
            node = node.setdefault(name, {})
    return root


def _tree_to_struct(tree: Tree, by_position: bool = False) -> StructType:
    struct = StructType()
    for position, (name, below) in enumerate(tree.items()):
        struct.add(
            f"_{position}" if by_position else name,
            _tree_to_struct(below, by_position) if below else VariantType(),
        )
    return struct


def _accessors(tree: Tree, struct: str, above: Path = ()) -> Iterator[tuple[Path, str]]:
    for position, (name, below) in enumerate(tree.items()):
        if below:
            yield from _accessors(below, f"{struct}._{position}", (*above, name))
        else:
            yield (*above, name), f"{struct}._{position}"
