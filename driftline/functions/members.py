"""Helpers for traversing nested JSON members within a row and manipulating their paths.

Paths are JSON Pointers. Arrays are treated as opaque values and are never traversed. A *leaf*
is a value that is neither an object nor null.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    exists,
    expr,
    is_variant_null,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substr,
    substring_index,
    to_json,
    transform,
)

from driftline.functions.variants import is_object

# SQL has no unbounded loop, so traversal uses a short loop that covers nearly all values. Deeper
# values fall back to a second loop bounded by the JSON parser's maximum nesting depth.
_TYPICAL_DEPTH = 12
_MAX_DEPTH = 1000

# Written as SQL because it takes one JVM call, whereas the Column API would take dozens.
_NEXT_LEVEL = """
    flatten(array_compact(transform(walk.level, parent ->
        transform(map_entries(try_cast(parent.value AS map<string, variant>)), entry -> named_struct(
            'path', concat(parent.path, '/', replace(replace(entry.key, '~', '~0'), '/', '~1')),
            'value', entry.value)))))
"""
_DESCENDANTS_STEP = f"""
    (walk, turn) -> if(array_size(walk.level) > 0, named_struct(
        'result', concat(walk.result, walk.level), 'level', {_NEXT_LEVEL}), walk)
"""
_LEAF_COUNT_STEP = """
    (walk, turn) -> if(array_size(walk.level) > 0, named_struct(
        'result', walk.result + array_size(filter(walk.level, value ->
            try_cast(value AS struct<>) IS NULL AND NOT is_variant_null(value))),
        'level', flatten(array_compact(transform(walk.level, value ->
            map_values(try_cast(value AS map<string, variant>)))))), walk)
"""
_INNERMOST_STEP = f"""
    (walk, turn) -> if(array_size(walk.level) > 0, named_struct(
        'result', concat(walk.result, filter(walk.level, member -> try_cast(member.value AS struct<>) IS NULL)),
        'level', {_NEXT_LEVEL}), walk)
"""
_ONLY_NAMES_AND_NULLS = r'\A(?:[{},]|null|"(?:[^"\\]++|\\.)*+":)*+\z'


def self_and_descendants(column_name: str) -> Column:
    """Return ``path``/``value`` structs for a variant column and all nested members, including objects and nulls."""
    empty_array_sql = "CAST(array() AS array<struct<path: string, value: variant>>)"
    return _traverse_levels(
        empty_array_sql,
        f"array(named_struct('path', '', 'value', {column_name}))",
        _DESCENDANTS_STEP,
    )


def innermost_members(members_sql: str) -> Column:
    """Return the non-object members at any depth, given SQL for an array of ``path``/``value`` structs."""
    return _traverse_levels(
        "CAST(array() AS array<struct<path: string, value: variant>>)",
        members_sql,
        _INNERMOST_STEP,
    )


def count_leaves(values_sql: str) -> Column:
    """Count the leaves at any depth, including the top level, given SQL for an array of variants."""
    return _traverse_levels("0", f"array_compact({values_sql})", _LEAF_COUNT_STEP)


def is_leaf(value: Column) -> Column:
    return ~is_variant_null(value) & ~is_object(value)


def has_leaves(value: Column) -> Column:
    """Check whether a variant is a leaf or contains one at any depth."""
    return ~to_json(value).rlike(_ONLY_NAMES_AND_NULLS)


def pointer_segment(name: Column) -> Column:
    """Escape a name as a JSON Pointer segment, including the leading slash."""
    return concat(
        lit("/"), replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))
    )


def pointer_flat_name(pointer: Column) -> Column:
    """Join the segments of a JSON Pointer with underscores, also replacing dots with underscores."""
    joined = replace(substr(pointer, lit(2)), lit("/"), lit("_"))
    return _unescape(replace(joined, lit("."), lit("_")))


def pointer_head(pointer: Column) -> Column:
    """Return the first segment of a JSON Pointer, unescaped."""
    return _unescape(substr(substring_index(pointer, "/", 2), lit(2)))


def pointer_depth(pointer: Column) -> Column:
    return length(pointer) - length(replace(pointer, lit("/")))


def pointer_parent(pointer: Column) -> Column:
    """Return the parent pointer, which is empty for a top-level attribute."""
    return regexp_replace(pointer, r"/[^/]*+\z", "")


def pointer_lineage(pointer: Column) -> Column:
    """Return a pointer and its ancestors: ``/a/b`` yields ``/a`` and ``/a/b``."""
    segments = split(pointer, "/")
    return transform(
        sequence(lit(2), size(segments)),
        lambda end: array_join(F.slice(segments, 1, end), "/"),
    )


def pointer_is_descendant(pointer: Column, ancestors: Collection[str]) -> Column:
    return exists(
        pointer_lineage(pointer),
        lambda prefix: (prefix != pointer) & prefix.isin(*ancestors),
    )


def _traverse_levels(initial_result: str, first_level: str, step: str) -> Column:
    """Traverse breadth-first, applying ``step`` to each level, and return the accumulated result."""
    initial_state = f"named_struct('result', {initial_result}, 'level', {first_level})"
    deep_traversal = f"if(array_size(so_far.level) > 0, aggregate(array_repeat(0, {_MAX_DEPTH}), so_far, {step}), so_far)"
    return expr(
        f"aggregate(array_repeat(0, {_TYPICAL_DEPTH}), {initial_state}, {step}, so_far -> {deep_traversal}.result)"
    )


def _unescape(text: Column) -> Column:
    return replace(replace(text, lit("~1"), lit("/")), lit("~0"), lit("~"))
