"""Unnest JSON objects into one row per value, at any depth and with arbitrary field names.

The first levels are unnested with plain explodes, which compile into the same stage as the scan.
Only deeper objects use the generic traversal, which is several times slower. Arrays are
treated as single values and are never exploded.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    parse_json,
    regexp_replace,
    replace,
    to_json,
    when,
)

from driftline.functions.members import (
    pointer_depth,
    pointer_flat_name,
    pointer_segment,
    self_and_descendants,
)
from driftline.functions.variants import type_flag, type_flag_kind, type_name
from driftline.plans.names import Path, sql_string
from driftline.plans.types import TypeFlags

UNNEST_DEPTH = 6
# A row's path is its non-null names, followed by the JSON Pointer in ``deeper``. Grouping by these
# columns is cheaper than concatenating them into a string for every value.
NAME_COLUMNS = tuple(f"name_{level}" for level in range(1, UNNEST_DEPTH + 1))
PATH_COLUMNS = (*NAME_COLUMNS, "deeper")

_VALUE_COLUMNS = tuple(f"value_{level}" for level in range(1, UNNEST_DEPTH + 1))
_POSITION_COLUMNS = tuple(f"place_{level}" for level in range(1, UNNEST_DEPTH + 1))
# Captures a field name, the quotes of a string or the first digit of a number in compact JSON.
_NAME_OR_SCALAR_PATTERN = (
    r'("(?:[^"\\]++|\\.)*+":)|(")(?:[^"\\]++|\\.)*+(")|-?(\d)[\d.eE+-]*+'
)


def unnest(
    messages: DataFrame,
    passthrough_columns: Sequence[str] = (),
    *,
    enter: Sequence[str] | None = None,
    skip: Sequence[str] = (),
    whole: Collection[Path] = (),
) -> DataFrame:
    """Unnest each ``message`` up to :data:`UNNEST_DEPTH` levels, into one row per innermost ``value``.

    The value's path is held in :data:`NAME_COLUMNS`. Ancestor objects have no rows of their own; each is
    represented by its first descendant row. A row is the first for every member on its path from depth
    ``opens`` onward. ``attribute`` is the top-level value that contains the row's value.

    Args:
        enter: Top-level attributes to expand; all by default.
        skip: Top-level attributes to exclude.
        whole: Paths of objects to leave unexpanded.
    """

    def build_parent_expr(depth: int) -> str:
        stop_conditions = [
            _build_path_predicate(path) for path in whole if len(path) == depth
        ]
        if depth == 1 and enter is not None:
            stop_conditions.append(f"NOT {_build_in_predicate(NAME_COLUMNS[0], enter)}")
        return f"if({' OR '.join(sorted(stop_conditions)) or 'false'}, NULL, {_VALUE_COLUMNS[depth - 1]})"

    parents = ["message", *map(build_parent_expr, range(1, UNNEST_DEPTH))]
    df = messages.select(*passthrough_columns, "message")
    for parent, position, name, value in zip(
        parents, _POSITION_COLUMNS, NAME_COLUMNS, _VALUE_COLUMNS
    ):
        explode_expr = f"posexplode_outer(try_cast({parent} AS map<string, variant>))"
        df = df.selectExpr("*", f"{explode_expr} AS ({position}, {name}, {value})")
    when_clauses = " ".join(
        f"WHEN {_POSITION_COLUMNS[depth - 1]} > 0 THEN {depth}"
        for depth in range(UNNEST_DEPTH, 1, -1)
    )
    return df.filter(
        f"{NAME_COLUMNS[0]} IS NOT NULL AND NOT {_build_in_predicate(NAME_COLUMNS[0], skip)}"
    ).selectExpr(
        *passthrough_columns,
        *NAME_COLUMNS,
        f"coalesce({', '.join(reversed(_VALUE_COLUMNS))}) AS value",
        f"CASE {when_clauses} ELSE 1 END AS opens",
        f"{_VALUE_COLUMNS[0]} AS attribute",
    )


def unnest_remaining_levels(unnested: DataFrame) -> DataFrame:
    """Add a row for every member beyond the depth limit of :func:`unnest`, with its relative path in ``deeper``."""
    descendants = when(isnotnull(NAME_COLUMNS[-1]), self_and_descendants("value"))
    exploded_df = unnested.withColumn("below", descendants).selectExpr(
        "* EXCEPT (below)", "inline_outer(below) AS (deeper, inner)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (value, inner, opens)",
        "coalesce(inner, value) AS value",
        "if(deeper != '', NULL, opens) AS opens",
    )


def row_path() -> Column:
    """Concatenate a row's :data:`PATH_COLUMNS` into a JSON Pointer."""
    return concat_ws(
        "", *(pointer_segment(col(name)) for name in NAME_COLUMNS), "deeper"
    )


def row_flat_name() -> Column:
    """Return the flattened column name for a row's path.

    Equivalent to applying :func:`~driftline.functions.members.pointer_flat_name` to :func:`row_path`, but cheaper.
    """
    suffix = when(col("deeper") != "", pointer_flat_name(col("deeper")))
    return replace(concat_ws("_", *NAME_COLUMNS, suffix), lit("."), lit("_"))


def tally_kinds(unnested: DataFrame, by: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate the rows from :func:`unnest` by path and JSON kind (``seen``), at any depth.

    Objects beyond the depth limit are aggregated as JSON text, with values masked so identical structures group
    together, and are traversed afterwards. This keeps the traversal out of the stage that processes every value.
    Their members inherit their measures.
    """
    value = col("value")
    value_type = col("type_name")
    masked_json = regexp_replace(to_json(value), _NAME_OR_SCALAR_PATTERN, "$1$2$3$4")
    deep_text = when(
        isnotnull(NAME_COLUMNS[-1]) & (value_type == "OBJECT"), masked_json
    ).alias("deep_text")
    aggregated_df = (
        unnested.withColumn("type_name", type_name(value))
        .groupBy(*by, *NAME_COLUMNS, "opens", "type_name", deep_text)
        .agg(*measures)
    )
    return (
        unnest_remaining_levels(
            aggregated_df.withColumn("value", parse_json("deep_text"))
        )
        .withColumn("type_name", coalesce(type_name(value), value_type))
        .withColumn("seen", type_flag(value_type))
    )


def tally_types(unnested: DataFrame, by: Sequence[str], *measures: Column) -> DataFrame:
    """Like :func:`tally_kinds`, but ``seen`` distinguishes all types.

    This requires the original values because 3.0 is serialized as 3.
    """
    value = col("value")
    return (
        unnest_remaining_levels(unnested)
        .withColumn("type_name", type_name(value))
        .groupBy(
            *by,
            *PATH_COLUMNS,
            "opens",
            type_flag(col("type_name"), value).alias("seen"),
        )
        .agg(*measures)
    )


def count_members(
    objects: DataFrame,
    by: Sequence[str] = (),
    *,
    enter: Sequence[str] | None = None,
    skip: Sequence[str] = (),
    span: str | None = None,
    with_types: bool = False,
) -> DataFrame:
    """Count values per ``path``, type flag (``seen``) and JSON ``kind``, including objects and nulls.

    Values are pre-aggregated within each task before the shuffle. A path can have several rows, so the
    caller must sum ``count``. ``span`` names a timestamp column to report as ``first_seen`` and ``last_seen``.
    """
    time_bounds: Mapping[str, Column] = (
        {"first_seen": F.min(span), "last_seen": F.max(span)} if span else {}
    )
    unnested_df = unnest(objects, [*by, span] if span else by, enter=enter, skip=skip)
    aggregate_fn = tally_types if with_types else tally_kinds
    counts_df = (
        aggregate_fn(
            unnested_df,
            by,
            count("*").alias("count"),
            *(measure.alias(name) for name, measure in time_bounds.items()),
        )
        .withColumn("path", row_path())
        .withColumn("depth", pointer_depth(col("path")))
    )
    with_ancestors_df = counts_df.selectExpr(
        "*", "explode(sequence(coalesce(opens, depth), depth)) AS level"
    ).selectExpr(
        *by,
        "substring_index(path, '/', level + 1) AS path",
        f"if(level < depth, {TypeFlags.OBJECT:d}, seen) AS seen",
        "count",
        *time_bounds,
    )
    return with_ancestors_df.withColumn("kind", type_flag_kind(col("seen")))


def _build_in_predicate(column: str, names: Sequence[str]) -> str:
    return f"({column} IN ({', '.join(map(sql_string, names))}))" if names else "false"


def _build_path_predicate(path: Path) -> str:
    return " AND ".join(
        f"{column} <=> {sql_string(name)}" for column, name in zip(NAME_COLUMNS, path)
    )
