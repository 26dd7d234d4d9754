"""Count, replicate and self-join rows in data with skewed keys or heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_repeat,
    call_function,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from driftline.plans.names import bookkeeping, quoted
from driftline.plans.sizing import broadcast_if_small
from driftline.storage import materialize

COPIES = bookkeeping("copies")

# A key with more rows than this is treated as skewed and joined in square tiles of about this many rows per side.
TILE_ROWS = 500
_REPEAT_BLOCK = 100_000
_MAX_TASKS_PER_CORE = 16

_TILES = bookkeeping("tiles")
_TILE = (bookkeeping("tile_row"), bookkeeping("tile_column"))
_SIDE_COPIES = (bookkeeping("left_copies"), bookkeeping("right_copies"))


def comparable(field: StructField) -> Column:
    """Return the column in a form that Spark can group and hash: variants and maps as JSON, other types unchanged."""
    column = col(quoted(field.name))
    return column if _is_comparable(field.dataType) else to_json(column)


def group_rows(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(...).agg(...)`` with support for variant and map columns as grouping keys."""
    fields = [df.schema[name] for name in group_cols]
    ungroupable_fields = [
        field for field in fields if not _is_comparable(field.dataType)
    ]
    json_aliases = {
        field.name: bookkeeping(f"text_{i}")
        for i, field in enumerate(ungroupable_fields)
    }
    keys = [
        comparable(field).alias(json_aliases.get(field.name, field.name))
        for field in fields
    ]
    original_values = [
        any_value(quoted(field.name)).alias(field.name) for field in ungroupable_fields
    ]
    return (
        df.groupBy(*keys)
        .agg(*original_values, *aggregates)
        .drop(*json_aliases.values())
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in :data:`COPIES`."""
    return group_rows(df, df.columns, count("*").alias(COPIES))


def expand_copies(counts_df: DataFrame) -> DataFrame:
    """Invert :func:`count_copies`. Large counts are split into blocks that are expanded in parallel."""
    offset = col(bookkeeping("done"))
    copies = col(COPIES)
    block_offsets = sequence(lit(0), copies - 1, lit(_REPEAT_BLOCK))
    blocks_df = counts_df.filter(copies > 0).withColumn(
        bookkeeping("done"), explode(block_offsets)
    )
    blocks_df = blocks_df.repartition(
        counts_df.sparkSession.sparkContext.defaultParallelism
    )
    return _repeat_rows(blocks_df, least(copies - offset, lit(_REPEAT_BLOCK))).drop(
        bookkeeping("done"), COPIES
    )


def self_join_by_key(
    df: DataFrame,
    keys: Sequence[str],
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join each row's ``left_cols`` to the ``right_cols`` of every row with the same keys.

    A key with k rows produces k^2 rows. A plain join would compute them all in one task, so skewed keys
    are detected first and their cross products are split into tiles that are distributed across the cluster.
    Skew detection reads only the key columns.
    """
    keys = list(keys)
    key_cols = [quoted(name) for name in keys]
    tile_counts_df = (
        df.groupBy(*key_cols)
        .agg(ceil(count("*") / tile_rows).alias(_TILES))
        .filter(col(_TILES) > 1)
    )
    (total_tiles,) = tile_counts_df.agg(F.sum(col(_TILES) * col(_TILES))).first()

    def project(source_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return source_df.select(*key_cols, *map(quoted, columns))

    if not total_tiles:
        return project(df, left_cols).join(project(df, right_cols), keys)

    tile_counts_df = broadcast_if_small(materialize(tile_counts_df))
    unskewed_df = df.join(tile_counts_df, keys, "left_anti")
    skewed_df = df.join(tile_counts_df, keys)
    n_partitions = min(
        total_tiles,
        _MAX_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
    )
    # Set the partition count explicitly, as AQE would coalesce partitions whose input looks small.
    left_df, right_df = (
        _assign_tiles(project(skewed_df, [_TILES, *columns]), side).repartition(
            n_partitions, *key_cols, *_TILE
        )
        for side, columns in enumerate((left_cols, right_cols))
    )
    tiled_df = _repeat_rows(
        _repeat_rows(left_df.join(right_df, [*keys, *_TILE]), col(_SIDE_COPIES[0])),
        col(_SIDE_COPIES[1]),
    )
    return (
        project(unskewed_df, left_cols)
        .join(project(unskewed_df, right_cols), keys)
        .unionByName(project(tiled_df, [*left_cols, *right_cols]))
    )


def _assign_tiles(df: DataFrame, side: int) -> DataFrame:
    """Salt a key's rows along one axis of its tile grid and replicate them along the other.

    Duplicate rows are counted and the count is split across tiles, so tile assignment depends only on
    a row's values and is deterministic across task retries.
    """
    n_tiles = col(_TILES)
    copies = col(COPIES)
    offset = col(bookkeeping("share"))
    first_tile = pmod(xxhash64(*map(comparable, df.schema)), n_tiles)
    split_df = count_copies(df).withColumn(
        bookkeeping("share"), explode(_range(least(copies, n_tiles)))
    )
    tile_copies = call_function("div", copies - offset + n_tiles - 1, n_tiles)
    salted_df = split_df.withColumns(
        {_TILE[side]: (first_tile + offset) % n_tiles, _SIDE_COPIES[side]: tile_copies}
    )
    return salted_df.withColumn(_TILE[1 - side], explode(_range(n_tiles))).drop(
        _TILES, COPIES, bookkeeping("share")
    )


def _range(end: Column) -> Column:
    return sequence(lit(0), end - 1)


def _repeat_rows(df: DataFrame, n_repeats: Column) -> DataFrame:
    repeat_col = bookkeeping("turn")
    return df.withColumn(
        repeat_col, explode(array_repeat(lit(0), n_repeats.cast("int")))
    ).drop(repeat_col)


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, (VariantType, MapType))
