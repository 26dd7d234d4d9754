"""Merge-on-read and compaction for tables written with append-only upserts.

A row's version is its stream position; rows without one are older than any message. Upserts only append, so the
cost of a batch is independent of table size. :func:`current_rows` filters out superseded rows at read time, and
:func:`compact_versions` removes them permanently.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    first,
    lit,
    struct,
    xxhash64,
)

from driftline.functions.ordering import stream_order
from driftline.operators.duplicates import MESSAGE_PLACE
from driftline.operators.stored import get_text_column
from driftline.plans.names import bookkeeping, quoted
from driftline.plans.sizing import (
    broadcast_if_small,
    estimate_size_bytes,
    fits_broadcast,
)
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.table import BATCH_COLUMN, RUN_COLUMN
from driftline.storage import materialize

_VERSION = tuple(map(bookkeeping, MESSAGE_PLACE))
_KEY, _FILE, _ROW, _RANK, _BEST, _FRESH = map(
    bookkeeping, ("key", "file", "row", "rank", "best", "fresh")
)
# Table property that maps each run to its latest partition whose rows supersede no stored row.
_COMPACTED_PROPERTY = "driftline.folded"


def current_rows(table: CatalogTable, key_column: str) -> DataFrame:
    """Read the table, keeping the latest row per upserted key. Other keys keep all rows, including duplicates."""
    rows = table.read()
    return (
        _drop_superseded_rows(
            rows, key_column, _find_superseded_keys(table, rows, key_column)
        )
        if _has_version_columns(rows)
        else rows
    )


def compact_versions(table: CatalogTable, key_column: str) -> None:
    """Rewrite partitions to drop superseded rows. Concurrent upserts are safe; :func:`current_rows` is unaffected."""
    rows = table.read(table.closed_partitions())
    if not _has_version_columns(rows):
        return
    latest_batches = (
        rows.filter(_is_upserted_since_compaction(table))
        .groupBy(RUN_COLUMN)
        .agg(F.max(BATCH_COLUMN))
        .collect()
        if table.replay_safe
        else []
    )
    # Materialize before modifying the table, so that a retried task sees the same superseded keys.
    superseded_keys_df = materialize(_find_superseded_keys(table, rows, key_column))
    if partitions := [
        tuple(values)
        for (values,) in superseded_keys_df.select("partition").distinct().collect()
    ]:
        table.replace(
            partitions,
            _drop_superseded_rows(
                table.read(partitions),
                key_column,
                broadcast_if_small(superseded_keys_df),
            ),
        )
    if latest_batches:
        table.set_property(
            _COMPACTED_PROPERTY,
            json.dumps(_get_compaction_state(table) | dict(latest_batches)),
        )


def _has_version_columns(rows: DataFrame) -> bool:
    return set(_VERSION) <= set(rows.columns)


def _get_compaction_state(table: CatalogTable) -> dict[str, int]:
    return json.loads(table.properties().get(_COMPACTED_PROPERTY, "{}"))


def _is_uncompacted(table: CatalogTable) -> Column:
    """Return a predicate for partitions not recorded as compacted. Supports partition pruning."""
    predicates = (
        (col(RUN_COLUMN) != run) | (col(BATCH_COLUMN) > last_compacted)
        for run, last_compacted in _get_compaction_state(table).items()
    )
    return reduce(and_, predicates, lit(True))


def _is_upserted_since_compaction(table: CatalogTable) -> Column:
    """Return a predicate for rows upserted since the last compaction."""
    return col(bookkeeping("position")).isNotNull() & _is_uncompacted(table)


def _is_mostly_fresh(table: CatalogTable, rows: DataFrame) -> bool:
    """Return whether most rows were streamed in since the last compaction. Uses file sizes and reads no data."""
    if not table.replay_safe:
        return False
    is_recent = col(RUN_COLUMN).isin(table.ordered_runs()) & _is_uncompacted(table)
    return estimate_size_bytes(rows.filter(is_recent)) > estimate_size_bytes(
        rows.filter(~is_recent)
    )


def _join_keys(rows: DataFrame, key_column: str) -> dict[str, Column]:
    """Return the key, file hash and row index columns. Joining on key and file spreads hot keys across the shuffle."""
    metadata = rows.metadataColumn("_metadata")
    return {
        _KEY: get_text_column(rows, key_column),
        _FILE: xxhash64(metadata["file_path"]),
        _ROW: metadata["row_index"],
    }


def _find_superseded_keys(
    table: CatalogTable, rows: DataFrame, key_column: str
) -> DataFrame:
    """For each newly upserted key, find files with superseded rows, their partitions and the latest row's location."""
    keyed_df = rows.withColumns(
        _join_keys(rows, key_column) | {_FRESH: _is_upserted_since_compaction(table)}
    )
    keyed_df = keyed_df.filter(col(_KEY).isNotNull())
    # Prefiltering to newly upserted keys costs two extra scans, so it only helps if most rows then skip the shuffle.
    if not _is_mostly_fresh(table, rows):
        upserted_keys_df = keyed_df.filter(_FRESH).select(_KEY).distinct()
        if fits_broadcast(upserted_keys_df):
            keyed_df = keyed_df.join(broadcast(upserted_keys_df), _KEY, "left_semi")

    # Break ties between equal versions by file hash and row index.
    sort_key = struct(
        stream_order(*_VERSION).alias("version"), struct(_FILE, _ROW).alias("place")
    )
    per_file_df = keyed_df.groupBy(_KEY, _FILE).agg(
        count("*").alias("n"),
        F.max(sort_key).alias(_RANK),
        bool_or(_FRESH).alias(_FRESH),
        first(table.partition_of_row()).alias("partition"),
    )
    key_window = Window.partitionBy(_KEY)
    ranked_df = per_file_df.withColumns(
        {_BEST: F.max(_RANK).over(key_window), _FRESH: bool_or(_FRESH).over(key_window)}
    )
    superseded_keys_df = ranked_df.filter(
        col(_FRESH) & ((col("n") > 1) | (col(_RANK) != col(_BEST)))
    )
    return superseded_keys_df.select(
        _KEY, _FILE, col(_BEST)["place"].alias(_BEST), "partition"
    )


def _drop_superseded_rows(
    rows: DataFrame, key_column: str, superseded_keys_df: DataFrame
) -> DataFrame:
    joined_df = rows.withColumns(_join_keys(rows, key_column)).join(
        superseded_keys_df.drop("partition"), [_KEY, _FILE], "left"
    )
    is_current = col(_BEST).isNull() | (struct(_FILE, _ROW) == col(_BEST))
    return joined_df.filter(is_current).select(*map(quoted, rows.columns))
