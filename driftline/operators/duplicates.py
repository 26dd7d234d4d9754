"""Deduplicate, diagnose or self-join messages that share a key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct

from driftline.functions.ordering import stream_order
from driftline.functions.times import DEFAULT_INTERVAL_SECONDS, window_start
from driftline.operators.copies import self_join_by_key
from driftline.operators.flatten import project_columns
from driftline.plans.columns import ColumnPlan
from driftline.plans.layout import Layout
from driftline.plans.names import (
    bookkeeping,
    column_name,
    is_bookkeeping,
    quoted,
    sql_name,
)
from driftline.plans.sizing import broadcast_if_small
from driftline.storage import materialize

MESSAGE_PLACE = ("seq_num", "sub_seq_num", "position")

# Flags messages that an earlier call to :func:`project_rejoined` has already joined to each other.
WAS_PAIRED = bookkeeping("was_paired")
_PARTNER_WAS_PAIRED = bookkeeping("partner_was_paired")


def latest_per_key(messages: DataFrame) -> DataFrame:
    """Return the latest row in stream order per ``message_key``, with the key's row count in ``copies``."""
    return _deduplicate_by_key(
        messages, max_by(_non_key_struct(messages), stream_order(*MESSAGE_PLACE))
    )


def first_per_key(messages: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the first row by ``order_cols`` per ``message_key``, with the key's row count in ``copies``."""
    return _deduplicate_by_key(
        messages, min_by(_non_key_struct(messages), struct(*order_cols))
    )


def duplicate_causes(
    messages: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """For each duplicate key, count the copies ``resent`` by the producer and ``redelivered`` by the stream.

    ``rejoin_rows`` is the number of rows that a self-join within each of the key's ``batches`` would produce.
    """
    batch_start = window_start("arrived_at", interval_seconds).alias("batch_start")
    sends_df = messages.groupBy("message_key", batch_start, *MESSAGE_PLACE).agg(
        count("*").alias("copies")
    )
    # A redelivery keeps its original arrival time, so no send is counted in two batches.
    batches_df = sends_df.groupBy("message_key", "batch_start").agg(
        F.sum("copies").alias("copies"), count("*").alias("sendings")
    )
    causes_df = batches_df.groupBy("message_key").agg(
        F.sum("copies").alias("copies"),
        (F.sum("sendings") - 1).alias("resent"),
        (F.sum("copies") - F.sum("sendings")).alias("redelivered"),
        count("*").alias("batches"),
        F.sum(col("copies") * col("copies")).alias("rejoin_rows"),
    )
    return causes_df.filter(col("copies") > 1)


def project_rejoined(
    messages: DataFrame,
    plan: ColumnPlan,
    key: str | None,
    *,
    layout: Layout,
    within: Sequence[str] = (),
) -> DataFrame:
    """Project like :func:`project_columns`, but self-join unflattened to flattened attributes on the message key.

    Messages are flattened first, so only their projected columns are joined. Messages with a unique key, the
    common case, bypass the join. Pairs in which both messages are flagged :data:`WAS_PAIRED` are excluded.

    Args:
        within: Additional join key columns.
    """
    keys = ["message_key", *within]
    if WAS_PAIRED not in messages.columns:
        messages = messages.withColumn(WAS_PAIRED, lit(False))
    metadata_cols = [name for name in messages.columns if is_bookkeeping(name)]
    duplicate_keys_df = broadcast_if_small(
        materialize(messages.groupBy(*keys).count().filter("count > 1").select(*keys))
    )
    unique_df = project_columns(
        messages.join(duplicate_keys_df, keys, "left_anti"), plan, key
    )

    # A column with sources on both sides of the join is split into parts, which are coalesced after the join.
    parts: ColumnPlan = {}
    input_cols = defaultdict(
        list,
        {} if key is None else {column_name((key,)): [bookkeeping("pair_message_key")]},
    )
    for name, sources in plan.items():
        for _, source_group in groupby(
            () if name in input_cols else sources,
            lambda source: source.path[0] in layout.flatten,
        ):
            input_cols[name].append(f"part_{len(parts)}")
            parts[input_cols[name][-1]] = list(source_group)
    flattened_cols = [
        name for name, sources in parts.items() if sources[0].path[0] in layout.flatten
    ]
    unflattened_cols = [
        name
        for name, sources in parts.items()
        if sources[0].path[0] not in layout.flatten
    ]

    join_keys = {bookkeeping(f"pair_{name}"): col(name) for name in keys}
    duplicates_df = messages.join(duplicate_keys_df, keys, "left_semi").withColumns(
        join_keys | {_PARTNER_WAS_PAIRED: col(WAS_PAIRED)}
    )
    cols_per_side = [*unflattened_cols, *metadata_cols], [
        *flattened_cols,
        _PARTNER_WAS_PAIRED,
    ]
    pairs_df = self_join_by_key(
        project_columns(duplicates_df, parts, None), list(join_keys), *cols_per_side
    )
    pairs_df = pairs_df.filter(~(col(WAS_PAIRED) & col(_PARTNER_WAS_PAIRED)))
    select_exprs = (f"coalesce({', '.join(input_cols[name])})" for name in plan)
    return unique_df.union(
        pairs_df.selectExpr(*select_exprs, *map(sql_name, metadata_cols))
    ).drop(WAS_PAIRED)


def _non_key_struct(messages: DataFrame) -> Column:
    return struct(*(quoted(name) for name in messages.columns if name != "message_key"))


def _deduplicate_by_key(messages: DataFrame, row_selector: Column) -> DataFrame:
    # Unlike a window, partial aggregation reduces a skewed key to one row per task before the shuffle.
    deduplicated_df = messages.groupBy("message_key").agg(
        row_selector.alias("chosen"), count("*").alias("copies")
    )
    return deduplicated_df.select("message_key", "chosen.*", "copies")
