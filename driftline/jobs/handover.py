"""Resume delivery from the checkpoint positions of a stopped consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, max_by, struct, when

from driftline.functions.ordering import stream_order
from driftline.operators.records import RECORD_ID_COLUMNS
from driftline.operators.shards import join_checkpoint_positions, assign_shards
from driftline.sinks.catalog import CatalogTable
from driftline.storage import materialize

_CONSUMER_KEY = ["app_name", "shard_id"]


def deliver_pending_records(
    records_df: DataFrame,
    shard_ranges_df: DataFrame,
    checkpoint_table: CatalogTable,
    outbox: CatalogTable,
) -> DataFrame:
    """Append each application's pending records to ``outbox``, and only then advance its checkpoints.

    Redelivered records are deduplicated per application. Delivery is at-least-once: a failure
    between the two writes causes duplicates on the next run, but never skips records.

    Args:
        shard_ranges_df: The shards to take over. Checkpoints for other shards are unchanged.
        checkpoint_table: A table of ``app_name``, ``shard_id``, ``seq_num`` and ``sub_seq_num``.

    Returns:
        The ``done`` and ``pending`` record counts and the new position for each checkpoint taken over.
    """
    partitions = checkpoint_table.closed_partitions()
    checkpoints_df = checkpoint_table.read(partitions)
    consumer_records_df = join_checkpoint_positions(
        assign_shards(records_df, shard_ranges_df), checkpoints_df
    )
    # Only pending records are shuffled with their payload. The counts do not read payloads.
    dedup_key = [*_CONSUMER_KEY, *RECORD_ID_COLUMNS]
    pending_df = (
        consumer_records_df.filter("is_pending")
        .drop("is_pending")
        .dropDuplicates(dedup_key)
    )
    outbox.create(pending_df.schema, partition_by=["app_name"]).append(pending_df)
    progress_df = materialize(
        _progress(
            consumer_records_df.select(*dedup_key, "is_pending").distinct(),
            checkpoints_df,
        )
    )
    new_checkpoints_df = progress_df.withColumns(
        {"seq_num": col("new_seq_num"), "sub_seq_num": col("new_sub_seq_num")}
    )
    checkpoint_table.replace(
        partitions, new_checkpoints_df.select(*checkpoints_df.columns)
    )
    shard_progress_df = progress_df.join(shard_ranges_df, "shard_id", "left_semi")
    return shard_progress_df.select(
        *_CONSUMER_KEY, "done", "pending", "new_seq_num", "new_sub_seq_num"
    )


def _progress(consumer_records_df: DataFrame, checkpoints_df: DataFrame) -> DataFrame:
    is_pending = col("is_pending")
    position = struct("seq_num", "sub_seq_num")
    counts_df = consumer_records_df.groupBy(*_CONSUMER_KEY).agg(
        count_if(~is_pending).alias("done"),
        count_if(is_pending).alias("pending"),
        max_by(
            position, when(is_pending, stream_order("seq_num", "sub_seq_num"))
        ).alias("last_pending"),
    )
    new_position = coalesce("last_pending", position)
    return (
        checkpoints_df.join(counts_df, _CONSUMER_KEY, "left")
        .fillna(0, ["done", "pending"])
        .withColumns(
            {
                "new_seq_num": new_position["seq_num"],
                "new_sub_seq_num": new_position["sub_seq_num"],
            }
        )
    )
