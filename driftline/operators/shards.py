"""Assign records to shards and compare them with consumer checkpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    md5,
    octet_length,
    struct,
    substring,
    when,
    zeroifnull,
)

from driftline.functions.ordering import stream_order
from driftline.functions.times import DEFAULT_INTERVAL_SECONDS, window_start
from driftline.plans.sizing import broadcast_if_small

# Hash ranges are matched on the leading hex digits of the hash, which turns the range join
# into an equi-join with only a few candidate shards per record.
_PREFIX_DIGITS = 2


def assign_shards(records: DataFrame, shard_ranges: DataFrame) -> DataFrame:
    """Add ``hash_key``, the MD5 of the partition key, and the ``shard_id`` that covered it on arrival.

    If shards overlap, the smallest ID is used. Records with no matching shard get a null ``shard_id``.

    Args:
        shard_ranges: ``shard_id``, ``stream_name``, the inclusive ``hash_from`` and ``hash_to``,
            ``opened_at`` (inclusive) and ``closed_at`` (exclusive, null while open).
    """
    prefixes = expr(
        f"transform(sequence(0, {16**_PREFIX_DIGITS - 1}), n -> format_string('%0{_PREFIX_DIGITS}x', n))"
    )
    shard_prefixes_df = shard_ranges.withColumn(
        "hash_prefix", explode(prefixes)
    ).filter(col("hash_prefix").between(_prefix("hash_from"), _prefix("hash_to")))
    shard = struct("shard_id", "hash_from", "hash_to", "opened_at", "closed_at")
    candidates_df = shard_prefixes_df.groupBy("stream_name", "hash_prefix").agg(
        collect_list(shard).alias("shards")
    )

    def matches_record(candidate: Column) -> Column:
        return (
            col("hash_key").between(candidate["hash_from"], candidate["hash_to"])
            & (candidate["opened_at"] <= col("arrived_at"))
            & (
                candidate["closed_at"].isNull()
                | (col("arrived_at") < candidate["closed_at"])
            )
        )

    return (
        records.withColumn("hash_key", md5("partition_key"))
        .withColumn("hash_prefix", _prefix("hash_key"))
        .join(broadcast_if_small(candidates_df), ["stream_name", "hash_prefix"], "left")
        .withColumn(
            "shard_id", array_min(F.filter("shards", matches_record)["shard_id"])
        )
        .select(*records.columns, "hash_key", "shard_id")
    )


def join_checkpoint_positions(
    assigned_df: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return each record once per application consuming its shard, with ``app_name`` and ``is_pending``.

    A null checkpoint ``seq_num`` leaves the whole shard pending. A null checkpoint ``sub_seq_num`` marks
    all records with that sequence number as processed.
    """
    checkpoints_df = positions.select(
        "app_name",
        "shard_id",
        col("seq_num").alias("saved_seq_num"),
        col("sub_seq_num").alias("saved_sub_seq_num"),
    )
    is_pending = (
        when(isnull("saved_seq_num"), True)
        .when(
            isnull("saved_sub_seq_num"),
            stream_order("seq_num") > stream_order("saved_seq_num"),
        )
        .otherwise(
            stream_order("seq_num", "sub_seq_num")
            > stream_order("saved_seq_num", "saved_sub_seq_num")
        )
    )
    joined_df = assigned_df.join(broadcast_if_small(checkpoints_df), "shard_id")
    return joined_df.select(
        *assigned_df.columns, "app_name", is_pending.alias("is_pending")
    )


def compute_shard_throughput(
    assigned_df: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """Compute total ``records`` and payload ``bytes`` per shard, and the per-interval peak of each.

    The peaks show how much data a batch must handle from a single shard. Records with no matching
    shard are reported under a null ``shard_id``.
    """
    shard_keys = ["stream_name", "shard_id"]
    interval_totals_df = assigned_df.groupBy(
        *shard_keys, window_start("arrived_at", interval_seconds)
    ).agg(
        count("*").alias("records"),
        F.sum(zeroifnull(octet_length("payload"))).alias("bytes"),
    )
    return interval_totals_df.groupBy(*shard_keys).agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("bytes"),
        F.max("records").alias("peak_records"),
        F.max("bytes").alias("peak_bytes"),
    )


def _prefix(column: str) -> Column:
    return substring(column, 1, _PREFIX_DIGITS)
