"""Queries over stream records and the messages they contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from driftline.functions.variants import text_at, value_at
from driftline.jobs.handover import deliver_pending_records
from driftline.operators import duplicates
from driftline.operators.messages import (
    extract_number,
    extract_exact_text,
    mark_long_integers,
    parse_records,
    read_messages,
    explode_messages,
)
from driftline.operators.records import (
    compute_arrival_lag_percentiles,
    audit_decoding,
    to_envelopes,
    find_heavy_partition_keys,
)
from driftline.operators.shards import assign_shards, compute_shard_throughput
from driftline.plans.sizing import repartition_if_small
from driftline.queries.dataset import APP, STREAMS, WEB, DataSet
from driftline.queries.workspace import Workspace


def record_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the web records to text envelopes for consumers that cannot accept binary or numeric values.

    No rows are dropped, and the payload is decoded but not parsed. The shard is left empty;
    use :func:`shard_assign` to compute it.
    """
    return to_envelopes(DataSet(spark, data_dir).records(WEB))


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and UTF-8 validity of each record across all streams.

    Decoding silently replaces invalid bytes, so use this to find producers whose text is altered:
    their records are not ``lossless``. Redeliveries are counted in ``deliveries``.
    """
    return audit_decoding(DataSet(spark, data_dir).records(*STREAMS))


def shard_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the shard of each record across all streams.

    Records do not include their shard. It is derived from the partition key hash and the shards
    open at arrival time; a record with no matching shard has a null ``shard_id``.
    """
    dataset = DataSet(spark, data_dir)
    assigned_df = assign_shards(
        dataset.records(*STREAMS), dataset.table("shard_ranges")
    )
    return assigned_df.select(
        "stream_name", "seq_num", "sub_seq_num", "partition_key", "hash_key", "shard_id"
    )


def shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard's total and peak-interval throughput.

    The peaks indicate which shards to split and how much data a batch must handle.
    """
    dataset = DataSet(spark, data_dir)
    return compute_shard_throughput(
        assign_shards(dataset.records(*STREAMS), dataset.table("shard_ranges"))
    )


def resume_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the web records after each application's saved positions and advance a copy of those positions.

    Use this to take over from a stopped consumer. Returns the ``done`` and ``pending`` record counts
    per application and shard, and the position after the last delivered record.
    """
    dataset = DataSet(spark, data_dir)
    workspace = Workspace(spark)
    positions = workspace.table("positions").create_from(
        dataset.table("shard_positions")
    )
    shards = dataset.table("shard_ranges").filter(col("stream_name") == WEB)
    return deliver_pending_records(
        dataset.records(WEB), shards, positions, workspace.table("outbox")
    )


def hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot partition keys, which account for at least 1% of their stream and overload a shard.

    ``records`` is estimated from a fixed-size sketch; ``stream_rows`` is exact.
    """
    return find_heavy_partition_keys(DataSet(spark, data_dir).records(*STREAMS))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles per stream, to size the lookback window of a backfill.

    Lag is measured in seconds from ``sentAt`` to arrival and is negative for producers whose
    clock is ahead. Messages without a valid timestamp are counted but excluded from the percentiles.
    """
    return compute_arrival_lag_percentiles(DataSet(spark, data_dir).messages(*STREAMS))


def json_array_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode app records into one row per message, with its position among the record's ``elements``.

    Apps batch several messages into one JSON array. A truncated array yields no messages.
    """
    parsed_df = parse_records(
        repartition_if_small(DataSet(spark, data_dir).records(APP))
    )
    message = col("message")
    return explode_messages(
        parsed_df.withColumn("elements", array_size("objects"))
    ).select(
        "seq_num",
        "sub_seq_num",
        "position",
        "elements",
        col("message_key").alias("messageid"),
        text_at(message, "type").alias("type"),
        text_at(message, "context", "device", "model").alias("context_device_model"),
    )


def json_widened_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the app attributes with mixed JSON types, widening each to a type that holds all its values.

    The duration is a double. The others are strings, with objects and arrays serialized as JSON.
    """
    messages = read_messages(
        mark_long_integers(repartition_if_small(DataSet(spark, data_dir).records(APP)))
    )

    def get_attribute(path: str) -> Column:
        return value_at(col("message"), tuple(path.split(".")))

    string_paths = (
        "context.app.build",
        "context.network.wifi",
        "context.os",
        "properties.tags",
    )
    return messages.select(
        extract_exact_text(col("message_key")).alias("messageid"),
        extract_number(get_attribute("properties.duration")).alias(
            "properties_duration"
        ),
        *(
            extract_exact_text(get_attribute(path)).alias(path.replace(".", "_"))
            for path in string_paths
        ),
    )


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate web messages by key, returning the latest message and the number of copies.

    Latest means last in stream order. All values come from that message; missing values are not
    filled in from earlier copies.
    """
    messages = DataSet(spark, data_dir).messages(WEB)
    message = col("message")
    # Project the attributes first to avoid shuffling entire messages.
    projected_df = messages.select(
        "message_key",
        *duplicates.MESSAGE_PLACE,
        text_at(message, "sentAt").alias("sentat"),
        text_at(message, "context", "page", "path").alias("context_page_path"),
    )
    return (
        duplicates.latest_per_key(projected_df)
        .withColumnRenamed("message_key", "messageid")
        .drop("position")
    )


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicates in the web stream as producer resends or stream redeliveries.

    The two need different fixes. For each duplicate key, the extra copies are split into ``resent``
    and ``redelivered``, and ``rejoin_rows`` is the number of rows rejoin mode would produce.
    """
    causes = duplicates.duplicate_causes(DataSet(spark, data_dir).messages(WEB))
    return causes.withColumnRenamed("message_key", "messageid")
