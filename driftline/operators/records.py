"""Record-level stream diagnostics: envelopes, decoding, partition key skew and arrival lag."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    percentile_approx,
    unix_micros,
)

from driftline.functions.text import decode_utf8, encode_utf8, parse_instant
from driftline.functions.variants import text_at

RECORD_ID_COLUMNS = ("stream_name", "seq_num", "sub_seq_num")

# As a fraction of the row count, a frequent-items sketch has a count error below 3.5 / counters,
# and a quantile sketch has a rank error of up to 1 / accuracy.
_COUNTERS_PER_HEAVY_KEY = 100
_QUANTILE_ACCURACY = 10_000


def to_envelopes(records: DataFrame) -> DataFrame:
    """Convert records to five string columns. ``shard_id`` is null; :func:`~.shards.assign_shards` computes it."""
    return records.select(
        lit(None).cast("string").alias("shard_id"),
        "partition_key",
        "seq_num",
        col("sub_seq_num").cast("string").alias("sub_seq_num"),
        decode_utf8(col("payload")).alias("json"),
    )


def audit_decoding(records: DataFrame) -> DataFrame:
    """Report each distinct record's number of ``deliveries``, its size, and whether decoding is ``lossless``."""
    payload = col("payload")
    text = decode_utf8(payload)
    metrics = {
        "n_bytes": octet_length(payload),
        "n_chars": length(text),
        "lossless": encode_utf8(text) == payload,
    }
    # Duplicate deliveries are identical, so only the metrics need to be shuffled, not the payload.
    counts_df = (
        records.withColumns(metrics)
        .groupBy(*RECORD_ID_COLUMNS, *metrics)
        .agg(count("*").alias("deliveries"))
    )
    return counts_df.select(*RECORD_ID_COLUMNS, "deliveries", *metrics)


def find_heavy_partition_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find partition keys with at least ``min_share`` of their stream's rows, with estimated counts in ``records``.

    A single pass builds a fixed-size sketch per stream, so keys are never shuffled. To avoid false
    negatives from sketch error, keys up to 10% below ``min_share`` are also reported.
    """
    threshold = 0.9 * min_share
    max_keys = math.ceil(1 / threshold)
    top_keys = call_function(
        "approx_top_k",
        col("partition_key"),
        lit(max_keys),
        lit(max_keys * _COUNTERS_PER_HEAVY_KEY),
    )
    return (
        records.groupBy("stream_name")
        .agg(top_keys.alias("top"), count("*").alias("stream_rows"))
        .select(
            "stream_name",
            inline("top").alias("partition_key", "records"),
            "stream_rows",
        )
        .filter(col("records") >= col("stream_rows") * threshold)
    )


def compute_arrival_lag_percentiles(
    messages: DataFrame,
    sent_at_field: str = "sentAt",
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute arrival lag percentiles per stream, in seconds. ``untimed`` messages have no valid ISO send time."""
    sent_at = parse_instant(text_at(col("message"), sent_at_field))
    lags_df = messages.select(
        "stream_name",
        ((unix_micros("arrived_at") - unix_micros(sent_at)) / 1e6).alias("lag"),
    )
    summary_df = lags_df.groupBy("stream_name").agg(
        count("lag").alias("timed"),
        count_if(isnull("lag")).alias("untimed"),
        percentile_approx(
            "lag", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
        ).alias("lags"),
    )
    return summary_df.withColumns(
        {
            f"p{percentile}": get("lags", index)
            for index, percentile in enumerate(percentiles)
        }
    ).drop("lags")
