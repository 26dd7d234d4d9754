"""Size checks for collecting, broadcasting, caching and repartitioning DataFrames."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from driftline.errors import TooLargeError
from driftline.session import session_defaults
from driftline.storage import cached

BROADCAST_BYTES = 64 << 20
# Target on-disk batch size per core: large enough to keep the core busy, small enough to cache once parsed.
BATCH_BYTES_PER_CORE = 32 << 20
# Maximum on-disk bytes per task. Parsing expands the data up to 10x, and the result is cached as one block.
BATCH_BYTES_PER_TASK = 8 << 20

# Overhead in bytes per broadcast row, on top of its values.
_ROW_OVERHEAD = 32
# Below this many input bytes per core, file splits leave cores idle.
_SMALL_INPUT_PER_CORE = 8 << 20
# Minimum input bytes that justify a separate task.
_MIN_TASK_INPUT = 256 << 10
# Sources of unknown size, such as message brokers, get an estimate above this threshold.
_UNKNOWN_SIZE = 1 << 50


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata, such as settings or column names. Raise rather than truncate above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"Found more than {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to keep Python workers out of the query plan."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits in :data:`BROADCAST_BYTES`. Runs one job, since producers control key length."""
    (size_bytes,) = df.selectExpr(
        f"sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD})"
    ).first()
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is small enough; otherwise fall back to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without reading data. For file sources, it comes from the file listing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def cached_if_small(
    df: DataFrame, source: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Cache ``df`` inside a ``with`` block, unless its ``source`` is so large that rereading it is cheaper."""
    fits_cache = (
        estimate_size_bytes(source)
        <= BATCH_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return cached(df) if fits_cache else nullcontext(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before CPU-heavy parsing.

    A few megabytes of compressed records yield only one or two file splits but take seconds to parse.
    Inputs large enough to saturate the cluster are returned unchanged, avoiding a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_source_bytes(df)
    num_partitions = min(num_cores, math.ceil(size_bytes / _MIN_TASK_INPUT))
    if num_partitions <= 1 or size_bytes >= num_cores * _SMALL_INPUT_PER_CORE:
        return df
    return df.repartition(num_partitions)


def repartition_batch(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition a micro-batch evenly before parsing and caching it.

    File splits grow with batch size, so large batches get more partitions, each within :data:`BATCH_BYTES_PER_TASK`.
    If ``df`` was derived from ``source``, the source's size is used. A batch of unknown size is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_source_bytes(df if source is None else source)
    num_waves = math.ceil(size_bytes / (num_cores * BATCH_BYTES_PER_TASK))
    num_partitions = (
        num_waves * num_cores
        if num_waves > 1
        else min(num_cores, math.ceil(size_bytes / _MIN_TASK_INPUT))
    )
    return (
        df
        if num_partitions <= 1 or size_bytes >= _UNKNOWN_SIZE
        else df.repartition(num_partitions)
    )


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file splits at :data:`BATCH_BYTES_PER_TASK` for scans that run inside a ``with`` block.

    Otherwise a split is one core's share of the input and grows with it. An explicit session setting takes precedence.
    """
    return session_defaults(
        spark, {"spark.sql.files.maxPartitionBytes": str(BATCH_BYTES_PER_TASK)}
    )


def _estimate_source_bytes(df: DataFrame) -> int:
    """Sum the plan's leaf size estimates. The root estimate assumes short strings and shrinks with each projection."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
