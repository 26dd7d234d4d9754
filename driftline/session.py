"""Spark settings tuned for ingestion, and helpers to apply them temporarily to a caller's session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# For sessions that the library starts itself.
SESSION_SETTINGS = {
    # Recording a call site for every column expression makes plans of wide tables slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams run for months, so let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# For caching. By default, AQE neither coalesces nor splits the partitions of a cached shuffle.
CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# For writing rows with many variant columns.
WIDE_ROW_SETTINGS = {
    # Whole-stage codegen of a wider projection generates a method too large for the JVM to compile.
    "spark.sql.codegen.maxFields": "32",
    # Flattened columns hold leaf values, so shredding has nothing to split and only adds all-null columns.
    "spark.sql.variant.inferShreddingSchema": "false",
}

# For writing data that is already repartitioned to one table partition per task. By default, each task first sorts
# its rows by partition; with this setting it falls back to sorting only when it encounters a second partition.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# Above this column count, code generation and expression optimization cost more time than they save.
_MAX_CODEGEN_COLUMNS = 2000
_NO_CODEGEN_SETTINGS = {
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.subexpressionElimination.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

# Number of active ``with`` blocks per (session, setting). Blocks can overlap when threads share a session.
_ref_counts: Counter[tuple[int, str]] = Counter()
_REF_COUNTS_LOCK = threading.Lock()


def get_settings_for_row_width(num_columns: int) -> dict[str, str]:
    """Return the write settings for the given column count. They affect execution only, not results."""
    return WIDE_ROW_SETTINGS | (
        _NO_CODEGEN_SETTINGS if num_columns > _MAX_CODEGEN_COLUMNS else {}
    )


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Options not in ``settings`` come from ``spark-submit`` and its defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's files and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings for the duration of a ``with`` block, skipping any the session already configures."""
    with _REF_COUNTS_LOCK:
        applied_keys = [
            key
            for key in settings
            if (id(spark), key) in _ref_counts or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _ref_counts[id(spark), key] += 1
    try:
        yield
    finally:
        with _REF_COUNTS_LOCK:
            for key in applied_keys:
                _ref_counts[id(spark), key] -= 1
                if not _ref_counts[id(spark), key]:
                    del _ref_counts[id(spark), key]
                    spark.conf.unset(key)
