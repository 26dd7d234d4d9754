"""Time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

DEFAULT_INTERVAL_SECONDS = 5
# Column holding the start of the batch interval in which a record arrived.
BATCH_START = "batch_start"


def window_start(
    timestamp: Column | str, seconds: int = DEFAULT_INTERVAL_SECONDS
) -> Column:
    """Round a timestamp down to the start of its epoch-aligned tumbling window of ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * 1_000_000)))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_date(timestamp: Column | str) -> Column:
    return to_utc_ntz(timestamp).cast("date")
