"""Replays recorded traffic as a live stream to test a job before it goes to production."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, least, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from driftline.plans import sizing
from driftline.session import session_defaults
from driftline.sources.streams import RECORD_FIELDS, StreamSource
from driftline.storage import SharedPath

# Each open writer buffers a row group, so a task that reaches this limit falls back to sorting its remaining records.
_MAX_OPEN_SLICES = 32


class Replay:
    """Range-partitions records into slices and releases them to the :attr:`source` stream on demand.

    :attr:`source_by_slice` is the same stream without a rate limit, so a slice is never split across micro-batches.

    Args:
        base_dir: New directory for the pending slices and the stream's input files.
        slices: Number of equal-width ranges to split the records into.
        along: Integer expression to partition by. Defaults to the arrival time.
    """

    def __init__(
        self,
        name: str,
        records: DataFrame,
        base_dir: SharedPath,
        slices: int,
        along: Column | None = None,
    ) -> None:
        self._waiting = base_dir / "waiting"
        self._live = base_dir / "live"
        self._unreleased = list(range(slices))
        self.source = StreamSource(name, self._live.uri)
        self.source_by_slice = StreamSource(
            name, self._live.uri, options={"maxFilesPerTrigger": str(2**31 - 1)}
        )

        along = unix_micros("arrived_at") if along is None else along
        min_value, max_value = (
            bound or 0 for bound in records.agg(F.min(along), F.max(along)).first()
        )
        slice_index = call_function(
            "div",
            (along - min_value).cast("decimal(20,0)") * slices,
            lit(max_value - min_value or None),
        )
        sliced_df = records.select(
            *RECORD_FIELDS, least(slice_index, lit(slices - 1)).alias("slice")
        )
        _write_slices(sliced_df, self._waiting)
        self._live.make_folder()

    def release(self, count: int = 1) -> None:
        """Move the next ``count`` slices into the stream's input directory."""
        slice_indices, self._unreleased = (
            self._unreleased[:count],
            self._unreleased[count:],
        )
        for slice_index in slice_indices:
            slice_dir = self._waiting / f"slice={slice_index}"
            if slice_dir.exists():
                slice_dir.move_to(self._live / f"slice-{slice_index}")

    def feed(self, query: StreamingQuery, count: int | None = None) -> None:
        """Release ``count`` slices (default: all remaining), waiting for the running query to process each one.

        The split size is limited to the row group size, so larger slices produce more tasks.
        """
        with sizing.limit_split_size(self._live.spark):
            for _ in self._unreleased[:count]:
                self.release()
                query.processAllAvailable()

    def play(self, query: StreamingQuery, duration_seconds: float) -> None:
        """Release the remaining slices at a fixed rate over ``duration_seconds``, even if the query falls behind."""
        interval_seconds = duration_seconds / max(len(self._unreleased), 1)
        while self._unreleased and query.isActive:
            self.release()
            time.sleep(interval_seconds)
        query.processAllAvailable()


def _write_slices(sliced_df: DataFrame, output_dir: SharedPath) -> None:
    """Write Parquet partitioned by ``slice``, so that more data yields more tasks and row groups, not larger ones.

    Readers cannot split a row group, so its size is also the minimum input size of a streaming task.
    """
    spark = sliced_df.sparkSession
    bytes_per_task = str(sizing.BATCH_BYTES_PER_TASK)
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_SLICES)}
    with sizing.limit_split_size(spark), session_defaults(spark, settings):
        sliced_df.write.option("parquet.block.size", bytes_per_task).partitionBy(
            "slice"
        ).parquet(output_dir.uri)
