"""Time-based batching for steps whose output depends on which records are processed together."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_seconds

from driftline.functions.times import BATCH_START, window_start
from driftline.session import WIDE_ROW_SETTINGS, session_defaults
from driftline.sinks.table import Batch
from driftline.storage import SharedPath, generate_unique_token
from driftline.streaming.job import MicroBatch, Step

_HELD = "held"
_CLOSING = "closing"
_LOADED = "loaded"


class IntervalBuffer:
    """Passes only complete arrival-time intervals to a step, adding ``batch_start`` to each record.

    Rate limits split batches at arbitrary points, and shards or files can arrive out of order. Each interval is
    therefore buffered in ``folder`` and carried into the next batch until another interval starts at least
    ``lateness_seconds`` after it ends, or :meth:`finish` is called. Only late records that arrive after their
    interval was emitted are processed separately from it.
    """

    def __init__(
        self,
        step: Step,
        folder: SharedPath,
        interval_seconds: int,
        lateness_seconds: int,
    ) -> None:
        self._step = step
        self._folder = folder
        self._interval_seconds = interval_seconds
        self._lateness_seconds = lateness_seconds
        self._written: list[SharedPath] = []

    def __call__(self, batch: MicroBatch) -> None:
        records = batch.records.withColumn(
            BATCH_START, window_start("arrived_at", self._interval_seconds)
        )
        state, batch_number = self._latest(before=batch.id.number)
        if state == _HELD:
            records = records.unionByName(
                records.sparkSession.read.parquet(self._path(_HELD, batch_number).uri),
                True,
            )
        elif state == _CLOSING:
            self._load_closing(batch.id.run, batch_number)

        interval_start = unix_seconds(BATCH_START)
        (latest_start,) = records.agg(F.max(interval_start)).first()
        closes_at = interval_start + self._interval_seconds + self._lateness_seconds
        is_open = coalesce(closes_at > lit(latest_start), lit(latest_start is None))
        self._step(replace(batch, records=records.filter(~is_open)))
        self._hold(records.filter(is_open), batch.id.number)

    def finish(self, run_id: str) -> None:
        """Flush any buffered intervals. The stream must be stopped and its checkpoint committed."""
        state, batch_number = self._latest()
        if state == _HELD:
            self._path(_HELD, batch_number).move_to(self._path(_CLOSING, batch_number))
        if state in (_HELD, _CLOSING):
            self._load_closing(run_id, batch_number)

    def _load_closing(self, run_id: str, batch_number: int) -> None:
        closing_path = self._path(_CLOSING, batch_number)
        records = closing_path.spark.read.parquet(closing_path.uri)
        # Flushed records are not part of any streaming batch, so they use a separate run ID.
        self._step(
            MicroBatch(Batch(f"{run_id}-end", batch_number), records, time.monotonic())
        )
        closing_path.move_to(self._path(_LOADED, batch_number))

    def _hold(self, records: DataFrame, batch_number: int) -> None:
        buffer_path = self._path(_HELD, batch_number)
        staging_path = self._folder / f"draft.{generate_unique_token()}"
        if not buffer_path.exists():
            with session_defaults(records.sparkSession, WIDE_ROW_SETTINGS):
                records.write.parquet(staging_path.uri)
            staging_path.move_to(buffer_path)
            self._written.append(buffer_path)
        # Replaying this batch requires the previous batch's buffer; older buffers can be deleted.
        while len(self._written) > 2:
            self._written.pop(0).delete()

    def _latest(self, before: float = float("inf")) -> tuple[str | None, int]:
        name_parts = (
            (folder.name.split("-") for folder in self._folder.folders("*-*"))
            if self._folder.exists()
            else ()
        )
        entries = [
            (state, int(batch_number))
            for state, batch_number in name_parts
            if int(batch_number) < before
        ]
        return max(entries, key=lambda entry: entry[1], default=(None, -1))

    def _path(self, state: str, batch_number: int) -> SharedPath:
        return self._folder / f"{state}-{batch_number}"
