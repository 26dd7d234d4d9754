"""Lag and backlog monitoring for streaming jobs."""

from __future__ import annotations

import datetime
import time
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import DataType

from driftline.plans.sizing import create_local_dataframe
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.table import Batch
from driftline.sources.streams import StreamSource
from driftline.streaming.job import MicroBatch

_SCHEMA = """
    run_id string, batch_id bigint, records bigint, newest_arrival timestamp, finished_at timestamp,
    duration_seconds double, interval_seconds bigint, too_slow boolean, backlog_records bigint, backlog_seconds double
"""
_EPOCH = datetime.datetime.fromtimestamp(0, datetime.UTC)


class LagMonitor:
    """A job's final step, which records each batch's size, duration and backlog. Creates its table if missing.

    A batch is ``too_slow`` if it took longer than the interval. For file sources, the backlog is the data that arrived
    after the latest processed record. For other sources, it is the lag between the batch's end offset and the latest
    offset. Spark reports these offsets after the batch completes, and :meth:`note_progress` then records the lag.
    """

    def __init__(
        self,
        table: CatalogTable,
        sources: Sequence[StreamSource],
        interval_seconds: int,
    ) -> None:
        self.table = table.create(_SCHEMA)
        self._interval_seconds = interval_seconds
        self._files = [
            FileBacklog(table.spark, source) for source in sources if source.path
        ]
        self._has_offsets = len(self._files) < len(sources)
        self._newest: datetime.datetime | None = None

    def __call__(self, batch: MicroBatch) -> None:
        duration = time.monotonic() - batch.started
        finished_at = datetime.datetime.now(datetime.UTC)
        record_count, latest_micros = batch.records.agg(
            F.count("*"), unix_micros(F.max("arrived_at"))
        ).first()
        metrics = {
            "records": record_count,
            "finished_at": finished_at,
            "duration_seconds": duration,
            "interval_seconds": self._interval_seconds,
            "too_slow": duration > self._interval_seconds,
        }
        if latest_micros is not None:
            metrics["newest_arrival"] = _micros_to_datetime(latest_micros)
            self._newest = max(
                self._newest or _EPOCH, _micros_to_datetime(latest_micros)
            )
        if self._files and self._newest:
            pending_files = [
                file
                for backlog in self._files
                for file in backlog.waiting_after(self._newest)
            ]
            latest_arrival = max(
                (arrival for _, arrival in pending_files), default=self._newest
            )
            metrics["backlog_records"] = sum(count for count, _ in pending_files)
            metrics["backlog_seconds"] = (latest_arrival - self._newest).total_seconds()
        self._record(batch.id, batch.id, metrics)

    def note_progress(self, batch: Batch, sources: Sequence[Mapping]) -> None:
        """Record the backlog of offset-based sources from the batch's progress report."""
        if self._has_offsets:
            lag = sum(
                compute_offset_lag(source.get("endOffset"), source.get("latestOffset"))
                for source in sources
            )
            self._record(
                batch,
                replace(batch, run=f"{batch.run}-offsets"),
                {"backlog_records": lag},
            )

    def read(self) -> DataFrame:
        """Return one row of metrics per batch, with ``run_id`` and ``batch_id`` as the first columns."""
        columns = DataType.fromDDL(_SCHEMA).names
        agg_exprs = (
            (F.sum if name == "backlog_records" else F.max)(name).alias(name)
            for name in columns[2:]
        )
        return self.table.read().groupBy(*columns[:2]).agg(*agg_exprs)

    def _record(
        self, batch: Batch, write_batch: Batch, metrics: Mapping[str, object]
    ) -> None:
        schema = DataType.fromDDL(_SCHEMA)
        row = [batch.run, batch.number, *map(metrics.get, schema.names[2:])]
        self.table.append(
            create_local_dataframe(self.table.spark, [row], schema), write_batch
        )


class FileBacklog:
    """Tracks a source's unprocessed files. Each file's records are counted once, when it is first listed."""

    def __init__(self, spark: SparkSession, source: StreamSource) -> None:
        self._spark = spark
        self._source = source
        self._listed: set[str] = set()
        self._waiting: list[tuple[int, datetime.datetime]] = []

    def waiting_after(
        self, cutoff: datetime.datetime
    ) -> list[tuple[int, datetime.datetime]]:
        """Return the pending record count and latest arrival time for each file with records after ``cutoff``.

        ``cutoff`` must not decrease between calls.
        """
        files = set(self._source.files_since(self._spark, cutoff))
        if new_files := sorted(files - self._listed):
            pending_df = self._source.read_files(self._spark, new_files).filter(
                col("arrived_at") > cutoff
            )
            file_stats_df = pending_df.groupBy("file").agg(
                F.count("*"), unix_micros(F.max("arrived_at"))
            )
            self._waiting += [
                (count, _micros_to_datetime(micros))
                for _, count, micros in file_stats_df.collect()
            ]
        self._listed, self._waiting = files, [
            (count, arrival) for count, arrival in self._waiting if arrival > cutoff
        ]
        return self._waiting


def compute_offset_lag(end_offset: object, latest_offset: object) -> int:
    """Return the total lag between two offsets, each an integer or an arbitrarily nested per-partition mapping."""
    if isinstance(latest_offset, Mapping):
        end_by_key = end_offset if isinstance(end_offset, Mapping) else {}
        return sum(
            compute_offset_lag(end_by_key.get(key), offset)
            for key, offset in latest_offset.items()
        )
    return (
        max(latest_offset - (end_offset or 0), 0)
        if isinstance(latest_offset, int)
        else 0
    )


def _micros_to_datetime(micros: int) -> datetime.datetime:
    return _EPOCH + datetime.timedelta(microseconds=micros)
