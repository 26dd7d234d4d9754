"""Run a sequence of steps on each micro-batch of a stream, checkpointing under the app name."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftline.plans.sizing import repartition_batch
from driftline.settings import StreamSettings
from driftline.sinks.table import Batch
from driftline.sources.streams import union_all
from driftline.storage import SharedPath, cached, get_shared_root, generate_unique_token
from driftline.streaming.sharing import SharedBatchCache


@dataclass(frozen=True)
class MicroBatch:
    """The micro-batch passed to each step.

    ``records`` is the prepared DataFrame, cached unless it is read only once. ``started`` uses the monotonic clock.
    """

    id: Batch
    records: DataFrame
    started: float


Step = Callable[[MicroBatch], None]
Prepare = Callable[[DataFrame, Batch], DataFrame]
# Called with a completed batch and Spark's progress report for each source.
ProgressListener = Callable[[Batch, Sequence[Mapping]], None]


class StreamJob:
    """Reads an application's streams, prepares each batch once and runs the steps on it in order.

    A streaming plan cannot change its schema, so the steps run as batch code inside
    ``foreachBatch``. The checkpoint is committed after the last step. After a crash, the batch is
    replayed through all steps with the same ID, so every step must be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        steps: Sequence[Step],
        prepare: Prepare = lambda records, batch: repartition_batch(records),
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.steps = list(steps)
        self.progress_listeners: list[ProgressListener] = []
        self._prepare = prepare
        self._running: StreamingQuery | None = None
        self._unreported: Batch | None = None
        self._failure: Exception | None = None

        root = (
            SharedPath(spark, settings.progress_dir)
            if settings.progress_dir
            else get_shared_root(spark) / "progress"
        )
        # Avoid percent signs because parts of Spark URL-decode checkpoint paths.
        self._progress = (
            root / f"app-{quote(settings.app_name, safe='').replace('%', '+')}"
        )
        # Store the run ID in the checkpoint so that it is always reset together with the batch numbers.
        self._run_marker = self._progress / "run-id"

    @property
    def has_progress(self) -> bool:
        """Whether the application has been started before."""
        return self._run_marker.exists()

    @property
    def run_id(self) -> str:
        """The run ID that scopes the application's batch numbers. Available only after the first start."""
        return self._run_marker.read_text()

    def start(self) -> StreamingQuery:
        """Start the query in the background, triggering a batch every interval."""
        return self._start(processingTime=f"{self.settings.interval_seconds} seconds")

    def run(self) -> None:
        """Start the query and block until it is stopped or fails."""
        with self.paced() as query:
            query.awaitTermination()

    def drain(self, cache: SharedBatchCache | None = None) -> None:
        """Process all currently available data, then stop. Jobs with identical sources can share a batch ``cache``."""
        with self._supervised(self._start(cache, availableNow=True)) as query:
            query.awaitTermination()

    def paced(self) -> AbstractContextManager[StreamingQuery]:
        """Run inside a ``with`` block, triggering a batch every interval."""
        return self._supervised(self.start())

    def unpaced(self) -> AbstractContextManager[StreamingQuery]:
        """Run inside a ``with`` block, triggering a batch as soon as records are available. Intended for replays."""
        return self._supervised(self._start(processingTime="0 seconds"))

    def _cached(self, prepared_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache a batch's records while the steps run."""
        return cached(prepared_df)

    def _finish(self) -> None:
        """Hook called after the job stops with no failure and no uncommitted batch."""

    def _start(
        self, cache: SharedBatchCache | None = None, **trigger
    ) -> StreamingQuery:
        run_id = self._begin_run()
        self._failure = None
        self._running = self._query(
            lambda records, batch_number: self._process(
                records, Batch(run_id, batch_number), cache
            ),
            **trigger,
        )
        return self._running

    def _begin_run(self) -> str:
        """Return the checkpoint's run ID, generating a new one on first start or if the checkpoint was lost."""
        if not self.has_progress:
            if self.settings.start_at == "latest":
                # No-op batches skip the backlog for any source type without reading its data.
                self._query(
                    lambda records, batch_number: None, availableNow=True
                ).awaitTermination()
            self._run_marker.create_text(
                f"{self.settings.app_name}@{generate_unique_token()}"
            )
        return self.run_id

    def _query(
        self, process_batch: Callable[[DataFrame, int], None], **trigger
    ) -> StreamingQuery:
        records = union_all(source.read(self.spark) for source in self.settings.sources)
        writer = records.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self._progress.uri).start()

    def _process(
        self, records: DataFrame, batch: Batch, cache: SharedBatchCache | None
    ) -> None:
        def prepare(raw_df: DataFrame) -> DataFrame:
            return self._prepare(raw_df, batch)

        start_time = time.monotonic()
        try:
            self._report_progress()
            with (
                cache.prepared(records, prepare)
                if cache
                else self._cached(prepare(records))
            ) as prepared_df:
                for step in self.steps:
                    step(MicroBatch(batch, prepared_df, start_time))
        except Exception as error:
            self._failure = error
            raise
        self._unreported = batch

    def _report_progress(self) -> None:
        """Notify listeners of the last batch's progress, which Spark reports only after the batch completes."""
        batch, self._unreported = self._unreported, None
        if (
            batch
            and self.progress_listeners
            and (progress := self._running.lastProgress)
        ):
            for listener in self.progress_listeners:
                listener(batch, json.loads(progress.json)["sources"])

    def _is_between_batches(self) -> bool:
        """Return whether every started batch has been committed, meaning none will be replayed."""
        offsets, commits = (self._progress / log for log in ("offsets", "commits"))
        return max(map(int, offsets.names("[0-9]*")), default=-1) == max(
            map(int, commits.names("[0-9]*")), default=-1
        )

    @contextmanager
    def _supervised(self, query: StreamingQuery) -> Iterator[StreamingQuery]:
        """Stop the query on exit, and raise a failed step's original exception instead of Spark's wrapper."""
        try:
            yield query
        except StreamingQueryException:
            if self._failure is None:
                raise
            raise self._failure from None
        finally:
            query.stop()
        if self._is_between_batches():
            self._report_progress()
            self._finish()
