"""A shared cache that reads and parses each micro-batch once for all applications that load it."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from driftline.storage import cached


@dataclass
class _ActiveBatch:
    """An in-flight batch: the first job's ``records`` and the ``caches`` of DataFrames derived from them."""

    records: DataFrame
    readers: int = 0
    caches: ExitStack = field(default_factory=ExitStack)
    caching: threading.Lock = field(default_factory=threading.Lock)

    def cache_once(self, prepared_df: DataFrame) -> DataFrame:
        with self.caching:
            if prepared_df.storageLevel == StorageLevel.NONE:
                self.caches.enter_context(cached(prepared_df))
                # Materialize the cache eagerly; otherwise concurrent jobs would each populate it.
                prepared_df.select().write.save(format="noop", mode="append")
        return prepared_df


class SharedBatchCache:
    """Shares in-flight batches between jobs with the same sources. Each job keeps its own query and progress.

    Jobs whose batches contain the same files all transform the first job's records, so Spark sees identical plans
    and serves them from one cache. The jobs release the batch together and stay in sync for the next, so only one batch
    is cached regardless of the backlog. A job never waits for one that has failed or is processing a different batch.
    """

    def __init__(self) -> None:
        self._open: dict[frozenset[str], _ActiveBatch] = {}
        self._changed = threading.Condition()

    def prepared(
        self, records: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the batch's transformed, cached records."""
        splits = _get_file_splits(records)
        return (
            self._joined(splits, records, transform)
            if splits
            else cached(transform(records))
        )

    @contextmanager
    def _joined(
        self,
        splits: frozenset[str],
        records: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Iterator[DataFrame]:
        with self._changed:
            batch = self._open.setdefault(splits, _ActiveBatch(records))
            batch.readers += 1
        try:
            yield batch.cache_once(transform(batch.records))
        finally:
            with self._changed:
                batch.readers -= 1
                if batch.readers:
                    self._changed.wait_for(lambda: not batch.readers)
                else:
                    del self._open[splits]
                    self._changed.notify_all()
                    batch.caches.close()


def _get_file_splits(records: DataFrame) -> frozenset[str]:
    """Return each split's path and byte range without opening files. Empty unless the source is a single file stream."""
    partitions = list(records._jdf.queryExecution().toRdd().partitions())
    if any(
        partition.getClass().getSimpleName() != "FilePartition"
        for partition in partitions
    ):
        return frozenset()
    return frozenset(
        split.toString() for partition in partitions for split in partition.files()
    )
