"""Upsert a stream into a table so that each key resolves to its latest message."""

from __future__ import annotations

from dataclasses import dataclass, replace

from driftline.jobs.loader import Loader
from driftline.operators.duplicates import MESSAGE_PLACE, latest_per_key
from driftline.storage import cached
from driftline.streaming.job import MicroBatch


@dataclass(frozen=True)
class UpsertMessages:
    """A streaming step that appends the batch's latest message per key, versioned by its stream position.

    Existing rows are never read. See :mod:`driftline.jobs.versions` for how to query the table.
    """

    loader: Loader

    def __call__(self, batch: MicroBatch) -> None:
        loader = replace(self.loader, lineage=[*self.loader.lineage, *MESSAGE_PLACE])
        with cached(
            latest_per_key(loader.unpack(batch.records)).drop("copies")
        ) as latest_df:
            loader.load_messages(latest_df, batch.id)
