"""Stateful steps that look up rows from earlier batches, without a watermark that would drop late data."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from driftline.functions.times import BATCH_START, window_start
from driftline.jobs.loader import Loader
from driftline.operators.duplicates import WAS_PAIRED, project_rejoined
from driftline.operators.records import RECORD_ID_COLUMNS
from driftline.plans.names import bookkeeping
from driftline.plans.sizing import broadcast_if_small
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.table import BATCH_COLUMN, RUN_COLUMN, Batch
from driftline.storage import materialize
from driftline.streaming.job import MicroBatch

_SLOT = bookkeeping("slot")
_NOTED_IN = bookkeeping("noted_in")
_TIME_BUCKET_SECONDS = 600


@dataclass(frozen=True)
class ArrivalJournal:
    """Stores rows from past batches, partitioned into time buckets by a timestamp that all related rows share.

    Each batch reads only the buckets that its own rows fall into. Lookup cost therefore depends on the
    data volume in those buckets rather than the full history, and rows can arrive arbitrarily late.
    """

    table: CatalogTable

    def earlier(self, df: DataFrame, time_col: str, batch: Batch) -> DataFrame | None:
        """Return other batches' rows in the time range of ``df``, or ``None`` if it is empty or no journal exists."""
        if not self.table.exists():
            return None
        micros = unix_micros(time_col)
        ranges_df = df.groupBy(_time_bucket(time_col)).agg(F.min(micros), F.max(micros))
        if not (ranges := ranges_df.collect()):
            return None
        buckets, mins, maxes = zip(*ranges)
        # The bucket filter prunes partitions, and the range filter lets the scan skip most files within them.
        in_range = col(time_col).between(
            timestamp_micros(lit(min(mins))), timestamp_micros(lit(max(maxes)))
        )
        is_current_batch = (col(RUN_COLUMN) == batch.run) & (
            col(_NOTED_IN) == batch.number
        )
        history_df = self.table.read().filter(
            col(_SLOT).isin(*buckets) & in_range & ~is_current_batch
        )
        return history_df.drop(_SLOT, _NOTED_IN, RUN_COLUMN, BATCH_COLUMN)

    def record(self, df: DataFrame, time_col: str, batch: Batch) -> None:
        entries_df = df.withColumns(
            {_NOTED_IN: lit(batch.number).cast("bigint"), _SLOT: _time_bucket(time_col)}
        )
        self.table.create(entries_df.schema, partition_by=[_SLOT]).append(
            entries_df, batch
        )


@dataclass(frozen=True)
class RedeliveryFilter:
    """Deduplicates records within and across batches. Assumes redeliveries keep their original arrival time."""

    journal: ArrivalJournal

    def first_deliveries(self, records: DataFrame, batch: Batch) -> DataFrame:
        seq_error = raise_error(
            "Redeliveries cannot be told from new records without a seq_num"
        )
        deduped_df = records.withColumn(
            "seq_num", coalesce("seq_num", seq_error)
        ).dropDuplicates(list(RECORD_ID_COLUMNS))
        seen_df = self.journal.earlier(records, "arrived_at", batch)
        return (
            deduped_df
            if seen_df is None
            else deduped_df.join(seen_df, list(RECORD_ID_COLUMNS), "left_anti")
        )

    def remember(self, batch: MicroBatch) -> None:
        """Write the batch's record IDs to the journal. Run this step after the records are loaded."""
        self.journal.record(
            batch.records.select(*RECORD_ID_COLUMNS, "arrived_at"),
            "arrived_at",
            batch.id,
        )


@dataclass(frozen=True)
class RejoinMessages:
    """A step that self-joins messages on key and arrival-time interval, loading k^2 rows for k matching messages.

    The output does not depend on batch boundaries, because messages in a later batch are joined
    with earlier matches from the journal.
    """

    loader: Loader
    journal: ArrivalJournal
    interval_seconds: int

    def __call__(self, batch: MicroBatch) -> None:
        loader = replace(self.loader, lineage=[*self.loader.lineage, BATCH_START])
        keys = ["message_key", BATCH_START]
        interval_start = window_start("arrived_at", self.interval_seconds)
        messages = loader.unpack(batch.records).withColumn(BATCH_START, interval_start)
        input_df = messages.withColumn(WAS_PAIRED, lit(False))
        if (
            history_df := self.journal.earlier(messages, BATCH_START, batch.id)
        ) is not None:
            batch_keys_df = broadcast_if_small(messages.select(*keys).distinct())
            matched_df = materialize(history_df.join(batch_keys_df, keys, "left_semi"))
            input_df = input_df.unionByName(
                matched_df.withColumn(WAS_PAIRED, lit(True)), allowMissingColumns=True
            )
        project_fn = partial(
            project_rejoined, layout=loader.layout, within=[BATCH_START]
        )
        loader.load_messages(input_df, batch.id, project=project_fn)
        self.journal.record(messages.select(*keys, "message"), BATCH_START, batch.id)


def _time_bucket(time_col: str) -> Column:
    return unix_seconds(window_start(time_col, _TIME_BUCKET_SECONDS))
