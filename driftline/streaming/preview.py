"""Preview sample records from a stream."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from driftline.functions.ordering import stream_order
from driftline.functions.times import DEFAULT_INTERVAL_SECONDS, window_start
from driftline.operators.messages import decode_records
from driftline.sinks.catalog import CatalogTable
from driftline.streaming.job import MicroBatch

PREVIEW_RECORDS = 10

_COLUMNS = ("seq_num", "sub_seq_num", "text")
_SCHEMA = "batch_start timestamp, seq_num string, sub_seq_num bigint, text string"

logger = logging.getLogger(__name__)


def log_preview(batch: MicroBatch) -> None:
    """A step that logs the first decoded records of each batch."""
    records = decode_records(batch.records).select(*_COLUMNS)
    for record in records.orderBy(stream_order("seq_num", "sub_seq_num")).take(
        PREVIEW_RECORDS
    ):
        logger.info("Batch %d, record %s/%s: %s", batch.id.number, *record)


@dataclass(frozen=True)
class Preview:
    """A step that stores the first ``size`` records of each arrival-time interval. Creates its table if missing."""

    table: CatalogTable
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS
    size: int = PREVIEW_RECORDS

    def __post_init__(self) -> None:
        self.table.create(_SCHEMA)

    def __call__(self, batch: MicroBatch) -> None:
        records = batch.records.withColumn(
            "batch_start", window_start("arrived_at", self.interval_seconds)
        )
        self.table.append(
            decode_records(self._first(records)).select("batch_start", *_COLUMNS),
            batch.id,
        )

    def read(self) -> DataFrame:
        """Return the first records per interval with their rank in ``place``, even if an interval spans batches."""
        return self._first(self.table.read()).select("batch_start", "place", *_COLUMNS)

    def _first(self, records: DataFrame) -> DataFrame:
        # Spark applies the limit within each task before the shuffle, so high-volume intervals add no shuffle cost.
        window_spec = Window.partitionBy("batch_start").orderBy(
            stream_order("seq_num", "sub_seq_num")
        )
        return records.withColumn("place", row_number().over(window_spec)).filter(
            col("place") <= self.size
        )
