"""A schema registry that tracks every attribute observed in a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from driftline.operators.messages import explode_objects
from driftline.operators.paths import compute_kind_stats, merge_kind_stats
from driftline.plans.names import bookkeeping
from driftline.sinks.catalog import CatalogTable
from driftline.streaming.job import MicroBatch

_LAST_BATCH_COLUMN = bookkeeping("last_batch")
_SCHEMA = f"""
    path string, kind string, occurrences bigint, first_seen timestamp, last_seen timestamp, {_LAST_BATCH_COLUMN} string
"""


@dataclass(frozen=True)
class SchemaRegistry:
    """A streaming step that maintains one row of statistics per path and JSON kind. Creates its table if missing.

    The statistics and the last batch ID are updated atomically, so a replayed batch is not
    double-counted. The table must have a single writer.
    """

    table: CatalogTable

    def __post_init__(self) -> None:
        self.table.create(_SCHEMA, replay_safe=False)

    def __call__(self, batch: MicroBatch) -> None:
        batch_id = lit(f"{batch.id.run}/{batch.id.number}")
        existing_df = self.table.read()
        if not existing_df.filter(col(_LAST_BATCH_COLUMN) == batch_id).isEmpty():
            return
        merged_df = merge_kind_stats(
            compute_kind_stats(explode_objects(batch.records)).unionByName(
                existing_df.drop(_LAST_BATCH_COLUMN)
            )
        )
        self.table.replace(
            self.table.partitions(), merged_df.withColumn(_LAST_BATCH_COLUMN, batch_id)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(_LAST_BATCH_COLUMN)
