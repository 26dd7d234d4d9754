"""Quarantine (dead-letter) tables that retain rejected data for inspection and repair."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from driftline.operators.messages import get_rejected_items
from driftline.plans.names import is_bookkeeping
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.table import Batch, find_missing_fields

TYPE_MISMATCH = "misfit"

# Columns common to all quarantine tables. They follow the source metadata columns.
ITEM_COLUMNS = {
    "position": "int",
    "reason": "string",
    "message_key": "string",
    "misfits": "string",
    "raw": "string",
}


def get_type_mismatch_run(run_id: str) -> str:
    """Return the run ID for type mismatches, which are written separately from the batch's other rejected items."""
    return f"{run_id}-{TYPE_MISMATCH}"


@dataclass(frozen=True)
class Quarantine:
    """Stores rejected items with their source record's columns, a ``reason`` and the record's ``raw`` text.

    The reason is ``malformed``, ``no_key`` or ``misfit`` (type mismatch). For type mismatches, ``message_key``
    identifies the message and ``misfits`` lists the columns whose values could not be cast.
    """

    table: CatalogTable

    def create(self, origin_ddl: str) -> None:
        """Create the table before the first batch, given the DDL of the source record columns."""
        self.table.create(
            ", ".join(
                [
                    origin_ddl,
                    *(
                        f"{name} {data_type}"
                        for name, data_type in ITEM_COLUMNS.items()
                    ),
                ]
            )
        )

    def keep_rejects(
        self, parsed_df: DataFrame, key: str, batch: Batch | None = None
    ) -> None:
        """Quarantine malformed records and objects with a missing key."""
        self._keep(get_rejected_items(parsed_df, key), batch)

    def keep_misfits(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        """Quarantine messages with type mismatches. Expects the source record's ``text`` and a ``misfits`` column."""
        self._keep(
            messages_df.withColumn("reason", lit(TYPE_MISMATCH)),
            batch and replace(batch, run=get_type_mismatch_run(batch.run)),
        )

    def _keep(self, rejected_df: DataFrame, batch: Batch | None) -> None:
        rejected_df = rejected_df.withColumnRenamed("text", "raw")
        origin_columns = [
            name
            for name in rejected_df.columns
            if name not in ITEM_COLUMNS and not is_bookkeeping(name)
        ]
        detail_columns = [
            (
                name
                if name in rejected_df.columns
                else lit(None).cast(data_type).alias(name)
            )
            for name, data_type in ITEM_COLUMNS.items()
        ]
        output_df = rejected_df.select(*origin_columns, *detail_columns)
        self.table.create(output_df.schema)
        # take(1) stops at the first row, whereas isEmpty launches a task for every partition.
        if output_df.select().take(1):
            self.table.add_columns(
                find_missing_fields(output_df.schema, self.table.schema())
            )
            self.table.append(output_df, batch)


@dataclass(frozen=True)
class TypeMismatchTable:
    """Stores values that could not be cast to their column's type. The rest of each message is still loaded.

    Each row contains the ``column_name``, the original ``value`` as a variant, and the source message's columns.
    """

    table: CatalogTable

    def keep(self, mismatches_df: DataFrame, batch: Batch | None = None) -> None:
        output_df = mismatches_df.drop(
            "text", *filter(is_bookkeeping, mismatches_df.columns)
        )
        self.table.create(output_df.schema).add_columns(
            find_missing_fields(output_df.schema, self.table.schema())
        )
        self.table.append(output_df, batch)
