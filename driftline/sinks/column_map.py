"""A persistent mapping from attribute paths to column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from driftline.plans.columns import ColumnPlan, ColumnSource, plan_suffixed_columns
from driftline.plans.sizing import create_local_dataframe
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.table import build_string_schema

_SCHEMA = build_string_schema("path", "column_name")


@dataclass(frozen=True)
class ColumnMap:
    """Resolves name collisions by assigning each path its own column, which stays stable across batches.

    The mapping table is created if missing and has one row per target column. It must have a single writer.
    """

    table: CatalogTable

    def __post_init__(self) -> None:
        self.table.create(_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read().select(*_SCHEMA.names)

    def assign(self, sources: Sequence[ColumnSource]) -> ColumnPlan:
        """Assign columns to a batch's paths. New assignments are persisted before any row can use them."""
        existing_mappings = dict(self.read().collect())
        plan = plan_suffixed_columns(sources, existing_mappings)
        new_mappings = [
            (source.pointer, name)
            for name, (source,) in plan.items()
            if source.pointer not in existing_mappings
        ]
        if new_mappings:
            self.table.append(
                create_local_dataframe(
                    self.table.spark, new_mappings, _SCHEMA
                ).coalesce(1)
            )
        return plan
