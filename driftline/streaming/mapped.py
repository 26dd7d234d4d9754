"""Append each interval to a database separately, mapping only the columns that have values in that interval."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds, zeroifnull
from pyspark.sql.types import DataType, StructField

from driftline.functions.times import BATCH_START
from driftline.jobs.loader import Loader
from driftline.operators.flatten import project_columns
from driftline.plans.columns import select_column_sources_by_interval
from driftline.plans.names import bookkeeping, fold, is_bookkeeping, sql_name
from driftline.plans.sizing import create_local_dataframe
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.database import serialize_variants
from driftline.sinks.evolve import cast_to_schema
from driftline.sinks.table import Batch, find_missing_fields
from driftline.storage import split_by
from driftline.streaming.job import MicroBatch

_INTERVAL_COLUMN = bookkeeping("interval")
_LOG_SCHEMA = f"{BATCH_START} timestamp, column_name string, added boolean"


@dataclass(frozen=True)
class MappedAppends:
    """A step that runs one append per complete, non-empty interval, in chronological order.

    All intervals in a batch are flattened together. Before each append, the table schema is checked and any missing
    columns for that interval are added. The ``log`` table, created if missing, gets one row per interval and mapped
    column.
    """

    loader: Loader
    log: CatalogTable | None = None

    def __post_init__(self) -> None:
        if self.log:
            self.log.create(_LOG_SCHEMA)

    def __call__(self, batch: MicroBatch) -> None:
        loader, table = self.loader, self.loader.table
        messages = loader.unpack(batch.records).withColumn(
            _INTERVAL_COLUMN, zeroifnull(unix_seconds(BATCH_START))
        )
        if not (paths_by_interval := loader.discover(messages, col(_INTERVAL_COLUMN))):
            return
        plan = loader.plan(
            select_column_sources_by_interval(paths_by_interval, loader.layout)
        )
        flattened_df = project_columns(
            loader.with_bookkeeping(messages), plan, loader.layout.key
        )
        metadata_columns = [
            name
            for name in flattened_df.columns
            if is_bookkeeping(name) and name != _INTERVAL_COLUMN
        ]
        cast_df = cast_to_schema(
            flattened_df,
            table.schema(),
            loader.on_misfit,
            exact_kinds=loader.exact_kinds,
        )

        entries = []
        fields_by_name = {field.name: field for field in cast_df.schema}
        with split_by(serialize_variants(cast_df), _INTERVAL_COLUMN) as interval_dfs:
            for index, (interval, paths) in enumerate(
                sorted(paths_by_interval.items())
            ):
                mapped_columns = [
                    name
                    for name, sources in plan.items()
                    if any(
                        source.path in paths and source.applies_in(interval)
                        for source in sources
                    )
                ]
                fields = [
                    fields_by_name[name] for name in mapped_columns + metadata_columns
                ]
                added = self._append(
                    interval_dfs[interval],
                    fields,
                    Batch(batch.id.run, batch.id.number << 32 | index),
                )
                interval_start = datetime.datetime.fromtimestamp(interval, datetime.UTC)
                entries += [
                    (interval_start, name, name in added) for name in mapped_columns
                ]
        if self.log:
            self.log.append(
                create_local_dataframe(
                    self.log.spark, entries, DataType.fromDDL(_LOG_SCHEMA)
                ).coalesce(1),
                batch.id,
            )

    def _append(
        self, df: DataFrame, fields: list[StructField], batch: Batch
    ) -> list[str]:
        """Add any ``fields`` missing from the table, append only ``fields``, and return the added column names."""
        table = self.loader.table
        schema = table.schema()
        if missing_fields := find_missing_fields(fields, schema):
            schema = table.add_columns(missing_fields)
        target_names = {fold(name): name for name in schema.names}
        select_exprs = (
            f"{sql_name(field.name)} AS {sql_name(target_names[fold(field.name)])}"
            for field in fields
        )
        table.append(df.selectExpr(*select_exprs), batch)
        return [field.name for field in missing_fields]
