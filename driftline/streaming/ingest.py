"""The main ingest job, which loads JSON streams into a table and evolves its schema as the data drifts."""

from __future__ import annotations

from concurrent.futures import Future
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from driftline.errors import TableStateError
from driftline.jobs.compaction import FILE_BYTES, compact
from driftline.jobs.loader import Loader
from driftline.jobs.versions import current_rows, compact_versions
from driftline.operators.messages import (
    decode_records,
    nullify_accepted_text,
    nullify_parsed_text,
    parse_records,
)
from driftline.plans.sizing import repartition_batch
from driftline.settings import IngestSettings
from driftline.sinks.catalog import CatalogTable, Partition
from driftline.sinks.column_map import ColumnMap
from driftline.sinks.database import DatabaseTable
from driftline.sinks.quarantine import TypeMismatchTable, Quarantine
from driftline.sinks.table import Batch, build_string_schema
from driftline.sources.streams import ORIGIN_SCHEMA
from driftline.streaming.clock import IntervalBuffer
from driftline.streaming.fan_out import FanOut
from driftline.streaming.job import MicroBatch, Step, StreamJob
from driftline.streaming.journal import ArrivalJournal, RedeliveryFilter, RejoinMessages
from driftline.streaming.ledger import Ledger
from driftline.streaming.mapped import MappedAppends
from driftline.streaming.monitor import LagMonitor
from driftline.streaming.preview import log_preview
from driftline.streaming.registry import SchemaRegistry
from driftline.streaming.strict import StrictAppend
from driftline.streaming.upsert import UpsertMessages
from driftline.threads import run_in_background

# Suffixes appended to the target table name for each mode's internal tables.
_DELIVERIES, _PARTNERS, _ROUTES = _COMPANIONS = "deliveries", "partners", "routes"


@dataclass(frozen=True)
class AppendMessages:
    """A step that loads one row per message."""

    loader: Loader

    def __call__(self, batch: MicroBatch) -> None:
        self.loader.load_messages(self.loader.unpack(batch.records), batch.id)


class IngestJob(StreamJob):
    """A :class:`StreamJob` whose steps are built from its settings. Creates the target :attr:`table` if missing."""

    settings: IngestSettings

    def __init__(self, spark: SparkSession, settings: IngestSettings) -> None:
        super().__init__(spark, settings, [], self._parse)
        self.loader = create_loader(spark, settings)
        self.table = self.loader.table
        # With exact_kinds, the key type is also inferred, so table creation is deferred until the first message.
        if not (
            self.loader.infers_types
            and settings.exact_kinds
            and settings.mode == "append"
        ):
            if self.has_progress and not self.table.exists():
                raise TableStateError(
                    f"{settings.app_name} has saved progress, but its table {settings.table} is gone"
                )
            self.table.create(build_string_schema(settings.layout.key_column))

        journal = ArrivalJournal(self._companion(_DELIVERIES))
        self._redeliveries = (
            RedeliveryFilter(journal) if settings.drop_redeliveries else None
        )
        self._load = self._load_step()
        self._merged: set[tuple[str, Partition]] = set()
        self._merging: Future | None = None
        self.steps += [self._load, *self._side_steps()]

    def read(self) -> DataFrame:
        """Read the target table, excluding rows superseded by an upsert."""
        is_upsert = self.settings.mode == "upsert"
        return (
            current_rows(self.table, self.settings.layout.key_column)
            if is_upsert
            else self.table.read()
        )

    def routed_tables(self) -> dict[str | None, CatalogTable]:
        """Return the table for each route in fan-out mode, or an empty dict in other modes."""
        return self._load.tables() if isinstance(self._load, FanOut) else {}

    def catalog_tables(self) -> list[CatalogTable]:
        """Return the application's existing Spark catalog tables: targets, side outputs and journals."""
        targets = self.routed_tables().values() or [self.table]
        tables = [
            *targets,
            *map(self._table, self.settings.side_tables),
            *map(self._companion, _COMPANIONS),
        ]
        return [
            table
            for table in tables
            if isinstance(table, CatalogTable) and table.exists()
        ]

    def merge_batches(self, file_bytes: int = FILE_BYTES) -> None:
        """Roll over to new partitions, compact small files in the closed ones, and drop rows superseded by upserts.

        This runs automatically every ``merge_every`` batches. Appends can continue during compaction, and each
        partition is swapped atomically, so readers see every row exactly once.
        """
        self._await_merge()
        self._merge(self._close_partitions(), file_bytes)

    def _close_partitions(self) -> list[tuple[CatalogTable, list[Partition]]]:
        tables = (
            table
            for table in self.catalog_tables()
            if table.replay_safe and self.has_progress
        )
        return [(table, table.closed_partitions(self.run_id)) for table in tables]

    def _merge(
        self,
        closed: list[tuple[CatalogTable, list[Partition]]],
        file_bytes: int = FILE_BYTES,
    ) -> None:
        if self.settings.mode == "upsert":
            compact_versions(self.table, self.settings.layout.key_column)
        for table, partitions in closed:
            if pending := [
                partition
                for partition in partitions
                if (table.name, partition) not in self._merged
            ]:
                compact(table, file_bytes, pending)
                self._merged.update((table.name, partition) for partition in pending)

    def _merge_when_due(self, batch: MicroBatch) -> None:
        if (batch.id.number + 1) % self.settings.merge_every == 0:
            self._await_merge()
            closed = self._close_partitions()
            self._merging = run_in_background(lambda: self._merge(closed))

    def _await_merge(self) -> None:
        future, self._merging = self._merging, None
        if future:
            future.result()

    def _cached(self, prepared_df: DataFrame) -> AbstractContextManager[DataFrame]:
        # The upsert step reads the records only once and caches the latest messages itself.
        is_read_once = isinstance(self._load, UpsertMessages) and self.steps == [
            self._load,
            self._merge_when_due,
        ]
        return (
            nullcontext(prepared_df) if is_read_once else super()._cached(prepared_df)
        )

    def _finish(self) -> None:
        if isinstance(self._load, IntervalBuffer):
            self._load.finish(self.run_id)
        self._await_merge()

    def _parse(self, records: DataFrame, batch: Batch) -> DataFrame:
        settings = self.settings
        infers_types = self.loader.infers_types
        filtered_df = (
            self._redeliveries.first_deliveries(records, batch)
            if self._redeliveries
            else records
        )
        records = repartition_batch(filtered_df, records)
        audit_table = settings.quarantine_table or settings.ledger_table
        if settings.mode == "strict":
            return (
                parse_records(records)
                if audit_table or settings.registry_table
                else decode_records(records)
            )
        parsed_df = parse_records(records, for_typing=infers_types)
        if settings.preview or infers_types:
            return parsed_df
        if settings.quarantine_table:
            needs_all_text = (
                settings.on_misfit == "quarantine" or "text" in settings.lineage
            )
            return (
                parsed_df
                if needs_all_text
                else nullify_accepted_text(parsed_df, settings.layout.key)
            )
        if settings.ledger_table:
            return (
                parsed_df
                if "text" in settings.lineage
                else nullify_parsed_text(parsed_df)
            )
        return parsed_df.drop("text")

    def _load_step(self) -> Step:
        settings, loader = self.settings, self.loader
        match settings.mode:
            case "upsert":
                return UpsertMessages(loader)
            case "rejoin":
                return RejoinMessages(
                    loader,
                    ArrivalJournal(self._companion(_PARTNERS)),
                    settings.interval_seconds,
                )
            case "fan_out":
                return FanOut(
                    loader, settings.route_by, self._companion(_ROUTES), self._table
                )
            case "mapped":
                log_table = (
                    self._table(settings.append_log_table)
                    if settings.append_log_table
                    else None
                )
                return self._by_the_clock(MappedAppends(loader, log_table))
            case "strict":
                failure_table = (
                    self._table(settings.failure_table)
                    if settings.failure_table
                    else None
                )
                return self._by_the_clock(StrictAppend(loader, failure_table))
        if loader.infers_types or settings.layout.mixed_paths == "whole":
            return self._by_the_clock(AppendMessages(replace(loader, by_interval=True)))
        return AppendMessages(loader)

    def _by_the_clock(self, step: Step) -> Step:
        settings = self.settings
        return IntervalBuffer(
            step,
            self._progress / "intervals",
            settings.interval_seconds,
            settings.lateness_seconds,
        )

    def _side_steps(self) -> list[Step]:
        settings = self.settings
        quarantine = self.loader.quarantine
        key = settings.layout.key
        interval = settings.interval_seconds
        steps: list[Step] = []
        if quarantine:
            quarantine.create(ORIGIN_SCHEMA)
            # Only records that still have their raw text can contain rejected messages.
            steps.append(
                lambda batch: quarantine.keep_rejects(
                    batch.records.filter("text IS NOT NULL"), key, batch.id
                )
            )
        if settings.ledger_table:
            steps.append(Ledger(self._table(settings.ledger_table), key, interval))
        if settings.registry_table:
            steps.append(SchemaRegistry(self._table(settings.registry_table)))
        if self._redeliveries:
            steps.append(self._redeliveries.remember)
        if settings.preview:
            steps.append(log_preview)
        steps.append(self._merge_when_due)
        if settings.monitor_table:
            monitor = LagMonitor(
                self._table(settings.monitor_table), settings.sources, interval
            )
            self.progress_listeners.append(monitor.note_progress)
            steps.append(monitor)
        return steps

    def _companion(self, suffix: str) -> CatalogTable:
        return self._table(f"{self.settings.table}_{suffix}")

    def _table(self, name: str) -> CatalogTable:
        return get_application_table(self.spark, self.settings, name)


def create_loader(spark: SparkSession, settings: IngestSettings) -> Loader:
    """Create an application's loader. Backfills and redrives also use it so that all rows are built consistently."""

    def get_table(name: str) -> CatalogTable:
        return get_application_table(spark, settings, name)

    return Loader(
        (
            DatabaseTable(spark, settings.database, settings.table)
            if settings.database
            else get_table(settings.table)
        ),
        settings.layout,
        declared=settings.declared,
        new_columns=settings.new_columns,
        exact_kinds=settings.exact_kinds,
        on_misfit=settings.on_misfit,
        quarantine=(
            Quarantine(get_table(settings.quarantine_table))
            if settings.quarantine_table
            else None
        ),
        misfit_cells=(
            TypeMismatchTable(get_table(settings.misfit_table))
            if settings.misfit_table
            else None
        ),
        column_map=(
            ColumnMap(get_table(settings.column_map_table))
            if settings.column_map_table
            else None
        ),
        lineage=settings.lineage,
        labels=settings.labels,
    )


def get_application_table(
    spark: SparkSession, settings: IngestSettings, name: str
) -> CatalogTable:
    """Return a handle to a catalog table. New tables are stored under the application's ``table_dir``, if set."""
    return CatalogTable(
        spark,
        name,
        f"{settings.table_dir.rstrip('/')}/{name}" if settings.table_dir else None,
    )
