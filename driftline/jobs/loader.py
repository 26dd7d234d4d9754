"""Load a single batch: discover its schema, flatten it, evolve the table schema and append."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StringType, StructType, VariantType

from driftline.errors import SettingsError
from driftline.functions.fitting import cast_variant
from driftline.functions.times import BATCH_START
from driftline.functions.variants import as_text
from driftline.operators.declared import declared_plan, with_declared_types
from driftline.operators.discovery import discover_paths_by
from driftline.operators.flatten import project_columns
from driftline.operators.inference import InferredTypes
from driftline.operators.messages import parse_records, explode_messages
from driftline.plans.columns import (
    ColumnPlan,
    ColumnSource,
    select_column_sources_by_interval,
    plan_columns,
)
from driftline.plans.layout import Layout, validate_choice
from driftline.plans.names import bookkeeping, fold, quoted
from driftline.plans.sizing import cached_if_small, repartition_if_small
from driftline.plans.types import PathTypes, TypeFlags
from driftline.sinks.column_map import ColumnMap
from driftline.sinks.evolve import (
    TYPE_MISMATCH_POLICIES,
    NEW_COLUMN_TYPES,
    ORIGIN_COLUMN,
    evolve_append,
)
from driftline.sinks.quarantine import TypeMismatchTable, Quarantine
from driftline.sinks.table import Batch, Table, get_current_schema

# With type inference, lists each row's columns that held an empty string their type cannot represent.
EMPTIED = bookkeeping("emptied")

# Projects messages to rows, given the column plan and the key. See :func:`~driftline.operators.flatten.project_columns`.
Project = Callable[[DataFrame, ColumnPlan, str | None], DataFrame]


@dataclass(frozen=True)
class Loader:
    """Loads batches of messages into a table, one row per message. The first batch creates the table if needed.

    Each batch takes two passes, one for schema discovery and one for the write, and needs no join or sort.

    Attributes:
        declared: A nested DDL schema whose leaf fields define the only columns to load and their
            types. Skips the discovery pass and overrides the layout's flatten list.
        new_columns: Add missing columns as ``"variant"`` or with ``"inferred"`` types. With the latter, an empty
            string in a column of another type becomes null and is recorded in :data:`EMPTIED`.
        exact_kinds: Require an exact JSON type match: ``"3"``, 3.0 and ``""`` are type mismatches in a bigint column.
        on_misfit: How to handle a type mismatch: ``"fail"`` the load, write ``"null"``, write null and save the
            value to ``misfit_cells`` (``"aside"``), or ``"quarantine"`` the whole message.
        quarantine: Also receives malformed records and objects without a key, which are otherwise skipped.
        column_map: Maps paths with colliding names to separate columns instead of a shared one.
        by_interval: Group messages by ``batch_start`` and derive the same columns and types as if each interval
            were loaded separately, in chronological order. Still takes two passes and one append.
        lineage: Input columns such as ``seq_num`` or ``position`` to retain as metadata columns, if present.
        labels: Constants to store in metadata columns on every row.
    """

    table: Table
    layout: Layout = Layout()
    declared: str | None = None
    new_columns: str = "variant"
    exact_kinds: bool = False
    on_misfit: str = "fail"
    quarantine: Quarantine | None = None
    misfit_cells: TypeMismatchTable | None = None
    column_map: ColumnMap | None = None
    by_interval: bool = False
    lineage: Sequence[str] = ()
    labels: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        check_policies(
            self.new_columns, self.on_misfit, self.quarantine, self.misfit_cells
        )

    @property
    def infers_types(self) -> bool:
        return self.new_columns == "inferred"

    def load_records(self, records: DataFrame, batch: Batch | None = None) -> list[str]:
        """Load records that have a ``payload`` or ``text`` column and return the names of the added columns."""
        parsed_df = parse_records(
            repartition_if_small(records), for_typing=self.infers_types
        )
        if not (self.quarantine or self.misfit_cells or self.infers_types):
            passthrough_cols = (*self.lineage, BATCH_START)
            parsed_df = parsed_df.select(
                "objects",
                *(name for name in parsed_df.columns if name in passthrough_cols),
            )
        with cached_if_small(parsed_df, records):
            if self.quarantine is not None:
                self.quarantine.keep_rejects(parsed_df, self.layout.key, batch)
            return self.load_messages(self.unpack(parsed_df), batch)

    def unpack(self, parsed_df: DataFrame) -> DataFrame:
        """Explode records parsed for this loader into one row per message."""
        return explode_messages(
            parsed_df, self.layout.key, for_typing=self.infers_types
        )

    def discover(self, messages: DataFrame, group: Column) -> dict[Hashable, PathTypes]:
        """Discover the paths in each group of messages, so that the groups can be loaded separately."""
        return discover_paths_by(
            messages, group, self.layout, with_types=self.infers_types
        )

    def plan(self, sources: Sequence[ColumnSource]) -> ColumnPlan:
        return (
            self.column_map.assign(sources)
            if self.column_map
            else plan_columns(sources, self.layout)
        )

    def load_messages(
        self,
        messages: DataFrame,
        batch: Batch | None = None,
        *,
        paths: PathTypes | None = None,
        project: Project = project_columns,
    ) -> list[str]:
        """Load messages and return the names of the added columns.

        The input is scanned twice unless ``paths`` is provided. Nothing is written if it is empty.
        """
        table_schema = get_current_schema(self.table)
        enriched_df = self.with_bookkeeping(messages)
        new_types = {}
        if self.declared:
            if messages.isEmpty():
                return []
            declared_schema = DataType.fromDDL(self.declared)
            df = with_declared_types(
                project(enriched_df, declared_plan(declared_schema), None),
                declared_schema,
            )
        else:
            paths_by_interval = (
                self.discover(messages, self._interval) if paths is None else {0: paths}
            )
            if not (
                sources := select_column_sources_by_interval(
                    paths_by_interval, self.layout
                )
            ):
                return []
            plan = self.plan(sources)
            if self.infers_types:
                new_types = self._new_types(
                    messages, paths_by_interval, plan, table_schema
                )
                df = self._typed_rows(
                    enriched_df,
                    paths_by_interval,
                    plan,
                    table_schema,
                    new_types,
                    project,
                )
            else:
                df = project(enriched_df, plan, self.layout.key)
        return evolve_append(
            df,
            self.table,
            batch,
            new_columns="inferred" if self.declared else self.new_columns,
            new_types=new_types,
            exact_kinds=self.exact_kinds,
            on_misfit={"quarantine": self.quarantine, "aside": self.misfit_cells}.get(
                self.on_misfit, self.on_misfit
            ),
            known=table_schema,
        )

    def with_bookkeeping(self, messages: DataFrame) -> DataFrame:
        metadata_cols = {
            bookkeeping(name): col(name)
            for name in self.lineage
            if name in messages.columns
        }
        metadata_cols |= {
            bookkeeping(name): lit(value) for name, value in self.labels.items()
        }
        if self.on_misfit not in TYPE_MISMATCH_POLICIES:
            metadata_cols[ORIGIN_COLUMN] = struct(
                *(quoted(name) for name in messages.columns if name != "message")
            )
        return messages.withColumns(metadata_cols) if metadata_cols else messages

    @property
    def _interval(self) -> Column:
        return zeroifnull(unix_seconds(BATCH_START)) if self.by_interval else lit(0)

    def _new_types(
        self,
        messages: DataFrame,
        paths_by_interval: Mapping[int, PathTypes],
        plan: ColumnPlan,
        table_schema: StructType,
    ) -> dict[str, DataType]:
        """Infer the type of each new column from the earliest interval that contains one of its source paths."""
        existing_cols = set(map(fold, table_schema.names))
        intervals = sorted(paths_by_interval)

        @cache
        def infer_interval_types(interval: int) -> InferredTypes:
            return InferredTypes(
                messages.filter(self._interval == interval),
                paths_by_interval[interval],
                not self.exact_kinds,
            )

        def infer_column_type(sources: Sequence[ColumnSource]) -> DataType:
            for interval in intervals:
                if paths := [
                    src.path
                    for src in sources
                    if src.path in paths_by_interval[interval]
                    and src.applies_in(interval)
                ]:
                    return infer_interval_types(interval).common_type(paths)
            return StringType()

        return {
            name: infer_column_type(sources)
            for name, sources in plan.items()
            if fold(name) not in existing_cols
        }

    def _typed_rows(
        self,
        messages: DataFrame,
        paths_by_interval: Mapping[int, PathTypes],
        plan: ColumnPlan,
        table_schema: StructType,
        new_types: Mapping[str, DataType],
        project: Project,
    ) -> DataFrame:
        """Project messages to rows with inferred types. Columns that may still have type mismatches remain variants."""
        types = {fold(column.name): column.dataType for column in table_schema}
        types |= {fold(name): data_type for name, data_type in new_types.items()}
        non_string_cols = [
            name
            for name in plan
            if not isinstance(types[fold(name)], (StringType, VariantType))
        ]
        if self.exact_kinds:
            return project(
                messages,
                plan,
                None if self.layout.key_column in non_string_cols else self.layout.key,
            )

        df = project(messages, plan, self.layout.key)
        empty_string_paths = {
            path
            for paths in paths_by_interval.values()
            for path, flags in paths.items()
            if TypeFlags.EMPTY_STRING in flags
        }
        if empty_string_cols := [
            name
            for name in non_string_cols
            if any(src.path in empty_string_paths for src in plan[name])
        ]:
            is_empty = {
                name: as_text(col(quoted(name))) == "" for name in empty_string_cols
            }
            nullified_names = array_compact(
                array(*(when(is_empty[name], name) for name in empty_string_cols))
            )
            nullified_cols = {
                name: when(~is_empty[name], col(quoted(name)))
                for name in empty_string_cols
            }
            df = df.withColumns({EMPTIED: nullified_names, **nullified_cols})
        if len(paths_by_interval) > 1:
            return df
        return df.withColumns(
            {
                name: cast_variant(col(quoted(name)), data_type)
                for name, data_type in new_types.items()
            }
        )


def check_policies(
    new_columns: str, on_misfit: str, quarantine: object, misfit_cells: object
) -> None:
    """Validate :class:`Loader` settings, raising on unknown values or incompatible combinations."""
    validate_choice("new_columns", new_columns, NEW_COLUMN_TYPES)
    validate_choice(
        "on_misfit", on_misfit, (*TYPE_MISMATCH_POLICIES, "aside", "quarantine")
    )
    if on_misfit == "quarantine" and not quarantine:
        raise SettingsError(
            "no_quarantine", "Misfits cannot be quarantined without a quarantine table"
        )
    if on_misfit == "aside" and not misfit_cells:
        raise SettingsError(
            "no_misfit_table", "Misfits cannot be kept aside without a misfit table"
        )
