"""Streaming application settings, validated before startup."""

from __future__ import annotations

import json
import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from driftline.errors import SettingsError
from driftline.functions.times import DEFAULT_INTERVAL_SECONDS
from driftline.jobs.loader import check_policies
from driftline.plans.layout import Layout, validate_choice, split_names
from driftline.sinks.database import Database
from driftline.sinks.evolve import TYPE_MISMATCH_POLICIES
from driftline.sources.streams import StreamSource

MODES = ("append", "upsert", "fan_out", "mapped", "rejoin", "strict")
LINEAGE_FIELDS = (
    "stream_name",
    "seq_num",
    "sub_seq_num",
    "partition_key",
    "arrived_at",
    "position",
    "batch_start",
)


@dataclass(frozen=True, kw_only=True)
class StreamSettings:
    """Sources, trigger interval and checkpoint location of a streaming application.

    Attributes:
        app_name: Identifies the application. Restarting with the same name resumes from its checkpoint.
        sources: The streams to union into a single input.
        interval_seconds: The micro-batch trigger interval.
        start_at: Whether the first run skips the backlog (``"latest"``) or reads it (``"earliest"``).
        progress_dir: A shared, durable checkpoint directory; under ``spark.checkpoint.dir`` by default.
        spark: Settings such as ``spark.master`` for the session started by the CLI.
    """

    app_name: str
    sources: Sequence[StreamSource]
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS
    start_at: str = "latest"
    progress_dir: str | None = None
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.sources or len({source.name for source in self.sources}) < len(
            self.sources
        ):
            raise SettingsError(
                "bad_stream",
                "An application needs one or more streams with different names",
            )
        if not isinstance(self.interval_seconds, int) or self.interval_seconds <= 0:
            raise _bad_interval_error(self.interval_seconds)
        validate_choice("start_at", self.start_at, ("latest", "earliest"))


@dataclass(frozen=True, kw_only=True)
class IngestSettings(StreamSettings):
    """Settings for an application that ingests streams into a table.

    Attributes:
        table: The target table, created with only the key column if it does not exist.
        database: The SQL database that contains the target table; Spark's catalog if unset.
        table_dir: The directory for catalog tables that the job creates; the warehouse directory if unset.
        layout: Which attributes are flattened.
        mode: ``"append"`` writes one row per message. ``"upsert"`` keeps the latest message per key.
            ``"fan_out"`` writes one table per string value of the ``route_by`` attribute. ``"mapped"`` appends each
            interval to a database separately, using only the columns it populates. ``"rejoin"`` joins messages
            by key within each interval, and ``"strict"`` does the same with one fixed schema per interval; both
            exist for backward compatibility with tables that were loaded that way.
        drop_redeliveries: Deduplicate records that the stream delivers more than once.
        lateness_seconds: When loading complete intervals, how far a record may lag behind the latest one read and
            still be included in its interval. Each interval is delayed by this amount.
        merge_every: The number of batches after which the job starts new partitions and compacts the old ones.
        declared, new_columns, exact_kinds, on_misfit, lineage, labels: See :class:`~driftline.jobs.loader.Loader`.
        misfit_table: Stores values rescued after a type mismatch.
        append_log_table: In mapped mode, logs the columns that each append referenced and added.
        failure_table: In strict mode, records failed intervals so that they do not stop the job.
        quarantine_table: Stores records that cannot be loaded.
        column_map_table: Persists the mapping that assigns a separate column to each colliding path.
        ledger_table: Stores the counts of loaded and skipped records per interval.
        registry_table: Tracks every observed path and JSON type.
        monitor_table: Stores the size, duration and backlog of each batch.
        preview: Log the first records of each batch.
    """

    table: str
    database: Database | None = None
    table_dir: str | None = None
    layout: Layout = Layout()
    mode: str = "append"
    route_by: str = "type"
    drop_redeliveries: bool = False
    lateness_seconds: int = 0
    merge_every: int = 720
    declared: str | None = None
    new_columns: str = "variant"
    exact_kinds: bool = False
    on_misfit: str = "fail"
    lineage: Sequence[str] = ()
    labels: Mapping[str, object] = field(default_factory=dict)
    quarantine_table: str | None = None
    misfit_table: str | None = None
    failure_table: str | None = None
    append_log_table: str | None = None
    column_map_table: str | None = None
    ledger_table: str | None = None
    registry_table: str | None = None
    monitor_table: str | None = None
    preview: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_choice("mode", self.mode, MODES)
        check_policies(
            self.new_columns, self.on_misfit, self.quarantine_table, self.misfit_table
        )
        if not self.table:
            raise SettingsError("no_table", "An application needs a target table")
        if not isinstance(self.merge_every, int) or self.merge_every <= 0:
            raise SettingsError(
                "bad_merge_every",
                f"merge_every must be a number of batches, not {self.merge_every!r}",
            )
        if not isinstance(self.lateness_seconds, int) or self.lateness_seconds < 0:
            raise SettingsError(
                "bad_lateness",
                f"lateness_seconds must be 0 or more, not {self.lateness_seconds!r}",
            )
        if conflict := self._mode_conflict():
            raise SettingsError("bad_mode", f"The mode {self.mode} {conflict}")
        for name in self.lineage:
            validate_choice("lineage", name, LINEAGE_FIELDS)

    @property
    def side_tables(self) -> list[str]:
        """The tables that batches are appended to in addition to the target."""
        error_tables = self.quarantine_table, self.misfit_table, self.failure_table
        audit_tables = (
            self.append_log_table,
            self.ledger_table,
            self.registry_table,
            self.monitor_table,
        )
        return [name for name in (*error_tables, *audit_tables) if name]

    def _mode_conflict(self) -> str | None:
        is_typed = self.declared or self.new_columns == "inferred"
        match self.mode:
            case "upsert" | "fan_out" if self.database:
                return "needs a catalog table"
            case "upsert" if self.on_misfit == "quarantine":
                return (
                    "cannot quarantine misfits, as their keys would keep outdated rows"
                )
            case "fan_out" if self.column_map_table:
                return "cannot share one column map between its tables"
            case "mapped" if not self.database:
                return "needs a database"
            case "mapped" if self.on_misfit not in TYPE_MISMATCH_POLICIES:
                return "can only fail on a misfit or store null for it"
            case "mapped" | "strict" if is_typed:
                return "adds only variant columns"
            case "strict" if (
                self.layout.keep_whole or self.layout.mixed_paths == "whole"
            ):
                return "leaves it to each interval's schema what stays whole"
        return None

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> IngestSettings:
        """Build settings from a configuration mapping.

        Layout options are top-level keys, and ``flatten`` accepts a list or a comma-separated
        string. ``$NAME`` in options and properties is expanded from the environment,
        which keeps passwords out of the file.
        """
        kwargs = dict(config)
        layout_kwargs = {
            option.name: kwargs.pop(option.name)
            for option in fields(Layout)
            if option.name in kwargs
        }
        for option in {"flatten", "drop", "keep_whole"} & set(layout_kwargs):
            layout_kwargs[option] = _parse_names(
                layout_kwargs[option], as_typed=kwargs.get("mode") == "strict"
            )
        if "interval_seconds" in kwargs:
            kwargs["interval_seconds"] = parse_interval(str(kwargs["interval_seconds"]))
        try:
            kwargs["sources"] = [
                StreamSource(**_expand_env_vars(source, "options"))
                for source in kwargs.get("sources", ())
            ]
            if "database" in kwargs:
                kwargs["database"] = Database(
                    **_expand_env_vars(kwargs["database"], "properties", "bulk_options")
                )
            return cls(layout=Layout(**layout_kwargs), **kwargs)
        except TypeError as error:
            raise SettingsError(
                "bad_settings", f"A setting is missing or unknown: {error}"
            ) from error

    @classmethod
    def from_file(cls, path: str | Path) -> IngestSettings:
        """Read settings from a file, parsed as JSON if the extension is ``.json`` and as TOML otherwise."""
        path = Path(path)
        parse = json.loads if path.suffix == ".json" else tomllib.loads
        try:
            config = parse(path.read_text(encoding="utf-8"))
        except (OSError, ValueError) as error:
            raise SettingsError("bad_file", f"Cannot read {path}: {error}") from error
        return cls.from_mapping(config)


def parse_interval(text: str | None) -> int:
    """Parse an interval in seconds, which must contain only digits and be greater than zero."""
    if not re.fullmatch(r"0*[1-9][0-9]*", text or ""):
        raise _bad_interval_error(text)
    return int(text)


def _bad_interval_error(value: object) -> SettingsError:
    return SettingsError(
        "bad_interval", f"The interval must be whole seconds above zero, not {value!r}"
    )


def _parse_names(names: str | Sequence[str], as_typed: bool) -> tuple[str, ...]:
    if not isinstance(names, str):
        return tuple(names)
    return tuple(names.split(",")) if as_typed else split_names(names)


def _expand_env_vars(section: Mapping[str, Any], *groups: str) -> dict[str, Any]:
    """Return a copy of a config section with environment variables expanded in the given option groups."""
    return dict(section) | {
        group: {
            name: os.path.expandvars(str(value))
            for name, value in section[group].items()
        }
        for group in groups
        if group in section
    }
