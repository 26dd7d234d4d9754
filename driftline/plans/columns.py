"""Map the attribute paths observed in a batch to table columns."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from driftline.errors import NameCollisionError
from driftline.plans.layout import Layout
from driftline.plans.names import Path, column_name, fold, to_pointer
from driftline.plans.types import TypeFlags


@dataclass(frozen=True)
class ColumnSource:
    """A source path that populates a column.

    ``skips_objects`` is set if the path also holds objects that are flattened into separate columns. ``intervals`` is
    set if the path populates the column only in certain intervals, each identified by its start time in seconds.
    """

    path: Path
    skips_objects: bool = False
    intervals: frozenset[int] | None = None

    def applies_in(self, interval: int) -> bool:
        return self.intervals is None or interval in self.intervals

    @property
    def pointer(self) -> str:
        return to_pointer(self.path)


# Maps each column name to its sources. If a message has values for several sources, the first is stored.
ColumnPlan = dict[str, list[ColumnSource]]


def select_column_sources(
    path_types: Mapping[Path, TypeFlags], layout: Layout
) -> list[ColumnSource]:
    """Return a source for each path that needs a column under the layout, sorted by JSON Pointer."""
    candidates = {
        path: flags
        for path, flags in path_types.items()
        if (
            flags & ~TypeFlags.OBJECT
            if path[0] in layout.flatten
            else flags and len(path) == 1
        )
    }
    if layout.mixed_paths == "whole":
        sources = [
            ColumnSource(path)
            for path in candidates
            if not has_ancestor_in(path, candidates)
        ]
    else:
        sources = [
            ColumnSource(
                path,
                skips_objects=path[0] in layout.flatten and TypeFlags.OBJECT in flags,
            )
            for path, flags in candidates.items()
        ]
    return sorted(sources, key=lambda source: source.pointer)


def select_column_sources_by_interval(
    paths_by_interval: Mapping[int, Mapping[Path, TypeFlags]], layout: Layout
) -> list[ColumnSource]:
    """Apply :func:`select_column_sources` to each interval and merge the results into one list."""
    sources_by_path: dict[Path, dict[int, ColumnSource]] = defaultdict(dict)
    for interval, paths in paths_by_interval.items():
        for source in select_column_sources(paths, layout):
            sources_by_path[source.path][interval] = source

    def merge_sources(path: Path, sources: dict[int, ColumnSource]) -> ColumnSource:
        always_selected = len(sources) == sum(
            path in paths for paths in paths_by_interval.values()
        )
        return ColumnSource(
            path,
            any(source.skips_objects for source in sources.values()),
            None if always_selected else frozenset(sources),
        )

    return sorted(
        itertools.starmap(merge_sources, sources_by_path.items()),
        key=lambda source: source.pointer,
    )


def has_ancestor_in(path: Path, candidates: Mapping[Path, object] | set[Path]) -> bool:
    return any(path[:depth] in candidates for depth in range(1, len(path)))


def plan_columns(sources: Sequence[ColumnSource], layout: Layout) -> ColumnPlan:
    """Build the column plan for a batch's sources, with the key column first."""
    if layout.on_collision == "fail":
        check_column_collisions(
            (column_name(source.path), source.path) for source in sources
        )
    return plan_shared_columns(sources, layout.key)


def check_column_collisions(columns: Iterable[tuple[str, Path]]) -> None:
    """Raise ``NameCollisionError`` if multiple paths map to the same column name, ignoring case."""
    pointers_by_name = defaultdict(list)
    for name, path in columns:
        pointers_by_name[fold(name)].append(to_pointer(path))
    collisions = [
        f"{name.upper()} <- {', '.join(pointers)}"
        for name, pointers in pointers_by_name.items()
        if len(pointers) > 1
    ]
    if collisions:
        raise NameCollisionError(
            "Several paths give the same column: " + "; ".join(collisions)
        )


def plan_shared_columns(
    sources: Iterable[ColumnSource], key: str | None = None
) -> ColumnPlan:
    """Map paths with colliding names to a shared column. The key, if given, is always its column's first source."""
    key_sources = [] if key is None else [ColumnSource((key,))]
    sources_by_name: dict[str, list[ColumnSource]] = defaultdict(list)
    for source in dict.fromkeys([*key_sources, *sources]):
        sources_by_name[fold(column_name(source.path))].append(source)
    return {column_name(group[0].path): group for group in sources_by_name.values()}


def plan_suffixed_columns(
    sources: Iterable[ColumnSource], existing_columns: Mapping[str, str]
) -> ColumnPlan:
    """Assign each path a unique column, appending ``__2``, ``__3``, ... on name collisions.

    ``existing_columns`` maps pointers from earlier batches to their column names, which never change.
    A suffixed name is skipped if it matches another path's base column name.
    """
    sources = list(sources)
    base_names = {fold(column_name(source.path)) for source in sources}
    used_names = {fold(name) for name in existing_columns.values()}

    def find_available_name(base_name: str) -> str:
        if fold(base_name) not in used_names:
            return base_name
        candidates = (f"{base_name}__{suffix}" for suffix in itertools.count(2))
        return next(
            name
            for name in candidates
            if fold(name) not in used_names and fold(name) not in base_names
        )

    plan: ColumnPlan = {}
    for source in sources:
        name = (
            existing_columns[source.pointer]
            if source.pointer in existing_columns
            else find_available_name(column_name(source.path))
        )
        used_names.add(fold(name))
        plan[name] = [source]
    return plan
