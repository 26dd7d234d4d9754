"""Helpers for serializing attribute paths, deriving column names and escaping them for SQL."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

Path = tuple[str, ...]

# Must start with a letter, or a Hive metastore cannot filter on partition columns with this prefix.
METADATA_PREFIX = "driftline_"
_CASE_COLLISION_MARKER = f"__{METADATA_PREFIX}twin_"


def to_pointer(path: Path) -> str:
    """Encode a path as a JSON Pointer (RFC 6901), which is unambiguous for any attribute names."""
    return "".join("/" + name.replace("~", "~0").replace("/", "~1") for name in path)


def from_pointer(pointer: str) -> Path:
    return tuple(
        name.replace("~1", "/").replace("~0", "~") for name in pointer.split("/")[1:]
    )


def flat_name(path: Path) -> str:
    """Return the flattened name of a path: ``("context", "geo.city")`` becomes ``context_geo_city``."""
    return "_".join(path).replace(".", "_")


def column_name(path: Path) -> str:
    """Return the column name for a path: its flattened name in upper case.

    Names with the reserved metadata prefix get a leading underscore, so that producers
    cannot overwrite the loader's metadata columns.
    """
    name = flat_name(path).upper()
    return "_" + name if is_bookkeeping(name) else name


def fold(name: str) -> str:
    """Case-fold a name so that it compares as it would in a case-insensitive catalog."""
    return "".join(char.lower()[0] for char in name.upper())


def assign_field_names(member_names: Iterable[str]) -> dict[str, str]:
    """Map JSON member names to struct field names in sorted order, suffixing later case-insensitive duplicates."""
    name_counts: Counter[str] = Counter()
    field_names = {}
    for name in sorted(member_names):
        name_counts[fold(name)] += 1
        keep_original = (
            name_counts[fold(name)] == 1 and _CASE_COLLISION_MARKER not in name
        )
        field_names[name] = (
            name
            if keep_original
            else f"{name}{_CASE_COLLISION_MARKER}{name_counts[fold(name)]}"
        )
    return field_names


def to_member_name(field_name: str) -> str:
    """Recover the JSON member name by stripping any suffix added by :func:`assign_field_names`."""
    return re.sub(rf"{_CASE_COLLISION_MARKER}\d+\Z", "", field_name)


def bookkeeping(name: str) -> str:
    """Return the prefixed name of a loader metadata column, such as one that records a row's origin."""
    return METADATA_PREFIX + name


def is_bookkeeping(name: str) -> bool:
    return fold(name).startswith(METADATA_PREFIX)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, including dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Format text as a SQL string literal. ``$`` is also escaped to prevent Spark's ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_name(name: str) -> str:
    """Format a column name as a SQL identifier. Safe for any name, including untrusted ones from producers."""
    return f"IDENTIFIER({sql_string(quoted(name))})" if "${" in name else quoted(name)
