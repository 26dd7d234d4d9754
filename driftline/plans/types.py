"""Type widening rules that resolve the JSON values at a path to a single type."""

from __future__ import annotations

import enum

from driftline.plans.names import Path


class TypeFlags(enum.IntFlag):
    """The JSON types observed at a path, stored as bit flags so they can be aggregated with ``bit_or``."""

    OBJECT = enum.auto()
    ARRAY = enum.auto()
    BOOLEAN = enum.auto()
    INTEGER = enum.auto()
    BIG_INTEGER = enum.auto()
    FRACTION = enum.auto()
    STRING = enum.auto()
    EMPTY_STRING = enum.auto()
    # An object listed in the layout's ``keep_whole``, so its members are not traversed.
    MAP = enum.auto()


PathTypes = dict[Path, TypeFlags]

# Maps each target type to the JSON types it can hold, narrowest first. A string column holds anything.
# Producers send "" for missing values, so empty strings do not widen a type.
WIDENING_RULES = {
    "struct": TypeFlags.OBJECT,
    "map": TypeFlags.OBJECT | TypeFlags.MAP,
    "array": TypeFlags.ARRAY,
    "boolean": TypeFlags.BOOLEAN,
    "bigint": TypeFlags.INTEGER,
    "decimal": TypeFlags.INTEGER | TypeFlags.BIG_INTEGER,
    "double": TypeFlags.INTEGER | TypeFlags.BIG_INTEGER | TypeFlags.FRACTION,
}


def widen_type(flags: TypeFlags) -> str | None:
    """Return the narrowest type covering ``flags``, or ``None`` if nothing other than empty strings was observed."""
    effective_flags = flags & ~TypeFlags.EMPTY_STRING
    if not effective_flags:
        return None
    return next(
        (
            name
            for name, allowed_flags in WIDENING_RULES.items()
            if effective_flags in allowed_flags
        ),
        "string",
    )
