"""Configuration for mapping a message to a table row."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from driftline.errors import SettingsError
from driftline.plans.names import Path, column_name, from_pointer


@dataclass(frozen=True)
class Layout:
    """Rules for which message attributes are flattened, left nested or dropped.

    Attributes:
        flatten: Top-level attributes to flatten into one column per leaf, at any depth. Names are
            case-sensitive, and unmatched names are ignored. All other attributes stay nested.
        key: The top-level attribute that identifies a message. Objects without it are not messages.
        drop: Top-level attributes that are never loaded.
        mixed_paths: How to handle a path that is an object in some messages of a batch and
            another type in others. ``"split"`` flattens each message by its own structure, so the
            table does not depend on batch boundaries. ``"whole"`` keeps the path in one
            column for that batch, as a single schema per batch would.
        on_collision: Whether paths that map to the same column name, such as ``userId`` and
            ``userid``, ``"share"`` that column or ``"fail"`` the batch before anything is written.
        keep_whole: Objects within the flattened attributes to keep nested in one column, such as
            objects with dynamic keys. Each is a dotted path or a JSON Pointer.
    """

    flatten: tuple[str, ...] = ()
    key: str = "messageId"
    drop: tuple[str, ...] = ("_metadata",)
    mixed_paths: str = "split"
    on_collision: str = "share"
    keep_whole: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.key in self.flatten:
            raise SettingsError(
                "key_flattened",
                f"The key {self.key!r} cannot be in the list of attributes to flatten",
            )
        validate_choice("mixed_paths", self.mixed_paths, ("split", "whole"))
        validate_choice("on_collision", self.on_collision, ("share", "fail"))

    @property
    def key_column(self) -> str:
        """The table column that holds the key."""
        return column_name((self.key,))

    @property
    def whole_paths(self) -> frozenset[Path]:
        return frozenset(
            from_pointer(path) if path[:1] == "/" else tuple(path.split("."))
            for path in self.keep_whole
        )

    @classmethod
    def parse(cls, flatten: str | None, **options) -> Layout:
        """Build a layout from a hand-typed list such as ``"context, properties"``."""
        return cls(flatten=split_names(flatten), **options)

    @classmethod
    def as_typed(cls, flatten: str, **options) -> Layout:
        """Like :meth:`parse`, but without trimming, as in strict mode: ``" properties"`` matches nothing."""
        return cls(flatten=tuple(flatten.split(",")), **options)


def split_names(text: str | None) -> tuple[str, ...]:
    """Split a comma-separated list into distinct, trimmed, non-empty names."""
    names = (name.strip() for name in (text or "").split(","))
    return tuple(dict.fromkeys(name for name in names if name))


def validate_choice(setting: str, value: object, choices: Collection[str]) -> None:
    if value not in choices:
        raise SettingsError(
            f"bad_{setting}",
            f"{setting} must be one of {', '.join(choices)}, not {value!r}",
        )
