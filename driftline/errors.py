"""Exceptions raised by driftline."""


class DriftlineError(Exception):
    """Base class for all driftline errors."""


class SettingsError(DriftlineError, ValueError):
    """A setting is missing or invalid. ``code`` identifies the check that failed."""

    def __init__(self, code: str, message: str) -> None:
        super().__init__(message)
        self.code = code


class MissingKeyError(DriftlineError):
    """A batch has no column that can be used as the message key."""


class NameCollisionError(DriftlineError):
    """Different attribute paths map to the same table column."""


class DottedNameError(DriftlineError):
    """In strict mode, the name of an attribute to be flattened contains a dot or backtick."""


class TooLargeError(DriftlineError):
    """Data that must stay small, such as a settings table, exceeded its size limit."""


class TableStateError(DriftlineError):
    """A table is not in the state a job requires, or a write failed verification."""
