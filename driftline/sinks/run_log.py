"""Tracks a run's progress in a table with a single marker. State is encoded in its name and updated by renaming."""

from __future__ import annotations

import enum
from dataclasses import dataclass
from urllib.parse import quote, unquote

from driftline.storage import SharedPath

_MAX_LIST_ATTEMPTS = 5


class Phase(enum.IntEnum):
    # The last batch is committed, but some of its files may still be in the staging directory.
    ADDING = enum.auto()
    # The next batch is appended to the same partition.
    OPEN = enum.auto()
    # The next batch starts a new partition, so this one is safe to rewrite.
    CLOSED = enum.auto()


@dataclass(frozen=True, order=True)
class RunMarker:
    """State of a run's latest partition, which contains batches ``first`` through ``last``."""

    last: int
    phase: Phase
    first: int
    staging: str

    @property
    def name(self) -> str:
        return f"{self.phase.name}_{self.first}_{self.last}_{self.staging}"

    @classmethod
    def parse(cls, name: str) -> RunMarker:
        phase, first_batch, last_batch, staging = name.split("_", 3)
        return cls(int(last_batch), Phase[phase], int(first_batch), staging)


@dataclass(frozen=True)
class RunLog:
    """Reads and updates one run's marker under the log directory shared by all runs of a table."""

    logs: SharedPath
    run: str

    @classmethod
    def all_in(cls, log_dir: SharedPath) -> list[RunLog]:
        return (
            [
                cls(log_dir, unquote(run_dir.name.replace("+", "%")))
                for run_dir in log_dir.folders()
            ]
            if log_dir.exists()
            else []
        )

    @property
    def safe_name(self) -> str:
        """The run ID encoded as a directory name. Avoids percent signs because parts of Spark URL-decode them."""
        return quote(self.run, safe="").replace("%", "+")

    def mark(self) -> RunMarker | None:
        run_dir = self.logs / self.safe_name
        # Retry because a directory listing can miss a marker during a concurrent rename.
        for _ in range(_MAX_LIST_ATTEMPTS if run_dir.exists() else 0):
            if markers := run_dir.folders():
                return max(RunMarker.parse(marker.name) for marker in markers)
        return None

    def advance(self, old_marker: RunMarker | None, new_marker: RunMarker) -> bool:
        """Replace the marker. Return False if another writer has replaced it since it was read."""
        run_dir = self.logs / self.safe_name
        if old_marker is None:
            (run_dir / new_marker.name).make_folder()
            return True
        return (run_dir / old_marker.name).move_unless_gone(run_dir / new_marker.name)
