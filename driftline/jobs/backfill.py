"""Backfill a table from archived traffic."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from driftline.errors import TableStateError
from driftline.jobs.loader import Loader
from driftline.operators.duplicates import first_per_key
from driftline.operators.stored import get_text_column
from driftline.sinks.table import Batch, build_string_schema
from driftline.sources.files import (
    ARCHIVE_DATE,
    list_archive_partitions,
    read_json_lines,
)
from driftline.storage import SharedPath, materialize


def backfill_by_day(
    archive: SharedPath, loader: Loader, run_name: str = "backfill"
) -> list[datetime.date]:
    """Load an archive one day at a time, each with its own schema, and return the days loaded.

    The table tracks which days it already contains, so an interrupted backfill resumes when rerun
    with the same ``run_name``. Each row's archive date is stored in a metadata column.
    """
    table = loader.table.create(build_string_schema(loader.layout.key_column))
    if not table.replay_safe:
        raise TableStateError(
            f"{table.name} is not replay-safe, so a backfill into it could not resume"
        )
    loaded_days = []
    for day, partition_dir in list_archive_partitions(archive).items():
        batch = Batch(run_name, int(day.strftime("%Y%m%d")), ordered=False)
        if not table.holds(batch):
            day_loader = replace(loader, labels={**loader.labels, ARCHIVE_DATE: day})
            day_loader.load_records(
                read_json_lines(archive.spark, partition_dir.uri), batch
            )
            loaded_days.append(day)
    return loaded_days


def insert_missing(
    messages_df: DataFrame, loader: Loader, order: Sequence[str]
) -> None:
    """For each key missing from the table, load the first message according to the ``order`` columns."""
    existing_df = loader.table.read()
    existing_keys_df = existing_df.select(
        get_text_column(existing_df, loader.layout.key_column).alias("message_key")
    ).distinct()
    # Both sides are deduplicated by key first, and the join reuses that partitioning.
    missing_df = first_per_key(messages_df.drop("text"), order).join(
        existing_keys_df, "message_key", "left_anti"
    )
    # Materialize the anti-join so that a retried task does not see the rows being inserted.
    loader.load_messages(materialize(missing_df))
