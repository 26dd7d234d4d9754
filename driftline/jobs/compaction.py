"""Small-file compaction. The table stays readable throughout, and no files are deleted."""

from __future__ import annotations

import datetime
from collections.abc import Collection
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    now,
    pmod,
    to_json,
    xxhash64,
)
from pyspark.sql.types import DataType

from driftline.errors import TableStateError
from driftline.plans.names import bookkeeping, quoted
from driftline.plans.sizing import broadcast_if_small, create_local_dataframe
from driftline.session import UNSORTED_WRITE_SETTINGS, session_defaults
from driftline.sinks.catalog import CatalogTable, Partition
from driftline.storage import materialize

FILE_BYTES = 128 << 20
# Shuffled rows are several times larger than on disk, so file sizing also accounts for row count.
FILE_ROWS = 1 << 20

_PARTITION, _FILES, _FILE, _FIRST_TASK = map(
    bookkeeping, ("partition", "files", "file", "first_task")
)


def file_statistics(
    table: CatalogTable, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Return the ``files``, ``bytes`` and ``table_rows`` totals for each non-empty ``partition``."""
    table_df = table.read(partitions)
    file_metadata = table_df.metadataColumn("_metadata")
    grouped_by_file = table_df.groupBy(
        *map(quoted, table.partition_columns),
        file_metadata["file_path"],
        file_metadata["file_size"].alias(_FILE),
    )
    return (
        grouped_by_file.count()
        .groupBy(table.partition_of_row())
        .agg(
            F.count("*").alias("files"),
            F.sum(_FILE).alias("bytes"),
            F.sum("count").alias("table_rows"),
        )
    )


def compact(
    table: CatalogTable,
    file_bytes: int = FILE_BYTES,
    partitions: Collection[Partition] | None = None,
) -> DataFrame:
    """Rewrite each partition that has too many files for its size into files of about ``file_bytes``.

    Each output file is written by its own task, which streams rows instead of buffering them all. Files that
    would exceed :data:`FILE_ROWS` rows are made smaller, down to a quarter of ``file_bytes``.

    The new files replace the old ones only if the row counts match for every partition.

    Args:
        partitions: Closed partitions to consider. Defaults to all closed partitions.

    Returns:
        The :func:`file_statistics` from before compaction.
    """
    stats_df = materialize(
        file_statistics(
            table, table.closed_partitions() if partitions is None else partitions
        )
    )
    files_by_size = col("bytes") / file_bytes
    files_by_rows = least(ceil(col("table_rows") / FILE_ROWS), floor(4 * files_by_size))
    plan_df = stats_df.withColumns(
        {
            _PARTITION: to_json("partition"),
            _FILES: greatest(ceil(files_by_size), files_by_rows),
        }
    )
    fragmented = {
        tuple(row["partition"]): row
        for row in plan_df.filter(col(_FILES) < col("files")).collect()
    }
    if not fragmented:
        return stats_df

    def verify_row_counts(written_df: DataFrame) -> None:
        actual_counts = written_df.groupBy(table.partition_of_row()).count().collect()
        expected_counts = {
            partition: row["table_rows"] for partition, row in fragmented.items()
        }
        if {
            tuple(partition): count for partition, count in actual_counts
        } != expected_counts:
            raise TableStateError(
                f"Compaction changed the row counts of {table.name}; the old files stay in use"
            )

    # Assign rows to output files by hashing their source file path and row index. This distributes
    # even identical rows evenly and is deterministic across task retries.
    source_df = table.read(fragmented)
    file_metadata = source_df.metadataColumn("_metadata")
    position_hash = xxhash64(file_metadata["file_path"], file_metadata["row_index"])
    hashed_df = source_df.withColumns(
        {_PARTITION: to_json(table.partition_of_row()), _FILE: position_hash}
    )

    # Assign task ids explicitly, since hash partitioning would give some tasks several files and others none.
    *task_offsets, num_tasks = accumulate(
        (row[_FILES] for row in fragmented.values()), initial=0
    )
    task_ranges = [
        (row[_PARTITION], row[_FILES], offset)
        for row, offset in zip(fragmented.values(), task_offsets)
    ]
    schema = DataType.fromDDL(f"{_PARTITION} string, {_FILES} int, {_FIRST_TASK} int")
    task_ranges_df = broadcast_if_small(
        create_local_dataframe(table.spark, task_ranges, schema)
    )
    task_id = col(_FIRST_TASK) + pmod(_FILE, col(_FILES)).cast("int")
    repartitioned_df = hashed_df.join(task_ranges_df, _PARTITION).repartitionById(
        num_tasks, task_id
    )
    with session_defaults(table.spark, UNSORTED_WRITE_SETTINGS):
        table.replace(
            fragmented,
            repartitioned_df.select(*map(quoted, source_df.columns)),
            verify_row_counts,
        )
    return stats_df


def find_orphan_files(table: CatalogTable, older_than: datetime.timedelta) -> DataFrame:
    """Return the ``path`` and ``bytes`` of files in a table's directories that contain none of its live rows.

    Rewrites and failed writes leave orphan files alongside live files of the same age, so age alone
    cannot determine what to expire. ``older_than`` must exceed the duration of the longest write,
    because files from in-progress writes are not yet part of the table.
    """
    table.finish_appends()
    all_files_df = table.spark.read.load(
        table.folders(), format="binaryFile", recursiveFileLookup=True
    )
    old_files_df = all_files_df.filter(
        col("modificationTime") <= now() - lit(older_than)
    )
    table_df = table.read()
    live_files_df = table_df.select(
        table_df.metadataColumn("_metadata")["file_path"].alias("uri")
    ).distinct()
    candidates_df = old_files_df.select(
        "path", col("length").alias("bytes"), col("_metadata.file_path").alias("uri")
    )
    return candidates_df.join(live_files_df, "uri", "left_anti").drop("uri")
