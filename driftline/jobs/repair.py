"""Remove duplicate rows caused by repeated appends and rejoins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    regexp_replace,
    struct,
)

from driftline.operators.copies import COPIES, group_rows, expand_copies
from driftline.operators.stored import get_data_fields
from driftline.plans.names import bookkeeping, fold, quoted
from driftline.plans.sizing import broadcast_if_small
from driftline.sinks.catalog import CatalogTable
from driftline.sinks.table import find_missing_fields
from driftline.storage import materialize

REMOVED = bookkeeping("removed")

_ROW = bookkeeping("row")
# Archive table column holding a row's source directory. Every rewrite moves a partition to a new directory.
_FOLDER = bookkeeping("removed_from")


def remove_duplicates(
    table: CatalogTable, archive_table: CatalogTable, stamp: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except metadata columns and ``stamp``, keeping the row with the earliest ``stamp``.

    Duplicates are appended to ``archive_table`` before they are removed from ``table``, which stays
    readable throughout. An interrupted repair can be rerun safely without archiving any row twice.

    Returns:
        The deduplicated rows, each with its number of removed duplicates in :data:`REMOVED`.
    """
    partitions = table.closed_partitions()
    source_df = table.read(partitions)
    df = source_df.withColumn(
        _FOLDER,
        regexp_replace(
            source_df.metadataColumn("_metadata")["file_path"], "/[^/]*$", ""
        ),
    )
    columns = [quoted(name) for name in df.columns]
    dedup_cols = [
        field.name
        for field in get_data_fields(df.schema)
        if stamp is None or fold(field.name) != fold(stamp)
    ]
    other_cols = [quoted(name) for name in df.columns if name not in dedup_cols]

    sort_keys = [isnull(quoted(stamp)), col(quoted(stamp)).alias(_ROW)] if stamp else []
    earliest_row = min_by(struct(*other_cols), struct(*sort_keys, *other_cols))
    grouped_df = group_rows(
        df, dedup_cols, earliest_row.alias(_ROW), (count("*") - 1).alias(REMOVED)
    )
    deduped_df = materialize(
        grouped_df.select("*", f"{_ROW}.*").select(*columns, REMOVED)
    )

    archive_table.create(df.schema, replay_safe=False)
    archive_table.add_columns(find_missing_fields(df.schema, archive_table.schema()))
    source_dirs_df = broadcast_if_small(materialize(df.select(_FOLDER).distinct()))
    archived_df = archive_table.read().join(source_dirs_df, _FOLDER, "left_semi")
    # Subtract retained and already archived rows. Summing signed counts avoids a skewed join on row contents.
    excluded_df = deduped_df.select(*columns).union(archived_df.select(*columns))
    signed_counts_df = df.withColumn(COPIES, lit(1)).union(
        excluded_df.withColumn(COPIES, lit(-1))
    )
    duplicates_df = group_rows(
        signed_counts_df, df.columns, F.sum(COPIES).alias(COPIES)
    ).filter(col(COPIES) > 0)
    archive_table.append(expand_copies(materialize(duplicates_df)))
    table.replace(partitions, deduped_df.drop(REMOVED, _FOLDER))
    return deduped_df.drop(_FOLDER)
