"""Queries that reconcile the loaded table with its export and archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.operators.compare import (
    as_strings,
    differing_cells,
    differing_rows,
    golden_check,
    missing_rows,
    reconcile_keys,
)
from driftline.operators.flatten import flatten_messages
from driftline.operators.messages import read_messages
from driftline.operators.stored import get_text_columns
from driftline.plans.layout import Layout
from driftline.plans.sizing import repartition_if_small
from driftline.queries.dataset import EXPORT_COLUMNS, DataSet
from driftline.queries.workspace import Workspace
from driftline.sources.files import parse_csv_lines, read_csv_export, read_json_lines


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export from CSV files with headers, treating every column as a string.

    Nothing is trimmed or converted, so comparisons see exactly what was exported. Empty and missing
    fields are null.
    """
    return read_csv_export(
        spark, Workspace(spark).export(DataSet(spark, data_dir)).uri, EXPORT_COLUMNS
    )


def replay_golden_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for regressions by replaying the archive through the streaming transform and comparing with the export.

    Returns one row with the row counts of both sides and the number of distinct replayed rows that are
    ``unmatched``. Rows found only in the export do not fail the check; :func:`frame_diff` compares
    in both directions.
    """
    dataset = DataSet(spark, data_dir)
    workspace = Workspace(spark)
    messages_df = read_messages(
        repartition_if_small(read_json_lines(spark, workspace.archive(dataset).uri))
    )
    actual_df = flatten_messages(messages_df, Layout.parse("context"))
    expected_df = read_csv_export(spark, workspace.export(dataset).uri, EXPORT_COLUMNS)
    return golden_check(
        actual_df.select(*get_text_columns(actual_df, *EXPORT_COLUMNS)), expected_df
    )


def except_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows of the loaded table that are missing from the export.

    Only the exported columns are compared, as strings and with null-safe equality.
    """
    return missing_rows(*_read_table_and_export(spark, data_dir))


def frame_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose counts differ between the loaded table (left) and the export (right).

    Unlike a set difference, this detects both missing and duplicated rows. ``side`` identifies the side
    with more copies.
    """
    return differing_rows(*_read_table_and_export(spark, data_dir))


def keyed_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between the loaded table (left) and the export (right), matched by message key.

    Keys with multiple distinct rows on either side are excluded because the match would be
    ambiguous.
    """
    return differing_cells(*_read_table_and_export(spark, data_dir), key="messageid")


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose row counts differ between the loaded table and the archive.

    The ``status`` is ``missing`` for a key that was never loaded, ``unsourced`` for one that was
    never archived, and otherwise ``short`` or ``inflated``.
    """
    dataset = DataSet(spark, data_dir)
    archived_keys_df = read_messages(
        repartition_if_small(dataset.archive())
    ).selectExpr("message_key AS messageid")
    return reconcile_keys(
        archived_keys_df, dataset.table("loaded_messages").select("messageid")
    )


def _read_table_and_export(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = DataSet(spark, data_dir)
    loaded_df = as_strings(dataset.table("loaded_messages").select(*EXPORT_COLUMNS))
    return loaded_df, parse_csv_lines(dataset.export_lines(), EXPORT_COLUMNS)
