"""Maintenance queries: repairs and migrations on a copy of the loaded table, and analysis of its variant columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    hour,
    spark_partition_id,
    when,
    zeroifnull,
)

from driftline.functions.times import to_utc_ntz, utc_date
from driftline.functions.variants import as_json_number, as_text, type_name, value_at
from driftline.jobs.compaction import compact
from driftline.jobs.reflatten import reflatten
from driftline.jobs.repair import REMOVED, remove_duplicates
from driftline.jobs.retype import rescued_column_name, retype_columns
from driftline.operators.stored import (
    explode_array_items,
    count_non_null_columns,
    count_json_kinds,
    get_lineage_columns,
    get_text_columns,
)
from driftline.plans.names import bookkeeping
from driftline.queries.dataset import JSON_TEXT_COLUMNS, WEB, DataSet
from driftline.queries.workspace import Workspace
from driftline.sinks.table import BATCH_COLUMN
from driftline.streaming.ingest import IngestJob

_DAY_COLUMN = bookkeeping("day")
_TARGET_TYPES = {
    "context_locale": "string",
    "properties_revenue": "double",
    "properties_gift": "boolean",
}


def table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by repeated appends and rejoins, and report the number removed per retained row.

    Rows are duplicates if they differ only in ``loaded_at``; the earliest is retained. Removed rows are
    saved to a side table.
    """
    workspace = Workspace(spark)
    table = workspace.table("events").create_from(
        _read_loaded_messages(spark, data_dir)
    )
    deduplicated_df = remove_duplicates(
        table, workspace.table("removed"), stamp="loaded_at"
    )
    return deduplicated_df.select(
        "messageid",
        "sentat",
        "context_page_path",
        "loaded_at",
        col(REMOVED).alias("removed"),
    )


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loaded table as small files to simulate hourly appends, compact it, and return daily statistics.

    Counts are computed on the compacted table and reported with the file counts before and after compaction.
    """
    loaded_df = _read_loaded_messages(spark, data_dir)
    # Use one task per input split and hour of day, so that a busy hour is still written in parallel.
    num_splits = max(1, loaded_df.rdd.getNumPartitions())
    task_id = spark_partition_id() * 24 + zeroifnull(hour(to_utc_ntz("loaded_at")))
    hourly_df = loaded_df.withColumns(
        {_DAY_COLUMN: utc_date("loaded_at"), "task": task_id}
    ).repartitionById(num_splits * 24, "task")
    table = (
        Workspace(spark)
        .table("events")
        .create_from(hourly_df.drop("task"), [_DAY_COLUMN])
    )

    before_df = compact(table).select("partition", col("files").alias("files_before"))
    compacted_df = table.read()
    after_df = compacted_df.groupBy(
        table.partition_of_row(), col(_DAY_COLUMN).alias("load_date")
    ).agg(
        F.count("*").alias("table_rows"),
        count_distinct("messageid").alias("message_ids"),
        F.sum(count_non_null_columns(compacted_df)).alias("filled"),
        count_distinct(compacted_df.metadataColumn("_metadata")["file_name"]).alias(
            "files_after"
        ),
    )
    return after_df.join(before_df, "partition").select(
        "load_date",
        "table_rows",
        "message_ids",
        "filled",
        "files_before",
        "files_after",
    )


def table_merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the web stream in three batches, compacting after every two, and return per-partition statistics.

    Batches share a partition until the job closes it and compacts its small files, without stopping the stream.
    """
    workspace = Workspace(spark)
    table = workspace.target()
    replay = workspace.replay(WEB, DataSet(spark, data_dir).table(WEB), slices=3)
    with IngestJob(
        spark, workspace.ingest_settings(table.name, replay.source, merge_every=2)
    ).unpaced() as query:
        replay.feed(query)
    df = table.read()
    return df.groupBy(col(BATCH_COLUMN).alias("first_batch")).agg(
        F.count("*").alias("table_rows"),
        count_distinct("MESSAGEID").alias("message_ids"),
        count_distinct(df.metadataColumn("_metadata")["file_name"]).alias("files"),
    )


def retype_variant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the locale, revenue and gift columns to primitive types, and return each row's typed and rescued values.

    A value that does not match its new type becomes null, and its original text is saved in a rescued column.
    """
    table = (
        Workspace(spark)
        .table("events")
        .create_from(_read_loaded_messages(spark, data_dir))
    )
    retype_columns(table, _TARGET_TYPES)
    rescued_columns = (
        col(rescued_column_name(name)).alias(f"{name.partition('_')[2]}_misfit")
        for name in _TARGET_TYPES
    )
    return table.read().select(
        "messageid", "loaded_at", *_TARGET_TYPES, *rescued_columns
    )


def reflatten_loaded_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the loaded rows to a layout that flattens ``traits``, and return the source and flattened columns.

    Objects are flattened into ``TRAITS_`` columns and replaced with null; any other value stays in
    ``traits``. ``moved`` is the number of leaf values migrated in each row.
    """
    table = (
        Workspace(spark)
        .table("events")
        .create_from(_read_loaded_messages(spark, data_dir))
    )
    reflatten(table, "traits")
    df = table.read()
    return df.select(
        *get_text_columns(df, "messageid", "traits"),
        *get_text_columns(
            df, "traits_plan", "traits_seats", "traits_address", "traits_address_city"
        ),
        *get_lineage_columns(df, moved="int"),
    )


def variant_kind_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON types in each variant column to identify columns that could use a concrete type.

    A column is ``uniform`` if all of its non-null values are valid JSON of the same type.
    """
    return count_json_kinds(_read_loaded_messages(spark, data_dir), JSON_TEXT_COLUMNS)


def variant_array_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count, message count and amount per product from the unflattened product arrays.

    A message that was loaded multiple times is counted once. Items without a string ``sku`` are grouped
    into one row.
    """
    sku, count, price = (
        value_at(col("item"), (name,)) for name in ("sku", "count", "price")
    )
    items_df = explode_array_items(
        _read_loaded_messages(spark, data_dir), "messageid", "properties_products"
    )
    return items_df.groupBy(
        when(type_name(sku) == "STRING", as_text(sku)).alias("sku")
    ).agg(
        F.count("*").alias("n_items"),
        count_distinct("messageid").alias("message_ids"),
        F.sum(as_json_number(count) * as_json_number(price)).alias("amount"),
    )


def _read_loaded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataSet(spark, data_dir).table("loaded_messages")
