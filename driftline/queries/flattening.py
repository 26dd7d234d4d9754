"""Queries that flatten the staged batch (parsed but still nested) and convert its column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, variant_get

from driftline.operators.compare import as_strings
from driftline.operators.nested import flatten_nested
from driftline.plans.layout import Layout
from driftline.queries.dataset import STAGED_LAYOUT, DataSet
from driftline.queries.workspace import Workspace
from driftline.sinks.evolve import evolve_append
from driftline.sinks.table import build_string_schema


def flatten_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``context`` and leave the other attributes nested.

    Each input row with a key produces one output row, in which ``context.page.path`` becomes ``context_page_path``.
    """
    return flatten_nested(
        _read_staged_messages(spark, data_dir),
        Layout.parse("context", key=STAGED_LAYOUT.key),
    )


def flatten_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``context`` and ``properties`` without exploding arrays of structs.

    This is the standard layout for tracking messages. Types and values are unchanged, and rows are never
    duplicated.
    """
    return flatten_nested(_read_staged_messages(spark, data_dir), STAGED_LAYOUT)


def flatten_loose_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten using a loosely formatted attribute list in which only ``traits`` matches a nested attribute.

    Whitespace, duplicates and unknown names are ignored, and listed scalars are unchanged. Matching is
    case-sensitive, so ``context`` stays nested.
    """
    flattened_df = flatten_nested(
        _read_staged_messages(spark, data_dir),
        Layout.parse(" traits, type,zzz,Context,traits ,", key=STAGED_LAYOUT.key),
    )
    return flattened_df.selectExpr("messageid", "type", "* EXCEPT (messageid, type)")


def flatten_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten with a self-join on the key, so that k rows sharing a key fan out to k * k rows.

    Each row's unflattened columns are joined to the flattened columns of every row with the same key. This
    reproduces tables that were loaded that way; new tables should use :func:`flatten_two`.
    """
    return flatten_nested(
        _read_staged_messages(spark, data_dir), STAGED_LAYOUT, rejoin=True
    )


def cast_all_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every column of the flattened batch to string for comparison with a text file.

    Timestamps are formatted in UTC and nested values as JSON, so the output does not depend on session settings.
    """
    return as_strings(flatten_two(spark, data_dir))


def variant_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a number, a timestamp and two structs to variant columns, then read them back as typed values.

    Every value matches the staged row, showing that the round trip is lossless.
    """
    table = Workspace(spark).table("events").create(build_string_schema("MESSAGEID"))
    evolve_append(
        _read_staged_messages(spark, data_dir).select(
            "messageid", "accountid", "sentat", "context", "properties"
        ),
        table,
    )
    return table.read().select(
        col("MESSAGEID").alias("messageid"),
        variant_get("ACCOUNTID", "$", "bigint").alias("accountid"),
        variant_get("SENTAT", "$", "timestamp").alias("sentat"),
        variant_get("CONTEXT", "$.device.os.name", "string").alias("os_name"),
        variant_get("CONTEXT", "$.tags[0]", "string").alias("first_tag"),
        variant_get("PROPERTIES", "$.revenue", "double").alias("revenue"),
        variant_get("PROPERTIES", "$.gift", "boolean").alias("gift"),
        array_size(variant_get("PROPERTIES", "$.products", "array<variant>")).alias(
            "product_count"
        ),
        variant_get("PROPERTIES", "$.products[0].sku", "string").alias("first_sku"),
        col("CONTEXT").isNotNull().alias("has_context"),
    )


def _read_staged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataSet(spark, data_dir).table("staged_messages")
