"""Queries that profile the streams and assess their impact on target table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftline.operators.drift import (
    colliding_paths,
    column_cardinalities,
    diff_against_tables,
    drift_by_batch,
)
from driftline.operators.messages import read_objects
from driftline.operators.paths import (
    profile_attribute_widths,
    infer_merged_schema,
    find_kind_conflicts,
    explode_leaf_values,
    detect_type_changes,
)
from driftline.queries.dataset import (
    APP,
    PARTNER,
    STREAMS,
    TRACKING_LAYOUT,
    WEB,
    DataSet,
)

_SAMPLE_FRACTION = 0.1
_SAMPLE_SEED = 1


def json_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema for all app records, widening types where messages conflict.

    Returns the ``data_type`` and the number of objects with a value (``filled``) for each ``path``,
    written as a JSON Pointer. Use it to declare a schema or to design a typed table.
    """
    return infer_merged_schema(DataSet(spark, data_dir).objects(APP, for_typing=True))


def schema_infer_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema by parsing only a random 10% sample of the web records. Rare attributes may be missed.

    A faster alternative for streams that are too large for :func:`json_infer_types`.
    """
    sample = (
        DataSet(spark, data_dir)
        .records(WEB)
        .sample(fraction=_SAMPLE_FRACTION, seed=_SAMPLE_SEED)
    )
    return infer_merged_schema(read_objects(sample, for_typing=True)).drop("filled")


def batch_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which an attribute of the app stream changed type.

    ``old_type`` comes from the last interval with a value for that attribute. Type changes break
    typed columns, and their timing helps identify the release that caused them.
    """
    return detect_type_changes(DataSet(spark, data_dir).objects(APP, for_typing=True))


def type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes with conflicting JSON types within or across streams.

    Run this before loading several streams into one table. Values are counted per type. A path that is
    only sometimes an object is flagged ``blocks_flatten``, as it cannot flatten to consistent columns.
    """
    return find_kind_conflicts(
        DataSet(spark, data_dir).objects(*STREAMS, for_typing=True)
    )


def flatten_all_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the app and partner messages into one row per leaf value.

    This long format needs no schema, so it suits attributes too numerous or deeply nested for a
    wide table. Each row has the value's path, its JSON type, and its text, number or array length.
    """
    messages = DataSet(spark, data_dir).messages(APP, PARTNER, for_typing=True)
    leaves = explode_leaf_values(messages, ["stream_name", "message_key"])
    return leaves.withColumnRenamed("message_key", "messageid")


def flatten_width_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flattened column count and density for each stream and top-level attribute.

    Attributes with few ``leaf_paths`` and a ``density`` near 1 belong on the flatten list. The
    others would produce many sparse columns.
    """
    return profile_attribute_widths(
        DataSet(spark, data_dir).messages(*STREAMS), ["stream_name"]
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partner attributes that map to the same column name.

    ``cause`` is ``case`` if the names differ only in case, or ``flatten`` if they collide once flattened.
    ``clashes`` counts the messages that contain several of them and would therefore lose a value.
    """
    return colliding_paths(DataSet(spark, data_dir).messages(PARTNER), TRACKING_LAYOUT)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the web stream by interval.

    From its first value onward, a column is ``new``, ``present`` or ``absent`` in every non-empty
    interval, with the ``share`` of messages that populated it and the JSON types seen (``kinds``).
    """
    return drift_by_batch(
        DataSet(spark, data_dir).messages(WEB, for_typing=True), TRACKING_LAYOUT
    )


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each web stream column, to distinguish identifiers from categorical columns.

    Only strings, numbers and booleans are counted. ``filled`` is exact, and ``distinct_values`` is
    usually accurate to within a few percent.
    """
    return column_cardinalities(
        DataSet(spark, data_dir).messages(WEB, for_typing=True), TRACKING_LAYOUT
    )


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns each application on a known stream would match, add, or leave unpopulated.

    This is a read-only dry run. Added columns can never be dropped, so run it before changing a
    flatten list.
    """
    dataset = DataSet(spark, data_dir)
    applications = dataset.table("job_settings").filter(
        col("stream_name").isin(*STREAMS)
    )
    return diff_against_tables(
        dataset.messages(*STREAMS), applications, dataset.table("target_columns")
    )
