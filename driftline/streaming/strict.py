"""Strict mode: enforce one schema per arrival-time interval and fail on data that does not conform.

This mode is row-for-row compatible with tables written by loaders built on Spark's JSON reader and a
self-join. Values are widened to one type per interval, a malformed record adds a ``_CORRUPT_RECORD``
column, and k messages with the same key produce k² rows. Prefer the other modes for new tables.
"""

from __future__ import annotations

import datetime
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds, zeroifnull
from pyspark.sql.types import DataType, StructType

from driftline.errors import DottedNameError, DriftlineError
from driftline.functions.times import BATCH_START
from driftline.jobs.loader import Loader
from driftline.operators.duplicates import project_rejoined
from driftline.operators.nested import iter_leaf_paths, resolve_nested_columns
from driftline.plans.layout import Layout
from driftline.plans.names import Path, sql_name, to_pointer
from driftline.plans.sizing import create_local_dataframe
from driftline.plans.types import PathTypes, TypeFlags
from driftline.sinks.catalog import CatalogTable
from driftline.sources.streams import union_all
from driftline.storage import materialize, split_by
from driftline.streaming.job import MicroBatch
from driftline.threads import run_in_parallel

_FAILURES_SCHEMA = f"{BATCH_START} timestamp, error string, detail string"


class _TypedInterval(NamedTuple):
    """An interval's messages, with values widened to its inferred schema, and its column paths."""

    messages: DataFrame
    paths: list[Path]


class _FailedInterval(NamedTuple):
    start: datetime.datetime
    error: DriftlineError


@dataclass(frozen=True)
class StrictAppend:
    """A streaming step that loads whole intervals in strict mode, with parallel schema inference and a single append.

    The first failed interval stops the job after the preceding intervals are loaded. If a ``failures`` table is set,
    failed intervals are recorded there and skipped instead. That table is created if missing.
    """

    loader: Loader
    failures: CatalogTable | None = None

    def __post_init__(self) -> None:
        if self.failures:
            self.failures.create(_FAILURES_SCHEMA)

    def __call__(self, batch: MicroBatch) -> None:
        spark = self.loader.table.spark
        layout = self.loader.layout
        raw_df = batch.records.select(
            zeroifnull(unix_seconds(BATCH_START)).alias("start"), "text"
        )
        with split_by(raw_df, "start") as intervals:
            results = run_in_parallel(
                spark,
                lambda start: _read_interval(start, intervals[start], layout),
                intervals,
            )
            candidates = (
                results
                if self.failures
                else takewhile(
                    lambda result: isinstance(result, _TypedInterval), results
                )
            )
            if typed_intervals := [
                result for result in candidates if isinstance(result, _TypedInterval)
            ]:
                messages = union_all(
                    interval.messages for interval in typed_intervals
                ).hint("rebalance")
                path_types = _to_path_types(
                    path for interval in typed_intervals for path in interval.paths
                )
                projection = partial(
                    project_rejoined, layout=layout, within=[BATCH_START]
                )
                self.loader.load_messages(
                    materialize(messages),
                    batch.id,
                    paths=path_types,
                    project=projection,
                )

        if failed_intervals := [
            result for result in results if isinstance(result, _FailedInterval)
        ]:
            if not self.failures:
                raise failed_intervals[0].error
            rows = [
                (start, type(error).__name__, str(error))
                for start, error in failed_intervals
            ]
            self.failures.append(
                create_local_dataframe(
                    spark, rows, DataType.fromDDL(_FAILURES_SCHEMA)
                ).coalesce(1),
                batch.id,
            )


def read_with_inferred_schema(records: DataFrame) -> DataFrame:
    """Parse the ``text`` column with Spark's JSON reader, inferring the schema from all records."""
    spark = records.sparkSession
    # PySpark's reader only accepts text as an RDD, which would serialize every record through Python.
    as_dataset = getattr(records.select("text").dropna()._jdf, "as")
    json_dataset = as_dataset(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(spark._jsparkSession.read().json(json_dataset), spark)


def resolve_strict_columns(schema: StructType, layout: Layout) -> dict[str, Path]:
    """Map column names to paths in a nested schema. Raises on dotted names, name collisions or a missing key."""
    paths = iter_leaf_paths(field for field in schema if field.name in layout.flatten)
    dotted_paths = [
        to_pointer(path)
        for path in paths
        if any("." in name or "`" in name for name in path)
    ]
    if dotted_paths:
        raise DottedNameError(
            f"Names with a dot or backtick cannot be flattened strictly: {', '.join(dotted_paths)}"
        )
    return resolve_nested_columns(schema, layout)


def _read_interval(
    start: int, raw_df: DataFrame, layout: Layout
) -> _TypedInterval | _FailedInterval:
    nested_df = read_with_inferred_schema(raw_df)
    try:
        columns = resolve_strict_columns(nested_df.schema, layout)
    except DriftlineError as error:
        return _FailedInterval(
            datetime.datetime.fromtimestamp(start, datetime.UTC), error
        )
    messages = nested_df.selectExpr(
        f"timestamp_seconds({start}) AS {BATCH_START}",
        f"CAST({sql_name(layout.key)} AS string) AS message_key",
        "to_variant_object(struct(*)) AS message",
    )
    return _TypedInterval(
        messages.filter("message_key IS NOT NULL"), list(columns.values())
    )


def _to_path_types(paths: Iterable[Path]) -> PathTypes:
    """Build type flags that give every path a column, even if it contains only nulls."""
    path_types: PathTypes = defaultdict(lambda: TypeFlags(0))
    for path in set(paths):
        path_types[path] |= ~TypeFlags.OBJECT
        for depth in range(1, len(path)):
            path_types[path[:depth]] |= TypeFlags.OBJECT
    return dict(path_types)
