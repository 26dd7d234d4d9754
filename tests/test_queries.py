"""Tests for every query against its brute-force and SQL references, on edge-case data and recorded traffic."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, from_json, lit
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType

from driftline.operators.drift import column_cardinalities
from driftline.queries import (
    all_queries,
    flattening,
    ingestion,
    monitoring,
    profiling,
    records,
    upkeep,
)
from driftline.queries.dataset import TRACKING_LAYOUT
from driftline.queries.sql import list_sql_queries, statement
from tests.support import build, expected, plain
from tests.support.compare import assert_same_rows, get_query_plan, collect_rows
from tests.support.duck import run_sql
from tests.support.expected import STREAMS, WEB
from tests.support.plain import InMemoryDataset, group_by_key

QUERIES = all_queries()
EXACT_MATCH_QUERIES = [
    name for name in QUERIES if hasattr(expected, name) or name in list_sql_queries()
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield a future per selected query. They run concurrently, as one query leaves most cores idle on small data."""
    selected_queries = {
        test.callspec.params.get("query")
        for test in request.session.items
        if hasattr(test, "callspec")
    }

    def run_query(name: str) -> tuple[DataFrame, pa.Table]:
        df = QUERIES[name](spark, str(data_dir))
        return df, df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in EXACT_MATCH_QUERIES
            if name in selected_queries
        }


@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES)
def test_query_returns_expected_rows_without_cross_join_or_python_udf(
    results, data_dir, query
):
    df, result = results[query].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(df)
    )
    if hasattr(expected, query):
        assert_same_rows(result, getattr(expected, query)(InMemoryDataset(data_dir)))
    if query in list_sql_queries():
        sql_result = run_sql(statement(query), data_dir)
        assert result.column_names == sql_result.column_names
        assert_same_rows(result, collect_rows(sql_result))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name", ["shard_assign", "resume_from_positions", "table_compaction"]
)
def test_query_returns_expected_rows_with_broadcast_disabled(spark, odd_dir, name):
    assert_same_rows(
        QUERIES[name](spark, str(odd_dir)),
        getattr(expected, name)(InMemoryDataset(odd_dir)),
    )


def test_cast_all_string_round_trips_to_typed_values(spark, data_dir):
    typed_df = flattening.flatten_two(spark, data_dir)
    string_df = flattening.cast_all_string(spark, data_dir)
    assert string_df.dtypes == [(name, "string") for name in typed_df.columns]

    def restore_type(field: StructField) -> Column:
        if isinstance(field.dataType, (StructType, ArrayType)):
            return from_json(field.name, field.dataType)
        is_timestamp = isinstance(field.dataType, TimestampType)
        return concat(field.name, lit("Z" if is_timestamp else "")).cast(field.dataType)

    assert_same_rows(
        string_df.select(*map(restore_type, typed_df.schema)), collect_rows(typed_df)
    )


def test_hot_partition_keys_are_within_sketch_error(spark, data_dir):
    actual = {
        (stream, key): stats
        for stream, key, *stats in collect_rows(
            records.hot_partition_keys(spark, data_dir)
        )
    }
    for stream in STREAMS:
        counts = Counter(
            row["partition_key"] for row in InMemoryDataset(data_dir).rows(stream)
        )
        for key, count in counts.items():
            if (stream, key) in actual:
                estimate, stream_rows = actual.pop((stream, key))
                assert stream_rows == counts.total()
                assert count >= 0.005 * stream_rows >= abs(estimate - count)
            else:
                assert count < 0.01 * counts.total()
    assert not actual


def test_arrival_lag_quantiles_are_within_rank_error(spark, data_dir):
    actual = {
        stream: stats
        for stream, *stats in collect_rows(
            records.arrival_lag_quantiles(spark, data_dir)
        )
    }
    assert set(actual) == set(STREAMS)
    for stream, (lag_count, missing_count, *quantiles) in actual.items():
        messages = InMemoryDataset(data_dir).messages(stream)
        timestamps = [
            (item.record["arrived_at"], plain.instant_of(item.get("sentAt")))
            for item in messages
        ]
        lags = sorted(
            (arrived_at - sent_at).total_seconds()
            for arrived_at, sent_at in timestamps
            if sent_at
        )
        assert (lag_count, missing_count) == (len(lags), len(timestamps) - len(lags))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * lag_count), 1)
            max_rank = min(math.ceil((probability + 0.005) * lag_count), lag_count)
            assert (
                lags[min_rank - 1] <= value <= lags[max_rank - 1]
                if lags
                else value is None
            )


def test_column_cardinality_estimates_are_within_ten_percent(spark, data_dir):
    values_by_column = group_by_key(
        (
            plain.column_of(path),
            (json_type, Decimal(value.text) if json_type == "number" else value),
        )
        for item in InMemoryDataset(data_dir).messages(WEB)
        for path, value in plain.extract_column_values(item.body)
        if (json_type := plain.get_json_type(value)) not in ("object", "array")
    )
    actual = collect_rows(profiling.column_cardinality_approx(spark, data_dir))
    assert_same_rows(
        (row[:2] for row in actual),
        ((name, len(values)) for name, values in values_by_column.items()),
    )
    for name, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(values_by_column[name])), rel=0.1
        ), name


def test_sampled_schema_includes_common_paths_and_no_spurious_paths(spark, data_dir):
    dataset = InMemoryDataset(data_dir)
    fields = [
        (item, path, value)
        for item in dataset.objects(WEB)
        for path, value in plain.iter_nested_fields(item.body)
    ]
    values_by_path = group_by_key(
        (plain.pointer_of(path), value) for _, path, value in fields
    )
    records_by_path = group_by_key(
        (plain.pointer_of(path), item.order[:3])
        for item, path, value in fields
        if value is not None
    )
    sampled_schema = dict(collect_rows(profiling.schema_infer_sampled(spark, data_dir)))

    for path, data_type in sampled_schema.items():
        possible_types = {
            plain.infer_type(sample) or "string"
            for sample in [
                values_by_path[path],
                *([value] for value in values_by_path[path]),
            ]
        }
        assert data_type in possible_types, path
    for path, data_type, _ in expected.json_infer_types(dataset, WEB):
        assert (
            path in sampled_schema
            or data_type == "struct"
            or len(set(records_by_path.get(path, ()))) < 200
        )


def test_column_cardinality_counts_values_from_all_colliding_paths(spark):
    cardinalities_df = column_cardinalities(
        build.messages(spark, build.message("a", userId=1, userid=2)), TRACKING_LAYOUT
    )
    assert_same_rows(cardinalities_df, [("MESSAGEID", 1, 1), ("USERID", 2, 2)])


def test_keep_up_monitor_reports_records_and_backlog_per_trigger(spark, recorded_dir):
    batch_metrics = (
        monitoring.stream_keep_up_monitor(spark, recorded_dir)
        .orderBy("batch_id")
        .collect()
    )
    remaining_records = len(InMemoryDataset(recorded_dir).rows(WEB))
    assert len(batch_metrics) > 1
    for metrics, next_metrics in zip(batch_metrics, [*batch_metrics[1:], None]):
        remaining_records -= metrics.records
        assert metrics.backlog_records <= (next_metrics.records if next_metrics else 0)
        assert (metrics.backlog_seconds > 0) == (metrics.backlog_records > 0)
        assert metrics.too_slow == (metrics.duration_seconds > 5)
    assert remaining_records == 0


def test_merged_batches_contain_every_message_once(spark, data_dir):
    merged, *later_batches = (
        upkeep.table_merge_batches(spark, data_dir).orderBy("first_batch").collect()
    )
    assert sum(row.table_rows for row in (merged, *later_batches)) == len(
        InMemoryDataset(data_dir).messages(WEB)
    )
    assert (merged.files, [row.first_batch for row in later_batches]) == (1, [2])


def test_strict_mode_self_joins_within_each_interval_and_records_failed_batches(
    spark, data_dir
):
    outcomes = {
        row.stream_name: row
        for row in ingestion.stream_ingest_strict(spark, data_dir).collect()
    }
    for stream in STREAMS:
        intervals = expected.strict_intervals(InMemoryDataset(data_dir), stream)
        errors = [outcome for outcome in intervals if isinstance(outcome, str)]
        loaded_batches = [
            outcome for outcome in intervals if isinstance(outcome, Counter) and outcome
        ]
        row = outcomes[stream]
        assert (row.outcome, row.error) == (
            ("failed", errors[0]) if errors else ("completed", None)
        )
        assert (row.failed_batches, row.batches) == (len(errors), len(loaded_batches))
        assert row.table_rows == sum(
            count**2 for key_counts in loaded_batches for count in key_counts.values()
        )
