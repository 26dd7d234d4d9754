"""Tests for the query plan properties that matter at scale."""

from __future__ import annotations

import pytest

from driftline import flatten_messages, read_messages
from driftline.operators import drift
from driftline.plans import sizing
from driftline.queries import all_queries
from driftline.queries.dataset import TRACKING_LAYOUT, WEB, DataSet
from driftline.storage import materialize
from tests.support.compare import get_query_plan


def test_flatten_messages_reads_and_parses_payload_once_without_shuffle(
    spark, recorded_dir
):
    plan = get_query_plan(
        flatten_messages(
            read_messages(DataSet(spark, str(recorded_dir)).table(WEB)), TRACKING_LAYOUT
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<payload:binary>" in plan
    assert plan.count("parseJson") == 1


def test_flattening_parsed_batch_pushes_down_key_filter(spark, recorded_dir):
    plan = get_query_plan(all_queries()["flatten_two"](spark, str(recorded_dir)))
    assert "Exchange" not in plan and "_metadata" not in plan
    assert "PushedFilters: [IsNotNull(messageid)]" in plan


@pytest.mark.parametrize(
    "name",
    [
        "dedup_latest",
        "duplicate_causes",
        "frame_diff",
        "keyed_cell_diff",
        "load_reconcile",
    ],
)
def test_skew_prone_queries_use_partial_aggregation_without_join_or_window(
    spark, recorded_dir, name
):
    plan = get_query_plan(all_queries()[name](spark, str(recorded_dir)))
    assert "partial_" in plan
    assert "Join" not in plan and "Window" not in plan


@pytest.mark.parametrize("name", ["type_conflicts", "flatten_width_report"])
def test_deeply_nested_objects_are_traversed_only_after_partial_count(
    spark, recorded_dir, name
):
    before_count, _, after_count = get_query_plan(
        all_queries()[name](spark, str(recorded_dir))
    ).partition("partial_count")
    assert "lambdafunction" not in before_count and "lambdafunction" in after_count


@pytest.mark.parametrize("name", ["name_collisions", "schema_diff", "drift_report"])
def test_column_reports_parse_records_once_without_collect(
    spark, recorded_dir, monkeypatch, name
):
    materialized_plans = []
    monkeypatch.setattr(
        drift,
        "materialize",
        lambda df: materialized_plans.append(get_query_plan(df)) or materialize(df),
    )
    monkeypatch.setattr(type(spark.range(0)), "collect", None)
    report_df = all_queries()[name](spark, str(recorded_dir))
    assert (
        "".join([get_query_plan(report_df), *materialized_plans]).count("parseJson")
        == 1
    )


@pytest.mark.parametrize("name", ["shard_assign", "hot_partition_keys"])
def test_routing_reports_prune_payload_column(spark, recorded_dir, name):
    plan = get_query_plan(all_queries()[name](spark, str(recorded_dir)))
    assert (
        "payload" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    )


def test_only_small_inputs_are_repartitioned_or_cached(spark):
    small_df = spark.range(200_000)
    large_df = spark.range(10**12)
    assert "RoundRobin" in get_query_plan(sizing.repartition_if_small(small_df))
    assert sizing.repartition_if_small(large_df) is large_df
    with sizing.cached_if_small(small_df, small_df), sizing.cached_if_small(
        large_df, large_df
    ):
        assert small_df.is_cached and not large_df.is_cached


def test_broadcast_is_limited_by_bytes_even_with_few_rows(spark):
    small_df, large_df = (
        spark.range(100).selectExpr(f"repeat(string(id % 10), {length})")
        for length in (10, 1 << 20)
    )
    assert sizing.fits_broadcast(small_df) and sizing.fits_broadcast(small_df.limit(0))
    assert sizing.broadcast_if_small(large_df) is large_df
