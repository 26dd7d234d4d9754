"""Tests for flattening raw messages and parsed batches."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from driftline import Layout, flatten_messages, flatten_nested
from driftline.errors import MissingKeyError, NameCollisionError
from driftline.operators.copies import self_join_by_key
from driftline.operators.discovery import discover_paths
from driftline.operators.drift import (
    colliding_paths,
    diff_against_tables,
    drift_by_batch,
)
from driftline.operators.paths import profile_attribute_widths, compute_kind_stats
from tests.support import build, plain
from tests.support.build import collect_non_null_cells, message
from tests.support.compare import assert_same_rows
from tests.support.odd_data import nested

CONTEXT = Layout.parse("context")
# Every example runs Spark jobs, so shrinking a failure would take many minutes.
NO_SHRINK_SETTINGS = settings(deadline=None, phases=[Phase.reuse, Phase.generate])

FIELD_NAMES = st.sampled_from(
    ["a", "A", "b", "a_b", "a.b", "a/b", "~0", "`", '"', "'", "", "é"]
)
LEAVES = (
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.sampled_from(["", "null", "x", [], [{"a": 1}], {}])
)
VALUES = st.recursive(
    LEAVES,
    lambda children: st.dictionaries(FIELD_NAMES, children, max_size=3),
    max_leaves=8,
)
DEEP_VALUES = st.builds(nested, st.integers(4, 14), VALUES)
BODIES = st.lists(
    st.fixed_dictionaries({"context": VALUES | DEEP_VALUES, "traits": VALUES}),
    min_size=10,
    max_size=20,
)


def build_numbered_messages(bodies: list[dict]) -> list[dict]:
    return [message(f"m{i}", **body) for i, body in enumerate(bodies)]


@settings(NO_SHRINK_SETTINGS, max_examples=8)
@given(BODIES, st.sampled_from(["split", "whole"]))
def test_flatten_messages_matches_python_reference(spark, bodies, mixed_paths):
    items = [plain.Item({}, 0, 1, body) for body in build_numbered_messages(bodies)]
    flat_df = flatten_messages(
        build.messages(spark, *build_numbered_messages(bodies)),
        Layout.parse("context", mixed_paths=mixed_paths),
    )
    expected = (
        plain.flatten_batch(items, ["context"])
        if mixed_paths == "whole"
        else map(plain.row_of, items)
    )
    assert_same_rows(
        ([row] for row in collect_non_null_cells(flat_df)), ([row] for row in expected)
    )


@settings(NO_SHRINK_SETTINGS, max_examples=4)
@given(BODIES)
def test_report_counts_match_python_reference(spark, bodies):
    payloads = build_numbered_messages(bodies)
    messages_df = build.messages(spark, *payloads)

    fields = (field for body in payloads for field in plain.iter_nested_fields(body))
    kind_counts = Counter(
        (plain.pointer_of(path), plain.get_json_type(value)) for path, value in fields
    )
    kind_stats_df = compute_kind_stats(messages_df).select(
        "path", "kind", "occurrences"
    )
    assert_same_rows(
        kind_stats_df,
        ((*path_and_kind, count) for path_and_kind, count in kind_counts.items()),
    )

    message_counts = Counter(
        name
        for body in payloads
        for name in {path[0] for path, _ in plain.get_leaf_fields(body)}
    )
    assert_same_rows(
        profile_attribute_widths(messages_df).select("attribute", "messages"),
        message_counts.items(),
    )

    non_null_counts = Counter(
        name for body in payloads for name in plain.row_of(plain.Item({}, 0, 1, body))
    )
    assert_same_rows(
        drift_by_batch(messages_df, CONTEXT)
        .groupBy("column_name")
        .agg(F.sum("filled")),
        non_null_counts.items(),
    )


def test_flatten_has_no_depth_limit(spark):
    flat_df = flatten_messages(
        build.messages(spark, message("a", context=nested(60))), CONTEXT
    )
    assert collect_non_null_cells(flat_df) == [
        {"MESSAGEID": "a", "CONTEXT" + "_D" * 60: 1}
    ]


def test_keep_whole_paths_are_not_flattened_at_any_depth(spark):
    visits = {f"user/{i}": {"count": i} for i in range(30)}
    wide_message = message(
        "a", context={"visits": visits, "page": {"path": "/"}, "a.b": {"c": 1}}
    )
    messages_df = build.messages(
        spark, wide_message, message("b", context={"visits": "none", "deep": nested(9)})
    )
    layout = Layout.parse(
        "context",
        keep_whole=("context.visits", "/context/a.b", "context.deep" + ".d" * 7),
    )
    assert collect_non_null_cells(flatten_messages(messages_df, layout)) == [
        {
            "MESSAGEID": "a",
            "CONTEXT_A_B": {"c": 1},
            "CONTEXT_PAGE_PATH": "/",
            "CONTEXT_VISITS": visits,
        },
        {
            "MESSAGEID": "b",
            "CONTEXT_DEEP" + "_D" * 7: nested(2),
            "CONTEXT_VISITS": "none",
        },
    ]


def test_wide_message_does_not_affect_path_discovery_for_other_messages(spark):
    wide_message = message("wide", context={f"name-{i}": i for i in range(20_001)})
    paths = discover_paths(
        build.messages(spark, wide_message, message("usual", context={"revenue": 5.0})),
        CONTEXT,
    )
    assert ("context", "revenue") in paths and len(paths) == 20_004


def test_all_null_fields_are_excluded_from_paths_and_columns(spark):
    null_fields = dict.fromkeys(f"name-{i}" for i in range(20_001))
    messages_df = build.messages(
        spark,
        message(
            "a",
            context=null_fields | {"n": 1, "deep": nested(7, null_fields)},
            **null_fields,
        ),
    )
    assert len(discover_paths(messages_df, CONTEXT)) == 11
    assert collect_non_null_cells(flatten_messages(messages_df, CONTEXT)) == [
        {"MESSAGEID": "a", "CONTEXT_N": 1}
    ]


def test_column_reports_handle_many_colliding_paths(spark):
    colliding_fields = {name: i for i in range(10_001) for name in (f"n{i}", f"N{i}")}
    messages_df = build.messages(
        spark, message("a", context=colliding_fields), message("b", context={"n0": 1})
    )
    assert_same_rows(
        colliding_paths(messages_df, CONTEXT).agg(F.count("*"), F.sum("clashes")),
        [(20_002, 20_002)],
    )
    assert_same_rows(
        drift_by_batch(messages_df, CONTEXT).agg(F.count("*"), F.sum("filled")),
        [(10_002, 10_004)],
    )
    applications_df = spark.sql(
        "SELECT 'app' AS app_name, 's' AS stream_name, 't' AS table_name, 'context' AS cols"
    )
    columns_df = spark.sql(
        "SELECT 't' AS table_name, 1 AS ordinal, 'context_n0' AS column_name"
    )
    diff_df = diff_against_tables(
        messages_df.withColumn("stream_name", lit("s")), applications_df, columns_df
    )
    assert_same_rows(
        diff_df.groupBy("status").agg(F.sum("messages")),
        [("matched", 2), ("new", 10_002)],
    )


def test_colliding_paths_are_coalesced_into_one_column(spark):
    payloads = [
        message("a", userId=1),
        message("b", userid=2),
        message("c", userId=None, userid=3),
    ]
    flat_df = flatten_messages(
        build.messages(spark, *payloads, message("d", userId=4, userid=5)), CONTEXT
    )
    assert [row["USERID"] for row in collect_non_null_cells(flat_df)] == [1, 2, 3, 4]


def test_colliding_paths_raise_when_on_collision_is_fail(spark):
    layout = Layout.parse("context", on_collision="fail")
    valid_message = message("a", context={"city": "X"}, context_city=None)
    assert collect_non_null_cells(
        flatten_messages(build.messages(spark, valid_message), layout)
    ) == [{"MESSAGEID": "a", "CONTEXT_CITY": "X"}]
    with pytest.raises(
        NameCollisionError, match="CONTEXT_CITY <- /context/city, /context_city"
    ):
        flatten_messages(
            build.messages(spark, valid_message, message("b", context_city="Y")), layout
        )


def test_flattened_columns_follow_key_and_passthrough_columns(spark):
    batch_df = spark.sql("""
        SELECT named_struct('a.b', 1, 'c', named_struct('d', array(struct(2 AS e))), 'm', map('k', 3)) AS context,
            'm1' AS messageId, 0 AS _metadata, named_struct('plan', 'free') AS traits
    """)
    flat_df = flatten_nested(batch_df, Layout.parse("unknown,context"))
    assert flat_df.dtypes == [
        ("messageId", "string"),
        ("traits", "struct<plan:string>"),
        ("context_a_b", "int"),
        ("context_c_d", "array<struct<e:int>>"),
        ("context_m", "map<string,int>"),
    ]


@pytest.mark.parametrize(
    ("columns", "error"),
    [
        (
            "'m' AS messageId, struct(1 AS a) AS context, 2 AS context_a",
            NameCollisionError,
        ),
        (
            "'m' AS messageId, named_struct('a', 1, 'A', 2) AS context",
            NameCollisionError,
        ),
        ("struct(1 AS a) AS messageId", MissingKeyError),
        ("'m' AS id", MissingKeyError),
    ],
)
def test_flatten_nested_fails_fast_on_invalid_schema(spark, columns, error):
    with pytest.raises(error):
        flatten_nested(spark.sql(f"SELECT {columns}"), CONTEXT)


def test_rejoin_has_no_effect_when_keys_are_unique(spark):
    batch_df = spark.range(20).selectExpr(
        "nullif(id, 7) AS messageId", "id % 3 AS type", "struct(id AS n) AS context"
    )
    assert_same_rows(
        flatten_nested(batch_df, CONTEXT, rejoin=True),
        flatten_nested(batch_df, CONTEXT).collect(),
    )


@pytest.mark.usefixtures("either_join")
def test_self_join_splits_skewed_key_across_tasks(spark):
    rows = [("hot", i % 4, i % 25) for i in range(60)] + [
        ("rare", None, 1),
        ("rare", 2, None),
    ]
    df = spark.createDataFrame(rows, "key string, left int, right int")
    joined_df = self_join_by_key(df, ["key"], ["left"], ["right"], tile_rows=10)
    assert_same_rows(
        joined_df,
        (
            (key, left, other[2])
            for key, left, _ in rows
            for other in rows
            if other[0] == key
        ),
    )
    (max_partition_rows,) = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_rows < 60 * 60 / 4
