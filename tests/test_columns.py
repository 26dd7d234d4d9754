"""Tests for mapping JSON paths to columns and data types. No SparkSession is required."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftline.plans.columns import (
    ColumnSource,
    select_column_sources,
    plan_shared_columns,
    plan_suffixed_columns,
)
from driftline.plans.layout import Layout
from driftline.plans.names import (
    bookkeeping,
    column_name,
    fold,
    from_pointer,
    is_bookkeeping,
    to_pointer,
)
from driftline.plans.types import TypeFlags, widen_type

PATHS = st.lists(st.text("aAß_./~012", max_size=4), min_size=1, max_size=3).map(tuple)
MIXED_TYPE_PATHS = {
    ("context",): TypeFlags.OBJECT,
    ("context", "os"): TypeFlags.OBJECT | TypeFlags.STRING,
    ("context", "os", "name"): TypeFlags.STRING,
    ("context", "never"): TypeFlags(0),
    ("traits",): TypeFlags.OBJECT,
}


@given(PATHS)
def test_json_pointer_round_trip(path):
    assert from_pointer(to_pointer(path)) == path


def test_column_name_joins_and_uppercases_path():
    assert column_name(("context", "geo.city", "straße")) == "CONTEXT_GEO_CITY_STRASSE"


def test_payload_fields_cannot_collide_with_metadata_columns():
    assert not is_bookkeeping(column_name((bookkeeping("batch"),)))


def test_mixed_type_path_splits_into_scalar_and_nested_columns():
    assert select_column_sources(MIXED_TYPE_PATHS, Layout(flatten=("context",))) == [
        ColumnSource(("context", "os"), skips_objects=True),
        ColumnSource(("context", "os", "name")),
        ColumnSource(("traits",)),
    ]


def test_mixed_type_path_is_not_flattened_in_whole_mode():
    sources = select_column_sources(
        MIXED_TYPE_PATHS, Layout(flatten=("context",), mixed_paths="whole")
    )
    assert sources == [ColumnSource(("context", "os")), ColumnSource(("traits",))]


def test_key_path_takes_precedence_in_shared_column():
    plan = plan_shared_columns(
        [
            ColumnSource(("MessageID",)),
            ColumnSource(("messageId",)),
            ColumnSource(("a", "b")),
            ColumnSource(("a_b",)),
        ],
        "messageId",
    )
    assert plan == {
        "MESSAGEID": [ColumnSource(("messageId",)), ColumnSource(("MessageID",))],
        "A_B": [ColumnSource(("a", "b")), ColumnSource(("a_b",))],
    }


def test_generated_suffixes_do_not_collide_with_source_names():
    plan = plan_suffixed_columns(map(ColumnSource, [("A",), ("a",), ("a__2",)]), {})
    assert {name: source.pointer for name, (source,) in plan.items()} == {
        "A": "/A",
        "A__3": "/a",
        "A__2": "/a__2",
    }


@given(st.lists(st.sets(PATHS, max_size=8), max_size=4))
def test_suffixed_columns_are_unique_and_stable_across_batches(batches):
    column_by_pointer: dict[str, str] = {}
    for paths in batches:
        plan = plan_suffixed_columns(
            map(ColumnSource, sorted(paths)), column_by_pointer
        )
        assert len(plan) == len(paths)
        for name, (source,) in plan.items():
            assert column_by_pointer.setdefault(source.pointer, name) == name
    assert len(set(map(fold, column_by_pointer.values()))) == len(column_by_pointer)


@pytest.mark.parametrize(
    ("seen", "expected"),
    [
        (TypeFlags.EMPTY_STRING, None),
        (TypeFlags.INTEGER | TypeFlags.EMPTY_STRING, "bigint"),
        (TypeFlags.INTEGER | TypeFlags.BIG_INTEGER, "decimal"),
        (TypeFlags.BIG_INTEGER | TypeFlags.FRACTION, "double"),
        (TypeFlags.INTEGER | TypeFlags.BOOLEAN, "string"),
        (TypeFlags.OBJECT | TypeFlags.ARRAY, "string"),
    ],
)
def test_widen_type_returns_narrowest_common_type(seen, expected):
    assert widen_type(seen) == expected
